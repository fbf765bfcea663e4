"""Queries that run the operators on the stored tables with the production corpus settings."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.llm.best_fit import pack_best_fit
from swathkit.llm.frames import materialize
from swathkit.llm.html_text import (
    load_example_pages,
    extract_main_text,
    train_block_tree,
)
from swathkit.llm.language_id import identify_languages, train_language_model
from swathkit.llm.mixing import mix_sources, cyclic_weights, word_count
from swathkit.llm.near_duplicates import cluster_near_duplicates
from swathkit.llm.neighbors import find_nearest_neighbors
from swathkit.llm.packing import tokenize_into_pieces, pack_pieces
from swathkit.llm.pii import load_example_sentences, detect_pii, train_tagger
from swathkit.llm.pii_patterns import BASE_KINDS
from swathkit.llm.repeats import remove_duplicate_substrings
from swathkit.llm.tables import read_corpus, read_table
from swathkit.llm.vector_codes import encode_vectors, train_codebooks
from swathkit.operators.lookup import Lookup

# The mix is 1.5 times the size of the corpus and uses each document at most twice.
MIX_OPTIONS = {"weights": cyclic_weights(3, 1, 2), "budget": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
FITTED_END_ID = 1

# DuckDB SQL for the sizes and targets of source_mix. Sources reach their caps in order of cap / weight. The final words
# per unit of weight is the maximum, over every number of capped sources, of what remains for the uncapped ones.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (2 * sum(source_size) OVER uncapped - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER uncapped AS level
    FROM sources
    WINDOW uncapped AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with the size and target of its source."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "source", "text")
    mix_df = mix_sources(
        materialize(
            documents.select("doc_id", "source", word_count("text").alias("size")),
            "sizes",
        ),
        **MIX_OPTIONS,
    )
    share = F.col("shares")[0]
    return mix_df.select(
        "doc_id",
        "size",
        share.source_size.alias("source_size"),
        share.target.alias("target"),
        "taken",
        "source",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum document id."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    documents = documents.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document: counts and a digest of the regex matches, plus all spans as a string."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    pii_df = detect_pii(documents, train_tagger(load_example_sentences(spark)))
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(
        read_corpus(spark, data_dir, "pages"),
        train_block_tree(load_example_pages(spark)),
    )
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of at least 200 bytes, with a digest of the rest."""
    deduped_df = remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"), min_length=200
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_layout(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    *,
    keep_ids: bool = False,
    pools: int = 1,
) -> DataFrame:
    """Return each document piece's position in the training sequences, plus its token ``ids`` if ``keep_ids`` is set.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    pieces = tokenize_into_pieces(
        documents,
        _tokenizer_path(tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
        keep_ids=keep_ids,
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS, pools=pools)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"), tokenizer_dir
    )


def fitted_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position after best-fit packing, which aims to minimize the number of sequences."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    pieces = tokenize_into_pieces(
        documents,
        _tokenizer_path(tokenizer_dir),
        FITTED_END_ID,
        SEQUENCE_TOKENS,
        keep_ids=False,
    )
    piece_index = F.floor(F.col("start") / SEQUENCE_TOKENS).cast("int").alias("piece")
    packed_df = pack_best_fit(pieces, SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id", piece_index, "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 4-byte code and quantization error, its label's total error, and a codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(embeddings)
    # Wrap the label in a struct to make the join null-safe.
    encoded_df = encode_vectors(embeddings, codebooks).select(
        "vec_id", F.struct("label").alias("label"), "code", "error"
    )
    encoded_df = materialize(encoded_df, "vector-codes")
    label_errors = Lookup.of(
        encoded_df.groupBy("label").agg(F.try_sum("error").alias("label_error")),
        ["label"],
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return label_errors.join_to(encoded_df, "vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
