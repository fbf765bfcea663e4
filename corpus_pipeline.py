"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. Texts are never truncated, and ties are broken by the lowest id. Extra columns pass
through regardless of their names. Null or empty texts are dropped in the first stage and duplicate rows in the
second. An empty input produces an empty output.
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.llm.frames import nest_row, materialize, load_materialized
from swathkit.llm.language_id import (
    LETTER_PATTERN,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from swathkit.llm.mixing import mix_sources, expand_mix, word_count
from swathkit.llm.near_duplicates import deduplicate_by_cluster, cluster_near_duplicates
from swathkit.llm.packing import assemble_sequences
from swathkit.llm.pii import load_example_sentences, mask_pii, train_tagger
from swathkit.llm.queries import MIX_OPTIONS, SEQUENCE_TOKENS, packing_layout
from swathkit.llm.tables import read_corpus
from swathkit.session import build_session


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents rejected by ``model``, which by default is trained on the documents' own language labels.

    If there are no labels, no language can be rejected: warn and drop only the texts that contain no letters.
    """
    model = model or train_language_model(docs)
    nested_df = nest_row(docs, text=F.col("text"))
    if not model.languages:
        warnings.warn(
            "No document has a language label, so all documents with a letter are kept.",
            stacklevel=2,
        )
        return nested_df.filter(F.col("text").rlike(LETTER_PATTERN)).select("row.*")
    return identify_languages(nested_df, model).filter("accepted").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return deduplicate_by_cluster(docs, cluster_near_duplicates(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No documents are dropped."""
    masked_df = mask_pii(docs, train_tagger(load_example_sentences(spark)))
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source's word count approximates its target."""
    nested_df = nest_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    return expand_mix(
        mix_sources(nested_df, whole_documents=True, **MIX_OPTIONS)
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids`` and sequence position. Copies never share a sequence."""
    return packing_layout(docs, keep_ids=True, pools=MIX_OPTIONS["max_epochs"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet and reading it back.

    Results are written to ``output_dir`` if given, otherwise to the shared directory. A rerun with the same
    ``output_dir`` resumes after the last completed stage, so new input requires a new directory.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    pending_stages = STAGES
    for num_completed, (name, _) in enumerate(STAGES, 1):
        if (
            output_dir
            and (checkpoint_df := load_materialized(spark, name, output_dir))
            is not None
        ):
            docs = checkpoint_df
            pending_stages = STAGES[num_completed:]
    for name, stage in pending_stages:
        docs = materialize(stage(spark, docs, sf_dir), name, output_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for each stage's table; a rerun resumes there",
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the id that fills up a sequence (default: %(default)s)",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    chunks_df = run(spark, args.input, args.output)
    if load_materialized(spark, "sequences", args.output) is None:
        materialize(
            assemble_sequences(chunks_df, SEQUENCE_TOKENS, args.pad_id),
            "sequences",
            args.output,
        )


if __name__ == "__main__":
    main()
