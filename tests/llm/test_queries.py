"""Test the corpus queries and pipeline on the stored tables against SQL, brute-force references and held-out labels."""

import hashlib
import html
import os
import re
import struct
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from swathkit.llm import queries
from swathkit.llm.frames import materialize, create_local_df
from swathkit.llm.language_id import train_language_model
from swathkit.llm.packing import assemble_sequences
from swathkit.llm.pii_patterns import BASE_KINDS
from swathkit.llm.tables import SCHEMAS
from tests.llm.corpus import documents, replace_words, make_text, words
from tests.llm.test_best_fit import get_sequence_lengths
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_neighbors import brute_force_knn
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_vector_codes import reference_quantize
from tests.support.compare import assert_same_rows, to_tuples


@pytest.fixture
def data_dir(request) -> str:
    """Return the directory of the unmodified stored tables; only the radar tables are ever scrambled."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")
    )


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_source_mix_matches_sql_targets(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.SOURCE_TARGETS_SQL))
    assert_same_rows(mix.select(expected.column_names), expected)
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in mix.to_pylist())
    totals = mix.group_by(["source", "target"]).aggregate([("taken", "sum")])
    assert all(abs(sampled - target) <= 0.5 for _, target, sampled in to_tuples(totals))


def test_embedding_neighbors_recall_is_at_least_90_percent(spark, data_dir):
    rows = [row for row in read_input_rows(data_dir, "embeddings") if row["embedding"]]
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    expected = {
        (ids[i], ids[j])
        for i in range(len(ids))
        if ids[i] % 100 == 0
        for j, _ in brute_force_knn(vectors, i, 10)
    }
    actual = to_tuples(
        queries.embedding_neighbors(spark, data_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_exact_duplicates_share_a_cluster_and_short_texts_match_brute_force(
    spark, data_dir
):
    texts = {
        row["doc_id"]: (row["text"] or "").lower().split()
        for row in read_input_rows(data_dir, "documents")
    }
    clusters = dict(to_tuples(queries.duplicate_classes(spark, data_dir)))
    assert clusters.keys() == texts.keys()
    assert len({(*text, clusters[doc_id]) for doc_id, text in texts.items()}) == len(
        set(map(tuple, texts.values()))
    )
    short_ids = sorted(doc_id for doc_id in texts if len(texts[clusters[doc_id]]) < 300)
    expected = brute_force_clusters([" ".join(texts[doc_id]) for doc_id in short_ids])
    assert [clusters[doc_id] for doc_id in short_ids] == [
        short_ids[root] for _, root in expected
    ]


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_input_rows(data_dir, "documents")
        if row["lang"] and row["text"]
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] and row.accepted for row in held_out]
        )
        >= 0.97
    )


def test_base_pii_spans_match_reference_patterns(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "documents"):
        spans = sorted(
            reference_base_spans(row["text"] or ""), key=lambda span: span[1]
        )
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                row["doc_id"],
                *(counts[kind] for kind in BASE_KINDS),
                sha256(serialized.encode()),
            )
        )
    assert_same_rows(
        queries.personal_data_spans(spark, data_dir).drop("spans"), expected
    )


@pytest.mark.parametrize("is_marked_up", [True, False])
def test_page_texts_extracts_articles_with_or_without_semantic_markup(
    spark, data_dir, tmp_path, is_marked_up
):
    expected = []
    rows = read_input_rows(data_dir, "pages")
    for row in rows:
        article = (
            (row["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
        if row["html"] and not is_marked_up:
            row["html"] = re.sub(
                r"<(/?)(article|aside|div|footer|header|main|nav)\b[^>]*>",
                r"<\1div>",
                row["html"],
            )
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "pages.parquet")
    assert_same_rows(queries.page_texts(spark, str(tmp_path)), expected)


def test_repeated_passages_match_brute_force(spark, data_dir):
    rows = read_input_rows(data_dir, "documents")
    expected = []
    for row, (spans, retained) in zip(
        rows, reference_remove_repeats([row["text"] for row in rows], 200)
    ):
        n_bytes = len((row["text"] or "").encode())
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(retained),
                len(spans),
                sha256(retained),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "end_id", "padding"),
    [(queries.packed_sequences, 2, 0.02), (queries.fitted_sequences, 1, 0.0)],
)
def test_packed_chunks_match_tokenizer_with_bounded_padding(
    spark, data_dir, query, end_id, padding
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    rows = read_input_rows(data_dir, "documents")
    expected = []
    for row, encoding in zip(
        rows, tokenizer.encode_batch([row["text"] or "" for row in rows], False, False)
    ):
        token_ids = [*encoding.ids, end_id]
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    actual = query(spark, data_dir).toArrow()
    assert_same_rows(
        actual.select(["doc_id", "start", "length", "ids_crc32"]), expected
    )
    lengths = get_sequence_lengths(
        to_tuples(actual.select(["sequence_id", "offset", "length"]))
    )
    assert (
        max(lengths) <= 4096 and len(lengths) < (1 + padding) * sum(lengths) / 4096 + 2
    )


def test_embedding_codes_match_integer_reference(spark, data_dir):
    rows = sorted(
        read_input_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    codebooks, codes = reference_quantize([row["embedding"] for row in rows], 256)
    label_errors = Counter()
    for row, (_, error) in zip(rows, codes):
        label_errors[row["label"]] += error
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode())
    expected = [
        (row["vec_id"], code.hex(), error, label_errors[row["label"]], digest)
        for row, (code, error) in zip(rows, codes)
    ]
    assert_same_rows(queries.embedding_codes(spark, data_dir), expected)


def test_each_pipeline_stage_transforms_the_corpus(spark):
    original = words("original", 200)
    rows = [
        (n, make_text(n, 60, language), language, "abc"[n % 3], 0)
        for n, language in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (100, " ".join(original), "aa", "a", 0),
        (101, replace_words(original, 1, 1), None, "b", 0),
        rows[0],
    ]
    # The email address is fictitious.
    rows += [
        (102, f"{make_text(102, 40)} kim@mail.example", "aa", None, None),
        (103, None, "aa", "a", 0),
        (104, "1 2", "bb", "a", 3),
    ]
    docs_df = create_local_df(
        spark,
        [(*row, "own", "own") for row in rows],
        SCHEMAS["documents"] + ", size string, row string",
    )
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs[name] = docs_df.collect()
        assert docs_df.columns == columns or name == "packing"

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["language_id"] == Counter([0, *range(60), 100, 101, 102])
    assert (
        id_counts["near_dedup"] == id_counts["pii"] == Counter([*range(60), 100, 102])
    )
    texts = {row[0]: row[1] for row in rows} | {102: f"{make_text(102, 40)} [EMAIL]"}
    assert all(
        (row.text, row.n_chars, row.size) == (texts[row.doc_id], len(row.text), "own")
        for row in outputs["pii"]
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in outputs[name])
        for name in ("pii", "mixing")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.03)
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_unlabeled_corpus_is_retained_or_filtered_by_supplied_model(spark):
    rows = [
        (make_text(n, 30, language), language)
        for n in range(20)
        for language in ("aa", "bb")
    ]
    model = train_language_model(
        create_local_df(spark, rows, "text string, lang string")
    )
    df = documents(
        spark, [make_text(1, 200_000), make_text(1, 30, "cc"), "12", None]
    ).withColumn("lang", F.lit(None))
    with pytest.warns(UserWarning, match="language label"):
        assert to_tuples(
            corpus_pipeline.keep_known_languages(spark, df, "").select("doc_id")
        ) == [(0,), (1,)]
    assert to_tuples(
        corpus_pipeline.keep_known_languages(spark, df, "", model).select("doc_id")
    ) == [(0,)]


def test_packing_stage_preserves_all_tokens(spark):
    texts = [make_text("long", 3000), make_text("short", 40), None]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        for text in texts
    ]
    assert len(expected[0]) > queries.SEQUENCE_TOKENS

    chunks_df = materialize(
        corpus_pipeline.pack_sequences(spark, documents(spark, texts), ""), "packing"
    )
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(chunks_df, queries.SEQUENCE_TOKENS, 0).collect()
    }
    actual = [[] for _ in texts]
    for chunk in chunks_df.orderBy("start").collect():
        actual[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert actual == expected


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, monkeypatch, tmp_path, out
):
    documents(spark, ["a", "b"]).write.parquet(str(tmp_path / "documents.parquet"))
    suffix_exprs = {
        "first": "'1'",
        "second": "raise_error('made up for the test')",
        "third": "'3'",
    }
    started_stages = []

    def append_suffix(name, spark, df, data_dir):
        started_stages.append(name)
        return df.selectExpr(f"concat(text, {suffix_exprs[name]}) AS text")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(append_suffix, name)) for name in suffix_exprs],
    )
    with pytest.raises(PySparkException, match="made up"):
        corpus_pipeline.run(spark, str(tmp_path), str(out))
    suffix_exprs["second"] = "'2'"
    for _ in ("resumed", "already complete"):
        assert_same_rows(
            corpus_pipeline.run(spark, str(tmp_path), str(out)), [("a123",), ("b123",)]
        )
        assert started_stages == ["first", "second", "second", "third"]


@pytest.mark.parametrize(
    "query",
    [
        *(queries.embedding_neighbors, queries.embedding_codes, queries.page_texts),
        *(queries.repeated_passages, queries.fitted_sequences, corpus_pipeline.run),
    ],
)
def test_empty_tables_return_no_rows(spark, configure, tmp_path, query):
    configure("spark.sql.crossJoin.enabled", "false")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_local_df(spark, [], schema).toArrow(), tmp_path / f"{name}.parquet"
        )
    assert not query(spark, str(tmp_path)).collect()
