"""Tests for document sinks, keyed tables and shared job helpers."""

import json
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from swathkit.operators.ranking import number_rows
from swathkit.runtime import get_shared_folder
from swathkit.sinks import direct_writer
from swathkit.sinks.documents import (
    Documents,
    numeric_position,
    write_documents,
    write_files,
)
from swathkit.sinks.entries import DocumentLayout
from swathkit.sinks.tables import KeyedTable
from tests.support.compare import assert_same_rows, to_tuples


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_document_spanning_partitions_is_complete_and_ordered(spark, many_ranges, out):
    def get_path(n: int) -> str:
        return "large.json" if n % 3 else f"{'az'[n % 2]}/{n % 50}.json"

    layout = DocumentLayout("[", ",", "]")
    entries_df = spark.createDataFrame(
        [(n, get_path(n)) for n in range(3000)], "n int, path string"
    ).repartition(5)
    placeholders_df = spark.createDataFrame(
        [("empty.json",)] * 900 + [("large.json",)] * 900, "path string"
    )
    out.mkdir()
    (out / "large.json").write_text("an older version")
    (out / "unrelated.json").write_text("0")

    documents = Documents(
        entries_df,
        layout,
        F.col("path"),
        numeric_position(F.col("n")),
        F.col("n").cast("string"),
    )
    write_documents(out, *documents.even_if_empty(placeholders_df))
    expected = {"empty.json": [], "unrelated.json": 0}
    for n in range(3000):
        expected.setdefault(get_path(n), []).append(n)
    written = (file for file in out.rglob("*") if file.is_file())
    assert {
        str(file.relative_to(out)): json.loads(file.read_text()) for file in written
    } == expected
    assert not list(out.glob("_*"))


def test_failed_write_attempts_leave_no_partial_output(
    spark, many_ranges, monkeypatch, out
):
    original_publish = direct_writer._TaskOutput.publish

    def publish_then_fail(output, temp_path: str, path: str) -> None:
        original_publish(output, temp_path, path)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(direct_writer._TaskOutput, "publish", publish_then_fail)
    path = F.expr("string(id % 60)")
    id_col = F.col("id")
    write_documents(
        out,
        Documents(
            spark.range(600),
            DocumentLayout("[", ",", "]"),
            path,
            numeric_position(id_col),
            id_col.cast("string"),
        ),
    )
    written = {file.name: json.loads(file.read_text()) for file in out.iterdir()}
    assert written == {str(n): list(range(n, 600, 60)) for n in range(60)}


def test_only_fragments_are_reshuffled_and_manifest_has_no_duplicates(
    spark, many_ranges, monkeypatch, out
):
    df_class, grouped_dfs = type(spark.range(0)), []
    original_group_by = df_class.groupBy
    monkeypatch.setattr(
        df_class,
        "groupBy",
        lambda df, *keys: grouped_dfs.append(df) or original_group_by(df, *keys),
    )
    path = F.expr("string(id % 500)")
    id_col = F.col("id")
    documents = Documents(
        spark.range(2000),
        DocumentLayout(separator=","),
        path,
        numeric_position(id_col),
        id_col.cast("string"),
    )
    write_documents(out, documents, file_set="numbers")
    assert [df.count() for df in grouped_dfs] == [
        2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/_manifests/numbers/1"),
        [(str(n),) for n in range(500)],
    )
    assert all(
        (out / str(n)).read_text() == ",".join(map(str, range(n, 2000, 500)))
        for n in range(500)
    )


def test_write_files_rejects_path_traversal(spark, out):
    with pytest.raises(PythonException, match="leads out"):
        write_files(spark.range(1), out, (F.lit("../escaped"), F.lit("")))
    assert [file.name for file in out.parent.rglob("*")] == [out.name]


def test_keyed_table_reads_only_committed_versions(spark, out):
    table = KeyedTable(
        spark, str(out), ["key"], "key int, value string", versions_per_snapshot=2
    )

    def make_df(*rows):
        return spark.createDataFrame(rows, table.schema)

    assert table.read().isEmpty()
    table.upsert(make_df((1, "a"), (2, "a")), 0)
    with pytest.raises(PySparkException):
        table.upsert(
            make_df((1, "b")).withColumn(
                "value", F.raise_error("value").cast("string")
            ),
            1,
        )
    make_df((1, "left by a writer that died")).write.mode("append").parquet(
        str(out / "changes/version=1")
    )
    (out / "changes/version=1/_SUCCESS").unlink()
    assert sorted(to_tuples(table.read())) == [(1, "a"), (2, "a")]

    table.upsert(make_df((2, "b")), 1)
    table.upsert(make_df((2, "repeated")), 1)
    table.upsert(make_df((3, "c")), 2)
    assert sorted(to_tuples(table.read())) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(to_tuples(table.read(before=1))) == [(1, "a"), (2, "a")]
    assert not any("version=0" in file for file in table.read().inputFiles())


def test_number_rows_matches_window_functions_across_range_partitions(
    spark, many_ranges
):
    df = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS batch", "hash(id) AS place"
    )
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY batch ORDER BY place) - 1",
        "count(*) OVER (PARTITION BY batch)",
    )
    numbered_df = number_rows(df, ["batch"], ["place"], "index", "size")
    assert_same_rows(numbered_df.select("batch", "place", "index", "size"), expected)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
