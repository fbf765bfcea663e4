"""Tests that jobs write the same files to a remote store, accessible only through Spark, as to a local folder."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from swathkit.plans import catalog, pairs, products, streams
from swathkit.sinks.documents import (
    Documents,
    numeric_position,
    write_documents,
    write_files,
)
from swathkit.sinks.entries import DocumentLayout
from swathkit.sinks.hadoop_writer import iter_lines_reversed
from tests.support.compare import assert_same_rows, read_visible_files
from tests.support.rows import PHASE, make_product_lines
from tests.test_reruns import RERUN_INPUTS, FIRST_RUN_INPUTS, read_non_parquet_files


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(b"\n\0a\xff"), max_size=5).map(bytes), max_size=8)
)
def test_lines_and_terminators_reconstruct_original_bytes(chunks):
    lines = list(iter_lines_reversed(reversed(chunks)))[::-1]
    assert b"".join(
        line + bytes([] if terminator is None else [terminator])
        for terminator, line in lines
    ) == b"".join(chunks)


def test_write_files_preserves_arbitrary_bytes_and_file_names(spark, remote, out):
    contents = {
        "empty": b"",
        "one": b"\n",
        "no line feed/a=b%20#é.txt": "höhe\r\nzwei".encode(),
        "deep/er/binary": bytes(range(256)),
        "zero": b"\xff\xfe\0",
    }
    files_df = spark.createDataFrame(
        [*contents.items()] * 2, "path string, content binary"
    )
    write_files(
        files_df.withColumn("content", F.lit("older")),
        f"{remote}/out",
        (F.col("path"), F.col("content")),
    )
    write_files(files_df, f"{remote}/out", (F.col("path"), F.col("content")))
    assert read_visible_files(out) == contents and not list(out.glob("_*"))
    with pytest.raises(ValueError, match="leads out"):
        write_files(
            spark.range(1), f"{remote}/out", (F.lit("../escaped"), F.lit("text"))
        )


def test_large_documents_are_complete_after_write_task_retries(
    spark, configure, monkeypatch, remote, out
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.files.maxRecordsPerFile", 3)
    retry_counter = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def fail_first_attempt(lines: pa.Array) -> pa.Array:
        if not TaskContext.get().attemptNumber() and any(
            line.endswith("9") for line in lines.to_pylist()
        ):
            raise OSError("a failure made up for the test")
        retry_counter.add(TaskContext.get().attemptNumber())
        return lines

    def patched_init(writer, df, original_init=DataFrameWriter.__init__) -> None:
        original_init(
            writer,
            (
                df.withColumn("line", fail_first_attempt("line"))
                if df.columns == ["draft", "line"]
                else df
            ),
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    path = F.expr("if(id % 3 = 0, string(id % 30), 'large')")
    id_col = F.col("id")
    documents = Documents(
        spark.range(3000),
        DocumentLayout("[", ",", "]"),
        path,
        numeric_position(id_col),
        F.expr("string(id)"),
    )
    nested = documents._replace(
        path=F.lit("nested"), entry=F.expr("concat('[', id, ']')")
    )
    blank = documents._replace(
        rows=spark.range(5), path=F.lit("blank"), entry=F.lit(None)
    )
    write_documents(f"{remote}/out", documents, nested, blank)

    expected = {str(n): list(range(n, 3000, 30)) for n in range(0, 30, 3)}
    expected |= {
        "large": [n for n in range(3000) if n % 3],
        "nested": [[n] for n in range(3000)],
        "blank": [],
    }
    assert {
        name: json.loads(content) for name, content in read_visible_files(out).items()
    } == expected
    assert retry_counter.value > 0


@pytest.mark.parametrize("job", [pairs.pair_preparation_job])
def test_remote_output_matches_local_after_run_and_rerun(
    spark, tables, remote, tmp_path, out, job
):
    def read_superseded_files(folder) -> dict[str, bytes]:
        return {
            path: content
            for archive in folder.rglob("_superseded")
            for path, content in read_non_parquet_files(archive).items()
        }

    for inputs in (FIRST_RUN_INPUTS, RERUN_INPUTS):
        input_dir = tables(**inputs)
        assert_same_rows(
            job(spark, input_dir, f"{remote}/out"),
            job(spark, input_dir, tmp_path / "local"),
        )
        assert (
            read_non_parquet_files(out)
            == read_non_parquet_files(tmp_path / "local")
            != {}
        )
    assert read_superseded_files(out) == read_superseded_files(tmp_path / "local") != {}


def test_remote_geotiff_export_matches_local(spark, tables, remote, tmp_path, out):
    rng = random.Random(0)
    input_dir = tables(
        product_lines=[
            line
            for n in range(3)
            for line in make_product_lines(n, PHASE, [[rng.random()] * 20] * 20)
        ]
    )
    for folder in (f"{remote}/out", tmp_path / "local"):
        products.cloud_geotiff_export(spark, input_dir, folder)
    assert (
        read_non_parquet_files(out) == read_non_parquet_files(tmp_path / "local") != {}
    )


@pytest.mark.parametrize(
    "job",
    [catalog.catalog_upsert, streams.stream_catalog_upsert, streams.stream_roi_alerts],
)
def test_remote_table_updates_are_idempotent(spark, tables, remote, job):
    input_dir = tables(**FIRST_RUN_INPUTS)
    expected = job(spark, input_dir).drop("action").toArrow()
    for _ in ("first run", "rerun"):
        assert_same_rows(
            job(spark, input_dir, f"{remote}/out").drop("action"), expected
        )
    assert len(expected) > 0


def test_raises_if_remote_orbit_folder_exists(spark, tables, remote, out):
    (out / "7").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        catalog.write_footprint_folders(
            spark, tables(**FIRST_RUN_INPUTS), f"{remote}/out"
        )
