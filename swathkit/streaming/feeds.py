"""Parquet file stream sources and helpers for running streaming queries."""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swathkit.functions.values import month_number
from swathkit.runtime import is_local
from swathkit.session import set_utc_timezone
from swathkit.sources.tables import SCHEMAS, table_path

# Keyword arguments for ``DataStreamWriter.trigger``. The default processes all available data and stops;
# ``{"processingTime": "5 minutes"}`` keeps a job running.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream the files that arrive in ``folder``, using the declared schema of ``table``."""
    set_utc_timezone(spark)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(str(folder))
    )


def read_backfill_stream(
    spark: SparkSession, data_dir: str, table: str, max_batches: int = 3
) -> DataFrame:
    """Stream a stored table's files in place, in up to ``max_batches`` micro-batches.

    A job that resumes from its checkpoint reads exactly the files added since then, however many there are.
    """
    path = table_path(data_dir, table)
    n_files = len(spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles())
    # The file source needs a directory or a glob. This glob matches the table whether it is a directory or a single file.
    return read_file_stream(
        spark,
        f"{path[:-1]}[{path[-1]}]",
        table,
        max(1, math.ceil(n_files / max_batches)),
    )


def get_affected_months(df: DataFrame, *time_cols: Column | str) -> list[int]:
    """Collect the distinct month numbers across ``time_cols``. There is at most one per month, so the result is small."""
    months = df.select(F.explode(F.array(*map(month_number, time_cols))).alias("month"))
    return months.agg(F.collect_set("month")).first()[0]


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query, whose state partition count is fixed by the session's shuffle partitions at start time.

    Every state partition writes files for every micro-batch, so in local mode the count is capped at the core count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(conf_key)
    if is_local(spark):
        spark.conf.set(
            conf_key,
            min(int(original_partitions), spark.sparkContext.defaultParallelism),
        )
    try:
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        spark.conf.set(conf_key, original_partitions)


def start_update_query(
    stream: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its ID. A restart may replay the last batch."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(stream.sparkSession, writer, f"{folder}/checkpoints/{name}", trigger)


def start_append_query(
    stream: DataFrame, folder: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append every row exactly once to the Parquet table ``name``."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return _start(stream.sparkSession, writer, f"{folder}/checkpoints/{name}", trigger)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
