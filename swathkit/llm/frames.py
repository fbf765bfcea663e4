"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from swathkit.runtime import get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SLICE_BITS = 7


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, since Python workers copy each batch. An existing session setting takes precedence."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unnest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Restore the columns nested by :func:`nest_row` and append ``columns``, replacing any of the same name."""
    return with_struct_fields(df, F.struct(*columns), keep="row.*")


def with_struct_fields(df: DataFrame, fields: Column, keep: str = "*") -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing any of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.select(keep, fields.alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting Python workers."""
    row_type = StructType.fromDDL(schema)
    batch = pa.RecordBatch.from_struct_array(
        pa.array(list(rows), to_arrow_type(row_type))
    )
    return spark.createDataFrame(pa.Table.from_batches([batch]), row_type)


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table in ``folder`` (default: the shared folder) and read it back.

    The result survives executor loss. Upstream shuffle files are cleaned up immediately, so a job only needs enough
    disk for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def load_materialized(spark: SparkSession, name: str, folder: str) -> DataFrame | None:
    """Load the named table that :func:`materialize` wrote to ``folder``, if any. Incomplete writes are ignored."""
    success_glob = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*/_SUCCESS")
    matches = success_glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        success_glob
    )
    return (
        spark.read.parquet(matches[0].getPath().getParent().toString())
        if matches
        else None
    )


def assign_cumulative_offsets(
    df: DataFrame,
    key: str,
    width: Column,
    sort_hash: Column,
    tiebreakers: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Compute each row's offset within its ``key``, ordered by the 64-bit ``sort_hash`` and then by ``tiebreakers``.

    Returns the rows with ``place``, the sum of ``width`` over preceding rows, and a table of each key's ``total``. To
    handle skew, each key is split into slices by the leading bits of the hash, and the slices are summed separately.
    """
    slice_bits = max(
        _MIN_SLICE_BITS,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length(),
    )
    sliced_df = df.withColumns(
        {
            "_width": width,
            "_draw": sort_hash,
            "_slice": F.shiftright(sort_hash, 64 - slice_bits),
        }
    )
    slice_totals_df = materialize(
        sliced_df.groupBy(key, "_slice").agg(F.sum("_width").alias("_width")), "slices"
    )

    def sum_preceding_widths(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_width").over(window) - F.col("_width")

    slice_offsets_df = slice_totals_df.select(
        key, "_slice", sum_preceding_widths([key], ["_slice"]).alias("_begin")
    )
    offset = F.col("_begin") + sum_preceding_widths(
        [key, "_slice"], ["_draw", *tiebreakers]
    )
    offsets_df = sliced_df.join(slice_offsets_df, [key, "_slice"]).select(
        *df.columns, offset.alias("place")
    )
    return offsets_df, slice_totals_df.groupBy(key).agg(F.sum("_width").alias("total"))
