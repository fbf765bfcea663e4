"""Helpers for running jobs: the shared working folder, checkpoints and parallelism."""

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Defaults for the ``spark.swathkit`` tuning settings. They affect how work is distributed, never the results.
_TUNING_DEFAULTS = {
    "broadcastBytes": 64 << 20,
    "rowsPerSalt": 100_000,
    "linksPerTask": 1_000_000,
    "pairsPerTask": 256,
    "wholeFileBytes": 16 << 20,
}


def get_tuning_value(spark: SparkSession, name: str) -> int:
    """Return the session's value for a ``spark.swathkit`` tuning setting, or its default."""
    return int(spark.conf.get(f"spark.swathkit.{name}", str(_TUNING_DEFAULTS[name])))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="swathkit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path in the shared folder for this run of ``job_name``."""
    folder = (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but write a new Parquet table so that downstream reads get column pruning."""
    path = resolve_output_folder(frame.sparkSession, None, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a newly read table across all cores if it has too few partitions to keep them busy.

    Intended for tables of large documents, where parsing costs far more than the shuffle. Inputs that already have
    enough partitions are returned unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores) if 2 * frame.rdd.getNumPartitions() <= cores else frame
    )


def get_task_count(spark: SparkSession, tasks_per_core: int = 4) -> int:
    """Return the task count for a high fan-out stage, which outputs many more rows than it reads."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        tasks_per_core * spark.sparkContext.defaultParallelism,
    )


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, which would reparse a document for every
    reference to the column. Spark does not push these filters through a generator.
    """
    return frame.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def with_codegen_barrier(frame: DataFrame, column: str) -> DataFrame:
    """Pass ``column`` through a generator to split the generated code at this point, leaving the rows unchanged.

    Whole-stage codegen fuses a join, its filters and the enclosing loop into one method. The JVM takes many seconds to
    JIT-compile a large method, and runs it several times slower until then. A generator starts a new method.
    """
    return with_columns_evaluated_once(
        frame.withColumnRenamed(column, "_fenced"), **{column: F.col("_fenced")}
    ).drop("_fenced")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
