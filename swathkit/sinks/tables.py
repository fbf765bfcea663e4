"""Parquet tables that are either fully overwritten or incrementally upserted."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swathkit.operators.ranking import first_per_group
from swathkit.sinks.folders import HadoopFolder

_SMALL_PAGE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 512,
}


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as the table ``name`` in a job's output folder, overwriting that job's previous output."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/{name}")


def write_and_read_back(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table and read it back so that downstream steps do not recompute it."""
    write_table(df, folder, name, partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(f"{folder}/{name}")
        .select(*df.columns)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, merge-on-read Parquet table with one current row per key.

    Each upsert adds a ``changes/version=N`` folder containing only the changed rows, and readers take the row with the
    highest version for each key. The cost of an upsert therefore depends on its row count, not on the table size. The
    current rows are periodically compacted into ``snapshots``, after which readers skip the older folders.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table
    unchanged. Concurrent writers are not supported.

    Setting ``partition_by`` to an integer column enables partition pruning: through ``partitions`` if the column is
    derived from the key, and through :meth:`read_where` in all cases. With ``cluster_by``, each version is sorted by
    those columns and written in small pages, so that filters on correlated columns can skip most pages.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str
    versions_per_snapshot: int = 32
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()

    def _committed(self, subdir: str, before: int | None = None) -> Iterator[int]:
        """Iterate over committed versions, newest first, checking each ``_SUCCESS`` marker lazily."""
        folder = HadoopFolder(self.spark, f"{self.path}/{subdir}")
        versions = (
            int(name.removeprefix("version="))
            for name in folder.children()
            if name.startswith("version=")
        )
        candidates = sorted(
            (v for v in versions if before is None or v < before), reverse=True
        )
        return (v for v in candidates if folder.holds(f"version={v}/_SUCCESS"))

    def last_version(self) -> int:
        """Return the highest committed version, or -1 if there is none."""
        return next(self._committed("changes"), -1)

    def _folders(
        self, version_folder: str, partitions: Collection[int] | None
    ) -> list[str]:
        if partitions is None:
            return [version_folder]
        requested_dirs = {f"{self.partition_by}={value}" for value in partitions}
        existing_dirs = HadoopFolder(self.spark, version_folder).children()
        return [
            f"{version_folder}/{name}"
            for name in existing_dirs
            if name in requested_dirs
        ]

    def _versions_in_force(
        self, before: int | None = None
    ) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions committed after it."""
        snapshot = list(islice(self._committed("snapshots", before), 1))
        return snapshot, list(
            takewhile(lambda v: v not in snapshot, self._committed("changes", before))
        )

    def history(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows and any superseded rows not yet compacted, with their ``version``. Avoids a shuffle."""
        snapshot, changes = self._versions_in_force(before)
        schema = StructType.fromDDL(self.schema).add("version", "long")
        dfs = []
        for base_path, versions in (
            (f"{self.path}/snapshots", snapshot),
            (f"{self.path}/changes", changes),
        ):
            if folders := [
                folder
                for v in versions
                for folder in self._folders(f"{base_path}/version={v}", partitions)
            ]:
                dfs.append(
                    self.spark.read.load(
                        folders, "parquet", schema, basePath=base_path
                    ).select(*schema.names)
                )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def read(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to versions below ``before`` and to ``partitions``."""
        return first_per_group(
            self.history(before, partitions), self.keys, [F.desc("version")]
        ).drop("version")

    def read_where(self, condition: Column) -> DataFrame:
        """Return the current rows matching ``condition``, which is pushed down to the scan.

        Superseded rows are never returned, even if they match. To identify them, only the keys of the changes since
        the first version or the latest snapshot are read.
        """
        history_df = self.history()
        versions = sum(self._versions_in_force(), [])
        if len(versions) < 2:
            return history_df.filter(condition).drop("version")
        latest_versions_df = (
            history_df.filter(F.col("version") > min(versions))
            .groupBy(*self.keys)
            .agg(F.max("version").alias("_last"))
        )
        matched_df = history_df.filter(condition).join(
            latest_versions_df, list(self.keys), "left"
        )
        return matched_df.filter("version = coalesce(_last, version)").select(
            *history_df.drop("version").columns
        )

    def _write(self, df: DataFrame, name: str) -> None:
        if self.cluster_by:
            partition_cols = [self.partition_by] if self.partition_by else []
            sort_cols = [*partition_cols, *self.cluster_by]
            writer = (
                df.repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .write.options(**_SMALL_PAGE_OPTIONS)
            )
            writer.parquet(f"{self.path}/{name}", "overwrite", partition_cols)
        elif self.partition_by:
            write_table(
                df.hint("rebalance", self.partition_by),
                self.path,
                name,
                [self.partition_by],
            )
        else:
            write_table(df, self.path, name)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Commit ``df``, with one row per key, as ``version``. Idempotent: replaying a version changes nothing."""
        if version <= self.last_version():
            # A streaming micro-batch must still be evaluated, or its state would not be saved.
            df.write.format("noop").mode("append").save()
            return
        self._write(
            df.select(*StructType.fromDDL(self.schema).names),
            f"changes/version={version}",
        )
        if (version + 1) % self.versions_per_snapshot == 0:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot, unless they are already in a single folder."""
        snapshot, changes = self._versions_in_force()
        if len(snapshot + changes) > 1:
            self._write(self.read(), f"snapshots/version={changes[0]}")
