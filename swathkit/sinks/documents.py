"""Files with exact names and contents, such as ``42/query.geojson``, written by the executors.

Spark's own writers name their files themselves, but people and the radar processor look for these by name. Every
file is first written under a private name and then moved into place, so a reader never sees half a file. That works in
any folder that Spark can write to. Where its scheme is among ``spark.swathkit.directSchemes``, which by default holds
only ``file``, tasks open it without Hadoop, which is faster and gives the same files.

Files that are written as a named *file set* are listed in a manifest under ``_manifests``. When a later run of that set
no longer produces one of them, it is set aside under ``_superseded``, so that nobody takes it for current. Nothing of
an earlier run is deleted, and a file that no manifest lists is never touched.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.operators.lookup import Lookup
from swathkit.runtime import materialize, get_tuning_value
from swathkit.sinks.direct_writer import DirectWriter
from swathkit.sinks.entries import DocumentLayout
from swathkit.sinks.folders import HadoopFolder
from swathkit.sinks.hadoop_writer import HadoopWriter

MANIFESTS = "_manifests"
SUPERSEDED = "_superseded"


class Documents(NamedTuple):
    """Specification of a set of documents. Each row in ``rows`` contributes one ``entry`` to the document at ``path``.

    Entries within a document are ordered by the string sort key ``position``. If the documents use different layouts,
    ``layout`` maps each layout to the condition that selects its rows.
    """

    rows: DataFrame
    layout: DocumentLayout | dict[DocumentLayout, Column]
    path: Column
    position: Column
    entry: Column

    def layouts(self) -> dict[DocumentLayout, Column]:
        """Return a mapping from each layout to the condition that selects its rows."""
        return (
            {self.layout: F.lit(True)}
            if isinstance(self.layout, DocumentLayout)
            else self.layout
        )

    def even_if_empty(self, owners_df: DataFrame) -> list["Documents"]:
        """Return this spec plus one that creates a document for each row of ``owners_df``, even without entries."""
        return [
            self,
            self._replace(rows=owners_df, position=F.lit(""), entry=F.lit(None)),
        ]


def numeric_position(number: Column) -> Column:
    """Zero-pad a non-negative integer so that its string order matches its numeric order."""
    return F.lpad(number.cast("string"), 19, "0")


@contextmanager
def _open_writer(
    spark: SparkSession, path: str
) -> Iterator[DirectWriter | HadoopWriter]:
    folder = HadoopFolder(spark, path)
    is_direct = folder.uri.partition(":")[0] in spark.conf.get(
        "spark.swathkit.directSchemes", "file"
    ).split(",")
    with folder.drafts() as staging_dir:
        yield (
            DirectWriter(folder.uri, staging_dir)
            if is_direct
            else HadoopWriter(folder, staging_dir)
        )


def _commit_files(
    written_df: DataFrame,
    folder: str,
    file_set: str | None,
    writer: DirectWriter | HadoopWriter,
) -> None:
    """Trigger the write by evaluating ``written_df`` (one ``path`` per file), then update the file set.

    The new manifest is written last, so an interrupted run leaves the previous manifest in effect.
    """
    if not file_set:
        written_df.write.format("noop").mode("append").save()
        return
    spark = written_df.sparkSession
    manifest_path = f"{folder}/{MANIFESTS}/{file_set}"
    manifest_folder = HadoopFolder(spark, manifest_path)
    run_ids = sorted(
        (int(name) for name in manifest_folder.children() if name.isdigit()),
        reverse=True,
    )
    last_committed = next(
        (run_id for run_id in run_ids if manifest_folder.holds(f"{run_id}/_SUCCESS")),
        None,
    )
    if last_committed is not None:
        written_df = materialize(written_df)
        previous_df = spark.read.schema(written_df.schema).parquet(
            f"{manifest_path}/{last_committed}"
        )
        writer.set_aside(
            previous_df.join(written_df, "path", "left_anti"),
            f"{SUPERSEDED}/{file_set}/{last_committed}",
        )
    written_df.write.parquet(f"{manifest_path}/{run_ids[0] + 1 if run_ids else 1}")


def write_files(
    df: DataFrame,
    folder: str,
    *files: tuple[Column, Column],
    file_set: str | None = None,
) -> None:
    """Write one file per row for each ``(path, content)`` pair, where ``content`` is the entire file."""
    file_structs = (
        F.struct(path.alias("path"), content.cast("binary").alias("content"))
        for path, content in files
    )
    with _open_writer(df.sparkSession, folder) as writer:
        _commit_files(
            writer.whole_files(df.select(F.inline(F.array(*file_structs)))),
            folder,
            file_set,
            writer,
        )


def write_documents(
    folder: str, *specs: Documents, file_set: str | None = None
) -> None:
    """Assemble documents from their entries and write them under ``folder``, overwriting files of the same name.

    Entries are range-partitioned rather than partitioned by document to avoid skew: a large document is rendered and
    sorted by a proportional number of tasks. Only its rendered bytes then stream through a single task into the file.
    No task holds more than one batch of entries in memory.

    Entries are rendered after the shuffle, so columns with the same name must have the same type in all ``specs``.
    """
    layouts = [layout for spec in specs for layout in spec.layouts()]

    def add_routing_columns(spec_index: int, spec: Documents) -> DataFrame:
        layout_index = F.coalesce(
            *(
                F.when(condition, layouts.index(layout))
                for layout, condition in spec.layouts().items()
            )
        )
        sort_keys = {"_path": spec.path, "_position": spec.position.cast("string")}
        return spec.rows.withColumns(
            {**sort_keys, "_kind": F.lit(spec_index), "_layout": layout_index}
        )

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        starmap(add_routing_columns, enumerate(specs)),
    )
    entry = F.coalesce(
        *(
            F.when(F.col("_kind") == i, spec.entry.cast("binary"))
            for i, spec in enumerate(specs)
        )
    )
    sorted_df = (
        combined_df.repartitionByRange("_path", "_position")
        .sortWithinPartitions("_path", "_position")
        .select("_path", "_layout", entry)
        .toDF("path", "layout", "entry")
    )
    with _open_writer(combined_df.sparkSession, folder) as writer:
        _commit_files(writer.documents(sorted_df, layouts), folder, file_set, writer)


def write_shared_documents(
    folder: str, spec: Documents, file_set: str | None = None
) -> None:
    """Write documents that have a single layout and many entries in common. See :func:`write_documents`.

    Each row produces one entry per element of its ``owners``, an array of structs whose fields ``path`` and ``entry``
    may reference. All rows of a document have the same ``bundle``, and a bundle's documents are written together. Each
    row is therefore shuffled and sorted once, and only exploded at write time. Large bundles are range-partitioned
    across tasks.
    """
    spark = spec.rows.sparkSession
    bundles_df = spec.rows.groupBy("bundle").agg(
        (F.count("*") <= get_tuning_value(spark, "rowsPerSalt")).alias("is_whole")
    )
    entries_df = Lookup.of(bundles_df, ["bundle"]).join_to(
        spec.rows.withColumn("_position", spec.position), "_position"
    )
    sorted_df = (
        entries_df.repartitionByRange(
            "bundle", F.when(~F.col("is_whole"), F.col("_position"))
        )
        .sortWithinPartitions("bundle", "_position")
        .select("*", F.inline("owners"))
        .select("bundle", "is_whole", spec.path, F.lit(0), spec.entry.cast("binary"))
        .toDF("bundle", "is_whole", "path", "layout", "entry")
    )
    with _open_writer(spark, folder) as writer:
        _commit_files(
            writer.documents(sorted_df, [spec.layout]), folder, file_set, writer
        )
