"""Directory access through the Hadoop FileSystem API, with the same configuration and credentials as Spark's own I/O."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def safe_join(root: str, path: str) -> str:
    """Join ``path`` to ``root``. Raises ``ValueError`` on path traversal (a ``..`` segment)."""
    if ".." in path.split("/"):
        raise ValueError(f"The path {path!r} leads out of the output folder.")
    return f"{root}/{path}"


class HadoopFolder:
    """A directory on any file system the session can access. Performs metadata operations only, never data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type, self._utilities, rename_options = (
            getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
            for name in ("Path", "FileUtil", "Options$Rename")
        )
        self._overwrite = spark.sparkContext._gateway.new_array(rename_options, 1)
        self._overwrite[0] = rename_options.OVERWRITE
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._system.makeQualified(hadoop_path).toString()

    def _at(self, path: str):
        return self._path_type(safe_join(self.uri, path))

    def holds(self, path: str) -> bool:
        """Return whether ``path`` exists, relative to this directory."""
        return self._system.exists(self._at(path))

    def children(self, path: str = "") -> list[str]:
        """List the names directly under this directory or its subdirectory ``path``; empty if it does not exist."""
        folder = self._at(path)
        statuses = (
            self._system.listStatus(folder) if self._system.exists(folder) else ()
        )
        return [status.getPath().getName() for status in statuses]

    def create_empty(self, path: str) -> None:
        """Create an empty file, overwriting any existing file."""
        self._system.create(self._at(path)).close()

    def move(self, source: str, target: str) -> None:
        """Move a file within this directory, overwriting any existing file at ``target``."""
        destination = self._at(target)
        self._system.mkdirs(destination.getParent())
        self._utilities.rename(
            self._system, self._at(source), destination, self._overwrite
        )

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Create a hidden staging subdirectory, yield its name, and delete it on exit."""
        staging_dir = f"_drafts-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(staging_dir))
        try:
            yield staging_dir
        finally:
            self._system.delete(self._at(staging_dir), True)
