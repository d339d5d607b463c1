"""File utilities built on the Hadoop FileSystem API. None of these operations delete data."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those that Spark treats as hidden."""
        statuses = self._system.listStatus(self._hadoop_path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def last_name(self) -> str | None:
        """Return the last entry of `names`, if any, without fetching every name from the JVM."""
        if not self.exists():
            return None
        java = self._spark._jvm.java
        statuses = self._system.listStatus(self._hadoop_path)
        entries = self._spark.sparkContext._gateway.new_array(
            java.lang.Object, len(statuses)
        )
        java.lang.System.arraycopy(statuses, 0, entries, 0, len(statuses))
        java.util.Arrays.sort(entries)
        names = (entries[i].getPath().getName() for i in reversed(range(len(entries))))
        return next(
            (name for name in names if not name.startswith(_HIDDEN_PREFIXES)), None
        )

    def file_version(self) -> str | None:
        """Return a version string based on file size and modification time, or None for a directory."""
        status = self._system.getFileStatus(self._hadoop_path)
        return (
            f"{status.getLen()}-{status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by writing and renaming a temporary file; fail if it already exists."""
        temp_file = self.hidden_sibling("draft")
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self)

    def hidden_sibling(self, label: str) -> Location:
        """Return a unique sibling path that Spark's readers ignore."""
        parent = self._hadoop_path.getParent().toString() or "."
        name = self._hadoop_path.getName()
        return Location(self._spark, f"{parent}/_{label}-{uuid.uuid4().hex[:8]}-{name}")

    def rename(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}.")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, which Spark creates once a write has finished."""
    return Location(spark, f"{path}/_SUCCESS").exists()


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> bool:
    """Call ``write_fn(path)`` unless the output is already complete, and return whether it was called.

    Partial output from an interrupted write is moved to a sibling ``_unfinished-...`` directory.
    """
    if is_complete(spark, path):
        return False
    output_dir = Location(spark, path)
    if not all(name.startswith("part-") for name in output_dir.names()):
        raise FileExistsError(
            f"{path} holds something other than an unfinished Spark write."
        )
    if output_dir.exists():
        output_dir.rename(output_dir.hidden_sibling("unfinished"))
    write_fn(path)
    if not is_complete(spark, path):
        (output_dir / "_SUCCESS").create_text("")
    return True
