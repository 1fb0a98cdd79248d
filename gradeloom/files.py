"""Small-file operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration, consistent with Spark's readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        # Looking up the fully qualified class name takes one JVM call instead of one per package.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, in the form Spark reports for input files."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Read column names from the Parquet footer; unlike schema inference, this runs no Spark job."""
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        schema = (
            reader.readFooter(self._fs.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
        )
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text; it must not already exist."""
        temp_path = HadoopPath(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_path.publish_as(self)

    def publish_as(self, target: HadoopPath) -> None:
        """Commit staged output by renaming it to ``target``, without overwriting an existing path."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target}: another writer got there first"
            )


class ManagedFolder(HadoopPath):
    """A directory with a new, unique name, so it only contains files written by this run.

    The library only ever deletes these directories and the files it wrote to them.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class ManagedFiles:
    """Tracks the uniquely named data files of one write under a ``ManagedFolder``, even after publishing."""

    def __init__(self, folder: ManagedFolder, subdir: str):
        self._names = frozenset((folder / subdir).names())

    def remove_from(self, folder: HadoopPath) -> None:
        """Delete the tracked files found in ``folder``, leaving the directory and its other contents."""
        for name in self._names.intersection(folder.names()):
            file = folder / name
            file._fs.delete(file._path, False)


class TemporaryFolder(ManagedFolder):
    """A temporary directory that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, parent, f"gradeloom-{purpose}-")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()
