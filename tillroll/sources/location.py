"""Path utilities for any file system accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, intended for listings and small metadata files. Use Spark to read and write data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise (FileExistsError if target.exists() else OSError)(
                f"cannot move {self.uri} to {target.uri}"
            )

    def move_over(self, target: Location) -> None:
        """Move this file to `target`, overwriting it atomically where the file system supports it."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._path, target._path, options)

    def copy_over(self, target: Location) -> None:
        """Copy this file to `target`, overwriting it. Intended for small files."""
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            True,
            self._files.getConf(),
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with `text`. Raise FileExistsError if it already exists."""
        temp_file = (
            Location(self._spark, self._path.getParent().toString())
            / f"_draft-{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(Location):
    """A temporary folder created under `parent` and deleted by `remove()` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "tillroll"):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
