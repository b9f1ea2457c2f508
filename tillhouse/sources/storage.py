"""Lightweight file operations using the Hadoop FileSystem API, so they work wherever Spark can write."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk. ``uri`` is fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, uri: str):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self.spark = spark
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._path.toUri().getPath()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._system.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if the file already exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, destination: "Location") -> None:
        """Rename to ``destination``. Raises ``FileExistsError`` if it already exists."""
        self._system.mkdirs(destination._path.getParent())
        if destination.exists() or not self._system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(destination.uri)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []


class FreshFolder(Location):
    """A folder with a unique name generated in this run. This is the only type of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
