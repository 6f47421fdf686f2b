"""File system operations that the DataFrame API does not provide.

These use the session's Hadoop file systems, so they work on any path that Spark can read.
"""

from urllib.parse import quote

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local or shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return (
            f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"
        )

    @property
    def depth(self) -> int:
        """The number of segments in the absolute path."""
        return self._file_system.makeQualified(self._hadoop_path).depth()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def count_files(self) -> int:
        """Recursively count the files at this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
