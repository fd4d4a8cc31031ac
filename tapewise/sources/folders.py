"""Folder listing and small metadata file I/O on any file system Spark supports. This module never deletes files."""

from pyspark.sql import SparkSession

# Py4J holds several copies of the data it transfers, so files are read and written in chunks.
CHUNK_BYTES = 2**22


class Folder:
    """A folder on cluster storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._fs.makeQualified(self._child("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the names of entries matching a glob pattern, or an empty list if the folder does not exist."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def make(self, name: str) -> None:
        """Create a subfolder."""
        self._fs.mkdirs(self._child(name))

    def set_modified(self, name: str, epoch_seconds: int) -> None:
        """Set a file's modification time. Object stores ignore this."""
        self._fs.setTimes(self._child(name), 1000 * epoch_seconds, -1)

    def create(self, name: str, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            for offset in range(0, len(content), CHUNK_BYTES):
                stream.write(content[offset : offset + CHUNK_BYTES])
        finally:
            stream.close()

    def read(self, name: str) -> bytes:
        """Read the contents of a metadata or model file."""
        stream = self._fs.open(self._child(name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(CHUNK_BYTES), b""))
        finally:
            stream.close()
