"""Folder operations on Spark's configured file system. Table data is not read or written here."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def touch(self, name: str, content: str = "") -> None:
        """Create a file with optional `content`, unless it already exists."""
        if not self._system.exists(self._child(name)):
            stream = self._system.create(self._child(name), False)
            stream.write(content.encode())
            stream.close()

    def move(self, source: str, target: str, into: str | None = None) -> None:
        """Move a file or folder within this folder or `into` another. Fail if the target exists."""
        destination = self._hadoop_path(f"{into or self.path}/{target}")
        if self._system.exists(destination):
            raise FileExistsError(destination.toString())
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._child(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._made = self._hadoop_path(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def discard(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
