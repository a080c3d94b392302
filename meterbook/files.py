"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from meterbook.runtime import new_scratch_dir


class Folder:
    """A folder on the Hadoop file system resolved from its path. Methods take paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(relative_path))
        )

    def size(self) -> int:
        """Return the total size in bytes of the folder's files, or the file size if the path is a file."""
        return self._files.getContentSummary(self._at("")).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths matching the glob ``pattern``. ``*`` does not match slashes or commas."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escaped_path}/{pattern}")
        )
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths in a single JVM call; one call per path would take seconds for a large table.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return re.findall(
            f"/({'[^/,]*'.join(map(re.escape, pattern.split('*')))})[,}}]", listing
        )

    def make(self, relative_path: str = "") -> None:
        self._files.mkdirs(self._at(relative_path))

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, relative_path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._at(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target``, creating parent folders as needed. Return whether it succeeded."""
        target_path = self._at(target)
        self._files.mkdirs(target_path.getParent())
        return self._files.rename(self._at(source), target_path)

    def move(self, names: Sequence[str], source: str, target: str) -> None:
        """Move entries between subfolders, preserving relative paths. Skip any that another process already moved."""
        for name in names:
            try:
                if not self.rename(f"{source}/{name}", f"{target}/{name}"):
                    raise OSError(f"cannot move {self / source}/{name}")
            except (OSError, Py4JJavaError):
                if self.exists(f"{source}/{name}"):
                    raise

    def _at(self, relative_path: str):
        return self._hadoop_path(self / relative_path)


class TemporaryFolder(Folder):
    """A uniquely named folder in the shared scratch directory, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_dir(spark, label))

    def __enter__(self) -> "TemporaryFolder":
        self.make()
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._at(""), True)
