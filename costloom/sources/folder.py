"""Small-file I/O and directory listing on any Spark file system: HDFS, object store or local."""

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def subfolder(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, fetched in bulk to avoid a JVM call per entry."""
        if not self.has(""):
            return []
        statuses = self._files.listStatus(self._at(""))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths_str = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        separator = f",{self._files.makeQualified(self._at(''))}/"
        return sorted(f",{paths_str[1:-1]}".split(separator)[1:])

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)
