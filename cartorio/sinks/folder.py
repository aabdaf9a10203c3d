"""Basic file operations on any Hadoop-compatible file system."""

from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from cartorio.session import unique_name


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Resolve a Spark path to a local path, or return None for remote storage such as HDFS or S3."""
    file_system, jvm_path = hadoop_path(spark, path)
    uri = file_system.makeQualified(jvm_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


class Folder:
    """A handle to a folder that may not exist yet. All ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._file_system, self._root = hadoop_path(spark, self.path)
        self._java = spark._jvm.java

    def _locate(self, name: str):
        return self._root.suffix(f"/{name}")

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def full_path(self, name: str) -> str:
        """Return the fully qualified path (with scheme and authority), which resolves identically in any session."""
        return self._file_system.makeQualified(self._locate(name)).toString()

    def make_folder(self, name: str) -> None:
        self._file_system.mkdirs(self._locate(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._locate(name))
        )
        return sorted(child for child in names if not child.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        target = self._locate(name)
        temp_path = self._locate(f"_drafts/{unique_name()}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._file_system.mkdirs(target.getParent())
        try:
            return self._claim(temp_path, target)
        finally:
            self._file_system.delete(temp_path, False)

    def _claim(self, src, dst) -> bool:
        """Commit ``src`` as ``dst`` unless ``dst`` exists. Uses a hard link locally, where a rename would overwrite."""
        if self._file_system.getUri().getScheme() != "file":
            return not self._file_system.exists(dst) and self._file_system.rename(
                src, dst
            )
        paths = [
            self._java.io.File(self._file_system.makeQualified(path).toUri()).toPath()
            for path in (dst, src)
        ]
        try:
            self._java.nio.file.Files.createLink(*paths)
        except Py4JJavaError:
            if self._file_system.exists(dst):
                return False
            raise
        return True
