"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Non-destructive file operations that use the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, qualified_path = self._locate(path)
        return fs.exists(qualified_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark resolves it, including the file system scheme."""
        return self._locate(path)[1].toString()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` exists. The check can race with a concurrent writer."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, qualified_path = self._locate(path)
        stream = fs.open(qualified_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, qualified_path = self._locate(temp_path)
        stream = fs.create(qualified_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        return fs, fs.makeQualified(hadoop_path)
