"""Helpers for small files and folders on any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def count(self, pattern: str) -> int:
        """Count the entries that match the glob pattern."""
        return len(self._files.globStatus(self._entry(pattern)) or ())

    def file_modified_at(self) -> int | None:
        """Return the modification time if the path matches a single file, otherwise None."""
        statuses = self._files.globStatus(self._root) or ()
        return (
            statuses[0].getModificationTime()
            if len(statuses) == 1 and statuses[0].isFile()
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temp file. An existing file is never replaced."""
        temp_path = self._entry(f"draft-{uuid4().hex}")
        final_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(final_path.toString())

    def _entry(self, name: str):
        return self._path_class(self._root, name)


class UniqueFolder(HadoopFolder):
    """A folder with a newly generated unique name. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid4().hex}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        self._files.delete(self._root, True)

    def discard_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
