"""Read and write small control files on any file system Spark is configured to use."""

import threading
import uuid

from pyspark.sql import SparkSession

_publish_lock = threading.Lock()


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, so any Spark-supported path works."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def contains(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self, pattern: str) -> list[str]:
        """List the names of files and subdirectories that match a glob pattern."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path, glob_filter)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists.

        HDFS rejects a rename onto an existing file, which resolves races between concurrent processes.
        File systems without that guarantee require a single writer process.
        """
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _publish_lock:
            created = not self.contains(name) and self._files.rename(
                temp_path, self._new_path(self._path, name)
            )
        if not created:
            self._files.delete(temp_path, False)
            if not self.contains(name):
                raise OSError(f"could not create {name} in {self._path.toString()}")
        return created

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by the current process."""
        self._files.delete(self._path, True)
