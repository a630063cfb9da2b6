"""Single-file operations through the Hadoop FileSystem API (local, HDFS, object storage)."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """Driver-side access to a folder, for small metadata files that do not need a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._file_system.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus(self._locate(pattern)) or ()
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file atomically. Raises FileExistsError if it already exists."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def make_folder(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its path."""
        self._file_system.mkdirs(self._locate(name))
        return self / name

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self.make_folder(name)
        self._file_system.deleteOnExit(self._locate(name))
        return path

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subfolder. Raises FileExistsError if the target already exists."""
        if self.holds(target):
            raise FileExistsError(self / target)
        if not self._file_system.rename(self._locate(source), self._locate(target)):
            raise OSError(f"could not rename {self / source} to {self / target}")

    def _locate(self, name: str):
        return self._new_path(self / name)
