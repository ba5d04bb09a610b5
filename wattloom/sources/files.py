"""Small-file operations on any file system that Spark can write to, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._self = self._hadoop_path(path)
        self._files = self._self.getFileSystem(spark._jsc.hadoopConfiguration())

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def exists(self) -> bool:
        """Return True if the directory exists."""
        return self._files.exists(self._self)

    def make(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._self)

    def make_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
        self._files.deleteOnExit(self._self)

    def release(self) -> None:
        """Delete the directory if this application created it with :meth:`make_temporary`; otherwise do nothing."""
        if self._files.cancelDeleteOnExit(self._self):
            self._files.delete(self._self, True)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        entries = self._files.listStatus(self._self) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def has_match(self, pattern: str) -> bool:
        """Return True if any entry's name matches the glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if name in self or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        if not self._files.rename(self._child(name), target._child(name)):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    def _child(self, name: str):
        return self._hadoop_path(self._self, name)
