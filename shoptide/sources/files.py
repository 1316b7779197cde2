"""Metadata file I/O and renames on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(name))

    def create(self, name: str = "") -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted, non-hidden entries, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    @property
    def is_local(self) -> bool:
        """Whether the directory is on the local file system."""
        return self._system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes. The path may also be a single file or a glob pattern."""
        matches = self._system.globStatus(self._hadoop_path(self.path)) or []
        return sum(
            self._system.getContentSummary(m.getPath()).getLength() for m in matches
        )

    def modified_ms(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds, per the file system's clock."""
        return self._system.getFileStatus(self._at(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = self.new_name(".draft-")
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
        self._own.remove(temp_name)
        self._own.add(name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(self / target)
        self._system.mkdirs(self._at(target).getParent())
        if not self._system.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {self / source} to {self / target}.")

    def new_name(self, prefix: str) -> str:
        """Generate a unique name that this instance owns and can later ``discard``."""
        name = prefix + uuid.uuid4().hex
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a file or directory only if this instance generated its name or wrote it."""
        if name in self._own:
            self._own.remove(name)
            self._system.delete(self._at(name), True)
