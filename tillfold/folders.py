"""Path utilities for any file system Spark is configured to use: HDFS, object storage or local disk."""

from contextlib import closing
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Folder:
    """A Hadoop path wrapper for file system operations that DataFrame readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        fs, path = self.hadoop()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def can_be_listed(self) -> bool:
        """Return whether the path or glob has matches and the current user can list the first one."""
        try:
            fs, path = self.hadoop()
            matches = fs.globStatus(path)
            return (
                bool(matches)
                and fs.listStatusIterator(matches[0].getPath()) is not None
            )
        except Py4JJavaError:
            return False

    def url(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def is_empty(self) -> bool:
        """Return whether the folder is empty or does not exist."""
        fs, path = self.hadoop()
        return not (fs.exists(path) and fs.listStatusIterator(path).hasNext())

    def is_complete(self) -> bool:
        """Return whether the completion marker exists. Clusters may disable Spark's ``_SUCCESS``."""
        return (self / _COMPLETION_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the completion marker to record that the folder is fully written."""
        self.mark(_COMPLETION_MARKER)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self.hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name`` in the folder."""
        (self / name).write(b"")

    def write(self, content: bytes) -> None:
        """Write ``content`` to a file at this path. Intended for small files."""
        fs, path = self.hadoop()
        with closing(fs.create(path)) as stream:
            stream.write(content)

    def claim(self) -> str:
        """Mark the folder as tillfold output that is safe to overwrite, and return its path.

        Ownership is recorded in a hidden marker file next to the folder. A non-empty folder
        without that marker raises ``FileExistsError``, so a wrong path cannot cause data loss.
        """
        if not self.is_claimed():
            if not self.is_empty():
                raise FileExistsError(
                    f"{self.path} holds files that tillfold did not write"
                )
            self._claim_record().write(b"")
        return self.path

    def is_claimed(self) -> bool:
        """Return whether an ownership marker identifies this folder as tillfold output."""
        return self._claim_record().exists()

    def hadoop(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _claim_record(self) -> "Folder":
        parent, _, name = self.path.rpartition("/")
        return Folder(self.spark, f"{parent}/.{name}.tillfold")
