"""List and read files on executors, including empty and hidden files.

Spark's built-in readers silently skip empty files and names starting with an underscore or a dot.
This module uses Arrow filesystems instead, which support local disks, HDFS, S3, GCS and Azure.
"""

import io
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillfold.folders import Folder
from tillfold.session import ship_library, get_task_count

log = logging.getLogger(__name__)

ERROR_POLICIES = RAISE, EMPTY = ("raise", "empty")
_LISTING_SCHEMA = "path string, modificationTime timestamp"
_BYTES_PER_BATCH = 32 * 2**20


def is_readable(spark: SparkSession, path: str, on_error: str) -> bool:
    """Return whether the path is readable. If it is not, raise or warn according to ``on_error``."""
    if on_error not in ERROR_POLICIES:
        raise ValueError(
            f"Unknown on_error {on_error!r}; choose from {', '.join(ERROR_POLICIES)}"
        )
    if not (readable := Folder(spark, path).can_be_listed()):
        handle_read_error(path, FileNotFoundError(f"Cannot read {path}"), on_error)
    return readable


def handle_read_error(path: str, error: Exception, on_error: str) -> None:
    """Raise the error or, with ``empty``, warn that the path counts as empty."""
    if on_error == RAISE:
        raise error
    log.warning("Cannot read %s, so it counts as empty", path)


@dataclass(frozen=True)
class FileTree:
    """A file or directory, with its Spark ``url`` and its ``root`` path on the Arrow filesystem ``files``."""

    url: str
    files: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FileTree | None":
        """Return the tree at ``path``, or log a warning and return None if Arrow cannot access it."""
        url = Folder(spark, path).url()
        try:
            if url.startswith("file:"):
                tree = cls(url, fs.LocalFileSystem(), url.removeprefix("file:"))
            else:
                tree = cls(url, *fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url)))
            if tree.files.get_file_info(tree.root).type != fs.FileType.NotFound:
                ship_library(spark)
                return tree
        except (pa.ArrowException, OSError) as error:
            log.info("Arrow cannot open %s: %s", url, error)
        log.warning(
            "Only Spark can list %s: empty files and names that begin with _ or . go unseen",
            path,
        )
        return None

    def paths(self, spark: SparkSession) -> DataFrame:
        """Return each file's ``path`` and ``modificationTime``, listing subdirectories in parallel."""

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = (
                    entry
                    for name in batch["name"].to_pylist()
                    for entry in self._entries(name, True)
                )
                files = [
                    entry for entry in entries if entry.type != fs.FileType.Directory
                ]
                urls = pa.array(
                    [self.url + file.path.removeprefix(self.root) for file in files],
                    pa.string(),
                )
                mtimes = pa.array(
                    [file.mtime for file in files], pa.timestamp("us", "UTC")
                )
                yield pa.record_batch({"path": urls, "modificationTime": mtimes})

        top_paths = pa.array(
            [entry.path for entry in self._entries(self.root, False)], pa.string()
        )
        paths_df = spark.createDataFrame(pa.table({"name": top_paths})).repartition(
            get_task_count(spark), "name"
        )
        return paths_df.mapInArrow(list_files, _LISTING_SCHEMA)

    def read(self, paths_df: DataFrame, first_line_only: bool = False) -> DataFrame:
        """Read each ``path`` into ``content``, which is null if the file is missing or access is denied."""

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, size = [], 0
                for num_read, path in enumerate(batch["path"].to_pylist(), 1):
                    contents.append(
                        self._content(
                            self.root + path.removeprefix(self.url), first_line_only
                        )
                    )
                    if (
                        size := size + len(contents[-1] or b"")
                    ) >= _BYTES_PER_BATCH or num_read == len(batch):
                        chunk = batch[num_read - len(contents) : num_read]
                        yield chunk.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, size = [], 0

        repartitioned_df = paths_df.repartition(
            get_task_count(paths_df.sparkSession), "path"
        )
        return repartitioned_df.mapInArrow(
            read_files, f"{_LISTING_SCHEMA}, content binary"
        )

    def _entries(self, path: str, recursive: bool) -> list[fs.FileInfo]:
        entry = self.files.get_file_info(path)
        if entry.type != fs.FileType.Directory:
            return [entry]
        return self.files.get_file_info(fs.FileSelector(path, recursive=recursive))

    def _content(self, path: str, first_line_only: bool) -> bytes | None:
        try:
            with self.files.open_input_stream(
                path, "detect" if first_line_only else None
            ) as stream:
                if not first_line_only:
                    return stream.read()
                lines = (
                    line.rstrip("\n")
                    for line in io.TextIOWrapper(stream, "utf-8-sig", "replace")
                )
                return next(filter(None, lines), "").encode()
        except (PermissionError, FileNotFoundError):
            return None
