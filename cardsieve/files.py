"""File metadata on any file system that Spark supports (HDFS, object stores, local disk)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PATHS_PER_CALL = 10_000


class Location:
    """A file or folder, accessed through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the absolute, percent-encoded URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint of file count, size and modification time, used to detect redelivered data."""
        summary = self._system.getContentSummary(self._path)
        mtimes = [
            entry.getModificationTime() for entry in self._system.listStatus(self._path)
        ]
        return (
            f"{summary.getFileCount()}:{summary.getLength()}:{max(mtimes, default=0)}"
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Return the first non-blank line, or None if there is none. Supports compressed files."""
        codec_streams = getattr(
            self.spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
        )
        stream = codec_streams.createInputStream(self._system.getConf(), self._path)
        try:
            stream_reader = getattr(self.spark._jvm, "java.io.InputStreamReader")(
                stream, "UTF-8"
            )
            buffered_reader = getattr(self.spark._jvm, "java.io.BufferedReader")(
                stream_reader
            )
            return next(filter(str.strip, iter(buffered_reader.readLine, None)), None)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file; an existing one is never overwritten."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to `target`, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self.uri} to {target.uri}")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the Spark application exits."""
        temp_folder = self._new_subfolder(prefix)
        self._system.deleteOnExit(temp_folder._path)
        return temp_folder.uri

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder and delete only that subfolder when the `with` block exits."""
        temp_folder = self._new_subfolder(prefix)
        try:
            yield temp_folder.uri
        finally:
            temp_folder.remove()

    def remove(self) -> None:
        """Delete this folder recursively. Callers must only delete folders they created in the current run."""
        self._system.delete(self._path, True)

    def _new_subfolder(self, prefix: str) -> "Location":
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(folder._path)
        return folder


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return a sorted list of the files that Spark's readers find at `path`, including empty files."""
    return sorted(iter_input_files(spark.read.text(path)))


def iter_input_files(df: DataFrame) -> Iterator[str]:
    """Yield the input files of `df`, fetched in batches because `inputFiles()` makes JVM calls for each file."""
    paths = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray(
        df._jdf.inputFiles()
    )
    for start in range(0, paths.length(), _PATHS_PER_CALL):
        yield from map(
            unquote,
            paths.slice(start, start + _PATHS_PER_CALL).mkString("\n").split("\n"),
        )


class RecordLog:
    """An append-only log of JSON records, numbered from 1. Writes are atomic and the latest record is current."""

    def __init__(self, spark: SparkSession, uri: str):
        self._folder = Location(spark, uri)

    def latest(self) -> dict | None:
        """Return the latest record with its `number`, using binary search to avoid listing a long log."""
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return self.numbered(low) if low else None

    def numbered(self, number: int) -> dict:
        return json.loads(self._file(number).read_text())

    def add(self, record: dict, after: dict | None) -> None:
        """Append the record that follows `after`; raise `FileExistsError` if another writer committed first."""
        number = after["number"] + 1 if after else 1
        temp_file = self._folder / f"{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps(record | {"number": number}))
        temp_file.move_to(self._file(number))

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"
