"""Folder operations and idempotent writes on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

# By default a file stream silently skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def validate_folder_name(name: str) -> str:
    """Validate that a run or load ID names a single, non-hidden folder."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must be letters and digits, with '_', '.' or '-' between them"
        )
    return name


def escape_glob(path: str) -> str:
    """Escape the characters that Spark readers interpret as glob syntax."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. Only paths and small metadata files are handled directly."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(hadoop_path)

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        fs, hadoop_path = (self / pattern)._locate()
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def relative(self, file_uri: Column) -> Column:
        """Convert a file URI to a path relative to this folder, falling back to the full URI."""
        prefix = self._locate()[1].toUri().getRawPath().rstrip("/") + "/"
        start = F.nullifzero(F.instr(file_uri, prefix)) + len(prefix)
        encoded = F.coalesce(F.substr(file_uri, start), file_uri)
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.when(encoded.contains("%"), decoded).otherwise(encoded)

    def read_note(self, name: str) -> str:
        fs, hadoop_path = (self / name)._locate()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_hint(self, name: str) -> object:
        """Read an optional JSON cache file. Return None if it is missing or being rewritten."""
        try:
            return json.loads(self.read_note(name)) if (self / name).exists() else None
        except (Py4JJavaError, ValueError):
            return None

    def write_note(self, name: str, text: str = "") -> None:
        fs, hadoop_path = (self / name)._locate()
        stream = fs.create(hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def is_complete(self) -> bool:
        """Return whether this folder has the success marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def complete_children(self) -> list[str]:
        return [marker.split("/")[0] for marker in self.glob(f"*/{SUCCESS_MARKER}")]

    def write_once(
        self,
        name: str,
        writer: DataFrameWriter,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Idempotently write the output of one job step to the subfolder ``name``.

        A completed write is skipped. Partial output from an earlier attempt is moved to
        ``_unfinished``, which readers ignore. If ``check`` raises, no success marker is written.
        """
        target = self / name
        if target.is_complete():
            return
        if target.exists():
            target._move_to(self / "_unfinished" / uuid.uuid4().hex)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", not check
        )
        writer.save(target.path)
        if check:
            check()
            target.write_note(SUCCESS_MARKER)

    def _move_to(self, destination: "Folder") -> None:
        (fs, src_path), (_, dst_path) = self._locate(), destination._locate()
        if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
            raise OSError(f"Cannot move {self.path} to {destination.path}")
