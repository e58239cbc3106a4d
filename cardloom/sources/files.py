"""Paths on any file system Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path wrapper for file operations that Spark's readers and writers don't cover."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def absolute(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def as_pattern(self) -> str:
        """Return the path with glob characters (`[`, `{`, `*`, `?`) escaped for Spark's readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self, prefix: str = "") -> list[StoragePath]:
        """List the entries that start with `prefix`, sorted by name; empty if the directory is missing.

        Hidden entries that Spark ignores (starting with `_` or `.`) are excluded.
        """
        pattern = StoragePath(self.spark, f"{self.as_pattern()}/{prefix}*")
        statuses = self._file_system.globStatus(pattern._path)
        # Concatenate in the JVM, since fetching a long listing entry by entry over Py4J is slow.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        entries = (
            StoragePath(self.spark, path)
            for path in sorted(listing.split("\0"))
            if path
        )
        return [path for path in entries if path.name[0] not in "_."]

    def files(self) -> list[StoragePath]:
        """List this directory's entries, or just this path if it is a file."""
        if not self.exists():
            raise FileNotFoundError(str(self))
        if self._file_system.getFileStatus(self._path).isDirectory():
            return self.children()
        return [StoragePath(self.spark, self.absolute())]

    def new_temporary_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}_{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._path)
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    def rename(self, target: StoragePath) -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = (
            StoragePath(self.spark, self._path.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.rename(self)

    def first_line(self) -> str:
        """Return the first non-blank line of a UTF-8 file, which may be compressed."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._file_system.getConf()).getCodec(self._path)
        stream = self._file_system.open(self._path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            raw_lines = iter(
                self._java("java.io.BufferedReader")(reader).readLine, None
            )
            lines = (line.removeprefix("\N{BYTE ORDER MARK}") for line in raw_lines)
            return next((line for line in lines if line.strip(" ")), "")
        finally:
            stream.close()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
