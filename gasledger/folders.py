"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import dataclass
from functools import cache, cached_property
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@cache
def _resolve_java_name(jvm, name: str, member: str | None = None):
    java_class = getattr(jvm, name)
    return getattr(java_class, member) if member else java_class


@dataclass(frozen=True)
class Folder:
    """A folder addressed by a Hadoop path, such as ``/data/gas`` or ``s3a://bucket/gas``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._location).toUri().toString()

    @cached_property
    def _location(self):
        return _resolve_java_name(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self.path
        )

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def lies_within(self, other: Folder) -> bool:
        return f"{self.uri}/".startswith(f"{other.uri}/")

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def _matching(self, pattern: str) -> list[str]:
        """List non-hidden relative paths matching a glob; empty if the folder is missing or moved."""
        escaped_path = re.sub(r"[*?[\]{}\\]", r"\\\g<0>", self.path)
        try:
            statuses = self._files.globStatus(
                (Folder(self.spark, escaped_path) / pattern)._location
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per entry.
        jvm = self.spark._jvm
        paths = _resolve_java_name(jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(
            statuses
        )
        joined = _resolve_java_name(jvm, "scala.Predef", "genericWrapArray")(
            paths
        ).mkString("\0")
        matches = (
            path.split("/")[-pattern.count("/") - 1 :]
            for path in joined.split("\0")
            if path
        )
        return sorted(
            "/".join(parts) for parts in matches if not parts[-1].startswith(("_", "."))
        )

    def names(self) -> list[str]:
        """List the non-hidden entries in ascending order."""
        return self._matching("*")

    def files(self) -> list[str]:
        """List relative paths of non-hidden files in this folder and its ``key=value`` partitions."""
        names = self.names()
        root_files = [name for name in names if "=" not in name]
        return (
            root_files if root_files == names else root_files + self._matching("*=*/*")
        )

    def text(self) -> str | None:
        """Read the small file at this path as text, or return ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, creating the folder if needed."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_name = f"_{uuid.uuid4().hex}"
        self.write_bytes(temp_name, content)
        (self / temp_name).move_to(self / name)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._location, True)

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist.

        If a folder is created there concurrently, Hadoop's default rename moves the source into
        it. On HDFS and local file systems, a rename that fails in that case is used instead.
        """
        if target.exists():
            raise FileExistsError(target.path)
        source = urlsplit(self.uri)
        if source.scheme in ("hdfs", "viewfs"):
            self._rename_strictly(target)
        elif source.scheme == "file" and not os.path.isfile(unquote(source.path)):
            os.rename(unquote(source.path), unquote(urlsplit(target.uri).path))
        elif not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def _rename_strictly(self, target: Folder) -> None:
        jvm = self.spark._jvm
        gateway = self.spark.sparkContext._gateway
        get_file_context = _resolve_java_name(
            jvm, "org.apache.hadoop.fs.FileContext", "getFileContext"
        )
        no_options = gateway.new_array(
            _resolve_java_name(jvm, "org.apache.hadoop.fs.Options", "Rename"), 0
        )
        context = get_file_context(self._files.getUri(), self._files.getConf())
        context.rename(self._location, target._location, no_options)
