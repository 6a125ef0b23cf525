"""Directory operations on any Hadoop-compatible file system, using the Spark session's Hadoop configuration."""

import os
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    def _as_sequence(self, java_array):
        return self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            java_array
        )

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toString()

    @property
    def mount(self) -> Path | None:
        """The local path for a ``file:`` URI, otherwise None. Python lists local paths much faster than Hadoop."""
        scheme, _, path = self.uri.partition(":")
        return Path(path) if scheme == "file" else None

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def contains(self, other: "Folder") -> bool:
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small file, failing if it exists."""
        with closing(self._files.create((self / name)._location, False)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as file:
            return file.readAllBytes().decode()

    def move(self, name: str, target: "Folder") -> None:
        """Rename a file in this directory to the path ``target``, which must be on the same file system."""
        if not self._files.rename((self / name)._location, target._location):
            raise OSError(f"Could not create {target.path}; it may exist already.")

    def count_entries(self) -> int:
        return len(
            os.listdir(self.mount)
            if self.mount
            else self._files.listStatus(self._location)
        )

    def files(self, pattern: str) -> list[str]:
        """List the file names matching a glob pattern, excluding directories. Intended for small result sets."""
        matches = self._files.globStatus((self / pattern)._location) or []
        return [entry.getPath().getName() for entry in matches if entry.isFile()]

    def empty_files(self) -> list[str]:
        """List the names of zero-byte files. Sorting by size in the JVM avoids fetching every entry into Python."""
        entries = self._files.listStatus(self._location)
        load_class = self._java("java.lang.Class").forName
        getter = entries.getClass().getComponentType().getMethod("getLen", None)
        handle = (
            self._java("java.lang.invoke.MethodHandles")
            .publicLookup()
            .unreflect(getter)
        )
        as_interface = self._java(
            "java.lang.invoke.MethodHandleProxies"
        ).asInterfaceInstance
        get_size = as_interface(load_class("java.util.function.ToLongFunction"), handle)
        size_comparator = self._java("java.util.Comparator").comparingLong(get_size)
        sorted_entries = self._as_sequence(entries).sorted(
            self._java("scala.math.Ordering").comparatorToOrdering(size_comparator)
        )
        empty_entries = takewhile(
            lambda entry: not entry.getLen(),
            map(sorted_entries.apply, range(len(entries))),
        )
        return [entry.getPath().getName() for entry in empty_entries if entry.isFile()]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths relative to this directory, or an empty list if it does not exist."""
        matches = self._files.globStatus((self / pattern)._location)
        if not matches:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = self._as_sequence(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )
