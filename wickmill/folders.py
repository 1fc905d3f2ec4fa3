"""Folder operations on any file system that Spark supports, using the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Collection
from contextlib import closing
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PROCESS_OWNED_FOLDERS: dict[str, "OwnedFolder"] = {}


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )


def read_folders(
    spark: SparkSession, folders: Collection["Folder"], schema: str, **options: str
) -> DataFrame:
    """Read the Parquet files in zero or more folders into one DataFrame."""
    if not folders:
        return empty_frame(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*(folder.path for folder in folders))
    )


def literal_path(uri: str) -> str:
    """Decode a file URI reported by a scan and escape its glob characters so that Spark reads only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


class Folder:
    """A file system path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob pattern, or an empty list if this folder is missing."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for entry in matches
        )

    def children(self) -> list["Folder"]:
        """Return the immediate subfolders sorted by name, or an empty list if this folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [
            self / name
            for name in sorted(
                entry.getPath().getName() for entry in entries if entry.isDirectory()
            )
        ]

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def mark(self, marker: str, text: str | None = None) -> None:
        """Write a marker file to record that a step has completed.

        If ``text`` is given, the write is atomic and raises ``FileExistsError`` if the marker already exists.
        """
        marker_path = (self / marker)._hadoop_path
        if text is None:
            self._file_system.createNewFile(marker_path)
            return
        temp_path = (self / f"_draft_{uuid.uuid4().hex}")._hadoop_path
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._file_system.exists(marker_path) or not self._file_system.rename(
            temp_path, marker_path
        ):
            raise FileExistsError(f"another writer has left {marker} in {self.path}")

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        with closing(stream):
            return stream.readAllBytes().decode()

    def marked_children(self, marker: str) -> list["Folder"]:
        """Return the immediate subfolders that contain the marker file, sorted by name."""
        return [self / name.partition("/")[0] for name in self.names(f"*/{marker}")]

    def new_child(self, prefix: str) -> "OwnedFolder":
        """Return a uniquely named subfolder owned by this process."""
        return OwnedFolder(self, prefix)

    def if_owned(self) -> "OwnedFolder | None":
        """Return the ``OwnedFolder`` that this process registered for this path, if any."""
        return _PROCESS_OWNED_FOLDERS.get(self.path)

    def read_parquet(self, schema: str) -> DataFrame:
        """Read this folder as Parquet. A missing folder gives an empty DataFrame; other read errors propagate."""
        return read_folders(self.spark, [self] if self.exists() else [], schema)


class OwnedFolder(Folder):
    """A uniquely named folder created by this process. The library deletes or moves data only in these folders."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}_{uuid.uuid4().hex}")

    def remember(self) -> None:
        """Register this folder so that ``if_owned`` returns it until it is removed."""
        _PROCESS_OWNED_FOLDERS[self.path] = self

    def remove(self, subpath: str | None = None) -> None:
        """Recursively delete the folder, or only ``subpath`` if given."""
        target = self / subpath if subpath else self
        self._file_system.delete(target._hadoop_path, True)
        _PROCESS_OWNED_FOLDERS.pop(target.path, None)

    def remove_at_exit(self) -> None:
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder within this folder."""
        if not self._file_system.rename(
            (self / source)._hadoop_path, (self / target)._hadoop_path
        ):
            raise OSError(f"cannot move {source} to {target} in {self.path}")
