"""A file-skipping index of the series and time ranges in each landed history file."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder, empty_frame, literal_path
from wickmill.operators.decode import parse_history
from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.ordered import filter_overlapping
from wickmill.schemas import FIVE_MINUTES, SERIES_KEY, TABLE_SCHEMAS
from wickmill.sources.deltas import DeltaLog
from wickmill.sources.landing import read_history_files
from wickmill.sources.tables import repartition_to_cores

FILES_PER_COMMIT = 10_000
_PARTITION_DIR_PATTERN = re.compile("/(?:market|symbol|run_id|seq)=")
_INDEX_ENTRY_SCHEMA = "file string, market string, symbol string, first_timestamp long, last_timestamp long, records long"


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize local file URIs, since Spark's listings and scans use different numbers of leading slashes."""
    return F.regexp_replace(uri_col, "^file:/+", "file:/").alias("file")


def _collect_file_paths(entries_df: DataFrame) -> list[str]:
    return sorted(file for (file,) in entries_df.select("file").distinct().collect())


class HistoryIndex:
    """An index of the raw history files under ``landed``, stored in ``folder``. Supports one writer at a time.

    Each file is indexed once, by the first ``refresh`` after it lands, and must not change afterwards. It is read
    again only if it has rows past a series' resume point or overlaps a requested time range.
    """

    def __init__(self, landed: Folder, folder: Folder, file_format: str = "parquet"):
        self._landed, self._format = landed, file_format
        self._log = DeltaLog(folder, _INDEX_ENTRY_SCHEMA)

    def entries(self) -> DataFrame:
        """Return the ``records`` count and the first and last parseable timestamps, if any, per ``file`` and series."""
        return self._log.read().filter("records > 0")

    def refresh(self, files_per_commit: int = FILES_PER_COMMIT) -> int:
        """Index the files that have landed since the last refresh and return their count.

        Files are committed in batches and never partially, so the next call resumes an interrupted refresh.
        """
        spark = self._landed.spark
        path = self._landed.path
        listed_files = read_history_files(
            spark, path, self._format, recursiveFileLookup="true"
        ).inputFiles()
        unindexed_df = self._named(listed_files).join(
            self._log.read().select("file").distinct(), "file", "left_anti"
        )
        files = sorted(file for (file,) in unindexed_df.collect())
        for offset in range(0, len(files), files_per_commit):
            self._log.append(
                self._describe(files[offset : offset + files_per_commit]),
                self._log.last_batch() + 1,
            )
        return len(files)

    def files_after(self, resume_points_df: DataFrame) -> list[str]:
        """Return the indexed files in which a given series has a parseable row after its ``resume_point``."""
        return _collect_file_paths(
            lookup_join(self.entries(), resume_points_df, SERIES_KEY).filter(
                "last_timestamp > resume_point"
            )
        )

    def rows_after(self, resume_points_df: DataFrame) -> DataFrame:
        """Refresh the index and read the files from ``files_after`` in full, including their earlier raw rows."""
        self.refresh()
        return self._read(
            list(map(literal_path, self.files_after(resume_points_df)))
        ).drop("file")

    def rows_during(self, spans_df: DataFrame) -> DataFrame:
        """Read the raw rows of files in which a series overlaps one of its ``span_start`` to ``span_end`` ranges.

        The index is refreshed first. As with ``rows_after``, matching files are read in full.
        """
        self.refresh()
        overlapping_df = filter_overlapping(
            self.entries(),
            spans_df,
            SERIES_KEY,
            "first_timestamp",
            "last_timestamp",
            FIVE_MINUTES,
        )
        return self._read(
            list(map(literal_path, _collect_file_paths(overlapping_df)))
        ).drop("file")

    def newest(self) -> DataFrame:
        """Return each series' latest parseable timestamp across all indexed files, as ``newest``."""
        return (
            self.entries()
            .groupBy(*SERIES_KEY)
            .agg(F.max("last_timestamp").alias("newest"))
        )

    def _named(self, uris: list[str]) -> DataFrame:
        uri_col = F.explode(
            F.array_remove(F.split(F.lit("\n".join(uris)), "\n"), "")
        ).alias("uri")
        return (
            self._landed.spark.range(0, 1, 1, 1)
            .select(uri_col)
            .select(_normalize_file_uri("uri"))
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(
                self._landed.spark, f"{TABLE_SCHEMAS['history_rows']}, file string"
            )
        file_col = _normalize_file_uri("_metadata.file_path")
        options = (
            {"basePath": self._landed.path}
            if _PARTITION_DIR_PATTERN.search(paths[0])
            else {}
        )
        return repartition_to_cores(
            read_history_files(
                self._landed.spark, paths, self._format, file_col, **options
            ),
            splits_per_core=0.5,
        )

    def _describe(self, files: list[str]) -> DataFrame:
        """Build index entries. Each file also gets an entry with a null series, so that empty files are tracked."""
        parsed_df = parse_history(self._read(list(map(literal_path, files))), "file")
        bar_timestamp = F.when(F.col("kind") == "bar", F.col("timestamp"))
        return (
            union_all([parsed_df, self._named(files)])
            .groupBy("file", *SERIES_KEY)
            .agg(
                F.min(bar_timestamp).alias("first_timestamp"),
                F.max(bar_timestamp).alias("last_timestamp"),
                F.count("kind").alias("records"),
            )
        )
