"""Landing zone I/O: raw history as CSV, JSON Lines or Parquet, and Parquet inboxes read as streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickmill.functions.numeric import any_of
from wickmill.schemas import ARRIVAL_ORDER, SERIES_KEY, TABLE_SCHEMAS

# Use RFC 4180 quoting, with no trimming or line-ending conversion, so payloads round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "json": {}, "parquet": {}}

# An unquoted empty CSV field is null and a quoted one is an empty string; the reader conflates them unless
# nullValue is set to something else. U+FFFF is a Unicode noncharacter, so it should not appear in real text.
_READ_OPTIONS = _WRITE_OPTIONS | {
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "nullValue": "\uffff", "enforceSchema": "false"}
}

FILE_FORMATS = tuple(_READ_OPTIONS)


def write_history_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write raw history rows to a new folder, in the dialect that ``read_history_files`` expects."""
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_history_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "parquet",
    *extra_cols: Column,
    **options: str,
) -> DataFrame:
    """Read one raw history row per record, plus any ``extra_cols``. ``options`` are passed to Spark's reader.

    If a record does not match the schema, or lacks its series key or arrival order, its full text becomes the
    payload. It then fails parsing and is quarantined with the other rejected records instead of being lost.
    """
    reader = spark.read.format(file_format).schema(
        f"{TABLE_SCHEMAS['history_rows']}, broken_record string"
    )
    reader.options(
        **_READ_OPTIONS[file_format],
        columnNameOfCorruptRecord="broken_record",
        **options,
    )
    records_df = reader.load(path).select("*", *extra_cols)
    return (
        mark_missing_keys_malformed(records_df)
        .withColumn("payload", F.coalesce("broken_record", "payload"))
        .drop("broken_record")
    )


def mark_missing_keys_malformed(df: DataFrame) -> DataFrame:
    """Replace the payload with the whole row as JSON wherever the series key or arrival order is missing."""
    malformed_payload = F.when(
        any_of(map(F.isnull, (*SERIES_KEY, *ARRIVAL_ORDER))),
        F.to_json(F.struct(*df.columns)),
    )
    return df.withColumn("payload", F.coalesce(malformed_payload, "payload"))


def read_inbox_stream(
    spark: SparkSession, path: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``path``, using the table's schema from ``schemas.TABLE_SCHEMAS``.

    If ``max_bytes_per_batch`` is set, files are processed in order of modification time.
    """
    limit_options = (
        {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    )
    # By default Spark skips files modified over a week before the newest one, which could drop history files.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d", **limit_options
    )
    return reader.parquet(path)
