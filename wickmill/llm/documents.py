"""Helpers for reading a corpus and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 64
_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``, with enough partitions to use all cores."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table whose files are too small to give every core a split. Larger tables are not shuffled."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        docs.repartition(cores)
        if size_bytes < cores * _SMALL_BYTES_PER_CORE and len(docs.inputFiles()) < cores
        else docs
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def hash128(value: Column) -> tuple[Column, Column]:
    """Return a 128-bit hash as ``high`` and ``low`` columns. A 64-bit hash would collide across billions of values."""
    return F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")


def document_key() -> Column:
    """Build the ``doc`` key from ``id`` and a ``content`` hash. It identifies a text even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_or_empty()).alias("content"),
    ).alias("doc")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``doc`` key and a ``row`` struct to avoid name collisions with an operator's columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_documents(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the columns packed by ``pack_documents``, optionally replacing the text. A null text stays null."""
    if text is not None:
        docs = docs.withColumn(
            "row",
            F.col("row").withField("text", F.when(F.col("row.text").isNotNull(), text)),
        )
    return docs.select("row.*")
