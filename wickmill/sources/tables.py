"""Read the collector's recorded tables, ``<data_dir>/<name>.parquet``, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.operators.joins import union_all
from wickmill.schemas import ARRIVAL_ORDER, INTERVALS, TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_to_cores(df: DataFrame, splits_per_core: float) -> DataFrame:
    """Repartition a scan evenly across all cores, unless it already exceeds ``splits_per_core`` splits per core.

    JSON compresses so well that a single split can take minutes to parse. Large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > splits_per_core * num_cores:
        return df
    return df.repartition(
        num_cores, *(column for column in ARRIVAL_ORDER if column in df.columns)
    )


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw payloads with enough partitions to keep most cores busy during parsing."""
    return repartition_to_cores(read_table(spark, data_dir, name), splits_per_core=0.5)


def read_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars for all intervals, tagged with ``bar_interval``. A missing table is read as empty."""
    return union_all(
        Folder(spark, f"{data_dir}/stored_bars_{interval}.parquet")
        .read_parquet(TABLE_SCHEMAS[f"stored_bars_{interval}"])
        .withColumn("bar_interval", F.lit(interval))
        for interval in INTERVALS
    )
