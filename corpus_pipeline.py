"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the columns of ``docs``, including any besides
``doc_id`` and ``text``. Empty input produces empty output, and a null ``doc_id`` is treated like any other id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickmill.llm.decontamination import drop_contaminated
from wickmill.llm.documents import read_corpus_table, repartition_if_small
from wickmill.llm.lines import drop_common_lines
from wickmill.llm.quality import drop_low_quality
from wickmill.llm.queries import encode_with_digests
from wickmill.llm.simhash import drop_near_duplicates
from wickmill.scratch import IterationCheckpointer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard quality policy, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(repartition_if_small(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents. Rows are kept even if their text becomes empty.

    ``n_chars`` is recomputed if it is an int or long column, and passed through unchanged otherwise.
    """
    deduped_df = drop_common_lines(docs)
    n_chars_types = [dtype for name, dtype in docs.dtypes if name == "n_chars"]
    if n_chars_types not in (["int"], ["bigint"]):
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast(n_chars_types[0]), "n_chars")
    )


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(repartition_if_small(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, the token count and digests for each row. Null and empty texts produce no tokens."""
    return encode_with_digests(repartition_if_small(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
