"""Predefined reports, each applying one operator to the ``documents`` table in a data directory.

Large outputs, such as rewritten texts and token ids, are returned as digests so that runs are easy to compare.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickmill.llm import (
    decontamination,
    lines,
    piece_encoding,
    pii,
    prefix_trie,
    quality,
    repeats,
    search,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from wickmill.llm.documents import read_corpus_table, read_documents
from wickmill.llm.expressions import array_sha256
from wickmill.llm.piece_model import PieceModel
from wickmill.llm.pii_candidates import STRICT_KINDS

FOLDS = 5
SHARDS = 24


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels``, holding out null ids and a fifth of the rest."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(True)
    )
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~held_out))
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_window_start"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the lowest id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    components = simhash.near_duplicate_components(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping them only in the one with the highest id."""
    docs = read_documents(spark, data_dir)
    return lines.apply_bitmaps(docs, lines.build_keep_bitmaps(docs)).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from ``benchmark`` items, and report the matching items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        array_sha256(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return the default tokenizer's ``token_ids``, with the token count and digests of the ids and decoded text."""
    return piece_encoding.encode(docs, PieceModel.load(), decode_again=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        array_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default SentencePiece model."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("token_ids")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using the default model's pieces and scores as a unigram vocabulary."""
    return token_counts.count_tokens(read_documents(spark, data_dir), PieceModel.load())


def packed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size, co-locating identical texts."""
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _build_span_report(
    detections: DataFrame,
    is_plain: Callable[[Column], Column],
    kinds: Iterable[str],
    other_count_col: str,
) -> DataFrame:
    """Summarize each row's ``spans``: per-kind counts and a digest of plain spans, all spans, and a non-plain count."""

    def format_spans(spans_col: str) -> Column:
        return F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.withColumn("plain", F.filter("spans", is_plain)).select(
        "doc_id",
        *map(count_kind, kinds),
        array_sha256(format_spans("plain")).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias(other_count_col),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus all spans, including encoded secrets.

    A span covers the whole match, so the span of an assignment starts at the variable name.
    """
    scanned = secret_scan.find_secrets(read_documents(spark, data_dir), with_names=True)
    detections = scanned.selectExpr("doc_id", "secrets AS spans")
    return _build_span_report(
        detections,
        lambda span: span["layers"] == "",
        secret_scan.DETECTORS,
        "n_encoded",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII matches, plus all spans, including classifier matches."""
    detections = pii.find_pii(read_documents(spark, data_dir))
    return _build_span_report(
        detections, lambda span: span["is_plain"], STRICT_KINDS, "n_learned"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each ``benchmark`` item, ranked by BM25."""
    index = search.build_index(read_documents(spark, data_dir))
    return search.search(index, read_corpus_table(spark, data_dir, "benchmark"))


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the ``PrefixTrie`` nodes, counting bytes as tokens, with a digest of the conversations ending at each."""
    trie = prefix_trie.PrefixTrie(turns, conversations)
    return (
        trie.nodes()
        .join(trie.ending_digests(), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved_bytes").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct prefix in the ``conversations`` table and the savings from sharing it."""
    return build_trie_report(read_corpus_table(spark, data_dir, "conversations"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 100-byte substring that also starts earlier in the corpus."""
    docs = read_documents(spark, data_dir)
    return repeats.remove_spans(docs, repeats.find_repeated_spans(docs)).select(
        "row.doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask, and results under the base and standard policies."""
    return quality.apply_policy(
        quality.compute_quality_metrics(read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy",
        "rejected_by",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents and words each quality rule filters out under each policy."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_documents(spark, data_dir))
    )
