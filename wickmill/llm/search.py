"""Ranked lexical search: integer BM25 with term-at-a-time evaluation and accumulator pruning.

The inverted index is partitioned by document into *segments* of bounded size, so building it needs no shuffle and
no posting list grows with the corpus. A search sends each segment's posting lists for the query terms to one task.

The task processes a query's terms rarest first. Once the upper bound of the remaining terms falls below the k-th best
partial score, no unscored document can enter the top k, and no more accumulators are created. The remaining terms
only update existing candidates, exactly (the "continue" strategy of Moffat and Zobel, 1996, with safe bounds).
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickmill.folders import Folder, empty_frame
from wickmill.llm.batches import iter_chunks, lengths_to_offsets
from wickmill.llm.documents import text_bytes, text_or_empty
from wickmill.llm.expressions import lower_ascii, matches
from wickmill.operators.joins import broadcast_if_small, lookup_join, union_all
from wickmill.scratch import materialize, create_scratch_folder, write_table

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 12 << 20
TERMS_PER_BLOCK = 500_000
_SEGMENTS_PER_TASK = 8
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
).lower()
_INDEX_SCHEMA = "segment long, term binary, df long, postings binary, doc_ids array<long>, lengths array<long>"
_HIT_SCHEMA = "query long, doc_id long, score long"
_NULL_ID = np.iinfo(np.int64).min


class RankingConfig(NamedTuple):
    """Ranking parameters: results per query (``depth``), and BM25's ``k1`` in tenths and ``b`` in hundredths."""

    depth: int = 10
    k1: int = 8
    b: int = 75


def _build_segment(
    segment_id: int, doc_ids: pa.Array, texts: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield a header row with the ids and lengths of the documents that have terms, then one row per term."""
    normalized = [text.translate(_NORMALIZATION_TABLE).strip() for text in texts]
    doc_ids = doc_ids.filter(pa.array(map(bool, normalized)))
    normalized = list(filter(None, normalized))
    if not normalized:
        return
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    lengths = tokens.value_lengths().to_numpy()
    terms = tokens.flatten().view(pa.large_binary()).dictionary_encode()
    occurrences = terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.arange(len(lengths)), lengths
    )
    term_doc_pairs, term_freqs = np.unique(occurrences, return_counts=True)
    doc_freqs = np.bincount(term_doc_pairs >> 32)
    postings = np.column_stack([term_doc_pairs.astype("<u4"), term_freqs.astype("<u4")])
    buffers = [
        None,
        pa.py_buffer((8 * lengths_to_offsets(doc_freqs)).astype(np.int32)),
        pa.py_buffer(postings),
    ]
    list_type = pa.list_(pa.int64())
    header_columns = [
        [b""],
        [len(lengths)],
        [b""],
        pa.array([doc_ids], list_type),
        pa.array([lengths], list_type),
    ]
    term_columns = [
        terms.dictionary.cast(pa.binary()),
        doc_freqs,
        pa.Array.from_buffers(pa.binary(), len(doc_freqs), buffers),
    ]
    for columns in (
        header_columns,
        term_columns + 2 * [pa.nulls(len(doc_freqs), list_type)],
    ):
        names = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
        yield pa.record_batch([np.full(len(columns[0]), segment_id), *columns], names)


def build_index(
    docs: DataFrame, folder: Folder | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the inverted index of all texts to a new table, by default in scratch space, and return it.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lower-cased. Each row has a
    ``segment``, a ``term``, its document frequency ``df`` in that segment, and its ``postings``: pairs of a
    segment-local document index and a term frequency. The header row, whose term is empty, holds the segment's
    ``doc_ids`` and their ``lengths``. Every row of ``docs`` is indexed as a separate document, except rows without
    terms, such as null or empty texts.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, rows in enumerate(
            iter_chunks(batches, "text", segment_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _build_segment(
                segment_id, rows["doc_id"], rows["text"].to_pylist()
            )

    texts = docs.select(docs["doc_id"].cast("long"), text_bytes().alias("text"))
    return write_table(
        texts.mapInArrow(index_partition, _INDEX_SCHEMA),
        folder or create_scratch_folder(docs.sparkSession, "index") / "table",
    )


class Segment:
    """An in-memory index segment.

    ``postings`` returns a term's document indices, its impact (score at weight 1) on each, and the maximum impact.
    """

    def __init__(
        self, rows: pa.Table, documents: int, total_terms: int, ranking: RankingConfig
    ):
        ids, lengths = (rows[name][0].values for name in ("doc_ids", "lengths"))
        self.doc_ids = ids.fill_null(_NULL_ID).to_numpy()
        self.has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        norms = (
            100 - ranking.b + ranking.b * length * documents // total_terms
            for length in lengths.to_pylist()
        )
        self._norms = ranking.k1 * np.fromiter(norms, np.int64)
        self._lists = dict(zip(rows["term"].to_pylist(), rows["postings"].to_pylist()))
        self.postings = cache(self._postings)

    def __contains__(self, term: bytes) -> bool:
        return term in self._lists

    def _postings(self, term: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        doc_indices, term_freqs = (
            np.frombuffer(self._lists[term], "<u4")
            .reshape(-1, 2)
            .T.astype(np.int64, order="C")
        )
        impacts = 10**9 * term_freqs // (1000 * term_freqs + self._norms[doc_indices])
        return doc_indices, impacts, int(impacts.max())


def _kth_best_score(scores: np.ndarray, k: int) -> int:
    """Return the minimum score needed to enter the top k. It is at least 1, since zero scores are excluded."""
    return max(1, np.partition(scores, -k)[-k]) if len(scores) >= k else 1


def score_top_k_candidates(
    segment: Segment, query: Iterable[tuple[bytes, int]], top_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the documents that may enter the top k, their exact scores, and the number of accumulators created.

    ``query`` holds (term, weight) pairs, rarest first, and ``top_scores`` the best scores so far. Documents that
    can still tie are kept, because ties are broken by id.
    """
    posting_lists = [
        (weight, *segment.postings(term)) for term, weight in query if term in segment
    ]
    remaining_bound = sum(
        weight * max_impact for weight, _, _, max_impact in posting_lists
    )
    scores = np.zeros(len(segment.doc_ids), np.int64)
    candidates = np.empty(0, np.int64)
    num_accumulators = 0
    for weight, doc_indices, impacts, max_impact in posting_lists:
        threshold = _kth_best_score(np.concatenate([top_scores, scores[candidates]]), k)
        if remaining_bound >= threshold:
            scores[doc_indices] += weight * impacts
            candidates = np.flatnonzero(scores)
            num_accumulators = len(candidates)
        else:
            candidates = candidates[scores[candidates] + remaining_bound >= threshold]
            if not len(candidates):
                break
            positions = np.minimum(
                doc_indices.searchsorted(candidates), len(doc_indices) - 1
            )
            scores[candidates] += (
                weight * impacts[positions] * (doc_indices[positions] == candidates)
            )
        remaining_bound -= weight * max_impact
    return candidates, scores[candidates], num_accumulators


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per segment. The input must be sorted by ``segment``."""

    def split_by_segment(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["segment"].to_numpy(), prepend=-1))
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    for _, parts in groupby(
        (part for batch in batches for part in split_by_segment(batch)),
        lambda part: part["segment"][0],
    ):
        yield pa.Table.from_batches(parts)


def _search_partition(
    block: Broadcast,
    totals: tuple[int, int],
    ranking: RankingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits in a partition.

    The hits are carried across segments, so later segments can be pruned from the first term.
    """
    query_ids, terms, weights = (column.to_pylist() for column in block.value.columns)
    starts = np.flatnonzero(np.diff(query_ids, prepend=-1))
    query_slices = {
        query_ids[start]: slice(start, end)
        for start, end in pairwise([*starts, len(query_ids)])
    }
    top_hits = {query_id: np.empty((3, 0), np.int64) for query_id in query_slices}
    for rows in _iter_segments(batches):
        segment = Segment(rows, *totals, ranking)
        for query_id, term_slice in query_slices.items():
            candidates, scores, _ = score_top_k_candidates(
                segment,
                zip(terms[term_slice], weights[term_slice]),
                top_hits[query_id][0],
                ranking.depth,
            )
            merged = np.hstack(
                [
                    top_hits[query_id],
                    [scores, segment.doc_ids[candidates], segment.has_id[candidates]],
                ]
            )
            top_hits[query_id] = merged[
                :, np.lexsort([merged[2], merged[1], -merged[0]])[: ranking.depth]
            ]
        segment.postings.cache_clear()
    scores, doc_ids, has_id = np.hstack(list(top_hits.values()))
    hit_query_ids = np.repeat(
        list(top_hits), [hits.shape[1] for hits in top_hits.values()]
    )
    yield pa.record_batch(
        {
            "query": hit_query_ids,
            "doc_id": pa.array(doc_ids, mask=has_id == 0),
            "score": scores,
        }
    )


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, documents: int
) -> DataFrame:
    """Return each ``query``'s indexed terms with their ``df`` and ``weight`` (IDF times frequency in the query)."""
    terms = (
        queries.select(
            "query",
            F.explode(matches(lower_ascii(F.col("text")), TERM_PATTERN)).alias("term"),
        )
        .groupBy("query", F.col("term").cast("binary").alias("term"))
        .count()
    )
    segment_doc_freqs = lookup_join(
        index.select("term", "df"),
        materialize(terms.select("term").distinct()),
        ["term"],
    )
    idf = F.floor(1000 * F.ln(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    term_stats = lookup_join(
        terms, segment_doc_freqs.groupBy("term").agg(F.sum("df").alias("df")), ["term"]
    )
    return term_stats.select(
        "query", "term", "df", (F.col("count") * idf).alias("weight")
    ).filter("weight > 0")


def search(
    index: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top documents (``rank``, ``doc_id``, ``score``) for each row of ``items`` (``item_id``, ``text``).

    With ``N`` documents and ``L`` terms in total, a term has weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and
    a document of ``n`` terms has length norm ``m = 100 - b + b n N div L``. Each term occurrence in the item adds
    ``w * (10^9 tf div (1000 tf + k1 m))``. Only positive scores are returned, so an item with a null or empty text has
    no rows. Ties are broken by ascending ``doc_id``, nulls first. Duplicate items each get their own results.

    Items are broadcast in blocks of about ``terms_per_block`` terms, and each block takes one pass over the index.
    """
    spark = index.sparkSession
    headers = index.filter(F.col("term") == F.lit(b""))
    total_length = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )
    num_segments, num_docs, total_terms = (
        headers.agg(F.count("*"), F.sum("df"), F.sum(total_length)).fillna(0).first()
    )
    texts = items.select(items["item_id"], text_or_empty().alias("text"))
    queries = materialize(texts.withColumn("query", F.monotonically_increasing_id()))
    weighted_terms = materialize(_weight_query_terms(index, queries, num_docs))
    num_blocks = -(-weighted_terms.count() // terms_per_block)
    hit_dfs = [empty_frame(spark, _HIT_SCHEMA)]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_segments // _SEGMENTS_PER_TASK
    )
    for block_id in range(num_blocks):
        block_terms = weighted_terms.filter(
            F.pmod(F.xxhash64("query"), num_blocks) == block_id
        )
        block = block_terms.toArrow().sort_by(
            [("query", "ascending"), ("df", "ascending"), ("term", "ascending")]
        )
        if not len(block):
            continue
        vocabulary = broadcast_if_small(
            block_terms.select("term"), F.octet_length("term") + 16
        )
        posting_lists = index.join(vocabulary, "term", "left_semi").unionByName(headers)
        broadcast_block = spark.sparkContext.broadcast(block.drop_columns("df"))
        sorted_postings = posting_lists.repartition(
            num_partitions, "segment"
        ).sortWithinPartitions("segment", F.isnull("doc_ids"))
        hit_dfs.append(
            sorted_postings.mapInArrow(
                partial(
                    _search_partition, broadcast_block, (num_docs, total_terms), ranking
                ),
                _HIT_SCHEMA,
            )
        )
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = (
        union_all(hit_dfs)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= ranking.depth)
    )
    return ranked.join(queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )
