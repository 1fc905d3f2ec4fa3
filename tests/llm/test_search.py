"""Test ranked lexical search against a brute-force reference that scores every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickmill.llm.search import (
    RankingConfig,
    Segment,
    build_index,
    score_top_k_candidates,
    search,
)


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(rows, items, top_k=10, k1=8, b=75):
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freq[term] + 1))
        )
        for term in doc_freq
    }

    def bm25_score(counts, terms):
        norm = 100 - b + b * counts.total() * len(term_counts) // total_terms
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * norm))
            for t in terms
            if t in counts
        )

    for item_id, text in items:
        hits = [
            (doc_id, score)
            for doc_id, counts in term_counts
            if (score := bm25_score(counts, tokenize(text)))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0]))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1))


def zipf_texts(seed, count, max_words):
    rng = random.Random(seed)
    lengths = (rng.randint(0, max_words) for _ in range(count))
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(length))
        for length in lengths
    ]


@pytest.mark.parametrize(
    ("segment_bytes", "terms_per_block", "ranking"),
    [(1 << 20, 10**6, RankingConfig()), (500, 100, RankingConfig(3, 12, 40))],
)
def test_search_matches_brute_force_across_segment_and_block_sizes_with_ties(
    spark, segment_bytes, terms_per_block, ranking
):
    texts = zipf_texts(0, 800, 40) + 400 * ["w1 w2 w9 copied"]
    rows = list(zip(random.Random(0).sample(range(-2000, 2000), len(texts)), texts))
    items = list(enumerate([*zipf_texts(1, 40, 12), "copied w9", "W1"]))
    index_df = build_index(create_text_df(spark, rows), segment_bytes=segment_bytes)
    hits_df = search(
        index_df, create_text_df(spark, items, "item_id"), ranking, terms_per_block
    )
    assert to_multiset(hits_df) == to_multiset(
        brute_force_search(rows, items, *ranking)
    )


def test_persisted_index_handles_edge_case_documents_and_items(spark, folder):
    rows = [
        *edge_case_rows(),
        (-(2**63), random_text(9011, 40)),
        (1, "snake_case x2 ÄÖÜ äöü"),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "unheard"),
        (None, random_text(9011, 9)),
        (5, "CASE ÄÖÜ İSTANBUL 東京"),
    ]
    items += [
        (6, random_text(9007, 5)),
        (6, random_text(9007, 5)),
        (6, random_text(9005, 20_000)),
        (7, "a" * 20_000),
    ]
    build_index(with_conflicting_columns(create_text_df(spark, rows)), folder)
    hits_df = search(
        spark.read.parquet(folder.path),
        with_conflicting_columns(create_text_df(spark, items, "item_id")),
    )
    assert to_multiset(hits_df) == to_multiset(brute_force_search(rows, items))


def test_documents_without_terms_match_nothing(spark):
    assert search(
        build_index(create_text_df(spark, [(1, None), (2, "...")])),
        create_text_df(spark, [(1, "a")], "item_id"),
    ).isEmpty()


def test_common_terms_contribute_to_scores_without_creating_accumulators(spark):
    rows = [
        (doc_id, "common " * (1 + doc_id % 3) + "rare" * (doc_id < 12) + " other" * 2)
        for doc_id in range(2000)
    ]
    rows += [(doc_id, "filler") for doc_id in range(2000, 3000)]
    posting_lists = (
        build_index(create_text_df(spark, rows).coalesce(1)).toArrow().sort_by("term")
    )
    segment = Segment(
        posting_lists,
        len(rows),
        sum(len(text.split()) for _, text in rows),
        RankingConfig(),
    )
    weights = [
        math.floor(1000 * math.log(6002 / (2 * doc_freq + 1)))
        for doc_freq in (12, 2000)
    ]
    _, scores, num_accumulators = score_top_k_candidates(
        segment, zip([b"rare", b"common"], weights), np.empty(0, np.int64), 10
    )
    assert num_accumulators == 12
    assert sorted(scores, reverse=True)[:10] == [
        hit[3] for hit in brute_force_search(rows, [(1, "common rare")])
    ]
