"""Tests for external-memory suffix array construction and exact substring deduplication."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    sha256,
    with_conflicting_columns,
    write_corpus,
)
from wickmill.llm import queries, repeats
from wickmill.llm.spill import DiskQueue, Workspace
from wickmill.llm.suffix_sort import build_suffix_array


def encode_symbols(data: bytes) -> np.ndarray:
    return np.append(np.frombuffer(data, np.uint8) + np.uint16(1), np.uint16(0))


def expected_report(rows, min_length=100):
    for (doc_id, text), mask in zip(rows, brute_force.removal_masks(rows, min_length)):
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), mask)
            if not is_removed
        )
        yield doc_id, len(mask), sum(mask), [
            match.span() for match in re.finditer(b"\1+", mask)
        ], kept_bytes


def assert_report_matches_reference(spark, data_dir):
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]))
        for row in expected_report(read_rows(data_dir))
    ]
    assert to_multiset(queries.repeated_bytes(spark, data_dir)) == to_multiset(expected)


def test_disk_queue_returns_spilled_items_in_priority_order():
    queue = DiskQueue(Workspace(16), 1000)
    priorities = np.random.default_rng(1).permutation(1000)
    for batch in map(np.sort, np.array_split(priorities, 77)):
        queue.push(batch, 3 * batch)
    assert [item for _, items in queue.drain() for item in items.tolist()] == list(
        range(0, 3000, 3)
    )
    with pytest.raises(LookupError):
        list(DiskQueue(Workspace(16), 3).drain())


@pytest.mark.parametrize(
    ("capacity", "limit"), [(5, 1000), (64, 1000), (64, 7), (10_000, 100)]
)
def test_suffix_and_lcp_arrays_match_naive_sort(capacity, limit):
    rng = random.Random(capacity)
    texts = [
        b"",
        b"a",
        b"a" * 90,
        b"ab" * 70,
        b"\0\xff\0\0",
        bytes(range(40)),
        bytes(range(40, 0, -1)),
        b"a",
        b"ab",
    ]
    for _ in range(10):
        texts.append(texts[-1] + texts[-2])
    texts += [
        bytes(rng.choices(b"abc"[: rng.randint(2, 3)], k=rng.randint(1, 120)))
        for _ in range(40)
    ]
    for data in [*texts, (random_text(1, 40) * 3).encode()]:
        suffix_array, lcp = build_suffix_array(
            Workspace(capacity), encode_symbols(data), 257, limit
        )
        expected_order = sorted(range(len(data) + 1), key=lambda start: data[start:])
        assert sorted(suffix_array) == sorted(expected_order)
        assert [data[start:][:limit] for start in suffix_array] == [
            data[start:][:limit] for start in expected_order
        ]
        expected_lcp = [
            len(os.path.commonprefix([data[left:], data[right:]]))
            for left, right in zip(expected_order, expected_order[1:])
        ]
        assert lcp.tolist() == [0, *(min(length, limit) for length in expected_lcp)]


def test_suffix_sort_peak_memory_is_below_input_size():
    data = np.random.default_rng(2).integers(97, 101, 600_000, np.uint8).tobytes()
    symbols = encode_symbols(data)
    tracemalloc.start()
    suffix_array, _ = build_suffix_array(Workspace(2048), symbols, 257, 100)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < symbols.nbytes
    prefixes = [data[start : start + 40] for start in suffix_array.tolist()]
    assert prefixes == sorted(set(prefixes)) and len(prefixes) == len(symbols)


def test_report_matches_brute_force(spark, recorded):
    assert_report_matches_reference(spark, recorded)


def test_handles_boundary_lengths_overlaps_and_edge_case_rows(spark, tmp_path):
    passage = "".join(random.Random(3).choices("abcdefgh", k=300))
    rows = [
        (1, passage),
        (2, f"<{passage[:99]}> <{passage[150:250]}>"),
        (3, passage[:60]),
        (4, passage[60:120]),
        (5, f"é{passage[::-1][:100]}é ê{passage[::-1][:100]}ê"),
        (6, passage[100:200] + passage[:100]),
        (9999, random_text(9005, 30_000)[-500:]),
    ]
    assert_report_matches_reference(
        spark, write_corpus(tmp_path, documents=rows + edge_case_rows())
    )


@pytest.mark.parametrize(
    ("min_length", "tuning"),
    [
        (
            100,
            repeats.TuningConfig(
                piece_windows=150, crowd=2, shard_bytes=2000, items_in_memory=256
            ),
        ),
        (13, repeats.TuningConfig(crowd=5)),
    ],
)
def test_finds_all_repeats_with_frequent_passages_and_small_shards(
    spark, min_length, tuning
):
    passage = random_text(0, 30)
    rows = [
        (
            i,
            f"{random_text(i, i % 20)} {passage[i % 3 :]} {random_text(i % 50, 15)} {'xyz' * (i % 60)}",
        )
        for i in range(150)
    ]
    rows.append((None, rows[100][1]))
    docs = create_text_df(spark, rows)
    deduped_df = repeats.remove_spans(
        docs, repeats.find_repeated_spans(docs, min_length, tuning)
    )
    assert to_multiset(
        deduped_df.select("row.doc_id", *deduped_df.columns[1:])
    ) == to_multiset(expected_report(rows, min_length))


def test_smallest_text_hash_breaks_ties_for_duplicate_doc_ids(spark):
    passage = "".join(random.Random(4).choices("abcdefgh", k=150))
    docs = create_text_df(
        spark, [(7, f"{delimiter}{passage}{delimiter}") for delimiter in "<<>!"]
    )
    min_hash_text = docs.selectExpr("min_by(text, xxhash64(text))").first()[0]
    expected = [
        (7, text if text == min_hash_text else 2 * text[0])
        for _, text in docs.collect()
    ]
    assert to_multiset(repeats.drop_repeats(docs)) == to_multiset(expected)


def test_periodic_text_spanning_multiple_chunks_keeps_one_period(spark):
    spans_df = repeats.find_repeated_spans(
        create_text_df(spark, [(1, "word " * 300_000)])
    )
    assert spans_df.first().edges == [5, 1_500_000]


def test_drop_repeats_returns_valid_utf8_and_preserves_extra_columns(spark):
    rows = [(1, "0123456789é"), (2, "<0123456789ê>"), (3, None)]
    deduped_df = repeats.drop_repeats(
        with_conflicting_columns(create_text_df(spark, rows)), min_length=10
    )
    assert to_multiset(deduped_df) == to_multiset(
        row + CONFLICTING_COLUMNS for row in [rows[0], (2, "<\ufffd>"), rows[2]]
    )
