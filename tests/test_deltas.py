"""Tests for DeltaLog and CommitLog. All failures are simulated."""

import math
import random
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_files
from wickmill import folders
from wickmill.folders import Folder
from wickmill.functions.naming import TABLE_NAMES
from wickmill.session import run_together
from wickmill.sources.deltas import FAN_IN, DeltaLog, select_parts_to_compact
from wickmill.sources.ledger import CommitLog
from wickmill.sources.warehouse import Warehouse


def create_range_df(spark, start, count=1):
    return spark.range(start, start + count, 1, 1)


@pytest.mark.parametrize(
    "sizes",
    [[1], [0], [0, 1, 1000], range(1, 500)],
    ids=["ones", "empty", "mixed", "many"],
)
def test_part_count_and_write_amplification_grow_logarithmically(sizes):
    rng = random.Random(0)
    part_sizes = {}
    total_rows = 1
    rows_written = 0
    for batch_id in range(20_000):
        batch_size = rng.choice(sizes)
        part_sizes[str(batch_id)] = batch_size + sum(
            map(part_sizes.pop, select_parts_to_compact(part_sizes, FAN_IN))
        )
        total_rows = total_rows + batch_size
        rows_written = rows_written + part_sizes[str(batch_id)]
        assert len(part_sizes) <= FAN_IN + math.log2(total_rows)
    assert rows_written <= total_rows * math.log2(total_rows)


def test_write_log_is_compacted_and_replays_are_idempotent(spark, folder):
    def append_entries(table_name):
        for load_id in (*range(250), 0, 100, 249):
            entry_df = spark.sql(
                f"SELECT 1L AS run_id, {load_id}L AS ping_at, '{table_name}' AS target_table, 1L AS bar_count"
            )
            Warehouse(folder).writes.of(table_name).append(entry_df, load_id)

    run_together(
        spark,
        (partial(append_entries, table_name) for table_name in TABLE_NAMES.values()),
    )
    counts_df = (
        Warehouse(folder)
        .writes.read()
        .groupBy("target_table")
        .agg(F.count("*"), F.count_distinct("ping_at"))
    )
    assert_same_rows(
        counts_df, [(table_name, 250, 250) for table_name in TABLE_NAMES.values()]
    )
    assert all(
        len(log_dir.children()) <= 12 for log_dir in (folder / "write_log").children()
    )


def test_replay_of_compacting_batch_reads_same_prior_rows(spark, folder):
    log = DeltaLog(folder, "id long", fan_in=3)
    for batch_id in range(3):
        log.append(create_range_df(spark, batch_id), batch_id)
    assert len(log.parts()) == 1
    assert_same_rows(log.before(2), [(0,), (1,)])
    assert_same_rows(log.before(3), [(0,), (1,), (2,)])
    with pytest.raises(ValueError, match="gone past"):
        log.before(1)


def test_interrupted_compaction_leaves_log_unchanged(spark, folder):
    log = DeltaLog(folder, "id long", fan_in=3)
    for batch_id in range(2):
        log.append(create_range_df(spark, batch_id), batch_id)
    with mock.patch.object(
        Folder, "mark", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        log.append(create_range_df(spark, 2), 2)
    assert (log.last_batch(), log.read().count()) == (1, 2)
    log.append(create_range_df(spark, 2), 2)
    assert_same_rows(log.read(), [(0,), (1,), (2,)])


def test_small_batches_do_not_rewrite_large_part_and_sweep_drops_it(spark, folder):
    log = DeltaLog(folder, "id long", fan_in=3)
    log.append(create_range_df(spark, -100, 100), 0)
    [large_part] = log.parts()
    for batch_id in range(1, 6):
        log.append(create_range_df(spark, batch_id), batch_id)
    assert log.parts()[0].path == large_part.path
    log.append(create_range_df(spark, 6), 6, lambda df: df.filter("id > 0"), sweep=True)
    assert_same_rows(log.read(), create_range_df(spark, 1, 6))


def test_parts_from_another_process_are_compacted_but_not_deleted(spark, folder):
    log = DeltaLog(folder, "id long", fan_in=3)
    with mock.patch.dict(folders._PROCESS_OWNED_FOLDERS):
        log.append(create_range_df(spark, 0), 0)
    existing_files = data_files(folder)
    for batch_id in range(1, 5):
        log.append(create_range_df(spark, batch_id), batch_id)
    assert existing_files < data_files(folder) and existing_files.isdisjoint(
        set().union(*map(data_files, log.parts()))
    )
    assert_same_rows(log.read(), create_range_df(spark, 0, 5))


def test_commit_log_tracks_latest_version_and_rejects_conflicting_commits(folder):
    commit_log = CommitLog(folder)
    for version in range(20):
        assert (
            commit_log.last() == version
            and commit_log.add({"follows": version}, after=version) == version + 1
        )
    with pytest.raises(FileExistsError):
        commit_log.add({"follows": "too late"}, after=19)
    with pytest.raises(LookupError):
        commit_log.read(21)
    assert (commit_log.read(0), commit_log.read(20)) == ({}, {"follows": 19})
