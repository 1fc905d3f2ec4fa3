"""Test task retries by injecting failures after a task has produced partial output."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tests.llm.corpora import to_multiset
from wickmill import scratch
from wickmill.llm import queries


@pytest.fixture
def quiet(spark):
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")


def fail_first_attempts(monkeypatch, retries):
    """Make some tasks of every mapInArrow call and intermediate table write fail once, after their first batch."""
    map_in_arrow = DataFrame.mapInArrow
    write_table = scratch.write_table

    def flaky_map_in_arrow(df, func, schema):
        def flaky_func(batches):
            task = TaskContext.get()
            retries.add(task.attemptNumber())
            for batch in func(batches):
                yield batch
                if task.attemptNumber() == 0 and task.partitionId() % 4 == 0:
                    raise OSError("made-up failure")

        return map_in_arrow(df, flaky_func, schema)

    def flaky_write_table(df, folder):
        return write_table(flaky_map_in_arrow(df, iter, df.schema.toNullable()), folder)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    monkeypatch.setattr(scratch, "write_table", flaky_write_table)


@pytest.mark.parametrize(
    "report", [corpus_pipeline.run, queries.packed_shards, queries.repeated_bytes]
)
def test_task_retries_do_not_change_results(
    spark, recorded, monkeypatch, quiet, report
):
    expected = to_multiset(report(spark, recorded))
    retries = spark.sparkContext.accumulator(0)
    fail_first_attempts(monkeypatch, retries)
    assert to_multiset(report(spark, recorded)) == expected
    assert retries.value > 0
