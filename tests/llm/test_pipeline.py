"""Tests for the corpus pipeline and for behavior common to all reports."""

import inspect

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    sha256,
    with_conflicting_columns,
    write_corpus,
)
from wickmill.llm import queries

REPORTS = [
    report
    for _, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__
    and "data_dir" in inspect.signature(report).parameters
]


def test_pipeline_matches_brute_force(spark, recorded):
    passing_ids = {
        row.doc_id
        for row in queries.quality_rules(spark, recorded).filter("kept").collect()
    }
    filtered = [row for row in read_rows(recorded) if row[0] in passing_ids]
    line_deduped = [
        (row[0], "\n".join(kept_lines))
        for row, kept_lines in zip(filtered, brute_force.deduplicate_lines(filtered))
    ]
    doc_deduped = [
        row
        for row, component_id in zip(
            line_deduped, brute_force.component_ids(line_deduped)
        )
        if row[0] == component_id
    ]
    overlaps = brute_force.find_overlaps(doc_deduped, read_rows(recorded, "benchmark"))
    decontaminated = [
        row for row, (_, hits, _) in zip(doc_deduped, overlaps) if not hits
    ]
    assert (
        len(read_rows(recorded))
        > len(filtered)
        > len(doc_deduped)
        > len(decontaminated)
        and line_deduped != filtered
    )
    result = corpus_pipeline.run(spark, recorded)
    assert to_multiset(result.select("doc_id", "decoded_sha256")) == to_multiset(
        (doc_id, sha256(text)) for doc_id, text in decontaminated
    )


@pytest.mark.parametrize(
    ("stage", "rows_left"), list(zip(corpus_pipeline.STAGES, [7, 13, 9, 12, 13]))
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, stage, rows_left
):
    docs = with_conflicting_columns(create_text_df(spark, edge_case_rows()))
    result = stage[1](
        spark, docs, write_corpus(tmp_path, benchmark=[(1, random_text(9010, 12))])
    )
    assert len(result.collect()) == rows_left
    assert result.dtypes == docs.dtypes or stage == corpus_pipeline.STAGES[-1]


def test_line_dedup_updates_n_chars(spark, recorded):
    docs = spark.read.parquet(f"{recorded}/documents.parquet")
    deduped_df = corpus_pipeline.line_dedup(spark, docs, recorded)
    assert (
        deduped_df.dtypes == docs.dtypes
        and deduped_df.filter("n_chars != length(text)").isEmpty()
    )


def test_line_dedup_passes_through_non_numeric_n_chars(spark):
    docs = create_text_df(spark, [(1, "a")]).selectExpr("*", "array(7) AS n_chars")
    assert to_multiset(corpus_pipeline.line_dedup(spark, docs, "")) == to_multiset(docs)


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []
