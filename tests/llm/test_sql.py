"""Test the reports that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from tests.llm.corpora import to_multiset, edge_case_rows, random_text, write_corpus
from wickmill.llm import queries, queries_sql


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    shared_line_rows = [
        (
            doc_id,
            f"{random_text(1, 12)}\n{random_text(doc_id or 0, 30)}\n{random_text(1, 12)}",
        )
        for doc_id in (None, 2, 3, 4, 5)
    ]
    items = [
        (10, random_text(1, 11)),
        (9, random_text(1, 3)),
        (None, random_text(9007, 40)),
        (8, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=shared_line_rows + edge_case_rows(),
        benchmark=items,
    )


@pytest.mark.parametrize("tables", ["recorded", "odd"])
@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.quality_rules, queries_sql.QUALITY_RULES),
        (queries.benchmark_search, queries_sql.BENCHMARK_SEARCH),
    ],
    ids=["lines", "contamination", "quality", "search"],
)
def test_report_matches_duckdb(request, spark, report, sql, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(sql)
        result_df = report(spark, data_dir)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())
