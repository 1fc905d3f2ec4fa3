"""Test every plan with an exact result against its reference SQL, on recorded and much dirtier synthetic data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wickmill.plans import (
    audits_sql,
    bars_sql,
    ingest,
    ingest_sql,
    loading_sql,
    research_sql,
    streams_sql,
)
from wickmill.plans.catalogue import PLANS

SQL = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        bars_sql,
        loading_sql,
        streams_sql,
        audits_sql,
        research_sql,
    )
    for name in PLANS
    if hasattr(module, name.upper())
}


def verify(spark, name: str, data_dir: str, expect_rows: bool) -> None:
    result = PLANS[name](spark, data_dir)
    if expect_rows:
        assert assert_matches_sql(result, data_dir, SQL[name]) > 0
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def verified(request, spark):
    """Verify the selected cases in a thread pool, since one plan leaves most cores idle on tables this small."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if "verified" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            verify, spark, name, request.getfixturevalue(tables), tables != "empty"
        )
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["recorded", "awkward"])
@pytest.mark.parametrize("name", SQL)
def test_plan_matches_reference_sql(verified, name, tables):
    verified[name, tables].result()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", PLANS)
def test_empty_input_returns_empty_result(verified, name, tables):
    verified[name, tables].result()


def test_quarantine_contains_exactly_the_rejected_payloads(spark, data_dir):
    quarantine_df = ingest.quarantine_payloads(spark, data_dir)
    assert quarantine_df.filter("coalesce(reason, '') = ''").isEmpty()
    assert (
        assert_matches_sql(
            quarantine_df.drop("reason"), data_dir, ingest_sql.REJECTED_PAYLOADS
        )
        > 0
    )
