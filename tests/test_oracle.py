"""Each report job equals its DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from tests.conftest import as_multiset, duck_rows
from tripgrid.plans import reports
from tripgrid.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    got = as_multiset(getattr(reports, name)(spark, tables_dir).collect())
    want = as_multiset(duck_rows(tables_dir, ORACLE_SQL[name]))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def test_flagship_in_a_week_with_trips(spark, data_dir):
    rows = reports.weekly_avg_by_region(spark, f"{data_dir}/sf0.1").collect()
    assert as_multiset(rows) == as_multiset(duck_rows(f"{data_dir}/sf0.1", ORACLE_SQL["weekly_avg_by_region"]))
    assert rows[0].count_trips > 0
