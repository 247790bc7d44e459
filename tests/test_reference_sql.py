"""Every job with reference SQL returns exactly the rows DuckDB computes from the feeds."""

import os

import pytest

from possum.plans import jobs, jobs_sql
from tests.compare import diff, duckdb_rows

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    rows = df.collect()
    cols, expected = duckdb_rows(sf_small, getattr(jobs_sql, f"{name.upper()}_SQL"))
    assert cols == df.columns
    assert rows or name in {"unsold_products", "manifest_for_day"}
    assert diff(rows, expected) == ""


@pytest.mark.parametrize("name", ["load_pos_tables", "quarantine_report", "check_primary_keys",
                                  "check_foreign_keys", "check_domains", "customer_lifetime_spend",
                                  "product_buyers_view", "pick_list"])
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    rows = getattr(jobs, name)(spark, odd).collect()
    _, expected = duckdb_rows(odd, getattr(jobs_sql, f"{name.upper()}_SQL"))
    assert diff(rows, expected) == ""
