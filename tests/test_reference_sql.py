"""Every standard run equals its reference SQL, run by DuckDB over the same tables.

Two table sets are used: the regular sample at scale 0.01 and a small copy with
nulls, repeated rows and repeated keys. Rows are compared as multisets of exact
values, so order, rounding and null handling must all agree.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, same_order
from conftest import data_dir, duckdb_rows
from grossnet.plans import standard, standard_sql

NAMES = sorted(
    n.removesuffix("_SQL").lower()
    for n in dir(standard_sql)
    if n.endswith("_SQL") and hasattr(standard, n.removesuffix("_SQL").lower())
)

# Runs that define an order must also return their rows in it.
ORDERED = {
    "monthly_gross_sales",
    "pareto_customers",
    "top_customers",
    "top_markets",
    "top_products",
}


def odd_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, "odd")):
        pytest.skip("no odd table set under TEST_DATA_DIR")
    return os.path.join(root, "odd")


@pytest.mark.parametrize("name", NAMES)
def test_sample_tables(spark, name):
    base = data_dir("sf0.01")
    _check(spark, base, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, name):
    _check(spark, odd_dir(), name)


def _check(spark, base, name):
    rows = getattr(standard, name)(spark, base).collect()
    ref = duckdb_rows(base, getattr(standard_sql, name.upper() + "_SQL"))
    problem = diff(rows, ref)
    assert not problem, problem
    if name in ORDERED:
        assert same_order(rows, ref), f"{name} returns its rows out of order"
