"""Sales and deductions are shuffled once to their cells, and never again for a master that is too large to broadcast."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from grossnet.operators import impact, missed, restatements, revisions, waterfall
from grossnet.plans import budget, standard
from grossnet.sources.model import SCHEMAS, load_model, load_restatements

DAY, RATE = date(2020, 10, 1), Decimal("0.1000")
TABLES = {
    "dim_customer": [(c, f"c{c}", "Store", "Direct", "India", "APAC") for c in range(6)],
    "dim_product": [(f"p{p}", "D", "S", "C", f"P{p}", "V") for p in range(6)],
    "fact_sales_monthly": [(DAY, f"p{p}", c, 10, 2021) for c in range(6) for p in range(6)],
    "fact_gross_price": [(f"p{p}", y, Decimal(2)) for p in range(6) for y in (2021, 2022)],
    "fact_pre_invoice_deductions": [(c, 2021, RATE) for c in range(6)],
    "fact_post_invoice_deductions": [(c, f"p{p}", DAY, RATE, RATE) for c in range(6) for p in range(6)],
    "sales_restatements": [(1, DAY, 1, "p1", 20, "U", datetime(2020, 12, 1), "f"), (2, DAY, 2, "p2", None, "D", datetime(2020, 12, 1), "f")],
}
REPORTS = {
    "corrected sales": lambda s, b: waterfall.net_sales(load_model(s, b).with_sales(restatements.sales_versions(load_model(s, b).sales, load_restatements(s, b)).where("restated"))),
    "net_sales_missed_by_reports": lambda s, b: missed.net_sales_missed_by_reports(load_model(s, b)),
    "customer_value_segments": lambda s, b: waterfall.waterfall(load_model(s, b)).groupBy("customer_code", "customer", "market").count(),
    "budget_next_fiscal_year": lambda s, b: budget.yearly_units(load_model(s, b), 2022),
    "market_trend_breaks": standard.market_trend_breaks,
    "monthly_net_sales_by_market": standard.monthly_net_sales_by_market,
    "rolling_12_month_net_sales_by_market": standard.rolling_12_month_net_sales_by_market,
    "ytd_net_sales_by_market": standard.ytd_net_sales_by_market,
    "net_sales_revision_history": lambda s, b: revisions.net_sales_revision_history(load_model(s, b), load_restatements(s, b)),
    "market_share_of_region": standard.market_share_of_region,
    "customer_yoy_growth": standard.customer_yoy_growth,
    "forecast_market_net_sales": standard.forecast_market_net_sales,
    "market_rank_by_year": standard.market_rank_by_year,
    "pnl_by_market_year": standard.pnl_by_market_year,
    "net_sales": lambda s, b: waterfall.net_sales(load_model(s, b), [2021]),
    "restatement_impact_on_net_sales": lambda s, b: impact.restatement_impact_on_net_sales(load_model(s, b), load_restatements(s, b)),
    "sales_postinv_discount": standard.sales_postinv_discount,
    "net_sales_bridge": standard.net_sales_bridge,
    "quarterly_net_sales_by_region": standard.quarterly_net_sales_by_region,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.fixture
def large_masters(spark):
    """No table is small enough to broadcast."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, v in before.items():
        spark.conf.unset(n) if v is None else spark.conf.set(n, v)


@pytest.mark.parametrize("name", REPORTS)
def test_sales_are_not_shuffled_for_a_master(spark, tables, large_masters, name):
    report = REPORTS[name](spark, tables)
    plan = report._jdf.queryExecution().executedPlan().toString()
    # A join on the code and the year alone would deal all sales anew.
    assert not re.search(r"Join \[(customer|product)_code#\w+, fiscal_year#", plan)
    assert "shufflepartitionidpassthrough" in plan


def test_sums_of_a_product_are_shuffled_once(spark, tables, large_masters):
    found = budget.yearly_units(load_model(spark, tables), 2022)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_code" in plan
    assert "hashpartitioning(market" not in plan
    # Six customers of one market buy 10 units each.
    assert sorted((r.product_code, r.units) for r in found.where("month = '2021-10-01'").collect()) == [(f"p{p}", [60]) for p in range(6)]


def test_years_of_a_product_meet_after_one_shuffle(spark, tables, large_masters):
    plan = standard.net_sales_bridge(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_code" in plan
    assert not re.search(r"hashpartitioning\([^)]*market#\d+, product_code", plan)


def test_every_sale_meets_its_masters(spark, tables, large_masters):
    rows = waterfall.net_sales(load_model(spark, tables)).collect()
    assert len(rows) == 36
    # 10 units at 2.00, less 10 % and then 20 %
    assert {r.net_sales for r in rows} == {Decimal("14.40")}
