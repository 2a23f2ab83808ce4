"""Hand-computed results of every report on the small fixture model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fixture import SALES, golden_model
from grossnet.functions.fiscal import fiscal_year
from grossnet.operators import growth, rankings, reports, waterfall
from grossnet.plans.sql_views import register_sql_views


@pytest.fixture(scope="module")
def m(spark):
    return golden_model(spark)


@pytest.fixture(scope="module")
def w(m):
    return waterfall.waterfall(m)


def by_sale(rows):
    """Map waterfall rows back to the fixture's sale labels by their key."""
    label = {(d, c, p): k for k, (d, c, p, *_rest) in SALES.items()}
    return {label[(r.date, r.customer_code, r.product_code)]: r for r in rows}


def test_fiscal_year_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 8, 31),), (dt.date(2020, 9, 1),), (dt.date(2020, 10, 31),), (None,)],
        "d date",
    )
    assert [r.y for r in df.select(fiscal_year("d").alias("y")).collect()] == [2020, 2021, 2021, None]


def test_waterfall_rounds_at_each_stage(w):
    rows = by_sale(w.collect())
    assert set(rows) == {1, 2, 3, 4, 5, 8, 9, 10, 11, 12}
    expected = {
        1: (2020, "1000000.00", "800000.00", "720000.00"),
        2: (2021, "30.02", "22.52", "19.71"),
        3: (2021, "4000000.00", "3000000.00", "2400000.00"),
        4: (2021, "1000510.01", "900459.01", "810413.11"),
        5: (2021, "1500020.00", "1200016.00", "1080014.40"),
        8: (2021, "10000000.00", "10000000.00", "10000000.00"),
        9: (2021, "10002000.00", "10002000.00", "10002000.00"),
        10: (2021, "1005000.00", "1005000.00", "1005000.00"),
        11: (2019, "100.00", "100.00", "100.00"),
        12: (2021, "20.00", "20.00", "20.00"),
    }
    for sale, (fy, gross, net_invoice, net) in expected.items():
        r = rows[sale]
        assert (r.fiscal_year, r.total_gross_price, r.net_invoice_sales, r.net_sales) == (
            fy,
            D(gross),
            D(net_invoice),
            D(net),
        ), sale
    assert rows[2].post_invoice_discounts == D("0.1250")


def test_stage_views_row_counts(m):
    assert waterfall.pre_invoice_lines(m).count() == 11
    assert waterfall.sales_preinv_discount(m).count() == 11
    assert waterfall.sales_postinv_discount(m).count() == 10
    unit = {r.date: r for r in waterfall.unit_net_invoice(m).where(F.col("product_code") == "P1").where(F.col("date") == dt.date(2020, 9, 1)).collect()}
    assert {r.net_invoice_sales for r in waterfall.unit_net_invoice(m).where((F.col("date") == dt.date(2020, 9, 1)) & (F.col("product_code") == "P1")).collect()} == {D("7.50"), D("9.00")}
    assert unit


def test_find_customers_ignores_case(m):
    codes = sorted(r.customer_code for r in reports.find_customers(m, "%acme%", "india").collect())
    assert codes == [1, 2]


def test_customer_sales_all_years(m):
    assert reports.customer_sales(m, 1).count() == 3


def test_product_sales_report_uses_derived_year(m):
    rows = reports.product_sales_report(m, 1, 2021).collect()
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    assert sorted(r.gross_price_total for r in rows) == [D("30.02"), D("4000000.00")]


def test_monthly_gross_sales_rounds_once(m):
    rows = [(r.date, r.total_gross_price) for r in reports.monthly_gross_sales(m, "1,2").collect()]
    assert rows == [(dt.date(2020, 8, 1), D("1000000.00")), (dt.date(2020, 9, 1), D("5000540.02"))]


def test_monthly_gross_sales_tokens_are_not_trimmed(m):
    rows = [(r.date, r.total_gross_price) for r in reports.monthly_gross_sales(m, "1, 2").collect()]
    assert rows == [(dt.date(2020, 8, 1), D("1000000.00")), (dt.date(2020, 9, 1), D("4000030.02"))]
    assert reports.monthly_gross_sales(m, "").count() == 0
    assert reports.monthly_gross_sales(m, None).count() == 0
    assert reports.parse_customer_codes("02,2,2, 3,-0,x") == [2]


def test_pre_invoice_report_and_lines(m):
    assert reports.pre_invoice_report(m, 2021).count() == 9


@pytest.mark.parametrize(
    "market,badge,qty",
    [("India", "Gold", 5000001), ("", "Gold", 5000001), ("Japan", "Silver", 5000000), ("Atlantis", "Silver", 0), (None, "Silver", 0)],
)
def test_market_badge(m, market, badge, qty):
    [row] = reports.market_badge(m, market, 2021).collect()
    assert (row.badge, row.total_qty) == (badge, qty)


def test_top_markets_ties_and_rounding(w):
    rows = [(r.market, r.net_sales_mln) for r in rankings.top_markets(w, 2021, 5).collect()]
    assert rows == [
        ("Japan", D("10.00")),
        ("Korea", D("10.00")),
        ("India", D("4.29")),
        ("Nepal", D("1.01")),
        ("France", D("0.00")),
    ]
    assert [(r.market, r.net_sales_mln) for r in rankings.top_markets(w, 2020, 5).collect()] == [
        ("India", D("0.72"))
    ]
    assert rankings.top_markets(w, 2021, 0).count() == 0
    with pytest.raises(ValueError):
        rankings.top_markets(w, 2021, -1)


def test_top_markets_per_region_keeps_ties(w):
    rows = {(r.region, r.market): (r.gross_sales_mln, r.rnk) for r in rankings.top_markets_per_region(w, 2021, 2).collect()}
    assert rows == {
        ("APAC", "Japan"): (D("10.00"), 1),
        ("APAC", "Korea"): (D("10.00"), 1),
        ("APAC", "India"): (D("6.50"), 2),
        ("EU", "France"): (D("0.00"), 1),
    }


def test_top_customers_and_products_merge_names(w):
    assert [(r.customer, r.net_sales_mln) for r in rankings.top_customers(w, "India", 2021, 5).collect()] == [
        ("Acme", D("3.21")),
        ("Bolt", D("1.08")),
    ]
    assert [(r.product, r.net_sales_mln) for r in rankings.top_products(w, "India", 2021, 5).collect()] == [
        ("Mouse", D("3.21")),
        ("Keyboard", D("1.08")),
    ]


def test_customer_region_share(w):
    rows = [(r.region, r.customer, r.net_sales_mln, r.pct_share_region) for r in rankings.customer_region_share(w, 2021).collect()]
    assert rows == [
        ("APAC", "Acme", D("13.21"), D("52.21")),
        ("APAC", "Cove", D("10.00"), D("39.53")),
        ("APAC", "Bolt", D("1.08"), D("4.27")),
        ("APAC", "Dune", D("1.01"), D("3.99")),
        ("EU", "Echo", D("0.00"), None),
    ]


def test_top_products_per_division(w):
    rows = {(r.division, r.product): (r.total_qty, r.rnk) for r in rankings.top_products_per_division(w, 2021, 1).collect()}
    assert rows == {
        ("Input", "Keyboard"): (300004, 1),
        ("Input", "Mouse"): (300004, 1),
        ("Storage", "Drive"): (10503510, 1),
    }
    unique = {(r.division, r.rnk): r.product for r in rankings.top_products_per_division_unique(w, 2021, 1).collect()}
    assert unique == {("Input", 1): "Keyboard", ("Storage", 1): "Drive"}


def test_market_yoy_growth(w):
    found = growth.market_yoy_growth(w).collect()
    rows = {(r.market, r.fiscal_year): (r.net_sales_mln, r.prev_year_sales, r.yoy_growth_pct) for r in found}
    assert len(rows) == 7
    order = [(r.market or "", r.fiscal_year) for r in found]
    assert order == sorted(order)
    assert rows[("India", 2021)] == (D("4.29"), D("0.72"), D("495.83"))
    assert rows[("France", 2021)] == (D("0.00"), D("0.00"), None)
    others = [v for k, v in rows.items() if k not in {("India", 2021), ("France", 2021)}]
    assert all(prev is None and g is None for _, prev, g in others)


def test_customers_that_fell_two_years_running(spark):
    years = {1: (900, 600, 300), 2: (900, 600, 600), 3: (300, 600, 900), 4: (None, 600, 300)}
    rows = [(c, f"name {c}", "India", 2019 + k, D(v)) for c, vs in years.items() for k, v in enumerate(vs) if v]
    w = spark.createDataFrame(rows, "customer_code long, customer string, market string, fiscal_year int, net_sales decimal(18,2)")
    [r] = growth.customer_churn_risk(w, 2021).collect()
    assert (r.customer_code, r.customer, r.decline, r.decline_pct) == (1, "name 1", D("600.00"), D("66.67"))


def test_sql_views_equal_dataframes(spark, m, w):
    register_sql_views(spark, m)
    by_sql = spark.sql("SELECT * FROM net_sales").collect()
    by_df = waterfall.net_sales(m).collect()
    assert sorted(map(tuple, by_sql)) == sorted(map(tuple, by_df))
    years = {r.y for r in spark.sql("SELECT get_fiscal_year(date) AS y FROM fact_sales_monthly").collect()}
    assert years == {2019, 2020, 2021}
