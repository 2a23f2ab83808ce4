"""Spark SQL access: the six tables, the waterfall's stages and the reports, all by name.

After ``register_sql_views`` a session can run, for example::

    SELECT market, sum(net_sales) FROM net_sales WHERE fiscal_year = 2021 GROUP BY market
    SELECT * FROM get_top_n_market(2021, 5)

The views are the waterfall operators themselves, registered as temporary
views, so SQL users get their plans and a filter reaches the Parquet scans. The
reports are SQL table functions over the views. All objects belong to the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from grossnet.operators import waterfall
from grossnet.operators.reports import BADGE_THRESHOLD, DEFAULT_MARKET
from grossnet.sources.model import SalesModel

VIEWS = {
    "sales_preinv_discount": waterfall.sales_preinv_discount,
    "sales_postinv_discount": waterfall.sales_postinv_discount,
    "net_sales": waterfall.net_sales,
}


def _top_by_net_sales(name: str, item: str, source: str, in_market: bool) -> str:
    """A function that lists the largest ``item`` names by net sales in millions; ties go to the name."""
    arguments = "wanted_market STRING, " * in_market + "wanted_year INT, n INT"
    only = "AND lower(market) = lower(wanted_market)" * in_market
    return f"""
    CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments})
    RETURNS TABLE({item} STRING, net_sales_mln DECIMAL(18,2))
    RETURN SELECT {item}, net_sales_mln FROM (
        SELECT *, row_number() OVER (ORDER BY net_sales_mln DESC NULLS LAST, {item} NULLS FIRST) AS place
        FROM (SELECT {item}, CAST(round(sum(net_sales) / 1000000BD, 2) AS DECIMAL(18,2)) AS net_sales_mln
              FROM {source} WHERE fiscal_year = wanted_year {only} GROUP BY {item}))
    WHERE place <= n
    """


FUNCTIONS = {
    "get_fiscal_year": """
    CREATE OR REPLACE TEMPORARY FUNCTION get_fiscal_year(day DATE) RETURNS INT
    RETURN year(add_months(day, 4))
    """,
    "get_monthly_gross_sales_for_customer": """
    CREATE OR REPLACE TEMPORARY FUNCTION get_monthly_gross_sales_for_customer(codes STRING)
    RETURNS TABLE(date DATE, total_gross_price DECIMAL(18,2))
    RETURN SELECT s.date, CAST(round(sum(g.gross_price * s.sold_quantity), 2) AS DECIMAL(18,2))
    FROM fact_sales_monthly s JOIN fact_gross_price g
      ON g.product_code = s.product_code AND g.fiscal_year = year(add_months(s.date, 4))
    WHERE array_contains(split(codes, ','), CAST(s.customer_code AS STRING))
    GROUP BY s.date
    """,
    "get_market_badge": f"""
    CREATE OR REPLACE TEMPORARY FUNCTION get_market_badge(wanted_market STRING, wanted_year INT)
    RETURNS TABLE(market STRING, fiscal_year INT, total_qty BIGINT, badge STRING)
    RETURN SELECT if(wanted_market = '', '{DEFAULT_MARKET}', wanted_market), wanted_year, units,
                  if(units > {BADGE_THRESHOLD}, 'Gold', 'Silver')
    FROM (SELECT CAST(coalesce(sum(s.sold_quantity), 0) AS BIGINT) AS units
          FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
          WHERE lower(c.market) = lower(if(wanted_market = '', '{DEFAULT_MARKET}', wanted_market))
            AND s.date >= make_date(wanted_year - 1, 9, 1) AND s.date < make_date(wanted_year, 9, 1))
    """,
    "get_top_n_market": _top_by_net_sales("get_top_n_market", "market", "net_sales", False),
    "get_top_n_customer_by_sales": _top_by_net_sales(
        "get_top_n_customer_by_sales",
        "customer",
        "(SELECT w.*, c.customer FROM net_sales w JOIN dim_customer c ON c.customer_code = w.customer_code)",
        True,
    ),
    "get_top_n_product_by_sales": _top_by_net_sales("get_top_n_product_by_sales", "product", "net_sales", True),
}


def register_sql_views(spark: SparkSession, m: SalesModel) -> list[str]:
    """Register the tables, views and functions; return their names."""
    for name, df in m.tables().items():
        df.createOrReplaceTempView(name)
    for name, view in VIEWS.items():
        view(m).createOrReplaceTempView(name)
    for statement in FUNCTIONS.values():
        spark.sql(statement)
    return [*m.tables(), *VIEWS, *FUNCTIONS]
