"""Reference SQL of the standard runs, in the DuckDB dialect.

Each constant states, over the raw tables registered as views under their
table names, what the standard run of the same name in ``standard`` returns.
The tests run both and compare. The SQL follows the report definitions
literally (joins, groups and windows as written), so it is an independent
statement of the result rather than a copy of the Spark plan.

DuckDB divides decimals as doubles, so millions are taken by multiplying with
an exact decimal literal and percentages are computed on integers; both round
half away from zero like the Spark operators.
"""

from __future__ import annotations


def _fy(date: str) -> str:
    return f"CAST(year({date} + INTERVAL 4 MONTH) AS INTEGER)"


def _mln(total: str) -> str:
    return f"CAST(round(sum({total}) * 0.000001, 2) AS DECIMAL(18,2))"


def _pct(a: str, b: str, scale: int = 2) -> str:
    f = 10**scale
    ia = f"CAST(abs({a}) * {f} AS HUGEINT)"
    ib = f"CAST(abs({b}) * {f} AS HUGEINT)"
    return (
        f"CAST(CAST(sign({a}) * sign({b}) * (({ia} * 20000 + {ib}) // NULLIF(2 * {ib}, 0))"
        f" AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"
    )


# The waterfall over stored fiscal years, with every dimension attribute: view ``w``.
WATERFALL_CTE = """
ns AS (
  SELECT s.date, s.fiscal_year, s.product_code, s.customer_code, s.sold_quantity,
         p.product, p.variant, p.division, p.segment, p.category, c.customer, c.market, c.region, c.channel, c.platform,
         g.gross_price, pre.pre_invoice_discount_pct,
         CAST(round(s.sold_quantity * g.gross_price, 2) AS DECIMAL(18,2)) AS total_gross_price,
         CAST(pd.discounts_pct + pd.other_deductions_pct AS DECIMAL(6,4)) AS post_invoice_discounts
  FROM fact_sales_monthly s
  JOIN dim_product p ON p.product_code = s.product_code
  JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
  JOIN fact_pre_invoice_deductions pre
    ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
  JOIN dim_customer c ON c.customer_code = s.customer_code
  JOIN fact_post_invoice_deductions pd
    ON pd.customer_code = s.customer_code AND pd.product_code = s.product_code AND pd.date = s.date
),
ni AS (
  SELECT *, CAST(round(total_gross_price * (1 - pre_invoice_discount_pct), 2) AS DECIMAL(18,2))
            AS net_invoice_sales
  FROM ns
),
w AS (
  SELECT *, CAST(round(net_invoice_sales * (1 - post_invoice_discounts), 2) AS DECIMAL(18,2))
            AS net_sales
  FROM ni
)
"""

_PREINV_COLS = (
    "date, fiscal_year, product_code, customer_code, product, variant, gross_price, market, "
    "total_gross_price, pre_invoice_discount_pct"
)

FIND_CUSTOMERS_SQL = """
SELECT * FROM dim_customer
WHERE lower(customer) LIKE lower('%mart%') AND lower(market) = lower('india')
"""

CUSTOMER_SALES_SQL = "SELECT * FROM fact_sales_monthly WHERE customer_code = 70100001"

FISCAL_YEAR_OF_DATES_SQL = f"""
SELECT DISTINCT date, {_fy('date')} AS fiscal_year FROM fact_sales_monthly
"""

PRODUCT_SALES_REPORT_SQL = f"""
SELECT s.date, s.product_code, p.product, p.variant, g.gross_price,
       CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2)) AS gross_price_total,
       s.sold_quantity
FROM fact_sales_monthly s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = {_fy('s.date')}
WHERE s.customer_code = 70100001 AND {_fy('s.date')} = 2021
ORDER BY s.date
"""

MONTHLY_GROSS_SALES_SQL = f"""
SELECT s.date,
       CAST(round(sum(g.gross_price * s.sold_quantity), 2) AS DECIMAL(18,2)) AS total_gross_price
FROM fact_sales_monthly s
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = {_fy('s.date')}
WHERE s.customer_code IN (70100001, 70100002)
GROUP BY s.date
ORDER BY s.date
"""

PRE_INVOICE_REPORT_SQL = f"""
SELECT s.date, s.product_code, p.product, p.variant,
       CAST(round(s.sold_quantity * g.gross_price, 2) AS DECIMAL(18,2)) AS gross_price_total,
       pre.pre_invoice_discount_pct
FROM fact_sales_monthly s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = {_fy('s.date')}
JOIN fact_pre_invoice_deductions pre
  ON pre.customer_code = s.customer_code AND pre.fiscal_year = {_fy('s.date')}
WHERE {_fy('s.date')} = 2021
"""

_PRE_LINES = """
SELECT s.date, s.product_code, p.product, p.variant, g.gross_price,
       CAST(round(s.sold_quantity * g.gross_price, 2) AS DECIMAL(18,2)) AS total_gross_price,
       pre.pre_invoice_discount_pct
FROM fact_sales_monthly s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
JOIN fact_pre_invoice_deductions pre
  ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
"""

PRE_INVOICE_LINES_SQL = _PRE_LINES

UNIT_NET_INVOICE_SQL = f"""
WITH l AS ({_PRE_LINES})
SELECT *, CAST(round(gross_price * (1 - pre_invoice_discount_pct), 2) AS DECIMAL(18,2))
          AS net_invoice_sales
FROM l
"""

SALES_PREINV_DISCOUNT_SQL = f"""
SELECT s.date, s.fiscal_year, s.product_code, s.customer_code, p.product, p.variant,
       g.gross_price, c.market,
       CAST(round(s.sold_quantity * g.gross_price, 2) AS DECIMAL(18,2)) AS total_gross_price,
       pre.pre_invoice_discount_pct, s.sold_quantity
FROM fact_sales_monthly s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
JOIN fact_pre_invoice_deductions pre
  ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
JOIN dim_customer c ON c.customer_code = s.customer_code
"""

SALES_POSTINV_DISCOUNT_SQL = f"""
WITH {WATERFALL_CTE}
SELECT {_PREINV_COLS}, net_invoice_sales, post_invoice_discounts, sold_quantity FROM w
"""

NET_SALES_SQL = f"""
WITH {WATERFALL_CTE}
SELECT {_PREINV_COLS}, net_invoice_sales, post_invoice_discounts, net_sales, sold_quantity FROM w
"""

MARKET_BADGE_SQL = f"""
SELECT 'India' AS market, CAST(2021 AS INTEGER) AS fiscal_year,
       CAST(coalesce(sum(s.sold_quantity), 0) AS BIGINT) AS total_qty,
       CASE WHEN coalesce(sum(s.sold_quantity), 0) > 5000000 THEN 'Gold' ELSE 'Silver' END AS badge
FROM fact_sales_monthly s
JOIN dim_customer c ON c.customer_code = s.customer_code
WHERE lower(c.market) = lower('India') AND {_fy('s.date')} = 2021
"""

MARKET_BADGES_ALL_YEARS_SQL = f"""
SELECT c.market, {_fy('s.date')} AS fiscal_year,
       CAST(coalesce(sum(s.sold_quantity), 0) AS BIGINT) AS total_qty,
       CASE WHEN coalesce(sum(s.sold_quantity), 0) > 5000000 THEN 'Gold' ELSE 'Silver' END AS badge
FROM fact_sales_monthly s
JOIN dim_customer c ON c.customer_code = s.customer_code
GROUP BY c.market, {_fy('s.date')}
"""

TOP_MARKETS_SQL = f"""
WITH {WATERFALL_CTE}
SELECT market, {_mln('net_sales')} AS net_sales_mln
FROM w WHERE fiscal_year = 2021
GROUP BY market
ORDER BY net_sales_mln DESC NULLS LAST, market ASC NULLS FIRST
LIMIT 5
"""

TOP_MARKETS_PER_REGION_SQL = f"""
WITH {WATERFALL_CTE},
g AS (
  SELECT region, market, {_mln('total_gross_price')} AS gross_sales_mln
  FROM w WHERE fiscal_year = 2021 GROUP BY region, market
),
r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY gross_sales_mln DESC NULLS LAST)
                 AS INTEGER) AS rnk
  FROM g
)
SELECT market, region, gross_sales_mln, rnk FROM r WHERE rnk <= 2
"""

TOP_CUSTOMERS_SQL = f"""
WITH {WATERFALL_CTE}
SELECT customer, {_mln('net_sales')} AS net_sales_mln
FROM w WHERE fiscal_year = 2021 AND lower(market) = lower('India')
GROUP BY customer
ORDER BY net_sales_mln DESC NULLS LAST, customer ASC NULLS FIRST
LIMIT 5
"""

TOP_PRODUCTS_SQL = f"""
WITH {WATERFALL_CTE}
SELECT product, {_mln('net_sales')} AS net_sales_mln
FROM w WHERE fiscal_year = 2021 AND lower(market) = lower('India')
GROUP BY product
ORDER BY net_sales_mln DESC NULLS LAST, product ASC NULLS FIRST
LIMIT 5
"""

CUSTOMER_REGION_SHARE_SQL = f"""
WITH {WATERFALL_CTE},
c AS (
  SELECT region, customer, {_mln('net_sales')} AS net_sales_mln
  FROM w WHERE fiscal_year = 2021 GROUP BY region, customer
),
t AS (SELECT *, sum(net_sales_mln) OVER (PARTITION BY region) AS s FROM c)
SELECT customer, region, net_sales_mln, {_pct('net_sales_mln', 's')} AS pct_share_region
FROM t
ORDER BY region NULLS FIRST, net_sales_mln DESC NULLS LAST
"""

_UNITS = f"""
WITH {WATERFALL_CTE},
u AS (
  SELECT division, product, CAST(sum(sold_quantity) AS BIGINT) AS total_qty
  FROM w WHERE fiscal_year = 2021 GROUP BY division, product
)
"""

TOP_PRODUCTS_PER_DIVISION_SQL = f"""
{_UNITS},
r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY division ORDER BY total_qty DESC NULLS LAST)
                 AS INTEGER) AS rnk
  FROM u
)
SELECT product, division, total_qty, rnk FROM r WHERE rnk <= 3
"""

TOP_PRODUCTS_PER_DIVISION_UNIQUE_SQL = f"""
{_UNITS},
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY division
                                    ORDER BY total_qty DESC NULLS LAST, product ASC NULLS FIRST)
                 AS INTEGER) AS rnk
  FROM u
)
SELECT product, division, total_qty, rnk FROM r WHERE rnk <= 3
"""

PRODUCT_SHARE_OF_DIVISION_SQL = f"""
{_UNITS},
t AS (SELECT *, sum(total_qty) OVER (PARTITION BY division) AS d FROM u)
SELECT division, product, total_qty, {_pct('total_qty', 'd', 0)} AS pct_share_division FROM t
"""


def _yoy_sql(key: str) -> str:
    return f"""
WITH {WATERFALL_CTE},
y AS (SELECT {key}, fiscal_year, {_mln('net_sales')} AS net_sales_mln FROM w GROUP BY {key}, fiscal_year),
p AS (SELECT *, lag(net_sales_mln) OVER (PARTITION BY {key} ORDER BY fiscal_year) AS prev_year_sales FROM y)
SELECT {key}, fiscal_year, net_sales_mln, prev_year_sales,
       {_pct('net_sales_mln - prev_year_sales', 'prev_year_sales')} AS yoy_growth_pct
FROM p
ORDER BY {key} NULLS FIRST, fiscal_year
"""


MARKET_YOY_GROWTH_SQL = _yoy_sql("market")
CUSTOMER_YOY_GROWTH_SQL = _yoy_sql("customer")
PRODUCT_YOY_GROWTH_SQL = _yoy_sql("product")
REGION_YOY_GROWTH_SQL = _yoy_sql("region")

CUSTOMER_CHURN_RISK_SQL = f"""
WITH {WATERFALL_CTE},
latest AS (SELECT max(fiscal_year) AS y FROM fact_sales_monthly),
c AS (
  SELECT customer_code, any_value(customer) AS customer, any_value(market) AS market,
         CAST(sum(net_sales) FILTER (WHERE fiscal_year = (SELECT y FROM latest) - 2)
              AS DECIMAL(28,2)) AS y2,
         CAST(sum(net_sales) FILTER (WHERE fiscal_year = (SELECT y FROM latest) - 1)
              AS DECIMAL(28,2)) AS y1,
         CAST(sum(net_sales) FILTER (WHERE fiscal_year = (SELECT y FROM latest))
              AS DECIMAL(28,2)) AS y0
  FROM w GROUP BY customer_code
)
SELECT customer_code, customer, market, (SELECT y FROM latest) AS fiscal_year,
       y2 AS net_sales_two_years_before, y1 AS net_sales_year_before, y0 AS net_sales,
       CAST(y2 - y0 AS DECIMAL(28,2)) AS decline, {_pct('y2 - y0', 'y2')} AS decline_pct
FROM c WHERE y2 > y1 AND y1 > y0
"""

_PNL_LINES = """
       CAST(sum(total_gross_price) AS DECIMAL(28,2)) AS gross_sales,
       CAST(sum(total_gross_price - net_invoice_sales) AS DECIMAL(28,2)) AS pre_invoice_deductions,
       CAST(sum(net_invoice_sales) AS DECIMAL(28,2)) AS net_invoice_sales,
       CAST(sum(net_invoice_sales - net_sales) AS DECIMAL(28,2)) AS post_invoice_deductions,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales"""

PNL_BY_MARKET_YEAR_SQL = f"""
WITH {WATERFALL_CTE}
SELECT market, fiscal_year, {_PNL_LINES},
       CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity
FROM w GROUP BY market, fiscal_year
"""

PNL_BY_CUSTOMER_YEAR_SQL = f"""
WITH {WATERFALL_CTE}
SELECT customer_code, fiscal_year, any_value(customer) AS customer, any_value(market) AS market,
       {_PNL_LINES}
FROM w GROUP BY customer_code, fiscal_year
"""

PNL_BY_DIVISION_YEAR_SQL = f"""
WITH {WATERFALL_CTE}
SELECT division, fiscal_year, CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(sum(total_gross_price) AS DECIMAL(28,2)) AS gross_sales,
       CAST(sum(net_invoice_sales) AS DECIMAL(28,2)) AS net_invoice_sales,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
FROM w GROUP BY division, fiscal_year
"""

PNL_BY_SEGMENT_YEAR_SQL = f"""
WITH {WATERFALL_CTE}
SELECT division, segment, category, fiscal_year,
       CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity, {_PNL_LINES}
FROM w GROUP BY division, segment, category, fiscal_year
"""

GROSS_TO_NET_BY_YEAR_SQL = f"""
WITH {WATERFALL_CTE}
SELECT fiscal_year, count(*) AS waterfall_rows, CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity,
       {_mln('total_gross_price')} AS gross_sales_mln,
       {_mln('net_invoice_sales')} AS net_invoice_sales_mln,
       {_mln('net_sales')} AS net_sales_mln
FROM w GROUP BY fiscal_year
"""

MONTHLY_NET_SALES_BY_MARKET_SQL = f"""
WITH {WATERFALL_CTE}
SELECT market, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
FROM w GROUP BY ALL
"""

QUARTERLY_NET_SALES_BY_REGION_SQL = f"""
WITH {WATERFALL_CTE}
SELECT region, fiscal_year, CAST(((month(date) + 3) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       {_mln('net_sales')} AS net_sales_mln
FROM w GROUP BY ALL
"""

YTD_NET_SALES_BY_MARKET_SQL = f"""
WITH {WATERFALL_CTE},
m AS (
  SELECT market, fiscal_year, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
  FROM w GROUP BY ALL
)
SELECT *, CAST(sum(net_sales) OVER (PARTITION BY market, fiscal_year ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS DECIMAL(28,2)) AS ytd_net_sales
FROM m
"""

ROLLING_12_MONTH_NET_SALES_BY_MARKET_SQL = f"""
WITH {WATERFALL_CTE},
m AS (
  SELECT market, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
  FROM w GROUP BY ALL
),
n AS (SELECT *, year(month) * 12 + month(month) AS mno FROM m)
SELECT market, month, net_sales,
       CAST(sum(net_sales) OVER tw AS DECIMAL(28,2)) AS trailing_12m_net_sales,
       CAST(count(*) OVER tw AS INTEGER) AS months_with_sales
FROM n
WINDOW tw AS (PARTITION BY market ORDER BY mno RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

NET_SALES_BY_CHANNEL_PLATFORM_SQL = f"""
WITH {WATERFALL_CTE}
SELECT fiscal_year, channel, platform, count(DISTINCT customer_code) AS customers,
       {_mln('net_sales')} AS net_sales_mln
FROM w GROUP BY fiscal_year, channel, platform
"""

EFFECTIVE_DEDUCTION_BY_CUSTOMER_SQL = f"""
WITH {WATERFALL_CTE},
s AS (
  SELECT customer_code, fiscal_year,
         CAST(sum(total_gross_price) AS DECIMAL(28,2)) AS gross_sales,
         CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
  FROM w WHERE total_gross_price IS NOT NULL AND net_sales IS NOT NULL
  GROUP BY customer_code, fiscal_year
)
SELECT *, {_pct('gross_sales - net_sales', 'gross_sales')} AS deduction_pct FROM s
"""

MARKET_SHARE_OF_REGION_SQL = f"""
WITH {WATERFALL_CTE},
m AS (
  SELECT fiscal_year, region, market, {_mln('net_sales')} AS net_sales_mln
  FROM w GROUP BY fiscal_year, region, market
),
t AS (SELECT *, sum(net_sales_mln) OVER (PARTITION BY fiscal_year, region) AS s FROM m)
SELECT fiscal_year, region, market, net_sales_mln, {_pct('net_sales_mln', 's')} AS pct_share_region
FROM t
"""

CUSTOMER_SHARE_OF_MARKET_SQL = f"""
WITH {WATERFALL_CTE},
m AS (
  SELECT market, customer, {_mln('net_sales')} AS net_sales_mln
  FROM w WHERE fiscal_year = 2021 GROUP BY market, customer
),
t AS (SELECT *, sum(net_sales_mln) OVER (PARTITION BY market) AS s FROM m)
SELECT market, customer, net_sales_mln, {_pct('net_sales_mln', 's')} AS pct_share_market FROM t
"""

MARKET_RANK_BY_YEAR_SQL = f"""
WITH {WATERFALL_CTE},
m AS (SELECT fiscal_year, market, {_mln('net_sales')} AS net_sales_mln FROM w GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY fiscal_year ORDER BY net_sales_mln DESC NULLS LAST)
               AS INTEGER) AS rnk
FROM m
"""


def _top_every_market_sql(name: str) -> str:
    return f"""
WITH {WATERFALL_CTE},
m AS (
  SELECT market, {name}, {_mln('net_sales')} AS net_sales_mln
  FROM w WHERE fiscal_year = 2021 GROUP BY market, {name}
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY market
                                    ORDER BY net_sales_mln DESC NULLS LAST, {name} ASC NULLS FIRST)
                 AS INTEGER) AS rnk
  FROM m
)
SELECT market, rnk, {name}, net_sales_mln FROM r WHERE rnk <= 5
"""


TOP_CUSTOMERS_EVERY_MARKET_SQL = _top_every_market_sql("customer")
TOP_PRODUCTS_EVERY_MARKET_SQL = _top_every_market_sql("product")

PARETO_CUSTOMERS_SQL = f"""
WITH {WATERFALL_CTE},
g AS (
  SELECT customer, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
  FROM w WHERE fiscal_year = 2021 GROUP BY customer HAVING sum(net_sales) IS NOT NULL
),
o AS (
  SELECT *,
         row_number() OVER (ORDER BY net_sales DESC, customer ASC NULLS FIRST) AS pos,
         sum(net_sales) OVER (ORDER BY net_sales DESC, customer ASC NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(net_sales) OVER () AS t
  FROM g
)
SELECT CAST(pos AS INTEGER) AS position, customer, net_sales,
       CAST(cum AS DECIMAL(28,2)) AS cum_net_sales, {_pct('cum', 't')} AS cum_pct
FROM o
WHERE t > 0 AND cum - net_sales < 0.8 * t
ORDER BY pos
"""

NEW_AND_LOST_CUSTOMERS_SQL = f"""
WITH j AS (
  SELECT c.market, {_fy('s.date')} AS fy, s.customer_code, s.sold_quantity
  FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
),
span AS (SELECT min(fy) AS lo, max(fy) AS hi FROM j),
act AS (SELECT DISTINCT market, fy, customer_code FROM j WHERE sold_quantity > 0),
x AS (
  SELECT market, fy, customer_code, 1 AS cur, 0 AS prev FROM act
  UNION ALL
  SELECT market, fy + 1, customer_code, 0, 1 FROM act
),
y AS (SELECT market, fy, customer_code, max(cur) AS cur, max(prev) AS prev FROM x GROUP BY ALL),
z AS (
  SELECT market, CAST(fy AS INTEGER) AS fiscal_year,
         CAST(sum(cur) AS BIGINT) AS active_customers,
         CAST(sum(CASE WHEN cur = 1 AND prev = 0 THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
         CAST(sum(CASE WHEN prev = 1 AND cur = 0 THEN 1 ELSE 0 END) AS BIGINT) AS lost_customers
  FROM y, span WHERE fy BETWEEN lo AND hi
  GROUP BY market, fy
)
SELECT * FROM z WHERE active_customers > 0 OR lost_customers > 0
"""

DROPPED_SALES_SQL = """
SELECT s.*,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = s.product_code)
      THEN 'unknown_product'
    WHEN NOT EXISTS (SELECT 1 FROM fact_gross_price g
                     WHERE g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year)
      THEN 'no_price'
    WHEN NOT EXISTS (SELECT 1 FROM fact_pre_invoice_deductions pre
                     WHERE pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year)
      THEN 'no_pre_invoice_rate'
    WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_code = s.customer_code)
      THEN 'unknown_customer'
    WHEN NOT EXISTS (SELECT 1 FROM fact_post_invoice_deductions pd
                     WHERE pd.customer_code = s.customer_code AND pd.product_code = s.product_code
                       AND pd.date = s.date)
      THEN 'no_post_invoice_row'
  END AS reason
FROM fact_sales_monthly s
WHERE reason IS NOT NULL
"""

ORPHAN_POST_DEDUCTIONS_SQL = """
SELECT pd.* FROM fact_post_invoice_deductions pd
WHERE NOT EXISTS (SELECT 1 FROM fact_sales_monthly s
                  WHERE s.customer_code = pd.customer_code AND s.product_code = pd.product_code
                    AND s.date = pd.date)
"""

PRICE_COVERAGE_GAPS_SQL = """
SELECT s.product_code, s.fiscal_year, count(*) AS sales_rows,
       CAST(sum(s.sold_quantity) AS BIGINT) AS sold_quantity
FROM fact_sales_monthly s
WHERE NOT EXISTS (SELECT 1 FROM fact_gross_price g
                  WHERE g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year)
GROUP BY s.product_code, s.fiscal_year
"""

QUANTITY_OUTLIERS_SQL = """
WITH usual AS (
  SELECT customer_code, product_code, median(sold_quantity) AS med
  FROM fact_sales_monthly WHERE sold_quantity > 0 GROUP BY customer_code, product_code
)
SELECT s.date, s.customer_code, s.product_code, s.sold_quantity, s.fiscal_year,
       CAST(u.med AS DECIMAL(20,1)) AS usual_quantity,
       CAST((s.sold_quantity * 40 + CAST(u.med * 2 AS BIGINT)) // (CAST(u.med * 2 AS BIGINT) * 2)
            * 0.1 AS DECIMAL(21,1)) AS times_usual
FROM fact_sales_monthly s JOIN usual u USING (customer_code, product_code)
WHERE s.sold_quantity >= u.med * 100
"""

SALES_KEY_CONFLICTS_SQL = """
SELECT date, customer_code, product_code, count(*) AS versions
FROM (SELECT DISTINCT * FROM fact_sales_monthly)
GROUP BY date, customer_code, product_code
HAVING count(*) > 1
"""

FISCAL_YEAR_MISMATCHES_SQL = f"""
SELECT date, customer_code, product_code, fiscal_year AS stored_fiscal_year,
       {_fy('date')} AS derived_fiscal_year
FROM fact_sales_monthly
WHERE fiscal_year IS NULL OR fiscal_year <> {_fy('date')}
"""

DUPLICATE_SALES_ROWS_SQL = """
SELECT date, product_code, customer_code, sold_quantity, fiscal_year, count(*) AS copies
FROM fact_sales_monthly
GROUP BY ALL
HAVING count(*) >= 2
"""

CUSTOMER_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT customer, count(*) AS customer_codes,
         lower(regexp_replace(trim(nfc_normalize(customer)), '\\s+', ' ', 'g')) AS normalized_name
  FROM dim_customer WHERE customer IS NOT NULL GROUP BY customer
)
SELECT normalized_name, customer, customer_codes FROM n
WHERE normalized_name IN (SELECT normalized_name FROM n GROUP BY 1 HAVING count(*) >= 2)
"""

PRICE_CHANGE_BY_PRODUCT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM fact_gross_price)
SELECT a.product_code, a.fiscal_year, a.gross_price, b.gross_price AS prev_gross_price,
       {_pct('a.gross_price - b.gross_price', 'b.gross_price', 4)} AS change_pct
FROM d a LEFT JOIN d b ON b.product_code = a.product_code AND b.fiscal_year = a.fiscal_year - 1
"""

DISCOUNT_CHANGE_BY_CUSTOMER_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_pre_invoice_deductions)
SELECT a.customer_code, a.fiscal_year, a.pre_invoice_discount_pct,
       b.pre_invoice_discount_pct AS prev_discount_pct,
       CAST(a.pre_invoice_discount_pct - b.pre_invoice_discount_pct AS DECIMAL(6,4)) AS change
FROM d a LEFT JOIN d b ON b.customer_code = a.customer_code AND b.fiscal_year = a.fiscal_year - 1
"""

# Distinct changes with their normalized op and validity, and the winner of each sale key.
_CHANGES_CTE = """
c AS (
  SELECT DISTINCT change_id, date, customer_code, product_code, sold_quantity,
         upper(trim(op)) AS op_norm, changed_at
  FROM sales_restatements
),
v AS (
  SELECT *, (op_norm = 'D' OR (op_norm = 'U' AND sold_quantity IS NOT NULL)) AS valid FROM c
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, customer_code, product_code
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM v WHERE valid
  ) WHERE rn = 1
)
"""

RESTATEMENT_OUTCOMES_SQL = f"""
WITH {_CHANGES_CTE}
SELECT v.change_id, v.date, v.customer_code, v.product_code, v.op_norm,
       CASE WHEN NOT coalesce(v.valid, false) THEN 'invalid'
            WHEN v.change_id IN (SELECT change_id FROM win) THEN 'applied'
            ELSE 'superseded' END AS status
FROM v
"""

CORRECTED_SALES_SQL = f"""
WITH {_CHANGES_CTE},
base AS (SELECT DISTINCT * FROM fact_sales_monthly),
kept AS (
  SELECT b.* FROM base b
  WHERE NOT EXISTS (SELECT 1 FROM win
                    WHERE win.date = b.date AND win.customer_code = b.customer_code
                      AND win.product_code = b.product_code)
)
SELECT * FROM kept
UNION ALL
SELECT date, product_code, customer_code, sold_quantity, {_fy('date')} AS fiscal_year
FROM win WHERE op_norm = 'U'
"""

APPLY_SALES_RESTATEMENTS_SQL = CORRECTED_SALES_SQL
STREAM_SALES_RESTATEMENTS_SQL = CORRECTED_SALES_SQL

REFRESH_NET_SALES_INCREMENTAL_SQL = NET_SALES_SQL.replace(
    "WITH \n", f"WITH corrected AS ({CORRECTED_SALES_SQL}),\n", 1
).replace("FROM fact_sales_monthly s", "FROM corrected s")

STREAM_CORRECTED_UNITS_BY_MARKET_SQL = f"""
WITH corrected AS ({CORRECTED_SALES_SQL})
SELECT c.market, CAST(date_trunc('month', s.date) AS DATE) AS month,
       CAST(sum(s.sold_quantity) AS BIGINT) AS sold_quantity
FROM corrected s JOIN dim_customer c ON c.customer_code = s.customer_code
GROUP BY ALL
"""

RESTATEMENT_VOLUME_BY_WEEK_SQL = """
WITH c AS (
  SELECT DISTINCT change_id, date, sold_quantity, upper(trim(op)) AS op_norm,
         epoch_us(changed_at) AS at_us
  FROM sales_restatements
),
d AS (
  SELECT *, at_us // 86400000000 AS day_no,
         (at_us - epoch_us(CAST(date_trunc('month', date) AS TIMESTAMP))) // 86400000000 AS lag_days
  FROM c
)
SELECT make_timestamp((day_no - ((day_no + 3) % 7)) * 86400000000) AS week,
       count(*) AS changes,
       count(*) FILTER (WHERE op_norm = 'U' AND sold_quantity IS NOT NULL) AS upserts,
       count(*) FILTER (WHERE op_norm = 'D') AS deletes,
       count(*) FILTER (WHERE NOT (op_norm = 'D' OR (op_norm = 'U' AND sold_quantity IS NOT NULL))
                        OR op_norm IS NULL) AS invalid,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM d
GROUP BY 1
"""

STAMP_FISCAL_YEAR_SQL = f"""
SELECT date, product_code, customer_code, sold_quantity, {_fy('date')} AS fiscal_year
FROM fact_sales_monthly
"""

_ONCE = ", ".join(
    f"{t} AS (SELECT DISTINCT * FROM main.{t})"
    for t in (
        "dim_customer",
        "dim_product",
        "fact_sales_monthly",
        "fact_gross_price",
        "fact_pre_invoice_deductions",
        "fact_post_invoice_deductions",
        "fact_invoices",
    )
)

NET_SALES_BY_INVOICE_SQL = f"""
WITH {_ONCE},
lines AS (
  SELECT invoice_id, customer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS date,
         {_fy('invoice_date')} AS fiscal_year, unnest(lines) AS line
  FROM fact_invoices
),
sold AS (
  SELECT invoice_id, customer_code, date, fiscal_year, line.product_code AS product_code, line.quantity AS sold_quantity
  FROM lines WHERE line IS NOT NULL
),
{WATERFALL_CTE.replace("SELECT s.date", "SELECT s.invoice_id, s.date").replace("FROM fact_sales_monthly s", "FROM sold s")},
sums AS (
  SELECT invoice_id, count(*) AS net_lines, sum(total_gross_price) AS gross_sales, sum(net_sales) AS net_sales
  FROM w WHERE net_sales IS NOT NULL GROUP BY invoice_id
)
SELECT i.invoice_id, i.invoice_date, i.customer_code, upper(trim(i.currency)) AS currency,
       len(list_filter(i.lines, lambda x: x IS NOT NULL)) AS lines, coalesce(s.net_lines, 0) AS net_lines,
       CAST(s.gross_sales AS DECIMAL(28,2)) AS gross_sales, CAST(s.net_sales AS DECIMAL(28,2)) AS net_sales,
       CAST(round(CAST(s.net_sales AS DECIMAL(19,2)) * (
         SELECT max_by(r.units_per_base, r.valid_from) FROM fact_exchange_rates r
         WHERE r.currency = upper(trim(i.currency)) AND r.valid_from <= i.invoice_date
       ), 2) AS DECIMAL(28,2)) AS net_sales_local
FROM fact_invoices i LEFT JOIN sums s ON s.invoice_id = i.invoice_id
"""

_INVOICED_LINES = """
SELECT invoice_id, customer_code, month, line.product_code AS product_code, line.quantity AS quantity
FROM (
  SELECT invoice_id, customer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month, unnest(lines) AS line
  FROM (SELECT DISTINCT * FROM fact_invoices)
)
WHERE line.product_code IS NOT NULL
"""

RECONCILE_INVOICES_WITH_SALES_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, customer_code, product_code, sum(sold_quantity) AS units
  FROM (SELECT DISTINCT * FROM fact_sales_monthly) GROUP BY ALL
),
i AS (SELECT month, customer_code, product_code, sum(quantity) AS units FROM ({_INVOICED_LINES}) GROUP BY ALL),
d AS (
  SELECT month, customer_code, product_code, coalesce(s.units, 0) AS sales_units, coalesce(i.units, 0) AS invoiced_units
  FROM s FULL JOIN i USING (month, customer_code, product_code)
)
SELECT *, invoiced_units - sales_units AS difference FROM d
WHERE invoiced_units <> sales_units AND month IN (SELECT date_trunc('month', invoice_date) FROM fact_invoices)
"""

STREAM_INVOICES_TO_MONTHLY_SALES_SQL = f"""
SELECT month AS date, product_code, customer_code, sum(quantity) AS sold_quantity, {_fy('month')} AS fiscal_year
FROM ({_INVOICED_LINES}) GROUP BY ALL
"""

PRODUCTS_INVOICED_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT l.invoice_id, p.product
  FROM ({_INVOICED_LINES}) l JOIN dim_product p ON p.product_code = l.product_code WHERE l.quantity > 0
),
t AS (SELECT count(DISTINCT invoice_id) AS n FROM held),
names AS (SELECT product, count(*) AS n FROM held GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS invoices
  FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, invoices, CAST(invoices * t.n AS DOUBLE) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs, t, names a, names b
WHERE a.product = product_a AND b.product = product_b AND invoices * 1000 >= 5 * t.n
"""

NET_SALES_BY_MARKET_AT_SALE_SQL = f"""
WITH {WATERFALL_CTE},
h AS (SELECT DISTINCT * FROM dim_customer_history)
SELECT w.fiscal_year, h.market, h.region, CAST(sum(w.net_sales) AS DECIMAL(28,2)) AS net_sales
FROM w LEFT JOIN h ON h.customer_code = w.customer_code AND h.valid_from = (
  SELECT max(valid_from) FROM dim_customer_history x WHERE x.customer_code = w.customer_code AND x.valid_from <= w.date
)
GROUP BY ALL
"""

RESTATEMENT_IMPACT_ON_NET_SALES_SQL = f"""
WITH {_ONCE},
corrected AS ({CORRECTED_SALES_SQL}),
reported AS (
  WITH {WATERFALL_CTE} SELECT fiscal_year, market, sum(net_sales) AS n FROM w GROUP BY ALL
),
restated AS (
  WITH {WATERFALL_CTE.replace("FROM fact_sales_monthly s", "FROM corrected s")}
  SELECT fiscal_year, market, sum(net_sales) AS n FROM w GROUP BY ALL
),
both_sides AS (
  SELECT fiscal_year, market, n AS a, 0 AS b FROM reported UNION ALL SELECT fiscal_year, market, 0, n FROM restated
)
SELECT fiscal_year, market, CAST(coalesce(sum(a), 0) AS DECIMAL(28,2)) AS reported_net_sales,
       CAST(coalesce(sum(b), 0) AS DECIMAL(28,2)) AS restated_net_sales,
       CAST(coalesce(sum(b), 0) - coalesce(sum(a), 0) AS DECIMAL(28,2)) AS change
FROM both_sides GROUP BY fiscal_year, market
"""


def _share(amount: str, part: str, whole: str) -> str:
    cents, a, b = (f"CAST({x} AS HUGEINT)" for x in (f"{amount} * 100", part, whole))
    return f"CAST(sign({amount}) * ((abs({cents}) * {a} * 2 + {b}) // (2 * {b})) AS DECIMAL(28,0)) * 0.01"


NET_SALES_BRIDGE_SQL = f"""
WITH {WATERFALL_CTE},
y AS (
  SELECT market, product_code, fiscal_year, sum(sold_quantity) AS q, sum(total_gross_price) AS g, sum(net_sales) AS n
  FROM w WHERE net_sales IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT coalesce(c.market, p.market) AS market, coalesce(c.fiscal_year, p.fiscal_year + 1) AS fiscal_year,
         p.q AS q0, c.q AS q1, p.g AS g0, c.g AS g1, p.n AS n0, c.n AS n1,
         coalesce(p.q > 0 AND c.q > 0 AND p.g > 0 AND c.g > 0, false) AS goes_on
  FROM y c FULL JOIN y p ON c.market IS NOT DISTINCT FROM p.market AND c.product_code = p.product_code
       AND c.fiscal_year = p.fiscal_year + 1
),
scaled AS (
  SELECT *, CASE WHEN goes_on THEN {_share('n0', 'q1', 'q0')} END AS a,
         CASE WHEN goes_on THEN {_share('n0', 'g1 * 100', 'g0 * 100')} END AS b
  FROM pairs
)
SELECT market, fiscal_year, CAST(sum(n0) AS DECIMAL(28,2)) AS prev_net_sales,
       CAST(coalesce(sum(a - n0), 0) AS DECIMAL(28,2)) AS volume_effect,
       CAST(coalesce(sum(b - a), 0) AS DECIMAL(28,2)) AS price_effect,
       CAST(coalesce(sum(n1 - b), 0) AS DECIMAL(28,2)) AS deduction_effect,
       CAST(coalesce(sum(coalesce(n1, 0) - coalesce(n0, 0)) FILTER (NOT goes_on), 0) AS DECIMAL(28,2)) AS range_effect,
       CAST(sum(n1) AS DECIMAL(28,2)) AS net_sales
FROM scaled GROUP BY market, fiscal_year HAVING count(n0) > 0 AND count(n1) > 0
"""

DEDUCTION_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT DISTINCT d.date, d.customer_code, d.product_code, {_fy('d.date')} AS fiscal_year,
         CAST(d.discounts_pct + d.other_deductions_pct AS DECIMAL(6,4)) AS rate
  FROM fact_post_invoice_deductions d
  JOIN fact_sales_monthly s
    ON s.date = d.date AND s.customer_code = d.customer_code AND s.product_code = d.product_code
  WHERE d.discounts_pct + d.other_deductions_pct IS NOT NULL
),
u AS (
  SELECT customer_code, fiscal_year,
         CAST(CAST(round(2 * median(CAST(rate * 10000 AS INTEGER))) AS INTEGER) * 0.00005 AS DECIMAL(7,5)) AS usual_rate
  FROM r GROUP BY ALL
)
SELECT r.date, r.customer_code, r.product_code, r.fiscal_year, r.rate AS post_invoice_discounts, u.usual_rate
FROM r JOIN u ON u.customer_code = r.customer_code AND u.fiscal_year = r.fiscal_year
WHERE r.rate > 3 * u.usual_rate
"""

NET_SALES_SUBTOTALS_SQL = f"""
WITH {WATERFALL_CTE}
SELECT fiscal_year,
       coalesce(nullif(concat_ws('+', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(market) = 0 THEN 'market' END,
                                 CASE WHEN grouping(channel) = 0 THEN 'channel' END, CASE WHEN grouping(division) = 0 THEN 'division' END), ''), 'total') AS level,
       region, market, channel, division, CAST(sum(total_gross_price) AS DECIMAL(28,2)) AS gross_sales,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales, count(DISTINCT customer_code) AS customers
FROM w GROUP BY fiscal_year, CUBE (region, market, channel, division)
"""

PREVIEW_NEXT_PRICE_LIST_SQL = f"""
WITH {_ONCE}, {WATERFALL_CTE},
v AS (
  SELECT w.*, n.gross_price AS next_price,
         CAST(round(CAST(round(CAST(round(w.sold_quantity * n.gross_price, 2) AS DECIMAL(18,2)) * (1 - w.pre_invoice_discount_pct), 2) AS DECIMAL(18,2))
              * (1 - w.post_invoice_discounts), 2) AS DECIMAL(18,2)) AS repriced
  FROM w LEFT JOIN fact_gross_price n ON n.product_code = w.product_code AND n.fiscal_year = 2023
  WHERE w.fiscal_year = 2022 AND w.net_sales IS NOT NULL
),
t AS (
  SELECT market, division, coalesce(sum(net_sales) FILTER (next_price IS NOT NULL), 0) AS a, coalesce(sum(repriced), 0) AS b,
         coalesce(sum(net_sales) FILTER (next_price IS NULL), 0) AS c
  FROM v GROUP BY ALL
)
SELECT market, division, CAST(a AS DECIMAL(28,2)) AS net_sales, CAST(b AS DECIMAL(28,2)) AS repriced_net_sales,
       CAST(b - a AS DECIMAL(28,2)) AS price_effect, CAST(c AS DECIMAL(28,2)) AS unpriced_net_sales
FROM t
"""

STREAM_OVERDUE_INVOICE_ALERTS_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, customer_code, product_code, sum(sold_quantity) AS units
  FROM (SELECT DISTINCT * FROM fact_sales_monthly) WHERE date >= DATE '2020-09-01' GROUP BY ALL HAVING sum(sold_quantity) > 0
),
due AS (SELECT *, CAST(last_day(month) + INTERVAL 7 DAY AS DATE) AS due_date FROM s),
i AS (SELECT customer_code, invoice_date, unnest(lines) AS line FROM fact_invoices)
SELECT month, customer_code, product_code, CAST(units AS BIGINT) AS units, due_date FROM due
WHERE due_date < (SELECT max(invoice_date) FROM fact_invoices) AND NOT EXISTS (
  SELECT 1 FROM i WHERE i.customer_code = due.customer_code AND i.line.product_code = due.product_code AND i.line.quantity > 0
    AND i.invoice_date BETWEEN due.month AND due.due_date)
"""

STREAM_BUYING_PERIODS_SQL = """
WITH i AS (
  SELECT DISTINCT ON (invoice_id) invoice_id, customer_code, invoice_date, coalesce(list_sum([coalesce(x.quantity, 0) FOR x IN lines]), 0) AS units
  FROM fact_invoices
),
g AS (
  SELECT *, coalesce(invoice_date - lag(invoice_date) OVER (PARTITION BY customer_code ORDER BY invoice_date, invoice_id) >= 30, true) AS starts FROM i
),
p AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY customer_code ORDER BY invoice_date, invoice_id) AS period FROM g)
SELECT customer_code, min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(*) AS invoices, CAST(sum(units) AS BIGINT) AS units
FROM p GROUP BY customer_code, period
"""

CLOSE_SALES_MONTH_SQL = f"""
WITH sales_restatements AS (
  SELECT * FROM main.sales_restatements WHERE changed_at < TIMESTAMPTZ '2022-08-01 00:00:00+00'
),
{_ONCE},
corrected AS (SELECT * FROM ({CORRECTED_SALES_SQL}) WHERE date BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'),
{WATERFALL_CTE.replace("FROM fact_sales_monthly s", "FROM corrected s")},
parts AS (
  SELECT customer_code, sold_quantity AS units, 0 AS invoiced, 1 AS dropped, 0 AS gross, 0 AS net FROM corrected
  UNION ALL
  SELECT customer_code, 0, 0, -1, total_gross_price, net_sales FROM w
  UNION ALL
  SELECT customer_code, 0, coalesce(list_sum([coalesce(x.quantity, 0) FOR x IN lines]), 0), 0, 0, 0
  FROM fact_invoices WHERE invoice_date BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'
)
SELECT c.market, CAST(coalesce(sum(units), 0) AS BIGINT) AS units, CAST(sum(invoiced) AS BIGINT) AS invoiced_units,
       CAST(sum(dropped) AS BIGINT) AS dropped_sales, CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS gross_sales,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net_sales
FROM parts LEFT JOIN dim_customer c USING (customer_code) GROUP BY c.market
"""

# Every report date has its own winners among the changes made before it, and its own sales.
NET_SALES_REVISION_HISTORY_SQL = f"""
WITH {_ONCE},
changes AS (
  SELECT DISTINCT change_id, date, customer_code, product_code, sold_quantity, upper(trim(op)) AS op, changed_at
  FROM sales_restatements WHERE upper(trim(op)) = 'D' OR (upper(trim(op)) = 'U' AND sold_quantity IS NOT NULL)
),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month
  FROM (SELECT date FROM fact_sales_monthly UNION ALL SELECT date FROM changes)
),
last_date AS (SELECT greatest((SELECT max(changed_at) FROM changes), (SELECT max(month) FROM months)) + INTERVAL 1 MONTH AS d),
reports AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM months), CAST(date_trunc('month', d) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS r
  FROM last_date
),
winners AS (
  SELECT r, date, customer_code, product_code, arg_max(c, (changed_at, change_id)) AS c
  FROM reports JOIN changes c ON c.changed_at < CAST(r AS TIMESTAMPTZ) GROUP BY ALL
),
versions AS (
  SELECT date, customer_code, product_code, sold_quantity, fiscal_year FROM fact_sales_monthly
  UNION SELECT date, customer_code, product_code, sold_quantity, {_fy('date')} FROM changes WHERE op = 'U'
),
{WATERFALL_CTE.replace("FROM fact_sales_monthly s", "FROM versions s")},
first_values AS (
  SELECT s.date, s.customer_code, s.product_code, w.net_sales
  FROM fact_sales_monthly s JOIN w ON w.date = s.date AND w.customer_code = s.customer_code AND w.product_code = s.product_code
       AND w.fiscal_year = s.fiscal_year AND w.sold_quantity IS NOT DISTINCT FROM s.sold_quantity
),
moves AS (
  SELECT month, r, net_sales AS n
  FROM reports, (SELECT date_trunc('month', date) AS month, sum(net_sales) AS net_sales FROM first_values GROUP BY ALL)
  UNION ALL
  SELECT date_trunc('month', x.date), r, -f.net_sales
  FROM winners x JOIN first_values f ON f.date = x.date AND f.customer_code = x.customer_code AND f.product_code = x.product_code
  UNION ALL
  SELECT date_trunc('month', x.date), r, w.net_sales
  FROM winners x JOIN w ON w.date = x.date AND w.customer_code = x.customer_code AND w.product_code = x.product_code
       AND w.fiscal_year = {_fy('x.date')} AND w.sold_quantity = x.c.sold_quantity
  WHERE x.c.op = 'U'
),
totals AS (
  SELECT m.month, reports.r, coalesce(sum(n), 0) AS n
  FROM months m JOIN reports ON reports.r > m.month LEFT JOIN moves ON moves.month = m.month AND moves.r = reports.r GROUP BY ALL
),
steps AS (SELECT *, n - lag(n) OVER (PARTITION BY month ORDER BY r) AS change FROM totals)
SELECT month, r AS report_date, CAST(n AS DECIMAL(28,2)) AS net_sales, CAST(change AS DECIMAL(28,2)) AS change
FROM steps WHERE change IS NULL OR change <> 0
"""


def _nearest(table: str, key: str, value: str) -> str:
    return f"""(SELECT arg_min({value}, (abs(x.fiscal_year - s.y), x.fiscal_year)) FROM {table} x
                WHERE x.{key} = s.{key} AND x.{value} IS NOT NULL)"""


NET_SALES_MISSED_BY_REPORTS_SQL = f"""
WITH {_ONCE}, {WATERFALL_CTE},
usual AS (
  SELECT customer_code, {_fy('date')} AS y, sum(CAST((discounts_pct + other_deductions_pct) * 10000 AS BIGINT)) AS a,
         count(discounts_pct + other_deductions_pct) AS n
  FROM fact_post_invoice_deductions GROUP BY ALL
),
s AS (
  SELECT f.*, {_fy('f.date')} AS y, c.market, w.net_sales AS reported, d.discounts_pct + d.other_deductions_pct AS own,
         CAST((2 * u.a + u.n) // (2 * u.n) AS DECIMAL(18,0)) * 0.0001 AS usual
  FROM fact_sales_monthly f JOIN dim_customer c USING (customer_code) JOIN dim_product p USING (product_code)
  LEFT JOIN w ON w.date = f.date AND w.customer_code = f.customer_code AND w.product_code = f.product_code
  LEFT JOIN fact_post_invoice_deductions d ON d.date = f.date AND d.customer_code = f.customer_code AND d.product_code = f.product_code
  LEFT JOIN usual u ON u.customer_code = f.customer_code AND u.y = {_fy('f.date')} AND u.n > 0
  WHERE f.sold_quantity IS NOT NULL
),
e AS (
  SELECT s.y, s.market, s.sold_quantity, coalesce(s.own, s.usual) AS rate,
         {_nearest('fact_gross_price', 'product_code', 'gross_price')} AS price,
         {_nearest('fact_pre_invoice_deductions', 'customer_code', 'pre_invoice_discount_pct')} AS discount
  FROM s WHERE reported IS NULL
),
i AS (SELECT *, CAST(round(CAST(round(sold_quantity * price, 2) AS DECIMAL(18,2)) * (1 - discount), 2) AS DECIMAL(18,2)) AS invoiced FROM e),
both_kinds AS (
  SELECT y, market, reported, NULL AS missed, false AS estimated FROM s WHERE reported IS NOT NULL
  UNION ALL
  SELECT y, market, NULL, CAST(round(invoiced * (1 - CAST(rate AS DECIMAL(6,4))), 2) AS DECIMAL(18,2)), true FROM i
)
SELECT y AS fiscal_year, market, CAST(coalesce(sum(reported), 0) AS DECIMAL(28,2)) AS reported_net_sales,
       CAST(coalesce(sum(missed), 0) AS DECIMAL(28,2)) AS missed_net_sales, count(missed) AS missed_sales,
       count(*) FILTER (estimated AND missed IS NULL) AS unknown_sales
FROM both_kinds GROUP BY ALL
"""
