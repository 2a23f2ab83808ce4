"""What moved net sales: corrections, the market at the time of sale, and volume, price and deductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.cells import cells_of
from grossnet.functions.measures import ONE, TOTAL, money, prorated, total
from grossnet.operators.restatements import sales_versions
from grossnet.operators.waterfall import waterfall
from grossnet.sources.model import SalesModel


def restatement_impact_on_net_sales(m: SalesModel, changes: DataFrame) -> DataFrame:
    """Net sales per fiscal year and market before and after the corrections, and the change.

    Both come from one waterfall, in which only corrected sales have a row for each version.
    Repeated rows of all tables count once.
    """
    w = waterfall(m.without_repeats().with_sales(sales_versions(m.sales, changes)))
    of = lambda version: F.coalesce(total(F.when(F.col(version), F.col("net_sales"))), F.lit(0).cast(TOTAL))
    sums = w.groupBy("fiscal_year", "market").agg(
        of("reported").alias("reported_net_sales"), of("restated").alias("restated_net_sales")
    )
    change = F.col("restated_net_sales") - F.col("reported_net_sales")
    return sums.withColumn("change", change.cast(TOTAL))


def net_sales_by_market_at_sale(w: DataFrame, history: DataFrame) -> DataFrame:
    """Net sales per fiscal year, credited to the market and region that held the customer at the time.

    ``history`` gives the market of a customer from ``valid_from`` on. Sales before a customer's first
    assignment have no market. The waterfall is summed by customer and date first, so even
    the largest customer brings only as many rows to the history as the calendar has sale dates.
    """
    by_date = w.groupBy("fiscal_year", "customer_code", "date").agg(total(F.col("net_sales")).alias("net_sales"))
    order = Window.partitionBy("customer_code").orderBy("valid_from")
    periods = (
        history.dropDuplicates(["customer_code", "valid_from"])
        .withColumn("valid_to", F.lead("valid_from").over(order))
        .select(F.col("customer_code").alias("held"), "valid_from", "valid_to", "market", "region")
    )
    day = F.col("date")
    then = (F.col("customer_code") == F.col("held")) & (day >= F.col("valid_from"))
    then &= F.col("valid_to").isNull() | (day < F.col("valid_to"))
    credited = by_date.join(periods, then, "left")
    return credited.groupBy("fiscal_year", "market", "region").agg(total(F.col("net_sales")).alias("net_sales"))


def net_sales_bridge(w: DataFrame) -> DataFrame:
    """Each market's change in net sales over the year before, by volume, price, deductions and range.

    A product sold in both years, with units and gross sales above 0, splits its change in three: its old net
    sales scaled to the new units show the volume effect, scaled to the new gross sales also the price effect, and
    the rest is the deductions'. The whole change of any other product is range effect. The effects add up
    to the change. Every product and year counts once as the current year and once as the year before
    the next, so the years meet in a sum and need no join.
    """
    in_cell = (
        w.where(F.col("net_sales").isNotNull())
        .groupBy(*cells_of(w), "market", "product_code", "fiscal_year")
        .agg(
            F.sum("sold_quantity").alias("q"),
            total(F.col("total_gross_price")).alias("g"),
            total(F.col("net_sales")).alias("n"),
        )
    )
    # A product's years meet after one shuffle. It has at most one sum per cell, market and year.
    sums = in_cell.repartition("product_code").groupBy("market", "product_code", "fiscal_year").agg(
        F.sum("q").alias("q"), total(F.col("g")).alias("g"), total(F.col("n")).alias("n")
    )
    turns = F.explode(F.array(F.lit(1), F.lit(0))).alias("now")
    placed = sums.select("*", turns).withColumn("fiscal_year", F.col("fiscal_year") + 1 - F.col("now"))
    of = lambda c, now: F.max(F.when(F.col("now") == now, F.col(c))).alias(f"{c}{now}")
    products = placed.groupBy("market", "product_code", "fiscal_year").agg(
        *[of(c, now) for c in ("q", "g", "n") for now in (0, 1)]
    )
    n0, n1 = F.col("n0"), F.col("n1")
    zero = F.lit(0).cast(TOTAL)
    continuing = F.coalesce((F.least("q0", "q1") > 0) & (F.least("g0", "g1") > 0) & n0.isNotNull() & n1.isNotNull(), F.lit(False))
    at_volume = prorated(n0, F.col("q1"), F.col("q0"))
    at_price = prorated(n0, F.col("g1") * 100, F.col("g0") * 100)
    effect = lambda condition, amount: F.coalesce(F.sum(F.when(condition, amount)), zero).cast(TOTAL)
    return (
        products.groupBy("market", "fiscal_year")
        .agg(
            total(n0).alias("prev_net_sales"),
            effect(continuing, at_volume - n0).alias("volume_effect"),
            effect(continuing, at_price - at_volume).alias("price_effect"),
            effect(continuing, n1 - at_price).alias("deduction_effect"),
            effect(~continuing, F.coalesce(n1, zero) - F.coalesce(n0, zero)).alias("range_effect"),
            total(n1).alias("net_sales"),
        )
        # A year without rows has no total.
        .where(F.col("prev_net_sales").isNotNull() & F.col("net_sales").isNotNull())
    )


def preview_next_price_list(m: SalesModel, fiscal_year: int) -> DataFrame:
    """What the following year's list prices would have done to a fiscal year's net sales, per market and division.

    Units and deduction rates stay. Sales of products without a price next year keep their old value apart, in
    unpriced_net_sales. Repeated rows of all tables count once.
    """
    m = m.without_repeats()
    prices = m.prices.where(F.col("fiscal_year") == fiscal_year + 1).select("product_code", F.col("gross_price").alias("next_price"))
    w = waterfall(m, fiscal_year).where(F.col("net_sales").isNotNull()).join(prices, "product_code", "left")
    gross = money(F.col("sold_quantity") * F.col("next_price"))
    invoiced = money(gross * (F.lit(ONE) - F.col("pre_invoice_discount_pct")))
    w = w.withColumn("repriced", money(invoiced * (F.lit(ONE) - F.col("post_invoice_discounts"))))
    priced, zero = F.col("next_price").isNotNull(), F.lit(0).cast(TOTAL)
    of = lambda condition, value: F.coalesce(total(F.when(condition, F.col(value))), zero)
    sums = w.groupBy("market", "division").agg(
        of(priced, "net_sales").alias("net_sales"), of(priced, "repriced").alias("repriced_net_sales"), of(~priced, "net_sales").alias("unpriced_net_sales")
    )
    effect = (F.col("repriced_net_sales") - F.col("net_sales")).cast(TOTAL).alias("price_effect")
    return sums.select("market", "division", "net_sales", "repriced_net_sales", effect, "unpriced_net_sales")
