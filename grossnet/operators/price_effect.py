"""How strongly units react to the discounted price, per product segment.

The logarithm of the units of a sale is explained by ``price_effect`` times the logarithm of its price, plus a constant for
each pair of customer and product and one for each month. Taking the mean of every pair from its own sales removes
the first constants. The second are as few as the calendar has months, so sums over all pairs give one small
system of equations per segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.functions.fiscal import month_start
from grossnet.functions.measures import ONE
from grossnet.sources.model import SalesModel

PRICE, UNITS = -1, -2  # columns of the equations beside those of the months, which are numbered from 0 in year 0
EXPLAINED = 1e-20  # share of squared log prices below which what the constants leave is rounding error


def sale_histories(m: SalesModel) -> DataFrame:
    """One row per segment, customer and product with its sales as structs of month, log price and log units.

    Only sales with units and a price above 0 count, priced on their stored fiscal year.
    """
    m = m.without_repeats()
    products = m.prices.join(m.products.select("product_code", "segment"), "product_code")
    price = F.col("gross_price") * (F.lit(ONE) - F.col("pre_invoice_discount_pct"))
    priced = (
        m.sales.where(F.col("sold_quantity") > 0)
        .join(m.pre_deductions, ["customer_code", "fiscal_year"])
        .join(products, ["product_code", "fiscal_year"])
        .withColumn("price", price)
        .where(F.col("price") > 0)
    )
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    log = lambda c: F.log(F.col(c).cast("double")).alias(c)
    return priced.groupBy("segment", "customer_code", "product_code").agg(
        F.collect_list(F.struct(month, log("price"), log("sold_quantity"))).alias("sales")
    )


def _equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Terms of each segment's equations for the month constants, summed over the pairs of a batch."""
    for batch in batches:
        for segment, pairs in batch.groupby("segment"):
            lengths = pairs["months"].str.len().to_numpy()
            pair = np.repeat(np.arange(len(pairs)), lengths)
            months, month = np.unique(np.concatenate(pairs["months"].to_list()), return_inverse=True)
            held = np.zeros((len(pairs), len(months)))
            np.add.at(held, (pair, month), 1)
            terms = {int(m): column for m, column in zip(months, np.diag(held.sum(0)) - (held / lengths[:, None]).T @ held)}
            for name, values in ((PRICE, "prices"), (UNITS, "units")):
                flat = np.concatenate(pairs[values].to_list())
                means = np.bincount(pair, flat) / lengths
                terms[name] = np.bincount(month, flat - means[pair], len(months))
            for name, column in terms.items():
                yield pd.DataFrame({"segment": segment, "month": months, "term": name, "value": column})


def _month_constants(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one segment's equations: what each month adds to log prices and to log units."""
    table = terms.pivot(index="month", columns="term", values="value").fillna(0.0)
    inverse = np.linalg.pinv(table[table.index].to_numpy(), rcond=1e-10, hermitian=True)
    found = {"month": table.index, "price": inverse @ table[PRICE].to_numpy(), "units": inverse @ table[UNITS].to_numpy()}
    return pd.DataFrame({"segment": terms["segment"].iloc[0], **found})


def _less_mean(values: str) -> Column:
    mean = F.aggregate(values, F.lit(0.0), lambda s, x: s + x) / F.size(values)
    return F.transform(F.arrays_zip(F.col(values).alias("x"), F.array_repeat(mean, F.size(values)).alias("mean")), lambda z: z["x"] - z["mean"])


def price_effect_on_units(m: SalesModel) -> DataFrame:
    """One row per segment: sales (rows used), price_effect, and std_error clustered by customer.

    An effect of -2 means that a price 1 % higher goes with about 2 % fewer units. Both figures are null where the
    constants alone explain the price. Repeated rows of all tables count once. The session needs a checkpoint directory.
    """
    histories = sale_histories(m).checkpoint()
    of = lambda field: F.col(f"sales.{field}")
    arrays = histories.select("segment", of("month").alias("months"), of("price").alias("prices"), of("sold_quantity").alias("units"))
    terms = arrays.mapInPandas(_equations, "segment string, month int, term int, value double")
    terms = terms.groupBy("segment", "month", "term").agg(F.sum("value").alias("value"))
    constants = terms.groupBy("segment").applyInPandas(_month_constants, "segment string, month int, price double, units double")
    by_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct("price", "units"))))
    constants = constants.groupBy("segment").agg(by_month.alias("constants"))

    # Segments times months bound the constants, so they are broadcast.
    placed = histories.join(F.broadcast(constants), "segment")
    rest = lambda field, name: F.transform("sales", lambda s: s[field] - F.col("constants")[s["month"]][name]).alias(name)
    left = placed.select("segment", "customer_code", "sales", rest("price", "price"), rest("sold_quantity", "units"))
    left = left.select("segment", "customer_code", "sales", _less_mean("price").alias("price"), _less_mean("units").alias("units"))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    by_customer = left.groupBy("segment", "customer_code").agg(
        F.sum(F.size("sales")).alias("sales"),
        F.sum(add(F.transform("sales", lambda s: s["price"] * s["price"]))).alias("squares"),
        F.sum(add(F.zip_with("price", "price", lambda a, b: a * b))).alias("xx"),
        F.sum(add(F.zip_with("price", "units", lambda a, b: a * b))).alias("xy"),
    )
    by_customer = by_customer.checkpoint()
    xx = F.sum("xx")
    varies = xx > EXPLAINED * F.sum("squares")
    effects = by_customer.groupBy("segment").agg(
        F.sum("sales").alias("sales"), xx.alias("all_xx"), F.when(varies, F.try_divide(F.sum("xy"), xx)).alias("price_effect")
    )
    # There are as few rows as segments. A customer's score is what the effect leaves of its product sum.
    score = F.col("xy") - F.col("price_effect") * F.col("xx")
    return (
        by_customer.select("segment", "xx", "xy")
        .join(F.broadcast(effects), "segment")
        .groupBy("segment", "sales", "price_effect")
        .agg(F.try_divide(F.sqrt(F.sum(score * score)), F.first("all_xx")).alias("std_error"))
    )
