"""Exact decimal money arithmetic and ranking helpers.

Money is rounded to cents half away from zero and stored as decimal(18,2) after
every rounding, so sums stay decimal(28,2) and later divisions keep every
digit. Percentages are computed on integers so no intermediate rounding can
move a result across a half cent.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)
ONE = Decimal(1)
MILLION = Decimal(1_000_000)


def money(amount: Column) -> Column:
    """``amount`` rounded to cents, half away from zero, as decimal(18,2)."""
    return F.round(amount, 2).cast(MONEY)


def total(amount: Column) -> Column:
    """Exact sum of a money column as decimal(28,2); nulls skipped."""
    return F.sum(amount).cast(TOTAL)


def millions(amount_sum: Column) -> Column:
    """A money total in millions, rounded to 2 places half away from zero."""
    return F.round(amount_sum / F.lit(MILLION), 2).cast(MONEY)


def percent(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``round(numerator * 100 / denominator, 2)``, exact; null for a zero or null denominator.

    Both inputs are exact numbers with at most ``scale`` decimal places. They
    are scaled to integers and the rounded quotient is taken with an integer
    division, so no intermediate rounding of the quotient can turn 0.004999...
    into a half.
    """
    factor = Decimal(10) ** scale
    a = (numerator * F.lit(factor)).cast("decimal(38,0)")
    b_raw = (denominator * F.lit(factor)).cast("decimal(38,0)")
    b = F.when(b_raw != 0, b_raw)
    # round half away from zero of 10000*|a|/|b|, in hundredths of a percent
    hundredths = F.call_function(
        "div", F.abs(a) * F.lit(20000) + F.abs(b), F.abs(b) * F.lit(2)
    )
    signed = hundredths * F.signum(a).cast("long") * F.signum(b).cast("long")
    return (signed.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def growth_percent(current: Column, previous: Column, scale: int = 2) -> Column:
    """Percentage change from ``previous`` to ``current``; null when previous is null or 0."""
    return percent(current - previous, previous, scale)


def prorated(amount: Column, part: Column, whole: Column) -> Column:
    """``round(amount * part / whole, 2)``, exact, for a money amount and whole numbers ``part`` and ``whole`` above 0."""
    cents, a, b = ((c * f).cast("decimal(38,0)") for c, f in ((amount, 100), (part, 1), (whole, 1)))
    rounded = F.call_function("div", F.abs(cents) * a * F.lit(2) + b, b * F.lit(2))
    return ((rounded * F.signum(cents).cast("long")).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(TOTAL)


def check_top_n(n: int) -> int:
    """Validate a top-N argument: 0 gives no rows, a negative count is an error."""
    if n is None or int(n) != n or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    return int(n)


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, returned in that order.

    Planned as a per-partition top-N followed by a merge of the candidates
    (``TakeOrderedAndProject``), so no full sort or single-task gather of the
    input happens.
    """
    return df.orderBy(*order).limit(check_top_n(n))


def dense_rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int | None = None
) -> DataFrame:
    """Add ``rnk``: the dense rank inside ``partition``; keep ``rnk <= n`` when n is given.

    Equal values share a rank and ranks have no gaps, so ties can keep more
    than ``n`` rows per partition. A rank filter lets Spark cut each partition
    to its top candidates before the shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("rnk", F.dense_rank().over(w).cast("int"))
    if n is not None:
        ranked = ranked.where(F.col("rnk") <= check_top_n(n))
    return ranked


def top_rows_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order`` as ``rnk``.

    ``order`` must end with a tie-breaker that makes it total, so the choice
    is deterministic.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rnk", F.row_number().over(w).cast("int")).where(
        F.col("rnk") <= check_top_n(n)
    )


def share_of_group(
    df: DataFrame, value: str, groups: Sequence[str], out: str, scale: int = 2
) -> DataFrame:
    """Add ``out``: ``value`` as a percentage of its sum over ``groups``.

    Group totals come from an aggregate joined back on the group columns
    (null-safe, since null is a group of its own) rather than an unordered
    window, so no task has to buffer a whole group.
    """
    keys = [f"__group_{i}" for i in range(len(groups))]
    totals = df.groupBy(*groups).agg(F.sum(value).alias("__group_total"))
    totals = totals.select(
        *[F.col(g).alias(k) for g, k in zip(groups, keys)], "__group_total"
    )
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    joined = df.join(totals, cond, "left")
    return joined.withColumn(out, percent(F.col(value), F.col("__group_total"), scale)).select(
        *df.columns, out
    )
