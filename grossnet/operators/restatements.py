"""Corrections to monthly sales: validation, winners per sale, and the merge.

A change is valid when its op, trimmed and upper-cased, is ``D`` (delete), or
``U`` (upsert) with a quantity. A change delivered more than once counts once.
For each sale key the valid change with the latest ``changed_at`` wins, ties
going to the larger ``change_id``. Choosing the winner is a maximum, which is
associative, commutative and idempotent: applying the feed again, in another
order or split into batches, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.functions.cells import cell_column, in_cells
from grossnet.functions.fiscal import fiscal_year
from grossnet.sources.model import SCHEMAS

SALE_KEY = ["date", "customer_code", "product_code"]
SALES_COLUMNS = SCHEMAS["fact_sales_monthly"].fieldNames()

UPSERT, DELETE = "U", "D"


def op_norm(op: Column | str = "op") -> Column:
    """The op code trimmed and upper-cased."""
    c = F.col(op) if isinstance(op, str) else op
    return F.upper(F.trim(c))


def invalid_reason(op_normalized: Column, quantity: Column) -> Column:
    """Why a change is invalid, or null for a valid change."""
    return F.when(~op_normalized.isin(UPSERT, DELETE) | op_normalized.isNull(), F.lit("unknown_op")).when(
        (op_normalized == UPSERT) & quantity.isNull(), F.lit("upsert_without_quantity")
    )


def classify_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct ``change_id`` with ``op_norm`` and ``invalid_reason``.

    Repeated deliveries of a change are exact copies, so one copy per id is kept.
    """
    return (
        changes.dropDuplicates(["change_id"])
        .withColumn("op_norm", op_norm("op"))
        .withColumn("invalid_reason", invalid_reason(F.col("op_norm"), F.col("sold_quantity")))
    )


def winning_changes(changes: DataFrame, *within: str) -> DataFrame:
    """The winning valid change per sale key: ``date, customer_code, product_code, op_norm, sold_quantity, change_id, changed_at``.

    Further columns in ``within`` give every sale key one winner for each of their values.

    Duplicate deliveries need no removal here: the maximum ignores copies. The
    aggregate is combined map-side, so a key with many changes stays cheap.
    """
    op = op_norm("op")
    valid = changes.where(invalid_reason(op, F.col("sold_quantity")).isNull())
    best = F.max(
        F.struct(
            F.col("changed_at"),
            F.col("change_id"),
            op.alias("op_norm"),
            F.col("sold_quantity"),
        )
    ).alias("w")
    return valid.groupBy(*SALE_KEY, *within).agg(best).select(
        *SALE_KEY, *within, "w.op_norm", "w.sold_quantity", "w.change_id", "w.changed_at"
    )


def merge_winners(sales: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply winning changes to sales: one row per surviving sale key.

    Exact repeats of untouched sales are reduced to one row. A delete removes
    the key; an upsert sets the quantity (inserting the key if needed) and
    stamps the fiscal year of the date. Sales are de-duplicated on the sale
    key, which partitions them by that key, so the full outer join with the
    winners needs no second shuffle of the sales.
    """
    base = sales.dropDuplicates(SALE_KEY)
    w = winners.select(
        *SALE_KEY,
        F.col("op_norm").alias("__op"),
        F.col("sold_quantity").alias("__qty"),
    )
    joined = base.join(w, SALE_KEY, "full_outer")
    upsert = F.col("__op") == F.lit(UPSERT)
    return joined.where(F.col("__op").isNull() | upsert).select(
        "date",
        "product_code",
        "customer_code",
        F.when(upsert, F.col("__qty")).otherwise(F.col("sold_quantity")).alias("sold_quantity"),
        F.when(upsert, fiscal_year("date")).otherwise(F.col("fiscal_year")).alias("fiscal_year"),
    )


def apply_sales_restatements(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Corrected monthly sales: each sale upserted or deleted by its winning valid change."""
    return merge_winners(sales, winning_changes(changes))


def sales_versions(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales before and after their corrections, in one table: ``reported`` and ``restated`` tell where a row counts.

    A sale that no valid change touches is one row that counts in both. A corrected sale has a row for each.
    """
    return versions_by_winners(sales, winning_changes(changes))


def versions_by_winners(sales: DataFrame, winners: DataFrame) -> DataFrame:
    """``sales_versions`` for known winning changes. Rows are in their cells; rows without a full sale key match no deduction."""
    old = sales.select(*SALES_COLUMNS, F.lit(None).cast("string").alias("op"))
    new = winners.select(
        "date", "product_code", "customer_code", "sold_quantity", fiscal_year("date").alias("fiscal_year"), F.col("op_norm").alias("op")
    )
    both = in_cells(old.unionByName(new))
    key = [cell_column(both), "customer_code", "product_code", "date"]
    row = F.struct("sold_quantity", "fiscal_year")
    known = both.groupBy(*key).agg(
        F.max(F.when(F.col("op").isNull(), row)).alias("old"), F.max(F.when(F.col("op").isNotNull(), row)).alias("new"), F.max("op").alias("op")
    )
    version = lambda of, reported, restated: F.struct(
        F.col(f"{of}.sold_quantity"), F.col(f"{of}.fiscal_year"), reported.alias("reported"), restated.alias("restated")
    )
    before = version("old", F.col("old").isNotNull(), F.col("old").isNotNull() & F.col("op").isNull())
    after = version("new", F.lit(False), F.coalesce(F.col("op") == UPSERT, F.lit(False)))
    return known.select(*key, F.explode(F.array(before, after)).alias("v")).select(*key, "v.*").where("reported OR restated")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Distinct invalid changes with the reason they were rejected, for quarantine."""
    return classify_changes(changes).where(F.col("invalid_reason").isNotNull())


def restatement_outcomes(changes: DataFrame) -> DataFrame:
    """Outcome of every distinct change: ``applied``, ``superseded`` or ``invalid``.

    The winner of each key comes from the map-side combined aggregate and is
    joined back by key. All changes of one key meet in one task, so their number
    should stay well below what a task can sort.
    """
    classified = classify_changes(changes)
    winners = winning_changes(changes).select(*SALE_KEY, F.col("change_id").alias("__winner"))
    joined = classified.join(winners, SALE_KEY, "left")
    status = (
        F.when(F.col("invalid_reason").isNotNull(), F.lit("invalid"))
        .when(F.col("change_id") == F.col("__winner"), F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    return joined.select(
        "change_id", "date", "customer_code", "product_code", "op_norm", status.alias("status")
    )
