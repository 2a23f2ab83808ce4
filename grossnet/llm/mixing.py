"""Mixing sources to target weights, to the word.

Every document gets a random but repeatable key, and each source is read in the
order of these keys until its budget is used up, again from the start if the
budget is larger than the source. The place of the cut comes from distributed
prefix sums: rows are range-partitioned by source and key, so a large source
spreads over many tasks, and only totals per partition are summed up across
partitions. One row per source, its cut, then tells for any document how much
of it the mix takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.llm.storage import saved, small_side

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeated as often as needed; null comes last.
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """The order in which a source's documents are taken: random, but the same in every run."""
    return F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("size"))


def targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The words each source should give: source, source_size, target.

    Together the sources give ``share`` times all words, by weight. None gives more than ``most`` times
    its own words; what it can't give is shared out among the others by weight. Sources are filled up in the
    order in which they reach their limit, so one pass of running sums finds the final level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")).cast("double")
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / open_weight)
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(final * F.col("weight"), F.col("limit")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def cuts(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """Where each source's last, incomplete reading ends.

    ``sizes`` has source, place and size of all documents. Adds to ``goals`` full_rounds, and the place of
    the document that the cut falls into with the words it still gives. Rows with an equal place share these words.
    """
    copies = sizes.groupBy("source", "place").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    ranged = copies.repartitionByRange(F.col("source").asc_nulls_last(), "place")
    ranged = saved(ranged.withColumn("part", F.spark_partition_id()))
    of_part = ranged.groupBy("source", "part").agg(F.sum("words").alias("part_words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = of_part.select(
        F.col("source").alias("of_source"), F.col("part").alias("of_part"), F.coalesce(F.sum("part_words").over(earlier), F.lit(0)).alias("offset")
    )
    left = F.round("target").cast("long")
    goals = goals.withColumn("full_rounds", F.when(F.col("source_size") > 0, F.floor(left / F.col("source_size"))).otherwise(0).cast("long"))
    goals = saved(goals.withColumn("rest", left - F.col("full_rounds") * F.col("source_size")))
    ends = offsets.join(small_side(goals), F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumn("upto", F.sum("words").over(within))
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part"))
    upto = F.col("offset") + F.col("upto")
    # Only the one partition of a source in which its cut falls can match.
    hit = running.join(ends, same).filter((upto > F.col("rest")) & (upto - F.col("words") <= F.col("rest")))
    hit = hit.select(F.col("source").alias("cut_source"), F.col("place").alias("cut"), F.floor((F.col("rest") - upto + F.col("words")) / F.col("copies")).alias("cut_words"))
    return goals.join(hit, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size).withColumn("place", _place(seed))


def _taken() -> Column:
    last = F.when(F.col("cut").isNull() | (F.col("place") < F.col("cut")), F.col("size")).when(F.col("place") == F.col("cut"), F.col("cut_words"))
    more = F.when(F.col("cut").isNull(), F.lit(0)).otherwise(F.coalesce(last, F.lit(0)))
    return (F.col("full_rounds") * F.col("size") + more).cast("long")


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken, source.

    A document read twice counts twice. A null or empty text has size 0 and gives nothing; documents
    without a source form a source of their own. Reruns give the same result. An empty table gives an empty one.
    """
    sizes = saved(_sized(docs, seed))
    places = small_side(cuts(sizes, targets(sizes)).withColumnRenamed("source", "of_source"))
    joined = sizes.join(places, F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("doc_id", "size", "source_size", "target", _taken().alias("taken"), "source")


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself, with the columns of ``docs``: documents taken twice occur twice.

    A document that a source's budget ends in is cut after the words that still fit. n_chars, if there is such a column, follows the text.
    """
    sizes = saved(_sized(docs, seed))
    places = cuts(sizes, targets(sizes)).withColumnRenamed("source", "of_source")
    places = small_side(places.select("of_source", "cut", "cut_words", "full_rounds"))
    own = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    taken = own.withColumn("place", _place(seed)).join(places, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("taken", _taken())
    rest = F.col("taken") - F.col("full_rounds") * F.col("size")
    whole = F.col("full_rounds") + F.when(rest == F.col("size"), 1).otherwise(0)
    part = F.when((rest > 0) & (rest < F.col("size")), F.array(rest)).otherwise(F.array().cast("array<bigint>"))
    copies = taken.filter(F.col("taken") > 0).withColumn("words", F.explode(F.concat(F.array_repeat(F.col("size"), whole.cast("int")), part)))
    pieces = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(pieces, 1, F.col("words").cast("int")), ""))
    out = copies.withColumn("mixed", text)
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return out.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
