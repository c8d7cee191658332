"""Mixing sources to target weights by capped water-filling.

Each source gets a share of a word budget in proportion to its weight. No source
is repeated more than ``max_epochs`` times: what a capped source leaves over is
shared among the others by weight. Inside a source, every document is taken as
often as whole repetitions fit the target; the fraction that remains is filled
with documents in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 20240501
# The seeded order is cut into 2**12 ranges, so that running sums need no source in one task.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has a row per document with ``source`` and ``size``. Sources in code
    point order, null last, weigh ``weights`` in turn. With sources ordered by
    ``cap / weight``, the ones up to some place in that order are capped and the
    rest share what is left, so one running sum finds the level at which the
    budget is used up. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs))
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if this source and all after it in the order stay below their caps.
    level = (
        F.sum("source_size").over(everything) * F.lit(float(budget_share))
        - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(fits).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"),
        )
    )


def mix(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words to take
    from the document's source) and ``taken`` (words taken from the document,
    repetitions counted). The documents of a source are taken ``target /
    source_size`` times: all of them for the whole part, and for the fraction those
    that come first in an order drawn from ``seed`` and the document's id. The last
    of them is taken in part, so a source's sum differs from its target by less than
    a word. A run with the same seed and rows gives the same result.

    Documents without words or text have size 0 and are taken 0 times. Null
    sources form one source. Repeated rows count as further documents. An empty
    table gives an empty result; other columns of ``documents`` are ignored.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    folder = new_work_dir(documents.sparkSession, "mix")
    documents.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        order.alias("order"),
        F.xxhash64("text").alias("text_hash"),
    ).write.parquet(folder)
    sizes = documents.sparkSession.read.parquet(folder).withColumn(
        "range", F.shiftright("order", 64 - RANGE_BITS)
    )

    targets = source_targets(sizes, weights, budget_share, max_epochs)
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = (
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    )
    plan = (
        ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of_source"), same_source)
        .select(F.col("source").alias("of_source"), F.col("range").alias("of_range"), "range_start", "source_size", "target")
    )

    in_range = (
        Window.partitionBy("source", "range")
        .orderBy("order", "doc_id", "text_hash", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(in_range), F.lit(0))).join(
        plan, same_source & (F.col("range") == F.col("of_range"))
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("range_start") - F.col("before")))
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (whole * F.col("size") + part).cast("long").alias("taken"),
        "source",
        "text_hash",
    )


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row per repetition.

    Documents are only taken whole. The one that a source's target ends in is taken once
    more if at least half of it is due, so a source's sum differs from its target by less
    than a document. ``settings`` are those of :func:`mix`.
    """
    taken = (
        mix(documents, **settings)
        .where("taken > 0")
        .groupBy("doc_id", "source", "text_hash")
        .agg(F.round(F.sum("taken") / F.max("size")).cast("int").alias("_copies"))
        .where("_copies > 0")
        .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"), "_copies")
    )
    one_each = documents.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(
        ["doc_id", "source", "_text_hash"]
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("_text_hash") == F.col("_hash"))
    )
    repeated = one_each.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*documents.columns)
