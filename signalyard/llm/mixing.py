"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words.  A document's expected number of copies is
its source's target divided by its source's size, shifted by the document's own
preference if there is one.  The whole copies are certain; for the rest,
documents are ranked by the odds of a random number divided by the odds of the
fraction that is left, and taken in that order until the target is reached.

Random numbers are hashes of the document, so a rerun takes the same documents.
What a source takes is described by a few limits on rank and size, so it is
applied to the documents themselves without sorting or shuffling their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm.prefix_sums import with_running_sum
from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# A source's first pass stops before the document that would pass the target;
# each further pass fills what is left with smaller documents.
PASSES = 4
# Ranks are summed in this many parts.
RANK_PARTS = 512


def word_count(text: str | Column = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``source_size``.

    ``weights`` are dealt to the sources in the order of their names, again and
    again, NULL last.  Targets add up to ``share`` of all sizes in proportion to
    the weights, except that none is above ``most_copies`` times its source; what
    is cut off goes to the others.  There is one row per source, so plain windows
    over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("_cap_per_weight", "_rank")
    after = by_need.rowsBetween(0, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (
        sizes.withColumn("_rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.get(dealt, F.pmod("_rank", F.lit(len(weights)))))
        .withColumn("_cap", F.col("source_size") * most_copies)
        .withColumn("_cap_per_weight", F.col("_cap") / F.col("_weight"))
    )
    # With the k sources that are capped first, the others get this much per
    # unit of weight; it is largest for the right k.
    level = (
        F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    ) / F.sum("_weight").over(after)
    return (
        weighted.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(Window.partitionBy()))
        .select("source", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).cast("double").alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_copies: int = MOST_COPIES,
    preference: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``,
    the number of times that the mix takes the row (0 to ``most_copies``).

    A higher ``preference`` makes a document more likely within its source; NULL
    counts as 1, a negative one as 0.  A NULL source is a source of its own; a
    text without words has size 0 and is never taken.  Rows that are equal in
    ``doc_id`` and ``text`` are taken together or not at all.  Columns of ``docs``
    with one of the new names are replaced.
    """
    new = ("size", "source_size", "target", "copies")
    liking = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(1.0)), F.lit(0.0))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    measured = docs.withColumns({"_liking": liking, "_chance": chance, "size": word_count()})
    # Sources without words stay, since weights are dealt by the order of all sources.
    narrow = measured.select("source", "size", "_liking", "_chance").checkpoint()

    sizes = narrow.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("_liking")).alias("_liked")
    )
    targets = (
        source_targets(sizes.select("source", "source_size"), weights, share, most_copies)
        .join(sizes.select(F.col("source").alias("_s"), "_liked"), F.col("source").eqNullSafe(F.col("_s")))
        .select(
            F.col("source").alias("_source"), "source_size", "target",
            F.coalesce(F.try_divide("target", "_liked"), F.lit(0.0)).alias("_rate"),
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("_number"),
        )
        .checkpoint()
    )

    def ranked(rows: DataFrame, by_source: DataFrame) -> DataFrame:
        expected = F.least(F.col("_liking") * F.col("_rate"), F.lit(float(most_copies)))
        rows = rows.join(by_source, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("_expected", expected)
        part = F.col("_expected") - F.floor("_expected")
        # u / (1 - u) divided by p / (1 - p), brought from (0, inf) to (0, 1).
        odds = F.col("_chance") * (1 - part)
        return rows.withColumns(
            {"_certain": F.floor("_expected"), "_rank": F.when(part > 0, odds / (odds + (1 - F.col("_chance")) * part))}
        )

    open_rows = ranked(narrow, targets).select("_number", "target", "size", "_certain", "_rank").checkpoint()
    limits = open_rows.groupBy("_number").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("_certain"))).alias("_gap")
    ).withColumn("_limits", F.expr("cast(array() as array<struct<rank: double, size: double>>)"))
    candidates = open_rows.where("_rank IS NOT NULL AND size > 0").select(
        "_number", "size", "_rank", F.floor(F.col("_rank") * RANK_PARTS).alias("_part")
    )
    for _ in range(PASSES):
        limits = limits.checkpoint()
        fitting = (
            candidates.join(limits, "_number")
            .where("size <= _gap AND NOT exists(_limits, x -> _rank <= x.rank AND size <= x.size)")
            .select("_number", "size", "_rank", "_part", "_gap")
        )
        reached = (
            with_running_sum(fitting, "_number", "_part", "_rank", F.col("size"), "_sum")
            .where("_sum <= _gap")
            .groupBy("_number")
            .agg(F.max("_rank").alias("_last"), F.max("_sum").alias("_filled"))
        )
        limits = limits.join(reached, "_number", "left").select(
            "_number",
            (F.col("_gap") - F.coalesce("_filled", F.lit(0))).alias("_gap"),
            F.when(F.col("_last").isNull(), F.col("_limits"))
            .otherwise(F.array_append("_limits", F.struct(F.col("_last").alias("rank"), F.col("_gap").alias("size"))))
            .alias("_limits"),
        )
    rules = targets.join(limits.select("_number", "_limits"), "_number", "left").drop("_number").checkpoint()
    taken = F.when(
        F.col("size") > 0,
        F.col("_certain") + F.coalesce(F.expr("exists(_limits, x -> _rank <= x.rank AND size <= x.size)"), F.lit(False)).cast("int"),
    ).otherwise(0)
    kept = [c for c in docs.columns if c not in new]
    return ranked(measured, rules).select(
        *kept,
        "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(taken, F.lit(0)).cast("int").alias("copies"),
    )


def mix_sources_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    checkpoint_root(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
