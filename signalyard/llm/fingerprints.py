"""Document fingerprints from closed syncmers.

A text is read as units: its words, characters of scripts that write without
spaces, and pieces of long words, which end after certain letters.  A run of
``RUN_UNITS`` units is an anchor when the smallest hash among its inner pairs
of units is the first or the last pair.  Whether a run is chosen depends on the
run alone, so unchanged passages have the same anchors wherever they stand and
whatever surrounds them.

The fingerprint keeps the smallest anchor hashes, at most ``KEPT_ANCHORS``, in
hexadecimal.  The likeness of two fingerprints estimates which share of all
their texts' anchors both have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

RUN_UNITS = 5
KEPT_ANCHORS = 64
# A unit has this many characters at most.
UNIT_CHARS = 12
# Scripts without spaces between words, and letters after which a long word is cut.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_CUTS = "08HPXhpx"
UNIT_PATTERN = (
    rf"(?<!\S)[^\s{_UNSPACED}]{{1,{UNIT_CHARS}}}(?!\S)"
    rf"|[{_UNSPACED}]"
    rf"|[^\s{_UNSPACED}{_CUTS}]{{0,{UNIT_CHARS - 1}}}[{_CUTS}]"
    rf"|[^\s{_UNSPACED}{_CUTS}]{{1,{UNIT_CHARS}}}"
)
_HEX = 8
# Documents that one task orders together, and the most such blocks; the first
# documents of all blocks form a small table.
BLOCK_DOCS = 1024
MOST_BLOCKS = 1 << 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _anchors(hashes: Column) -> Column:
    """Hashes of the chosen runs; of the whole text if it has none."""

    def pair(i: Column, shift: int) -> Column:
        return F.hash(F.get(hashes, i + shift), F.get(hashes, i + shift + 1))

    def chosen(i: Column) -> Column:
        first, *inner, last = [pair(i, s) for s in range(RUN_UNITS - 1)]
        return F.least(first, last) <= F.least(*inner)

    starts = F.sequence(F.lit(0), F.size(hashes) - RUN_UNITS)
    runs = F.transform(F.filter(starts, chosen), lambda i: F.hash(*[F.get(hashes, i + s) for s in range(RUN_UNITS)]))
    none = F.array().cast("array<int>")
    whole = F.when(F.size(hashes) > 0, F.array(F.hash(hashes))).otherwise(none)
    return _let(
        F.when(F.size(hashes) >= RUN_UNITS, runs).otherwise(none), lambda found: F.when(F.size(found) > 0, found).otherwise(whole)
    )


def syncmer_fingerprint(text: Column) -> Column:
    """Up to ``KEPT_ANCHORS`` anchors of the whole text, eight hexadecimal digits
    each; an empty string for a NULL text or one without words."""
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT_PATTERN), F.lit(0))
    hashes = F.transform(units, lambda unit: F.hash(unit))
    kept = F.slice(F.array_sort(F.array_distinct(_let(hashes, _anchors))), 1, KEPT_ANCHORS)
    return F.array_join(F.transform(kept, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), _HEX, "0")), "")


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Estimated share, from 0 to 1, of the anchors of two texts that both have.

    Looks at the smallest ``KEPT_ANCHORS`` anchors of both together.  Two empty
    fingerprints are alike, an empty one is unlike any other.
    """

    def anchors(fingerprint: Column) -> Column:
        places = F.sequence(F.lit(0), (F.length(fingerprint) / _HEX).cast("int") - 1)
        # Signed order, in which the anchors were cut off.
        value = lambda i: F.conv(F.substring(fingerprint, (i * _HEX + 1).cast("int"), F.lit(_HEX)), 16, 10).cast("long")
        signed = lambda i: F.when(value(i) >= 1 << 31, value(i) - (1 << 32)).otherwise(value(i))
        return F.when(F.length(fingerprint) > 0, F.transform(places, signed)).otherwise(F.array().cast("array<bigint>"))

    def shared(both: Column) -> Column:
        smallest = F.slice(F.array_sort(F.array_union(both["a"], both["b"])), 1, KEPT_ANCHORS)
        return F.size(F.array_intersect(F.array_intersect(smallest, both["a"]), both["b"])) / F.size(smallest)

    likeness = _let(F.struct(anchors(one).alias("a"), anchors(other).alias("b")), shared)
    return F.when(one == other, F.lit(1.0)).otherwise(F.coalesce(likeness, F.lit(0.0)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document that follows by ``doc_id``;
    the first one follows the last.

    A NULL ``doc_id`` comes before all others.  Rows that share an id follow each other
    in any order.  Documents are ordered in blocks of consecutive ids that hold about
    as many documents each, however the ids are spread.  Each block also gets the first
    document of the block after it, so no task sees more than a block.
    """
    blocks = max(1, min(MOST_BLOCKS, docs.count() // BLOCK_DOCS))
    # One row with the smallest id of each of Spark's ranges.
    ranges = docs.select("doc_id").repartitionByRange(blocks, "doc_id").withColumn("_range", F.spark_partition_id())
    starts = ranges.groupBy("_range").agg(F.min("doc_id").alias("_first")).agg(F.array_sort(F.collect_list("_first")).alias("starts"))
    starts = starts.checkpoint()
    docs = docs.withColumn("_starts", starts.scalar())
    steps = F.lit([1 << k for k in reversed(range(starts.select(F.size("starts")).first()[0].bit_length() or 1))])
    # Binary search for the last start that is not above the id.
    block = F.reduce(
        steps, F.lit(0), lambda at, step: F.when(F.get("_starts", at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)
    )
    # At most MOST_BLOCKS rows.
    firsts = docs.groupBy(block.alias("_own")).agg(F.min("doc_id").alias("_first"))
    in_order = Window.orderBy("_own")
    firsts = firsts.select(
        "_first", F.coalesce(F.lag("_own").over(in_order), F.max("_own").over(Window.partitionBy())).alias("_before")
    )
    own = F.struct(F.col("_own").alias("at"), F.lit(False).alias("lent"))
    lent = F.struct(F.col("_before").alias("at"), F.lit(True).alias("lent"))
    spread = (
        docs.withColumn("_own", block)
        .drop("_starts")
        .join(F.broadcast(firsts), F.col("doc_id") == F.col("_first"), "left")
        .withColumn("_block", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, lent))))
    )
    order = Window.partitionBy("_block.at").orderBy("_block.lent", "doc_id")
    return (
        spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where(~F.col("_block.lent"))
        .drop("_own", "_first", "_before", "_block")
    )


def fingerprints_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it stays to a text whose second
    half comes from the next document, and to the next document itself."""
    checkpoint_root(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = docs.withColumns({"n_chars": F.char_length("text").cast("long"), "fingerprint": syncmer_fingerprint(F.col("text"))})
    replaced = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - replaced).cast("int")), F.substring("next_text", F.lit(1), replaced)
    )
    followed = with_next(printed, ["text", "fingerprint"]).withColumn("edited", edited)
    return followed.withColumn("edited_fingerprint", syncmer_fingerprint(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprint_likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
