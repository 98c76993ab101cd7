"""Customer ids that look like typing errors of each other.

Two ids are compared only if they were used with the same email address.  Most addresses
have few ids, and these are all compared with each other.  Where an address has many, two
ids must also have a key in common.  For short ids the keys are the id with up to two characters left out:
any two ids within two edits share one.  That would be too many keys for long ids,
which are cut into three parts instead; two edits leave one part whole, moved by two
places at most.  Ids about as long as the border between the two kinds have both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import is_blank, normalize_email
from signalyard.plans.ingest import is_header_row
from signalyard.sources import tables

MOST_EDITS = 2
# Longest id whose keys leave characters out.
SHORT_ID = 24
# An id of twelve characters has 79 keys, each a row to shuffle, so comparing it with this
# many others costs less.
FEW_ROWS = 256


def _without_one(text: Column) -> Column:
    """``text`` and each text that lacks one of its characters."""
    left_out = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), left_out))


def _short_keys(text: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(_without_one(text), _without_one)))


def _part_keys(text: Column) -> Column:
    """Parts of the id with their number, as they stand and as they would be found in an id
    of a length and with a shift that two edits allow."""
    length = F.length(text)
    keys = []
    for other in range(-MOST_EDITS, MOST_EDITS + 1):
        part = F.floor((length + other) / 3).cast("int")
        for number in range(3):
            start = part * number + 1
            size = length + other - 2 * part if number == 2 else part
            for shift in range(-MOST_EDITS, MOST_EDITS + 1):
                found = F.substring(text, F.greatest(start + shift, F.lit(1)), size)
                keys.append(F.concat_ws("/", F.lit(number), length + other, found))
    return F.array_distinct(F.array(*keys))


def _pairs_of_few(names: DataFrame) -> DataFrame:
    """Similar ids of addresses whose ids fit into one row."""

    def similar_to(a: Column) -> Column:
        near = F.filter("ids", lambda b: (a < b) & (F.levenshtein(a, b, MOST_EDITS) > 0))
        return F.transform(near, lambda b: F.struct(a.alias("customer_id"), b.alias("similar_id")))

    groups = names.groupBy("email").agg(F.collect_set("customer_id").alias("ids")).where(F.size("ids") > 1)
    return groups.select(F.explode(F.flatten(F.transform("ids", similar_to))).alias("pair")).select("pair.*")


def _pairs_by_key(names: DataFrame) -> DataFrame:
    """Similar ids of addresses with any number of ids."""
    length = F.length("customer_id")
    keys = F.concat(
        F.when(length <= SHORT_ID, _short_keys(F.col("customer_id"))).otherwise(F.array()),
        F.when(length > SHORT_ID - MOST_EDITS, _part_keys(F.col("customer_id"))).otherwise(F.array()),
    )
    keyed = names.distinct().select("email", "customer_id", F.explode(keys).alias("_key"))
    other = keyed.select("email", F.col("customer_id").alias("similar_id"), "_key")
    pairs = keyed.join(other, ["email", "_key"]).where("customer_id < similar_id")
    pairs = pairs.where(F.levenshtein("customer_id", "similar_id", MOST_EDITS) > 0)
    return pairs.select("email", "customer_id", "similar_id").distinct().drop("email")


def similar_ids(raw: DataFrame) -> DataFrame:
    """Pairs of ids with a common email and one or two edits between them:
    ``customer_id``, the smaller, ``similar_id``, ``distance`` and ``shared_emails``.

    Header rows and blank ids or emails are left out.
    """
    rows = raw.where(~is_header_row() & ~is_blank("customer_id"))
    used = rows.select("customer_id", normalize_email("email").alias("email")).where("email <> ''")
    # Rows are counted by a hash of the address: equal hashes only make a count larger.
    used = used.withColumn("_address", F.xxhash64("email"))
    counts = used.groupBy("_address").agg(F.count(F.lit(1)).alias("_rows"))

    def names(wanted: Column) -> DataFrame:
        return used.join(counts.where(wanted), "_address").select("email", "customer_id")

    few = _pairs_of_few(names(F.col("_rows").between(2, FEW_ROWS)))
    pairs = few.unionByName(_pairs_by_key(names(F.col("_rows") > FEW_ROWS)))
    distance = F.levenshtein("customer_id", "similar_id", MOST_EDITS).cast("bigint").alias("distance")
    found = pairs.groupBy("customer_id", "similar_id").agg(F.count(F.lit(1)).alias("shared_emails"))
    return found.select("customer_id", "similar_id", distance, "shared_emails")


def mistyped_customer_ids_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_ids(tables.raw_customers(spark, data_dir))
