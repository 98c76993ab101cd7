"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, and all but the last
return documents again, with the same columns.  ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.line_dedup import cut_repeated_blocks
from signalyard.llm.mixing import mix_sources
from signalyard.llm.near_duplicates import near_duplicate_groups
from signalyard.llm.packing import pack_documents
from signalyard.llm.quality_rules import fit_to_labels, quality_verdict
from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; NULL and short texts go."""
    field = fit_to_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality_verdict("text", field)["kept"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    checkpoint_root(spark)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = cut_repeated_blocks(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("row")))
    cleaned = cleaned.select(*[F.col("row")[c].alias(c) if c in others else F.col(c) for c in docs.columns])
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.  Rows
    that repeat its id stay with it; rows without an id stay."""
    checkpoint_root(spark)
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    checkpoint_root(spark)
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    taken = mix_sources(rows).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes."""
    checkpoint_root(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
