"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` that takes what
the stage before it kept. ``run`` saves every stage's result before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontaminate import without_benchmark
from starload.llm.near_dedup import near_duplicates
from starload.llm.packing import packed_sequences
from starload.llm.personal_data import redacted
from starload.llm.quality import fit_quality, good_documents
from starload.llm.queries import table
from starload.llm.scratch import saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, fit_quality(docs, table(spark, folder, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates.

    Rows with the same id and text are one document. Different texts with the
    same id, or with none, are documents of their own; those without come last.
    """
    order = [F.asc_nulls_last("doc_id"), F.asc("_hash")]
    single = docs.withColumn("_hash", F.sha2("text", 256)).dropDuplicates(["doc_id", "_hash"])
    # Numbers follow the order of the ids, and are saved because another run could deal them differently.
    numbered = single.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    numbered = saved(numbered.drop("_hash"), "numbered-documents")
    kept = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text")).where("kept")
    return numbered.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
