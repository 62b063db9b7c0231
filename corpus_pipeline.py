"""From raw documents to encoded training text, in five stages.

Each stage is a function of the session, the documents that the stage before it kept, and the
folder of the tables. Stages hand on documents with all their columns; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, contamination, jaccard, private, quality
from stratus.session import ROW_KEY, content_key, joined, matching, stored


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.passing(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates (shingles of five words, similarity of 0.8):
    the one with the smallest id, or any one of those that share it. A null id comes last."""
    rows = docs.withColumn(ROW_KEY, content_key("doc_id", "text"))
    groups = (jaccard.similar_groups(rows, id=ROW_KEY, width=5, percent=80).where("n_shingles > 0")
              .groupBy(ROW_KEY, "component_id").agg(F.count("*").alias("times")))
    members = stored(rows.select(ROW_KEY, "doc_id").distinct().join(groups, ROW_KEY))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    firsts = stored(members.groupBy("component_id").agg(F.count("*").alias("n"), F.min(order)[ROW_KEY].alias("first"))
                    .where("n > 1").drop("n"))
    further = stored(joined(members, firsts, "component_id").where(F.col(ROW_KEY) != F.col("first")).select(ROW_KEY))
    kept = matching(rows, further, ROW_KEY, "left_anti")
    repeated = stored(members.where("times > 1").select(ROW_KEY))
    if not repeated.isEmpty():  # rows with the same id and text: only these are moved
        kept = matching(kept, repeated, ROW_KEY, "left_anti").unionByName(
            matching(kept, repeated, ROW_KEY).dropDuplicates([ROW_KEY]))
    return kept.drop(ROW_KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind. The character count follows the text."""
    clean = private.redacted(docs, private.learned(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", keep_one_per_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_private_data),
    ("encoding", encode_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
