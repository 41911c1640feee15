"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

``run(spark, sf_dir)`` applies STAGES to the ``documents`` table in order.
Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and is written as Parquet before the next one reads it, so a
lost executor repeats only part of one stage. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import byte_pairs, decontamination, personal_data, quality_rules, simhash
from cuadra.session import scratch_dir
from cuadra.sources.tables import table_path


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from ``labels``."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality_rules.judge(_packed(docs), rules, "document.text").filter("kept").select("document.*")


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct, so that no column of it clashes with those an operator adds."""
    return docs.select(F.struct("*").alias("document"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    hits = decontamination.passage_hits(_packed(docs), items, "document.text")
    dirty = decontamination.is_contaminated(hits["n_words"], hits["n_hit"])
    return hits.filter(~dirty).select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return byte_pairs.with_token_ids(docs).drop("text", "n_chars")


STAGES = [
    ("quality rules", drop_poor),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("PII", redact_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
