"""From raw documents to training shards, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
stores each result in the session's shared checkpoint folder and reads it
again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import decontamination, language, mixing, sharding, simhash
from silverline.llm.support import unused
from silverline.paths import fresh_dir
from silverline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` of the others becomes the language found where it was missing."""
    parser = language.learn_languages(docs)
    name = unused(docs, "_found")
    found = docs.withColumn(name, language.language_column(spark, parser)("text")["lang"])
    return found.where(F.col(name) != language.UNKNOWN).withColumn("lang", F.coalesce("lang", name)).drop(name)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each near-duplicate group.

    Rows may repeat an identifier or lack one: text tells them apart, and one
    of equal rows stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    name = unused(docs, "_key")
    docs = docs.withColumn(name, key)
    groups = simhash.near_duplicates(docs, id_col=name)
    kept = groups.where(F.col(name) == F.col("component_id")).select(name).distinct()
    return docs.join(kept.hint("merge"), name, "left_semi").dropDuplicates([name]).drop(name)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    name = unused(docs, "_found")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"), out=name)
    return found.where(~decontamination.is_contaminated(name)).drop(name)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the mix; a document comes once per pass over its source, cut to the words taken."""
    return mixing.mixed_texts(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in 40 shards of near-equal bytes."""
    return sharding.with_shards(docs, shards=40)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
