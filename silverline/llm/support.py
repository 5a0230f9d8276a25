"""Helpers the corpus operators share: durable tables, numbering, and look-ups that survive hot keys.

Joins of two tables that both grow with the corpus ask for a merge join:
Spark's size estimates of durable tables may be too low, and a broadcast of
such a table would grow without bound.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.paths import checkpoint_root

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Whether a byte is ASCII white space.
SPACE = np.array([b in b" \t\n\v\f\r" for b in range(256)])


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, its lineage cut."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def unused(df: DataFrame, name: str) -> str:
    """``name``, or one like it that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that tells all rows apart and stays the same when the rows are read again.

    Rows of Parquet files have their file and place in it. Other rows are
    numbered in a durable copy.
    """
    try:
        return df.select("*", F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias(name))
    except AnalysisException:
        return durable(df.withColumn(name, F.monotonically_increasing_id()))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_lookup(rows: DataFrame, found: DataFrame, keys: list[str], spread: Column, how: str = "left") -> DataFrame:
    """Join ``found`` (one row per key) to ``rows``, where one key may hold most of the rows.

    Rows are dealt by key and by ``spread`` (a hash of something unique), so
    no task gets a whole hot key; ``found`` is first repeated for just the
    (key, salt) pairs that occur. NULL keys match nothing.
    """
    salts = max(8, shuffle_partitions(rows.sparkSession))
    rows = rows.withColumn("_salt", F.pmod(spread, F.lit(salts)).cast("int"))
    dealt = rows.select(*keys, "_salt").distinct().join(found.hint("merge"), keys)
    return rows.join(dealt.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def running_offsets(df: DataFrame, group: str, weight: Column, order: list[str], name: str, chunk_rows: int = 100_000) -> DataFrame:
    """Add ``name``: the weights of all rows that come before a row in its group, summed.

    The order within a group is by ``order`` within chunks, which hash its
    first column (few rows share a value of it; all columns together are
    unique). A chunk holds about ``chunk_rows`` rows, so a group of any size
    is numbered by many tasks. ``group`` holds no NULL.
    """
    chunks = max(shuffle_partitions(df.sparkSession), math.ceil(df.count() / chunk_rows))
    df = df.withColumns({"_chunk": F.pmod(F.xxhash64(order[0]), F.lit(chunks)).cast("int"), "_weight": weight})
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, "_chunk").agg(F.sum("_weight").alias("_total"))
    starts = totals.select(group, "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inner", F.coalesce(F.sum("_weight").over(inner), F.lit(0)))
    return (
        df.join(starts.hint("merge"), [group, "_chunk"])
        .withColumn(name, F.col("_start") + F.col("_inner"))
        .drop("_chunk", "_weight", "_start", "_inner")
    )
