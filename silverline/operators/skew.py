"""Joins that stay balanced when one key carries a large share of the rows.

A pool contract can hold a tenth (or more) of all claims. A plain shuffle
join sends all of that key's rows to one task. Here the hot keys are found
first, by one partially aggregated count per key, and only those keys are
salted: their rows on the large side are spread over as many salt values
as their size needs, and the few matching rows on the other side are
repeated once per salt value. All other keys join as usual.

The hot-key table is bounded by construction: a key is hot only when it
holds at least ``min_share`` of the rows, so there are at most
``1 / min_share`` of them. That table alone is collected and broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

SALT = "_SALT"
HOT_KEY = "_HOT_KEY"
BUCKETS = "_BUCKETS"

# One task handles this many rows with ease, however few the other tasks have.
ROWS_PER_TASK = 100_000


def hot_key_buckets(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    min_share: float = 0.001,
    rows_per_bucket: int | None = None,
    total: int | None = None,
) -> DataFrame | None:
    """(key, salt buckets) for the keys too big for one task; None when there are none.

    A key is hot when it holds at least ``min_share`` of the rows and more
    than two average shuffle partitions' worth. It gets one bucket per
    ``rows_per_bucket`` rows (by default the average partition size, at
    least ``ROWS_PER_TASK``). Small inputs need no salting, which the total
    alone tells; ``total`` saves counting the rows of ``df`` again.
    """
    if total is None:
        total = df.count()
    if total == 0:
        return None
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_bucket = rows_per_bucket or max(ROWS_PER_TASK, total // max(1, partitions))
    floor = max(min_share * total, 2 * per_bucket)
    if total < floor:
        return None
    heavy = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_N"))
        .where(F.col("_N") >= F.lit(floor))
        .collect()
    )
    if not heavy:
        return None
    schema = StructType(
        [StructField(HOT_KEY, df.schema[key].dataType, False), StructField(BUCKETS, IntegerType(), False)]
    )
    return spark.createDataFrame([(r[key], int(math.ceil(r["_N"] / per_bucket))) for r in heavy], schema)


def salted_inner_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    hot: DataFrame | None,
    salt_of: Column | None = None,
) -> DataFrame:
    """``small`` inner-joined to ``large`` on ``small_key = large_key``; see ``salted_join``."""
    return salted_join(large, small, large_key, small_key, hot, "inner", salt_of)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    hot: DataFrame | None,
    how: str = "inner",
    salt_of: Column | None = None,
) -> DataFrame:
    """``small`` joined to ``large`` on ``small_key = large_key``, with the ``hot`` keys salted.

    ``how`` is ``inner``, or ``right`` to keep rows of ``large`` without a match.
    ``hot`` comes from ``hot_key_buckets`` (None: a plain join). ``salt_of``
    spreads a hot key's large-side rows; by default a hash of the row's
    columns, so a re-run assigns the same salt.
    """
    if hot is None:
        return small.join(large, small[small_key] == large[large_key], how)
    h = F.broadcast(hot)
    spread = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in large.columns])
    lh = large.join(h, large[large_key] == h[HOT_KEY], "left")
    lh = lh.withColumn(
        SALT, F.when(F.col(BUCKETS).isNotNull(), F.pmod(spread, F.col(BUCKETS))).otherwise(F.lit(0)).cast("int")
    ).drop(HOT_KEY, BUCKETS)
    sh = small.join(h, small[small_key] == h[HOT_KEY], "left")
    sh = sh.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(BUCKETS), F.lit(1)) - 1))).drop(
        HOT_KEY, BUCKETS
    )
    joined = sh.join(lh, (sh[small_key] == lh[large_key]) & (sh[SALT] == lh[SALT]), how)
    return joined.drop(sh[SALT]).drop(lh[SALT])
