"""Positions of contracts: what each contract's transactions add up to.

A position is worked out per batch that changed it, for any number of batches
in one pass: sums and counts per (contract, batch), then running totals over
a contract's batches. A claim counts in the first batch that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTRACT = ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID"]
TOTAL = "decimal(26,5)"


def positions_by_batch(transactions: DataFrame, batch: str) -> DataFrame:
    """The position of each contract after every batch that has transactions of it.

    TRANSACTIONS and TOTAL_VALUE count repeats; CLAIMS counts distinct NSE_ID;
    FIRST_LOSS, LAST_LOSS and LAST_LOADED are the extremes so far. Batches
    are in the order of ``batch``, an integer column, which the result keeps.
    """
    # a large contract's rows are spread by claim before they are summed up per contract;
    # all of a claim's batches meet in one task, so the rows move only once
    claims = transactions.repartition(*CONTRACT, "NSE_ID").groupBy(*CONTRACT, "NSE_ID", batch).agg(
        F.count(F.lit(1)).alias("N"),
        F.sum("CONFORMED_VALUE").alias("VALUE"),
        F.min("BUSINESS_DATE").alias("FIRST_LOSS"),
        F.max("BUSINESS_DATE").alias("LAST_LOSS"),
        F.max("SYSTEM_TIMESTAMP").alias("LAST_LOADED"),
    )
    first = F.min(batch).over(Window.partitionBy(*CONTRACT, "NSE_ID"))
    claims = claims.withColumn("NEW", F.col("NSE_ID").isNotNull() & (F.col(batch) == first))
    changes = claims.groupBy(*CONTRACT, batch).agg(
        F.sum("N").alias("N"),
        F.count_if("NEW").alias("NEW"),
        F.sum("VALUE").alias("VALUE"),
        F.min("FIRST_LOSS").alias("FIRST_LOSS"),
        F.max("LAST_LOSS").alias("LAST_LOSS"),
        F.max("LAST_LOADED").alias("LAST_LOADED"),
    )
    so_far = Window.partitionBy(*CONTRACT).orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        *CONTRACT,
        F.sum("N").over(so_far).alias("TRANSACTIONS"),
        F.sum("NEW").over(so_far).alias("CLAIMS"),
        F.sum("VALUE").over(so_far).cast(TOTAL).alias("TOTAL_VALUE"),
        F.min("FIRST_LOSS").over(so_far).alias("FIRST_LOSS"),
        F.max("LAST_LOSS").over(so_far).alias("LAST_LOSS"),
        F.max("LAST_LOADED").over(so_far).alias("LAST_LOADED"),
        batch,
    )


def newest_positions(history: DataFrame) -> DataFrame:
    """Each contract's newest position; transactions are only ever added, so it is the one with most of them."""
    rest = [c for c in history.columns if c not in CONTRACT]
    newest = history.groupBy(*CONTRACT).agg(F.max(F.struct(*rest)).alias("_NEWEST"))
    return newest.select(*CONTRACT, *[F.col(f"_NEWEST.{c}").alias(c) for c in rest])
