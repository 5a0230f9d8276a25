"""Ranking, running totals, versions and as-of matching, safe for hot keys.

A plain window partitioned by contract would put every claim of a pool
contract (a large share of all rows) into one task. These operators avoid
that:

* top-k with ties is a rank filter, which Spark applies within each task
  before the shuffle;
* running totals aggregate per (group, instant), sum whole time chunks for
  the offsets, and run the window per (group, chunk);
* the as-of match turns contract versions into validity intervals (a
  window over contracts only) and range-joins claims to them, which AQE
  can split when one contract is hot;
* latest versions are grouped maxima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators.skew import salted_inner_join

def top_k_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int, rank_col: str = "RANK") -> DataFrame:
    """Rows of ``df`` whose rank within ``group`` is at most ``k``, by descending ``value``.

    The rank of a row is 1 plus the number of rows of its group with a
    strictly greater value, so ties and repeats all appear. Rows with a NULL
    value are not ranked. An empty ``group`` ranks the whole table. Spark
    cuts each task's rows to the ranks asked for before the shuffle, so a
    large group sends few rows.
    """
    best_first = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_col, F.rank().over(best_first))
    return ranked.where(F.col(rank_col) <= k)


def running_total(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    out: str,
    chunk_seconds: int = 30 * 86400,
    result_type: str = "decimal(26,5)",
) -> DataFrame:
    """Add ``out``: the sum of non-NULL ``value`` over rows of the same ``group`` at or before ``order``.

    Rows with equal ``order`` (peers) share one value; NULL when all those
    values are NULL. Rows with NULL ``group`` or ``order`` are dropped.
    """
    base = df.where(F.col(group).isNotNull() & F.col(order).isNotNull())
    chunk = F.floor(F.unix_seconds(F.col(order)) / chunk_seconds)
    per_instant = (
        base.groupBy(group, order)
        .agg(F.sum(value).alias("_S"), F.count(value).alias("_C"))
        .withColumn("_K", chunk)
    )
    per_chunk = per_instant.groupBy(group, "_K").agg(F.sum("_S").alias("_KS"), F.sum("_C").alias("_KC"))
    earlier = Window.partitionBy(group).orderBy("_K").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        group,
        "_K",
        F.coalesce(F.sum("_KS").over(earlier), F.lit(0)).alias("_OS"),
        F.coalesce(F.sum("_KC").over(earlier), F.lit(0)).alias("_OC"),
    )
    within = Window.partitionBy(group, "_K").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = (
        per_instant.withColumn("_RS", F.sum("_S").over(within))
        .withColumn("_RC", F.sum("_C").over(within))
        .join(offsets, [group, "_K"], "inner")
        .select(
            group,
            order,
            F.when(F.col("_RC") + F.col("_OC") > 0, F.coalesce(F.col("_RS"), F.lit(0)) + F.col("_OS"))
            .cast(result_type)
            .alias(out),
        )
    )
    return base.join(running, [group, order], "inner")


def contract_versions(contracts: DataFrame) -> DataFrame:
    """One version per (CONTRACT_ID, SOURCE_SYSTEM, CREATION_DATE) with its validity end.

    Among rows created at the same instant the one with the greatest
    INSUDRED_PERIOD_TO, then INSURED_PERIOD_FROM, wins (NULLs lose). A
    version is in force from its CREATION_DATE until the next version's.
    """
    rows = contracts.where(F.col("CONTRACT_ID").isNotNull() & F.col("CREATION_DATE").isNotNull())
    best = Window.partitionBy("CONTRACT_ID", "SOURCE_SYSTEM", "CREATION_DATE").orderBy(
        F.col("INSUDRED_PERIOD_TO").desc_nulls_last(), F.col("INSURED_PERIOD_FROM").desc_nulls_last()
    )
    versions = (
        rows.select("CONTRACT_ID", "SOURCE_SYSTEM", "CREATION_DATE", "INSURED_PERIOD_FROM", "INSUDRED_PERIOD_TO")
        .withColumn("_RN", F.row_number().over(best))
        .where(F.col("_RN") == 1)
        .drop("_RN")
    )
    nxt = Window.partitionBy("CONTRACT_ID", "SOURCE_SYSTEM").orderBy("CREATION_DATE")
    return versions.withColumn("_VALID_TO", F.lead("CREATION_DATE").over(nxt))


def contract_as_of_claim(claims: DataFrame, contracts: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Each claim with, per contract system of its contract id, the version in force at claim creation.

    ``hot`` (see ``transactions.hot_contracts``) salts very large contracts
    in the join; the validity interval is then a filter on the pairs.
    """
    c = claims.where(F.col("CONTRAT_ID").isNotNull() & F.col("CREATION_DATE").isNotNull()).select(
        "CLAIM_ID", "CONTRAT_ID", F.col("CREATION_DATE").alias("CLAIM_CREATED")
    )
    v = contract_versions(contracts)
    pairs = salted_inner_join(c, v, "CONTRAT_ID", "CONTRACT_ID", hot)
    in_force = (F.col("CREATION_DATE") <= F.col("CLAIM_CREATED")) & (
        F.col("_VALID_TO").isNull() | (F.col("CLAIM_CREATED") < F.col("_VALID_TO"))
    )
    return pairs.where(in_force).select(
        "CLAIM_ID",
        "CONTRAT_ID",
        "CLAIM_CREATED",
        "SOURCE_SYSTEM",
        F.col("CREATION_DATE").alias("CONTRACT_CREATED"),
        "INSURED_PERIOD_FROM",
        "INSUDRED_PERIOD_TO",
    )


def contract_latest_version(contracts: DataFrame) -> DataFrame:
    """Latest version per (SOURCE_SYSTEM, CONTRACT_ID) and the number of distinct rows of the pair.

    Latest: greatest CREATION_DATE, then INSUDRED_PERIOD_TO, then
    INSURED_PERIOD_FROM (NULLs lose), then the least CONTRACT_TYPE. Found
    with grouped maxima, so a contract with very many versions is reduced
    on the map side rather than sorted in one task.
    """
    group = ["SOURCE_SYSTEM", "CONTRACT_ID"]
    order = ["CREATION_DATE", "INSUDRED_PERIOD_TO", "INSURED_PERIOD_FROM"]
    rows = contracts.where(F.col("CONTRACT_ID").isNotNull()).distinct()
    per_order = rows.groupBy(*group, *order).agg(F.count(F.lit(1)).alias("_N"), F.min("CONTRACT_TYPE").alias("CONTRACT_TYPE"))
    best = per_order.groupBy(*group).agg(
        F.sum("_N").alias("VERSIONS"), F.max(F.struct(*order, "CONTRACT_TYPE")).alias("_BEST")
    )
    return best.select(
        *group,
        *[F.col(f"_BEST.{c}").alias(c) for c in ("CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSUDRED_PERIOD_TO", "CREATION_DATE")],
        "VERSIONS",
    )


def latest_claim_version(claims: DataFrame) -> DataFrame:
    """Distinct rows of each claim id's latest delivery (the last-delivery-wins state)."""
    rows = claims.where(F.col("CLAIM_ID").isNotNull()).distinct()
    last = rows.groupBy("CLAIM_ID").agg(F.max("DELIVERY_DATE").alias("_LAST"))
    cond = (rows["CLAIM_ID"] == last["CLAIM_ID"]) & (rows["DELIVERY_DATE"] == last["_LAST"])
    return rows.join(last, cond, "left_semi")
