"""Account for every delivered claims row after an ordered load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.columns import claim_number_or_null, contract_system
from silverline.operators.checks import orphan_claims
from silverline.operators.skew import salted_inner_join
from silverline.schemas import TRANSACTION_KEYS


def first_failing_delivery(claims: DataFrame, contracts: DataFrame) -> date | None:
    """The first delivery that pairs a claim without a usable number; the load stops there."""
    unusable = claims.where(F.col("CLAIM_ID").isNotNull() & claim_number_or_null("CLAIM_ID").isNull())
    paired = unusable.join(contracts, F.col("CONTRAT_ID") == F.col("CONTRACT_ID"), "left_semi")
    return paired.agg(F.min("DELIVERY_DATE")).first()[0]


def load_outcomes(
    claims: DataFrame,
    contracts: DataFrame,
    target: DataFrame,
    failed: date | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Claims rows, money and inserted transactions per delivery and outcome.

    ``target`` is the table as it was before the load and ``failed`` the
    delivery at which the load stopped. Outcomes, first match: ``not_run``,
    ``no_claim_id``, ``no_contract``, ``loaded`` (some of the row's
    transactions were new), ``already_held``. ``hot`` (see
    ``transactions.hot_contracts``) salts very large contracts in the join.
    """
    ran = claims if failed is None else claims.where(F.col("DELIVERY_DATE") < F.lit(failed))
    nothing = F.lit(0).cast("bigint").alias("_TX")
    columns = ["DELIVERY_DATE", "OUTCOME", "_N", "_SUM", "_TX"]

    def plain(rows: DataFrame, outcome: str) -> DataFrame:
        rows = rows.select("DELIVERY_DATE", "AMOUNT", F.lit(outcome).alias("OUTCOME"))
        grouped = rows.groupBy("DELIVERY_DATE", "OUTCOME")
        return grouped.agg(F.count(F.lit(1)).alias("_N"), F.sum("AMOUNT").alias("_SUM")).select(*columns[:4], nothing)

    # Equal ids, contracts and deliveries share one fate, so they travel as one row.
    claimed = (
        ran.where(F.col("CLAIM_ID").isNotNull() & F.col("CONTRAT_ID").isNotNull())
        .groupBy("CLAIM_ID", "CONTRAT_ID", "DELIVERY_DATE")
        .agg(F.count(F.lit(1)).alias("_N"), F.sum("AMOUNT").alias("_SUM"))
        .withColumn("SOURCE_SYSTEM_ID", claim_number_or_null("CLAIM_ID"))
    )
    held_by = (
        contracts.where(F.col("CONTRACT_ID").isNotNull())
        .groupBy(
            contract_system("SOURCE_SYSTEM").alias("CONTRACT_SOURCE_SYSTEM"),
            F.col("CONTRACT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID"),
        )
        .agg(F.count(F.lit(1)).alias("_CONTRACTS"))
    )
    pairs = salted_inner_join(claimed, held_by, "CONTRAT_ID", "CONTRACT_SOURCE_SYSTEM_ID", hot)
    held = target.select(*TRANSACTION_KEYS).distinct().withColumn("_HELD", F.lit(True))
    first = F.min("DELIVERY_DATE").over(Window.partitionBy(*TRANSACTION_KEYS))
    inserted = F.col("_HELD").isNull() & (F.col("DELIVERY_DATE") == first)
    decided = (
        pairs.join(held, TRANSACTION_KEYS, "left")
        .withColumn("_NEW", F.when(inserted, F.col("_CONTRACTS")).otherwise(F.lit(0)))
        .groupBy("CLAIM_ID", "CONTRAT_ID", "DELIVERY_DATE", "_N", "_SUM")
        .agg((F.sum("_NEW") * F.col("_N")).alias("_TX"))
        .withColumn("OUTCOME", F.when(F.col("_TX") > 0, "loaded").otherwise("already_held"))
        .select(*columns)
    )
    parts = decided.unionByName(plain(ran.where(F.col("CLAIM_ID").isNull()), "no_claim_id")).unionByName(
        plain(orphan_claims(ran.where(F.col("CLAIM_ID").isNotNull()), contracts, hot), "no_contract")
    )
    if failed is not None:
        parts = parts.unionByName(plain(claims.where(F.col("DELIVERY_DATE") >= F.lit(failed)), "not_run"))
    return parts.groupBy("DELIVERY_DATE", "OUTCOME").agg(
        F.sum("_N").alias("CLAIM_ROWS"),
        F.sum("_SUM").cast("decimal(26,5)").alias("CLAIM_AMOUNT"),
        F.sum("_TX").alias("TRANSACTIONS"),
    )
