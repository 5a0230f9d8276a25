"""Grouped reports over claims, contracts and transactions.

Every report is a grouped aggregate that Spark computes partially on each
map task before the shuffle, so a contract that carries a large share of
the claims costs one partial row per task, not one hot reducer. Joins to
contracts happen after claims are aggregated per contract id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.columns import (
    claim_number_or_null,
    contract_system,
    has_claim_number,
    transaction_direction,
    transaction_type,
)
from silverline.schemas import TRANSACTION_KEYS

TOTAL = "decimal(26,5)"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def money_sum(col: str) -> Column:
    """Sum of the non-NULL values as decimal(26,5); NULL when there are none."""
    return F.sum(F.col(col)).cast(TOTAL)


def claims_per_contract(claims: DataFrame) -> DataFrame:
    """Per non-NULL contract id: rows, distinct claim ids, money and loss-date range."""
    return (
        claims.where(F.col("CONTRAT_ID").isNotNull())
        .groupBy("CONTRAT_ID")
        .agg(
            F.count(F.lit(1)).alias("CLAIM_ROWS"),
            F.count_distinct("CLAIM_ID").alias("DISTINCT_CLAIMS"),
            money_sum("AMOUNT").alias("TOTAL_AMOUNT"),
            F.min("DATE_OF_LOSS").alias("FIRST_LOSS"),
            F.max("DATE_OF_LOSS").alias("LAST_LOSS"),
        )
    )


def claims_skew_profile(claims: DataFrame, total_rows: int) -> DataFrame:
    """Rows and share of ``total_rows`` per contract id and per delivery (NULL ids are one group)."""

    def profile(dimension: str, column: str) -> DataFrame:
        groups = claims.groupBy(column).agg(F.count(F.lit(1)).alias("CLAIM_ROWS"))
        keys = [
            F.col(c) if c == column else F.lit(None).cast(claims.schema[c].dataType).alias(c)
            for c in ("CONTRAT_ID", "DELIVERY_DATE")
        ]
        share = (F.col("CLAIM_ROWS") / F.lit(float(total_rows))).alias("SHARE")
        return groups.select(F.lit(dimension).alias("DIMENSION"), *keys, "CLAIM_ROWS", share)

    return profile("contract", "CONTRAT_ID").unionByName(profile("delivery", "DELIVERY_DATE"))


def transaction_totals(claims: DataFrame, contracts: DataFrame, by: dict[str, Column]) -> DataFrame:
    """Transactions counted (``ROWS``) and summed (``VALUE``) per contract system and claim property.

    ``by`` names expressions over the claims columns. Claims are summed per
    contract id and property before the join, so the join never sees a large
    contract's single claims. A paired claim without a usable number fails
    the query, as it fails the load.
    """
    number = claim_number_or_null("CLAIM_ID")
    per_id = (
        claims.where(F.col("CLAIM_ID").isNotNull() & F.col("CONTRAT_ID").isNotNull())
        .groupBy("CONTRAT_ID", *[c.alias(n) for n, c in by.items()])
        .agg(
            F.count(F.lit(1)).alias("_N"),
            F.sum("AMOUNT").alias("_SUM"),
            F.min(F.when(number.isNull(), F.col("CLAIM_ID"))).alias("_UNUSABLE"),
        )
        .withColumn("_USABLE", F.when(F.col("_UNUSABLE").isNull(), F.lit(1)))
    )
    held_by = (
        contracts.where(F.col("CONTRACT_ID").isNotNull())
        .groupBy("CONTRACT_ID", contract_system("SOURCE_SYSTEM").alias("CONTRACT_SOURCE_SYSTEM"))
        .agg(F.count(F.lit(1)).alias("_CONTRACTS"))
    )
    pairs = held_by.join(per_id, F.col("CONTRACT_ID") == F.col("CONTRAT_ID"), "inner")
    return pairs.where(has_claim_number("_USABLE", "_UNUSABLE", "CONTRACT_SOURCE_SYSTEM")).select(
        "CONTRACT_SOURCE_SYSTEM",
        *by,
        (F.col("_N") * F.col("_CONTRACTS")).alias("ROWS"),
        (F.col("_SUM") * F.col("_CONTRACTS")).alias("VALUE"),
    )


def transaction_totals_rollup(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rows and value by system, direction and type at every roll-up level (3 = finest, 0 = total)."""
    dims = ["CONTRACT_SOURCE_SYSTEM", "TRANSACTION_DIRECTION", "TRANSACTION_TYPE"]
    by = {"TRANSACTION_DIRECTION": transaction_direction("CLAIM_ID"), "TRANSACTION_TYPE": transaction_type("CLAIM_TYPE")}
    return (
        transaction_totals(claims, contracts, by)
        .rollup(*dims)
        .agg(
            F.grouping_id().alias("_GID"),
            F.coalesce(F.sum("ROWS"), F.lit(0)).alias("ROWS"),
            money_sum("VALUE").alias("TOTAL_VALUE"),
        )
        .select(
            (F.lit(len(dims)) - F.bit_count("_GID")).cast("int").alias("LEVEL"),
            *dims,
            "ROWS",
            "TOTAL_VALUE",
        )
    )


def monthly_loss_totals(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rows and value per month of loss (first day of the month) and direction."""
    by = {"LOSS_MONTH": F.trunc("DATE_OF_LOSS", "month"), "TRANSACTION_DIRECTION": transaction_direction("CLAIM_ID")}
    return (
        transaction_totals(claims, contracts, by)
        .groupBy("LOSS_MONTH", "TRANSACTION_DIRECTION")
        .agg(F.sum("ROWS").alias("ROWS"), money_sum("VALUE").alias("TOTAL_VALUE"))
    )


def exposure_by_contract_type(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Claim-contract pairs and their claimed money per contract type.

    Claims are first reduced to one row per contract id (rows and money),
    so the join to contracts never sees a hot contract's individual claims.
    """
    per_id = (
        claims.where(F.col("CONTRAT_ID").isNotNull())
        .groupBy("CONTRAT_ID")
        .agg(F.count(F.lit(1)).alias("_N"), F.sum("AMOUNT").alias("_S"))
    )
    k = contracts.where(F.col("CONTRACT_ID").isNotNull()).select("CONTRACT_ID", "CONTRACT_TYPE")
    pairs = k.join(per_id, k["CONTRACT_ID"] == per_id["CONTRAT_ID"], "inner")
    return pairs.groupBy("CONTRACT_TYPE").agg(
        F.sum("_N").alias("PAIRS"), F.sum("_S").cast(TOTAL).alias("TOTAL_AMOUNT")
    )


DIRECTION_COLUMNS = ["COINSURANCE", "REINSURANCE", "UNKNOWN"]


def transaction_direction_pivot(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Transaction value per contract system, one column per direction."""
    out = (
        transaction_totals(claims, contracts, {"TRANSACTION_DIRECTION": transaction_direction("CLAIM_ID")})
        .groupBy("CONTRACT_SOURCE_SYSTEM")
        .pivot("TRANSACTION_DIRECTION", DIRECTION_COLUMNS)
        .agg(F.sum("VALUE"))
    )
    return out.select("CONTRACT_SOURCE_SYSTEM", *[F.col(c).cast(TOTAL).alias(c) for c in DIRECTION_COLUMNS])


# Reporting-delay buckets: label and inclusive upper bound in days (None: no bound).
LAG_BUCKETS = [("0-7", 7), ("8-30", 30), ("31-90", 90), ("91-365", 365), ("over_365", None)]


def loss_lag_histogram(claims: DataFrame) -> DataFrame:
    """Rows per bucket of days from loss to claim creation (UTC), for rows with both dates."""
    lag = F.datediff(utc_date("CREATION_DATE"), F.col("DATE_OF_LOSS"))
    bucket = F.when(lag < 0, "negative")
    for label, upper in LAG_BUCKETS:
        bucket = bucket.when(lag <= upper, label) if upper is not None else bucket.otherwise(label)
    return (
        claims.where(F.col("DATE_OF_LOSS").isNotNull() & F.col("CREATION_DATE").isNotNull())
        .groupBy(bucket.alias("BUCKET"))
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )


def first_seen_delivery(claims: DataFrame) -> DataFrame:
    """Per non-NULL claim id: first and last delivery, rows and distinct deliveries."""
    return (
        claims.where(F.col("CLAIM_ID").isNotNull())
        .groupBy("CLAIM_ID")
        .agg(
            F.min("DELIVERY_DATE").alias("FIRST_DELIVERY"),
            F.max("DELIVERY_DATE").alias("LAST_DELIVERY"),
            F.count(F.lit(1)).alias("ROWS"),
            F.count_distinct("DELIVERY_DATE").alias("DELIVERIES"),
        )
    )


def late_deliveries(claims: DataFrame) -> DataFrame:
    """Per delivery: rows, rows delivered after the month-end of their creation, and the largest delay."""
    month_end = F.last_day(utc_date("CREATION_DATE"))
    late = F.col("CREATION_DATE").isNotNull() & (F.col("DELIVERY_DATE") > month_end)
    delay = F.when(late, F.datediff(F.col("DELIVERY_DATE"), month_end))
    return claims.groupBy("DELIVERY_DATE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(late).alias("LATE_ROWS"),
        F.max(delay).cast("int").alias("MAX_DELAY_DAYS"),
    )


def delivery_profile(claims: DataFrame) -> DataFrame:
    """Per delivery: rows, NULL ids, distinct ids, ids new to this delivery, and money."""
    base = claims.groupBy("DELIVERY_DATE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("CLAIM_ID").isNull()).alias("NULL_IDS"),
        F.count_distinct("CLAIM_ID").alias("DISTINCT_IDS"),
        money_sum("AMOUNT").alias("TOTAL_AMOUNT"),
    )
    first = (
        claims.where(F.col("CLAIM_ID").isNotNull())
        .groupBy("CLAIM_ID")
        .agg(F.min("DELIVERY_DATE").alias("DELIVERY_DATE"))
        .groupBy("DELIVERY_DATE")
        .agg(F.count(F.lit(1)).alias("NEW_IDS"))
    )
    return base.join(first, "DELIVERY_DATE", "left").select(
        "DELIVERY_DATE",
        "ROWS",
        "NULL_IDS",
        "DISTINCT_IDS",
        F.coalesce(F.col("NEW_IDS"), F.lit(0)).alias("NEW_IDS"),
        "TOTAL_AMOUNT",
    )


def contract_id_collisions(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contract ids held under more than one source system (NULL counts as one), with claim rows."""
    ids = (
        contracts.where(F.col("CONTRACT_ID").isNotNull())
        .groupBy("CONTRACT_ID")
        .agg(
            F.count_distinct(F.struct("SOURCE_SYSTEM")).alias("SYSTEMS"),
            F.count(F.lit(1)).alias("CONTRACT_ROWS"),
        )
        .where(F.col("SYSTEMS") > 1)
    )
    per_id = claims.where(F.col("CONTRAT_ID").isNotNull()).groupBy("CONTRAT_ID").agg(F.count(F.lit(1)).alias("_N"))
    return ids.join(per_id, ids["CONTRACT_ID"] == per_id["CONTRAT_ID"], "left").select(
        "CONTRACT_ID", "SYSTEMS", "CONTRACT_ROWS", F.coalesce(F.col("_N"), F.lit(0)).alias("CLAIM_ROWS")
    )


def merge_key_collisions(transactions: DataFrame) -> DataFrame:
    """Merge keys that carry more than one distinct digest, i.e. different claims."""
    return (
        transactions.groupBy(*TRANSACTION_KEYS)
        .agg(F.count_distinct("NSE_ID").alias("DIGESTS"), F.count(F.lit(1)).alias("ROWS"))
        .where(F.col("DIGESTS") > 1)
    )


def repeated_claim_rows(claims: DataFrame) -> DataFrame:
    """Claims rows that occur more than once with identical content, with their number of copies."""
    cols = claims.columns
    return claims.groupBy(*cols).agg(F.count(F.lit(1)).alias("COPIES")).where(F.col("COPIES") > 1)


def target_key_duplicates(target: DataFrame) -> DataFrame:
    """Merge keys stored more than once: rows, distinct digests and exact repeat rows."""
    return (
        target.groupBy(*TRANSACTION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_distinct("NSE_ID").alias("DIGESTS"),
            F.count_distinct(F.struct(*target.columns)).alias("_DISTINCT_ROWS"),
        )
        .where(F.col("ROWS") > 1)
        .select(*TRANSACTION_KEYS, "ROWS", "DIGESTS", (F.col("ROWS") - F.col("_DISTINCT_ROWS")).alias("EXACT_REPEATS"))
    )


CLAIM_VERSION = ["CONTRAT_ID", "CLAIM_TYPE", "DATE_OF_LOSS", "AMOUNT", "CREATION_DATE"]


def claim_corrections(claims: DataFrame) -> DataFrame:
    """Claim ids delivered in two or more deliveries with more than one distinct version."""
    return (
        claims.where(F.col("CLAIM_ID").isNotNull())
        .groupBy("CLAIM_ID")
        .agg(
            F.min("DELIVERY_DATE").alias("FIRST_DELIVERY"),
            F.max("DELIVERY_DATE").alias("LAST_DELIVERY"),
            F.count_distinct("DELIVERY_DATE").alias("DELIVERIES"),
            F.count_distinct(F.struct(*CLAIM_VERSION)).alias("VERSIONS"),
        )
        .where((F.col("DELIVERIES") >= 2) & (F.col("VERSIONS") > 1))
    )


def contracts_without_claims(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """(system, contract id) pairs no claim refers to, with their contract row count."""
    ids = claims.where(F.col("CONTRAT_ID").isNotNull()).select(F.col("CONTRAT_ID").alias("_ID")).distinct()
    pairs = (
        contracts.where(F.col("CONTRACT_ID").isNotNull())
        .groupBy("SOURCE_SYSTEM", "CONTRACT_ID")
        .agg(F.count(F.lit(1)).alias("CONTRACT_ROWS"))
    )
    return pairs.join(ids, pairs["CONTRACT_ID"] == ids["_ID"], "left_anti")


def approx_distinct_claims_per_system(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct claim ids per recording system (NULL one group)."""
    return claims.groupBy("SOURCE_SYSTEM").agg(
        F.approx_count_distinct("CLAIM_ID", rsd).cast("double").alias("ESTIMATE")
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P50, P90 and P99 of transaction value per direction (rank error 1/accuracy)."""
    q = F.percentile_approx("CONFORMED_VALUE", [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.where(F.col("CONFORMED_VALUE").isNotNull())
        .groupBy("TRANSACTION_DIRECTION")
        .agg(F.count(F.lit(1)).alias("N"), q.alias("_Q"))
        .select(
            "TRANSACTION_DIRECTION",
            "N",
            *[F.col("_Q")[i].cast("decimal(16,5)").alias(n) for i, n in enumerate(["P50", "P90", "P99"])],
        )
    )


def heavy_contracts(claims: DataFrame, total_rows: int, min_share: float = 0.0075) -> DataFrame:
    """Contract ids whose claims rows are at least ``min_share`` of ``total_rows``.

    Counts are exact: a partial count per id on each task, merged after one
    shuffle, is as cheap as a sketch for this and has no error.
    """
    return (
        claims.where(F.col("CONTRAT_ID").isNotNull())
        .groupBy("CONTRAT_ID")
        .agg(F.count(F.lit(1)).cast("double").alias("ESTIMATED_ROWS"))
        .where(F.col("ESTIMATED_ROWS") >= F.lit(min_share * total_rows))
    )
