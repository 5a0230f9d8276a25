"""Claims and contracts to transaction rows.

The plan is one inner join of claims to contracts on the contract id, with
the decoding done by built-in expressions on each side before the join and
the MD4 digest of the claim id added as one vectorised Python step after
it. Claims without an id are filtered before the join, so the digest node
sees only rows that reach the output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.columns import (
    claim_number_or_null,
    contract_system,
    has_claim_number,
    to_second,
    transaction_direction,
    transaction_type,
)
from silverline.functions.md4 import md4_hex
from silverline.operators.conform import conform_to_schema
from silverline.operators.skew import hot_key_buckets, salted_inner_join
from silverline.schemas import TRANSACTIONS_SCHEMA

# Working column names used between pairing and finishing.
NUMBER = "_CLAIM_NUMBER"


def _as_column(value: Column | datetime | str) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value)


def claim_columns(claims: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What a claim gives a transaction, for claims that can pair; ``_PAIR_ID`` is the contract id they name."""
    return claims.where(F.col("CLAIM_ID").isNotNull() & F.col("CONTRAT_ID").isNotNull()).select(
        F.col("CONTRAT_ID").alias("_PAIR_ID"),
        F.col("CLAIM_ID"),
        claim_number_or_null("CLAIM_ID").alias(NUMBER),
        transaction_type("CLAIM_TYPE").alias("TRANSACTION_TYPE"),
        transaction_direction("CLAIM_ID").alias("TRANSACTION_DIRECTION"),
        F.col("AMOUNT").alias("CONFORMED_VALUE"),
        F.col("DATE_OF_LOSS").alias("BUSINESS_DATE"),
        to_second("CREATION_DATE").alias("CREATION_DATE"),
        *[F.col(k) for k in keep],
    )


def contract_columns(contracts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What a contract gives a transaction, for contracts that can pair."""
    return contracts.where(F.col("CONTRACT_ID").isNotNull()).select(
        contract_system("SOURCE_SYSTEM").alias("CONTRACT_SOURCE_SYSTEM"),
        F.col("CONTRACT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID"),
        *[F.col(k) for k in keep],
    )


def pair_claims_with_contracts(
    claims: DataFrame,
    contracts: DataFrame,
    keep: tuple[str, ...] = (),
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join every claim that has an id to every contract row with its contract id.

    NULL ids never pair; repeated rows pair repeatedly; a contract id held
    under two systems pairs each claim twice. The result carries the decoded
    transaction columns plus ``CLAIM_ID`` and the leniently parsed claim
    number, so a caller may filter or digest before finishing. Columns named
    in ``keep`` are carried over from the claims side. ``hot`` (from
    ``hot_contracts``) salts the contract ids that carry a large share of
    the claims, so no single task receives all of a pool contract's claims.
    """
    return salted_inner_join(
        claim_columns(claims, keep), contract_columns(contracts), "_PAIR_ID", "CONTRACT_SOURCE_SYSTEM_ID", hot
    ).drop("_PAIR_ID")


def hot_contracts(
    spark: SparkSession, claims: DataFrame, min_share: float = 0.001, total: int | None = None
) -> DataFrame | None:
    """The contract ids whose claims are too many for one task, with their salt buckets.

    ``total`` is the number of claims with an id, when already counted.
    """
    ids = claims.where(F.col("CLAIM_ID").isNotNull()).select(F.col("CONTRAT_ID"))
    return hot_key_buckets(spark, ids, "CONTRAT_ID", min_share, total=total)


def keyed_pairs(paired: DataFrame) -> DataFrame:
    """Paired rows with ``SOURCE_SYSTEM_ID`` set leniently (NULL for an unusable number)."""
    return paired.withColumn("SOURCE_SYSTEM_ID", F.col(NUMBER))


def finish_transactions(
    paired: DataFrame,
    system_timestamp: Column | datetime | str,
    digest: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Turn paired rows into rows of the transactions schema.

    With ``strict`` an unusable claim number fails the query (no output at
    all), as the load of a batch with such a claim must. ``digest`` adds
    NSE_ID as the MD4 of the claim id; without it the column must already
    be present.
    """
    if strict:
        paired = paired.where(has_claim_number(NUMBER, "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM"))
    out = paired.withColumn("SOURCE_SYSTEM_ID", F.col(NUMBER)).withColumn(
        "SYSTEM_TIMESTAMP", _as_column(system_timestamp)
    )
    if digest:
        out = out.withColumn("NSE_ID", md4_hex("CLAIM_ID"))
    return conform_to_schema(out, TRANSACTIONS_SCHEMA)


def claims_to_transactions(
    claims: DataFrame,
    contracts: DataFrame,
    system_timestamp: Column | datetime | str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Transaction rows for every claim with an id that pairs with a contract row.

    CONTRACT_SOURCE_SYSTEM is the contract's system without ``Contract_SR_``
    (``Europe 3`` for NULL); SOURCE_SYSTEM_ID the claim id's number token;
    TRANSACTION_TYPE and TRANSACTION_DIRECTION decode the claim type and the
    id prefix; CREATION_DATE is cut to the second; SYSTEM_TIMESTAMP is the
    given load instant; NSE_ID is the hex MD4 of the whole claim id. Any
    paired claim with an unusable number fails the query.
    """
    return finish_transactions(pair_claims_with_contracts(claims, contracts, hot=hot), system_timestamp)


# Transaction rows without the digest column, as SQL, for the reports built on them.
TRANSACTIONS_WITHOUT_DIGEST_SQL = """
SELECT
  COALESCE(REPLACE(k.SOURCE_SYSTEM, 'Contract_SR_', ''), 'Europe 3') AS CONTRACT_SOURCE_SYSTEM,
  k.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
  CAST(string_split(c.CLAIM_ID, '_')[2] AS INTEGER) AS SOURCE_SYSTEM_ID,
  CASE c.CLAIM_TYPE WHEN '1' THEN 'Private' WHEN '2' THEN 'Corporate' ELSE 'Unknown' END AS TRANSACTION_TYPE,
  CASE string_split(c.CLAIM_ID, '_')[1] WHEN 'CL' THEN 'COINSURANCE' WHEN 'RX' THEN 'REINSURANCE'
       ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION,
  c.AMOUNT AS CONFORMED_VALUE,
  c.DATE_OF_LOSS AS BUSINESS_DATE,
  date_trunc('second', c.CREATION_DATE) AS CREATION_DATE,
  c.CLAIM_ID AS CLAIM_ID
FROM contracts k JOIN claims c ON c.CONTRAT_ID = k.CONTRACT_ID
WHERE c.CLAIM_ID IS NOT NULL
"""
