"""The building blocks of the transactions job, each run on its own over the tables.

Each job applies one rule of the transactions job (a column function, the
join, the conforming cast, the row-count gate) to the given tables, so the
rule can be inspected and checked in isolation. The SQL beside each states
the same result in plain SQL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from silverline.functions.columns import (
    DEFAULT_SYSTEM,
    SYSTEM_PREFIX,
    claim_id_token,
    contract_system,
    transaction_direction,
    transaction_type,
)
from silverline.operators.conform import conform_to_schema
from silverline.operators.enrich import add_key_digest
from silverline.operators.sql import sql_over_views
from silverline.operators.transactions import (
    TRANSACTIONS_WITHOUT_DIGEST_SQL,
    claims_to_transactions,
    hot_contracts,
    pair_claims_with_contracts,
)
from silverline.plans.transaction_jobs import LOAD_TIME
from silverline.schemas import CLAIMS_CSV_SCHEMA
from silverline.sources import tables

# The claims schema as job specs declare it: the contract id as a 32-bit INT.
SPEC_CLAIMS_SCHEMA = StructType(
    [StructField(f.name, IntegerType() if f.name == "CONTRAT_ID" else f.dataType, True) for f in CLAIMS_CSV_SCHEMA.fields]
)


def conform_claims_to_spec_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze claims conformed by name to the declared CSV claims schema (INT contract id, no delivery)."""
    return conform_to_schema(tables.claims(spark, tables_dir), SPEC_CLAIMS_SCHEMA)


CONFORM_CLAIMS_TO_SPEC_SCHEMA_SQL = """
SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CAST(CONTRAT_ID AS INTEGER) AS CONTRAT_ID, CLAIM_TYPE,
       DATE_OF_LOSS, AMOUNT, CREATION_DATE FROM claims
"""


def claim_contract_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim with an id paired with every contract row of its contract id."""
    claims = tables.claims(spark, tables_dir)
    pairs = pair_claims_with_contracts(claims, tables.contracts(spark, tables_dir), hot=hot_contracts(spark, claims))
    return pairs.select("CLAIM_ID", "CONTRACT_SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM")


CLAIM_CONTRACT_PAIRS_SQL = f"""
SELECT CLAIM_ID, CONTRACT_SOURCE_SYSTEM_ID, CONTRACT_SOURCE_SYSTEM FROM ({TRANSACTIONS_WITHOUT_DIGEST_SQL})
"""


def claims_with_digest_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose digest is not NULL: those with a claim id, since only a NULL id has a NULL digest."""
    claims = tables.claims(spark, tables_dir).select("CLAIM_ID", "DELIVERY_DATE").where(F.col("CLAIM_ID").isNotNull())
    return add_key_digest(claims, "CLAIM_ID")


# Renames and qualified columns in user SQL over the named inputs.
RENAMED_CONTRACT_COLUMNS_QUERY = """
SELECT k.SOURCE_SYSTEM AS CONTRACT_SYSTEM, k.CONTRACT_ID AS CONTRACT_NUMBER, k.CONTRACT_TYPE AS KIND FROM CONTRACTS k
"""


# The same projection over the stored contracts table.
RENAMED_CONTRACT_COLUMNS_SQL = RENAMED_CONTRACT_COLUMNS_QUERY.replace("FROM CONTRACTS k", "FROM contracts k")


def renamed_contract_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts projected with qualified, renamed columns by user SQL."""
    return sql_over_views(spark, {"CONTRACTS": tables.contracts(spark, tables_dir)}, RENAMED_CONTRACT_COLUMNS_QUERY)


# A named intermediate result whose derived column is then filtered, in user SQL.
CLAIM_NUMBERS_CTE_QUERY = """
WITH numbered AS (
  SELECT CLAIM_ID, CONTRAT_ID, TRY_CAST(SPLIT(CLAIM_ID, '_')[1] AS INT) AS CLAIM_NUMBER FROM CLAIMS
  WHERE SIZE(SPLIT(CLAIM_ID, '_')) > 1
)
SELECT CLAIM_ID, CONTRAT_ID, CLAIM_NUMBER FROM numbered WHERE CLAIM_NUMBER IS NOT NULL
"""


def claim_numbers_by_cte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with a usable number token, found through a CTE in user SQL."""
    return sql_over_views(spark, {"CLAIMS": tables.claims(spark, tables_dir)}, CLAIM_NUMBERS_CTE_QUERY)


CLAIM_NUMBERS_CTE_SQL = """
WITH numbered AS (
  SELECT CLAIM_ID, CONTRAT_ID, TRY_CAST(string_split(CLAIM_ID, '_')[2] AS INTEGER) AS CLAIM_NUMBER FROM claims
  WHERE len(string_split(CLAIM_ID, '_')) > 1
)
SELECT CLAIM_ID, CONTRAT_ID, CLAIM_NUMBER FROM numbered WHERE CLAIM_NUMBER IS NOT NULL
"""


def transactions_row_gate(spark: SparkSession, tables_dir: str, load_time: datetime = LOAD_TIME) -> DataFrame:
    """The transactions batch's row count and whether a load would write (``write``) or stop (``empty``)."""
    claims = tables.claims(spark, tables_dir)
    batch = claims_to_transactions(claims, tables.contracts(spark, tables_dir), load_time, hot_contracts(spark, claims))
    return batch.agg(F.count(F.lit(1)).alias("ROWS")).select(
        "ROWS", F.when(F.col("ROWS") > 0, "write").otherwise("empty").alias("GATE")
    )


TRANSACTIONS_ROW_GATE_SQL = f"""
SELECT COUNT(*) AS ROWS, CASE WHEN COUNT(*) > 0 THEN 'write' ELSE 'empty' END AS GATE
FROM ({TRANSACTIONS_WITHOUT_DIGEST_SQL})
"""


def contract_system_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract system names with the prefix removed, and with the default for NULL."""
    k = tables.contracts(spark, tables_dir)
    return k.select(
        "SOURCE_SYSTEM",
        "CONTRACT_ID",
        F.replace(F.col("SOURCE_SYSTEM"), F.lit(SYSTEM_PREFIX), F.lit("")).alias("WITHOUT_PREFIX"),
        contract_system("SOURCE_SYSTEM").alias("CONTRACT_SOURCE_SYSTEM"),
    )


CONTRACT_SYSTEM_NAMES_SQL = f"""
SELECT SOURCE_SYSTEM, CONTRACT_ID, REPLACE(SOURCE_SYSTEM, '{SYSTEM_PREFIX}', '') AS WITHOUT_PREFIX,
       COALESCE(REPLACE(SOURCE_SYSTEM, '{SYSTEM_PREFIX}', ''), '{DEFAULT_SYSTEM}') AS CONTRACT_SOURCE_SYSTEM
FROM contracts
"""


def claim_id_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids split on ``_``: the prefix token and the number token (NULL when missing)."""
    c = tables.claims(spark, tables_dir)
    return c.select("CLAIM_ID", claim_id_token("CLAIM_ID", 0).alias("PREFIX"), claim_id_token("CLAIM_ID", 1).alias("NUMBER_TOKEN"))


CLAIM_ID_TOKENS_SQL = """
SELECT CLAIM_ID, string_split(CLAIM_ID, '_')[1] AS PREFIX, string_split(CLAIM_ID, '_')[2] AS NUMBER_TOKEN FROM claims
"""


def decoded_claim_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim type codes and id prefixes decoded into transaction type and direction."""
    c = tables.claims(spark, tables_dir)
    return c.select(
        "CLAIM_ID",
        "CLAIM_TYPE",
        transaction_type("CLAIM_TYPE").alias("TRANSACTION_TYPE"),
        transaction_direction("CLAIM_ID").alias("TRANSACTION_DIRECTION"),
    )


DECODED_CLAIM_CODES_SQL = """
SELECT CLAIM_ID, CLAIM_TYPE,
       CASE CLAIM_TYPE WHEN '1' THEN 'Private' WHEN '2' THEN 'Corporate' ELSE 'Unknown' END AS TRANSACTION_TYPE,
       CASE string_split(CLAIM_ID, '_')[1] WHEN 'CL' THEN 'COINSURANCE' WHEN 'RX' THEN 'REINSURANCE'
            ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION
FROM claims
"""


def formatted_claim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss dates as ``yyyy-MM-dd`` and creation times as ``yyyy-MM-dd HH:mm:ss`` (UTC) text."""
    c = tables.claims(spark, tables_dir)
    secs = F.unix_seconds("CREATION_DATE")
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    of_day = F.pmod(secs, F.lit(86400))
    utc_text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (of_day / 3600).cast("int"),
        ((of_day % 3600) / 60).cast("int"),
        (of_day % 60).cast("int"),
    )
    return c.select(
        "CLAIM_ID",
        F.date_format("DATE_OF_LOSS", "yyyy-MM-dd").alias("BUSINESS_DATE_TEXT"),
        F.when(secs.isNotNull(), utc_text).alias("CREATION_TEXT"),
    )


FORMATTED_CLAIM_DATES_SQL = """
SELECT CLAIM_ID, strftime(DATE_OF_LOSS, '%Y-%m-%d') AS BUSINESS_DATE_TEXT,
       strftime(timezone('UTC', CREATION_DATE), '%Y-%m-%d %H:%M:%S') AS CREATION_TEXT
FROM claims
"""


def claims_stamped_with_load_time(spark: SparkSession, tables_dir: str, load_time: datetime = LOAD_TIME) -> DataFrame:
    """Every claim id stamped with one load instant."""
    return tables.claims(spark, tables_dir).select("CLAIM_ID", F.lit(load_time).alias("SYSTEM_TIMESTAMP"))


CLAIMS_STAMPED_WITH_LOAD_TIME_SQL = f"""
SELECT CLAIM_ID, TIMESTAMPTZ '{LOAD_TIME.isoformat()}' AS SYSTEM_TIMESTAMP FROM claims
"""
