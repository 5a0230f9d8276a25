"""Report, audit and history jobs over the claims tables.

Each job reads its tables from ``<tables_dir>/<name>.parquet`` and returns
a DataFrame. Where a job's result can be stated in plain SQL over the same
tables, the statement sits beside it as a constant (DuckDB dialect); the
tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import paths
from silverline.operators import checks, history, reports
from silverline.operators.transactions import TRANSACTIONS_WITHOUT_DIGEST_SQL
from silverline.operators.transactions import claims_to_transactions as build_transactions
from silverline.operators.transactions import hot_contracts
from silverline.plans.transaction_jobs import LOAD_TIME
from silverline.sources import tables


def _transactions(spark: SparkSession, tables_dir: str, load_time: datetime = LOAD_TIME) -> DataFrame:
    claims = tables.claims(spark, tables_dir)
    return build_transactions(claims, tables.contracts(spark, tables_dir), load_time, hot_contracts(spark, claims))


def claims_per_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rows, distinct claims, money and loss-date range per contract id."""
    return reports.claims_per_contract(tables.claims(spark, tables_dir))


CLAIMS_PER_CONTRACT_SQL = """
SELECT CONTRAT_ID, COUNT(*) AS CLAIM_ROWS, COUNT(DISTINCT CLAIM_ID) AS DISTINCT_CLAIMS,
       CAST(SUM(AMOUNT) AS DECIMAL(26,5)) AS TOTAL_AMOUNT,
       MIN(DATE_OF_LOSS) AS FIRST_LOSS, MAX(DATE_OF_LOSS) AS LAST_LOSS
FROM claims WHERE CONTRAT_ID IS NOT NULL GROUP BY CONTRAT_ID
"""


def transaction_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows and value by system, direction and type, with all roll-up levels."""
    return reports.transaction_totals_rollup(tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir))


TRANSACTION_TOTALS_ROLLUP_SQL = f"""
WITH t AS ({TRANSACTIONS_WITHOUT_DIGEST_SQL})
SELECT CAST(3 - (GROUPING(CONTRACT_SOURCE_SYSTEM) + GROUPING(TRANSACTION_DIRECTION)
                 + GROUPING(TRANSACTION_TYPE)) AS INTEGER) AS LEVEL,
       CONTRACT_SOURCE_SYSTEM, TRANSACTION_DIRECTION, TRANSACTION_TYPE,
       COUNT(*) AS ROWS, CAST(SUM(CONFORMED_VALUE) AS DECIMAL(26,5)) AS TOTAL_VALUE
FROM t GROUP BY ROLLUP (CONTRACT_SOURCE_SYSTEM, TRANSACTION_DIRECTION, TRANSACTION_TYPE)
"""


def monthly_loss_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows and value per month of loss and direction."""
    return reports.monthly_loss_totals(tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir))


MONTHLY_LOSS_TOTALS_SQL = f"""
WITH t AS ({TRANSACTIONS_WITHOUT_DIGEST_SQL})
SELECT CAST(date_trunc('month', BUSINESS_DATE) AS DATE) AS LOSS_MONTH, TRANSACTION_DIRECTION,
       COUNT(*) AS ROWS, CAST(SUM(CONFORMED_VALUE) AS DECIMAL(26,5)) AS TOTAL_VALUE
FROM t GROUP BY 1, 2
"""


def exposure_by_contract_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim-contract pairs and claimed money per contract type."""
    return reports.exposure_by_contract_type(tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir))


EXPOSURE_BY_CONTRACT_TYPE_SQL = """
SELECT k.CONTRACT_TYPE, COUNT(*) AS PAIRS, CAST(SUM(c.AMOUNT) AS DECIMAL(26,5)) AS TOTAL_AMOUNT
FROM contracts k JOIN claims c ON c.CONTRAT_ID = k.CONTRACT_ID
GROUP BY k.CONTRACT_TYPE
"""


def transaction_direction_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction value per contract system with one column per direction."""
    return reports.transaction_direction_pivot(tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir))


TRANSACTION_DIRECTION_PIVOT_SQL = f"""
WITH t AS ({TRANSACTIONS_WITHOUT_DIGEST_SQL})
SELECT CONTRACT_SOURCE_SYSTEM,
  CAST(SUM(CONFORMED_VALUE) FILTER (WHERE TRANSACTION_DIRECTION = 'COINSURANCE') AS DECIMAL(26,5)) AS COINSURANCE,
  CAST(SUM(CONFORMED_VALUE) FILTER (WHERE TRANSACTION_DIRECTION = 'REINSURANCE') AS DECIMAL(26,5)) AS REINSURANCE,
  CAST(SUM(CONFORMED_VALUE) FILTER (WHERE TRANSACTION_DIRECTION = 'UNKNOWN') AS DECIMAL(26,5)) AS UNKNOWN
FROM t GROUP BY CONTRACT_SOURCE_SYSTEM
"""


def loss_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per bucket of reporting delay (days from loss to creation)."""
    return reports.loss_lag_histogram(tables.claims(spark, tables_dir))


LOSS_LAG_HISTOGRAM_SQL = """
WITH l AS (
  SELECT CAST(timezone('UTC', CREATION_DATE) AS DATE) - DATE_OF_LOSS AS LAG FROM claims
  WHERE DATE_OF_LOSS IS NOT NULL AND CREATION_DATE IS NOT NULL)
SELECT CASE WHEN LAG < 0 THEN 'negative' WHEN LAG <= 7 THEN '0-7' WHEN LAG <= 30 THEN '8-30'
            WHEN LAG <= 90 THEN '31-90' WHEN LAG <= 365 THEN '91-365' ELSE 'over_365' END AS BUCKET,
       COUNT(*) AS ROWS
FROM l GROUP BY 1
"""


def first_seen_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last delivery, rows and deliveries per claim id."""
    return reports.first_seen_delivery(tables.claims(spark, tables_dir))


FIRST_SEEN_DELIVERY_SQL = """
SELECT CLAIM_ID, MIN(DELIVERY_DATE) AS FIRST_DELIVERY, MAX(DELIVERY_DATE) AS LAST_DELIVERY,
       COUNT(*) AS ROWS, COUNT(DISTINCT DELIVERY_DATE) AS DELIVERIES
FROM claims WHERE CLAIM_ID IS NOT NULL GROUP BY CLAIM_ID
"""


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, the rows that arrived after the month-end of their creation."""
    return reports.late_deliveries(tables.claims(spark, tables_dir))


LATE_DELIVERIES_SQL = """
WITH c AS (
  SELECT DELIVERY_DATE, CREATION_DATE,
         last_day(CAST(timezone('UTC', CREATION_DATE) AS DATE)) AS MONTH_END FROM claims)
SELECT DELIVERY_DATE, COUNT(*) AS ROWS,
       COUNT(*) FILTER (WHERE CREATION_DATE IS NOT NULL AND DELIVERY_DATE > MONTH_END) AS LATE_ROWS,
       CAST(MAX(DELIVERY_DATE - MONTH_END) FILTER (WHERE CREATION_DATE IS NOT NULL AND DELIVERY_DATE > MONTH_END)
            AS INTEGER) AS MAX_DELAY_DAYS
FROM c GROUP BY DELIVERY_DATE
"""


def delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, missing ids, new ids and money per claims delivery."""
    return reports.delivery_profile(tables.claims(spark, tables_dir))


DELIVERY_PROFILE_SQL = """
WITH f AS (SELECT CLAIM_ID, MIN(DELIVERY_DATE) AS D FROM claims WHERE CLAIM_ID IS NOT NULL GROUP BY CLAIM_ID),
n AS (SELECT D, COUNT(*) AS NEW_IDS FROM f GROUP BY D)
SELECT c.DELIVERY_DATE, COUNT(*) AS ROWS, COUNT(*) FILTER (WHERE c.CLAIM_ID IS NULL) AS NULL_IDS,
       COUNT(DISTINCT c.CLAIM_ID) AS DISTINCT_IDS, COALESCE(MAX(n.NEW_IDS), 0) AS NEW_IDS,
       CAST(SUM(c.AMOUNT) AS DECIMAL(26,5)) AS TOTAL_AMOUNT
FROM claims c LEFT JOIN n ON n.D = c.DELIVERY_DATE GROUP BY c.DELIVERY_DATE
"""


def contract_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract ids held under several source systems, with their claim rows."""
    return reports.contract_id_collisions(tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir))


CONTRACT_ID_COLLISIONS_SQL = """
WITH k AS (
  SELECT CONTRACT_ID, COUNT(DISTINCT COALESCE(SOURCE_SYSTEM, chr(0) || 'null')) AS SYSTEMS, COUNT(*) AS CONTRACT_ROWS
  FROM contracts WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID HAVING SYSTEMS > 1),
c AS (SELECT CONTRAT_ID, COUNT(*) AS N FROM claims GROUP BY CONTRAT_ID)
SELECT k.CONTRACT_ID, k.SYSTEMS, k.CONTRACT_ROWS, COALESCE(c.N, 0) AS CLAIM_ROWS
FROM k LEFT JOIN c ON c.CONTRAT_ID = k.CONTRACT_ID
"""


def merge_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys of the batch shared by different claims (several distinct digests)."""
    return reports.merge_key_collisions(_transactions(spark, tables_dir))


# Distinct digests equal distinct claim ids: MD4 has no known collisions on such short ids.
MERGE_KEY_COLLISIONS_SQL = f"""
WITH t AS ({TRANSACTIONS_WITHOUT_DIGEST_SQL})
SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID,
       COUNT(DISTINCT CLAIM_ID) AS DIGESTS, COUNT(*) AS ROWS
FROM t GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT CLAIM_ID) > 1
"""


def repeated_claim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rows delivered more than once with identical content."""
    return reports.repeated_claim_rows(tables.claims(spark, tables_dir))


REPEATED_CLAIM_ROWS_SQL = """
SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT,
       CREATION_DATE, DELIVERY_DATE, COUNT(*) AS COPIES
FROM claims GROUP BY ALL HAVING COUNT(*) > 1
"""


def target_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys stored more than once in silver_transactions."""
    return reports.target_key_duplicates(tables.silver_transactions(spark, tables_dir))


TARGET_KEY_DUPLICATES_SQL = """
WITH g AS (
  SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID,
         COUNT(*) AS ROWS, COUNT(DISTINCT NSE_ID) AS DIGESTS
  FROM silver_transactions GROUP BY 1, 2, 3 HAVING COUNT(*) > 1),
u AS (
  SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID, COUNT(*) AS DISTINCT_ROWS
  FROM (SELECT DISTINCT * FROM silver_transactions) GROUP BY 1, 2, 3)
SELECT g.CONTRACT_SOURCE_SYSTEM, g.CONTRACT_SOURCE_SYSTEM_ID, g.SOURCE_SYSTEM_ID, g.ROWS, g.DIGESTS,
       g.ROWS - u.DISTINCT_ROWS AS EXACT_REPEATS
FROM g JOIN u USING (CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID)
"""


def claim_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims re-delivered with changed content."""
    return reports.claim_corrections(tables.claims(spark, tables_dir))


CLAIM_CORRECTIONS_SQL = """
SELECT CLAIM_ID, MIN(DELIVERY_DATE) AS FIRST_DELIVERY, MAX(DELIVERY_DATE) AS LAST_DELIVERY,
       COUNT(DISTINCT DELIVERY_DATE) AS DELIVERIES,
       COUNT(DISTINCT (CONTRAT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT, CREATION_DATE)) AS VERSIONS
FROM claims WHERE CLAIM_ID IS NOT NULL GROUP BY CLAIM_ID
HAVING COUNT(DISTINCT DELIVERY_DATE) >= 2
   AND COUNT(DISTINCT (CONTRAT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT, CREATION_DATE)) > 1
"""


def contracts_without_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts no claim refers to."""
    return reports.contracts_without_claims(tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir))


CONTRACTS_WITHOUT_CLAIMS_SQL = """
SELECT SOURCE_SYSTEM, CONTRACT_ID, COUNT(*) AS CONTRACT_ROWS FROM contracts k
WHERE CONTRACT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.CONTRAT_ID = k.CONTRACT_ID)
GROUP BY SOURCE_SYSTEM, CONTRACT_ID
"""


def _quarantine(spark: SparkSession, rows: DataFrame, label: str, quarantine_dir: str | None) -> DataFrame:
    path = quarantine_dir or paths.fresh_dir(spark, label)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def orphan_claims(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine claims that pair with no contract; the quarantined rows."""
    claims = tables.claims(spark, tables_dir)
    rows = checks.orphan_claims(claims, tables.contracts(spark, tables_dir), hot_contracts(spark, claims))
    return _quarantine(spark, rows, "orphan-claims", quarantine_dir)


ORPHAN_CLAIMS_SQL = """
SELECT CLAIM_ID, CONTRAT_ID, DELIVERY_DATE, AMOUNT,
       CASE WHEN CONTRAT_ID IS NULL THEN 'no_contract_id' ELSE 'unknown_contract' END AS REASON
FROM claims c
WHERE CONTRAT_ID IS NULL OR NOT EXISTS (SELECT 1 FROM contracts k WHERE k.CONTRACT_ID = c.CONTRAT_ID)
"""


def contract_period_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine contract rows with an untrustworthy id or insured period; the quarantined rows."""
    rows = checks.contract_period_problems(tables.contracts(spark, tables_dir))
    return _quarantine(spark, rows, "contract-periods", quarantine_dir)


CONTRACT_PERIOD_VALIDATION_SQL = """
SELECT * FROM (
  SELECT SOURCE_SYSTEM, CONTRACT_ID, INSURED_PERIOD_FROM, INSUDRED_PERIOD_TO, CREATION_DATE,
         CASE WHEN CONTRACT_ID IS NULL THEN 'no_id'
              WHEN INSURED_PERIOD_FROM IS NULL OR INSUDRED_PERIOD_TO IS NULL THEN 'no_period'
              WHEN INSUDRED_PERIOD_TO < INSURED_PERIOD_FROM THEN 'period_reversed' END AS REASON
  FROM contracts) WHERE REASON IS NOT NULL
"""


def claims_outside_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose loss date lies outside every insured period of their contract id."""
    return checks.claims_outside_cover(tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir))


CLAIMS_OUTSIDE_COVER_SQL = """
SELECT c.CLAIM_ID, c.CONTRAT_ID, c.DATE_OF_LOSS, c.DELIVERY_DATE,
       (SELECT COUNT(*) FROM contracts k WHERE k.CONTRACT_ID = c.CONTRAT_ID) AS COVER_ROWS
FROM claims c
WHERE c.DATE_OF_LOSS IS NOT NULL AND c.CONTRAT_ID IS NOT NULL
  AND EXISTS (SELECT 1 FROM contracts k WHERE k.CONTRACT_ID = c.CONTRAT_ID)
  AND NOT EXISTS (SELECT 1 FROM contracts k WHERE k.CONTRACT_ID = c.CONTRAT_ID
                  AND k.INSURED_PERIOD_FROM <= c.DATE_OF_LOSS AND c.DATE_OF_LOSS <= k.INSUDRED_PERIOD_TO)
"""


def running_claim_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of claimed money per contract in order of claim creation."""
    claims = tables.claims(spark, tables_dir).select("CLAIM_ID", "CONTRAT_ID", "CREATION_DATE", "AMOUNT")
    out = history.running_total(claims, "CONTRAT_ID", "CREATION_DATE", "AMOUNT", "RUNNING_AMOUNT")
    return out.select("CLAIM_ID", "CONTRAT_ID", "CREATION_DATE", "AMOUNT", "RUNNING_AMOUNT")


RUNNING_CLAIM_TOTAL_SQL = """
SELECT CLAIM_ID, CONTRAT_ID, CREATION_DATE, AMOUNT,
       CAST(SUM(AMOUNT) OVER (PARTITION BY CONTRAT_ID ORDER BY CREATION_DATE
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,5)) AS RUNNING_AMOUNT
FROM claims WHERE CONTRAT_ID IS NOT NULL AND CREATION_DATE IS NOT NULL
"""


def top_claims_per_contract(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest claims of each contract, ties and repeats kept."""
    claims = tables.claims(spark, tables_dir).where(F.col("CONTRAT_ID").isNotNull())
    out = history.top_k_with_ties(claims.select("CONTRAT_ID", "CLAIM_ID", "AMOUNT"), ["CONTRAT_ID"], "AMOUNT", k)
    return out.select("CONTRAT_ID", "CLAIM_ID", "AMOUNT", "RANK")


TOP_CLAIMS_PER_CONTRACT_SQL = """
SELECT CONTRAT_ID, CLAIM_ID, AMOUNT, RANK FROM (
  SELECT CONTRAT_ID, CLAIM_ID, AMOUNT,
         CAST(RANK() OVER (PARTITION BY CONTRAT_ID ORDER BY AMOUNT DESC) AS INTEGER) AS RANK
  FROM claims WHERE CONTRAT_ID IS NOT NULL AND AMOUNT IS NOT NULL) WHERE RANK <= 3
"""


def top_contracts_by_exposure(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` contracts with the largest claimed money, ties at the boundary kept."""
    claims = tables.claims(spark, tables_dir).where(F.col("CONTRAT_ID").isNotNull())
    totals = claims.groupBy(F.col("CONTRAT_ID").alias("CONTRACT_ID")).agg(
        F.sum("AMOUNT").cast("decimal(26,5)").alias("TOTAL_AMOUNT")
    )
    known = tables.contracts(spark, tables_dir).select("CONTRACT_ID").where(F.col("CONTRACT_ID").isNotNull()).distinct()
    present = totals.join(known, "CONTRACT_ID", "left_semi").where(F.col("TOTAL_AMOUNT").isNotNull())
    return history.top_k_with_ties(present, [], "TOTAL_AMOUNT", k).select("CONTRACT_ID", "TOTAL_AMOUNT", "RANK")


TOP_CONTRACTS_BY_EXPOSURE_SQL = """
WITH t AS (
  SELECT c.CONTRAT_ID AS CONTRACT_ID, CAST(SUM(c.AMOUNT) AS DECIMAL(26,5)) AS TOTAL_AMOUNT FROM claims c
  WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contracts WHERE CONTRACT_ID IS NOT NULL)
  GROUP BY c.CONTRAT_ID HAVING SUM(c.AMOUNT) IS NOT NULL)
SELECT CONTRACT_ID, TOTAL_AMOUNT, RANK FROM (
  SELECT CONTRACT_ID, TOTAL_AMOUNT, CAST(RANK() OVER (ORDER BY TOTAL_AMOUNT DESC) AS INTEGER) AS RANK FROM t)
WHERE RANK <= 100
"""


def contract_as_of_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim matched to the contract version in force at its creation, per contract system."""
    claims = tables.claims(spark, tables_dir)
    return history.contract_as_of_claim(claims, tables.contracts(spark, tables_dir), hot_contracts(spark, claims))


CONTRACT_AS_OF_CLAIM_SQL = """
WITH c AS (SELECT CLAIM_ID, CONTRAT_ID, CREATION_DATE AS CLAIM_CREATED FROM claims
           WHERE CONTRAT_ID IS NOT NULL AND CREATION_DATE IS NOT NULL),
m AS (
  SELECT c.CLAIM_ID, c.CONTRAT_ID, c.CLAIM_CREATED, k.SOURCE_SYSTEM, k.CREATION_DATE AS CONTRACT_CREATED,
         k.INSURED_PERIOD_FROM, k.INSUDRED_PERIOD_TO,
         ROW_NUMBER() OVER (PARTITION BY c.rowid, k.SOURCE_SYSTEM
                            ORDER BY k.CREATION_DATE DESC, k.INSUDRED_PERIOD_TO DESC NULLS LAST,
                                     k.INSURED_PERIOD_FROM DESC NULLS LAST) AS RN
  FROM (SELECT *, row_number() OVER () AS rowid FROM c) c
  JOIN contracts k ON k.CONTRACT_ID = c.CONTRAT_ID
  WHERE k.CREATION_DATE IS NOT NULL AND k.CREATION_DATE <= c.CLAIM_CREATED)
SELECT CLAIM_ID, CONTRAT_ID, CLAIM_CREATED, SOURCE_SYSTEM, CONTRACT_CREATED, INSURED_PERIOD_FROM, INSUDRED_PERIOD_TO
FROM m WHERE RN = 1
"""


def contract_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each contract per source system."""
    return history.contract_latest_version(tables.contracts(spark, tables_dir))


CONTRACT_LATEST_VERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM contracts WHERE CONTRACT_ID IS NOT NULL),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID
              ORDER BY CREATION_DATE DESC NULLS LAST, INSUDRED_PERIOD_TO DESC NULLS LAST,
                       INSURED_PERIOD_FROM DESC NULLS LAST, CONTRACT_TYPE ASC NULLS LAST) AS RN,
         COUNT(*) OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID) AS VERSIONS
  FROM d)
SELECT SOURCE_SYSTEM, CONTRACT_ID, CONTRACT_TYPE, INSURED_PERIOD_FROM, INSUDRED_PERIOD_TO, CREATION_DATE, VERSIONS
FROM r WHERE RN = 1
"""


def latest_claim_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim id's distinct rows from its latest delivery."""
    return history.latest_claim_version(tables.claims(spark, tables_dir))


LATEST_CLAIM_VERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims WHERE CLAIM_ID IS NOT NULL)
SELECT * FROM d WHERE DELIVERY_DATE = (SELECT MAX(DELIVERY_DATE) FROM d e WHERE e.CLAIM_ID = d.CLAIM_ID)
"""


def approx_distinct_claims_per_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct claim ids per recording system."""
    return reports.approx_distinct_claims_per_system(tables.claims(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, P90 and P99 of transaction value per direction."""
    return reports.approx_amount_quantiles(_transactions(spark, tables_dir))


def approx_heavy_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract ids carrying a large share of all claims rows."""
    claims = tables.claims(spark, tables_dir)
    total = claims.count()
    return reports.heavy_contracts(claims, total)
