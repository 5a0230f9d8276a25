"""Chained declarative jobs over stored tables: bronze claims to silver transactions to a gold summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline import paths
from silverline.operators.merge import read_target
from silverline.plans.loads import seed_target
from silverline.plans.spec_jobs import run_chain
from silverline.schemas import TRANSACTION_KEYS, TRANSACTIONS_DDL
from silverline.sources import tables

SILVER_SPEC = """
transformation-table:
  name: claims-to-silver
  input_tables:
    - {{name: CLAIMS, path: "{claims}", format: parquet}}
    - {{name: CONTRACTS, path: "{contracts}", format: parquet}}
  output_table: silver/transactions
  output_format: orc
  output_schema: {schema}
  write_mode: merge
  merge_columns: [{keys}]
  sql_query: |
    SELECT
      COALESCE(REPLACE(k.SOURCE_SYSTEM, 'Contract_SR_', ''), 'Europe 3') AS CONTRACT_SOURCE_SYSTEM,
      k.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
      CAST(SPLIT(c.CLAIM_ID, '_')[1] AS INT) AS SOURCE_SYSTEM_ID,
      CASE c.CLAIM_TYPE WHEN '1' THEN 'Private' WHEN '2' THEN 'Corporate' ELSE 'Unknown' END AS TRANSACTION_TYPE,
      CASE SPLIT(c.CLAIM_ID, '_')[0] WHEN 'CL' THEN 'COINSURANCE' WHEN 'RX' THEN 'REINSURANCE'
           ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION,
      c.AMOUNT AS CONFORMED_VALUE,
      c.DATE_OF_LOSS AS BUSINESS_DATE,
      DATE_TRUNC('SECOND', c.CREATION_DATE) AS CREATION_DATE,
      TIMESTAMP '{load_time}' AS SYSTEM_TIMESTAMP,
      GENERATE_NSE_ID(c.CLAIM_ID) AS NSE_ID
    FROM CONTRACTS k JOIN CLAIMS c ON c.CONTRAT_ID = k.CONTRACT_ID
    WHERE c.CLAIM_ID IS NOT NULL
  udfs: [GENERATE_NSE_ID]
  spark_config: cluster-default
"""

GOLD_SPEC = """
transformation-table:
  name: silver-to-gold
  input_tables:
    - {name: TRANSACTIONS, path: silver/transactions, format: orc}
  output_table: gold/losses_by_year
  output_format: orc
  output_schema: CONTRACT_SOURCE_SYSTEM STRING, LOSS_YEAR INT, TRANSACTIONS BIGINT, TOTAL_VALUE DECIMAL(26, 5)
  write_mode: merge
  merge_columns: [CONTRACT_SOURCE_SYSTEM, LOSS_YEAR]
  sql_query: |
    SELECT CONTRACT_SOURCE_SYSTEM, YEAR(BUSINESS_DATE) AS LOSS_YEAR, COUNT(*) AS TRANSACTIONS,
           SUM(CONFORMED_VALUE) AS TOTAL_VALUE
    FROM TRANSACTIONS GROUP BY ALL
  spark_config: cluster-default
"""


class ChainFailedError(RuntimeError):
    """A job of the chain failed, so that later ones did not run."""


def losses_by_year_from_specs(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, load_time: str = "2024-01-01 00:00:00+00:00"
) -> DataFrame:
    """Merge all claims into an ORC copy of silver_transactions, then sum that up per contract system and loss year."""
    work = work_dir or paths.fresh_dir(spark, "job-chain")
    seed_target(spark, tables.silver_transactions(spark, tables_dir), f"{work}/silver/transactions", "orc")
    silver = SILVER_SPEC.format(
        claims=tables.table_path(tables_dir, "claims"),
        contracts=tables.table_path(tables_dir, "contracts"),
        schema=TRANSACTIONS_DDL,
        keys=", ".join(TRANSACTION_KEYS),
        load_time=load_time,
    )
    last = run_chain(spark, [silver, GOLD_SPEC], work)[-1]
    if last.status not in ("loaded", "empty"):
        raise ChainFailedError(f"{last.name}: {last.message}")
    return read_target(spark, f"{work}/gold/losses_by_year", "orc")


# What the two jobs leave in the gold table: the target's rows and those of the batch whose key it lacks, summed up.
LOSSES_BY_YEAR_SQL = """
WITH batch AS (
  SELECT COALESCE(REPLACE(k.SOURCE_SYSTEM, 'Contract_SR_', ''), 'Europe 3') AS S, k.CONTRACT_ID AS C,
         CAST(string_split(c.CLAIM_ID, '_')[2] AS INTEGER) AS N, c.DATE_OF_LOSS AS D, c.AMOUNT AS V
  FROM contracts k JOIN claims c ON c.CONTRAT_ID = k.CONTRACT_ID WHERE c.CLAIM_ID IS NOT NULL),
merged AS (
  SELECT CONTRACT_SOURCE_SYSTEM AS S, BUSINESS_DATE AS D, CONFORMED_VALUE AS V FROM silver_transactions
  UNION ALL
  SELECT S, D, V FROM batch b WHERE NOT EXISTS (
    SELECT 1 FROM silver_transactions t
    WHERE t.CONTRACT_SOURCE_SYSTEM = b.S AND t.CONTRACT_SOURCE_SYSTEM_ID = b.C AND t.SOURCE_SYSTEM_ID = b.N))
SELECT S AS CONTRACT_SOURCE_SYSTEM, CAST(YEAR(D) AS INTEGER) AS LOSS_YEAR, COUNT(*) AS TRANSACTIONS,
       CAST(SUM(V) AS DECIMAL(26,5)) AS TOTAL_VALUE
FROM merged GROUP BY ALL
"""
