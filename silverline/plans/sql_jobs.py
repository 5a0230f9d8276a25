"""Jobs that run user SQL over named inputs, call named functions, or enrich by lookup."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.md4 import md4_hex_array, md4_hex_bytes
from silverline.operators.enrich import LOOKUP_ERROR, enrich_by_lookup
from silverline.operators.sql import register_functions, sql_over_views
from silverline.sources import tables

# A user query over the named inputs: claims, pairs and money per contract type and claim type.
CLAIMS_BY_CONTRACT_TYPE_QUERY = """
SELECT k.CONTRACT_TYPE, c.CLAIM_TYPE, COUNT(*) AS PAIRS, COUNT(DISTINCT c.CLAIM_ID) AS CLAIMS,
       CAST(SUM(c.AMOUNT) AS DECIMAL(26, 5)) AS TOTAL_AMOUNT
FROM CONTRACTS k JOIN CLAIMS c ON c.CONTRAT_ID = k.CONTRACT_ID
GROUP BY k.CONTRACT_TYPE, c.CLAIM_TYPE
"""


def claims_by_contract_type_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose claims and contracts as CLAIMS and CONTRACTS and run a user query over them."""
    inputs = {"CLAIMS": tables.claims(spark, tables_dir), "CONTRACTS": tables.contracts(spark, tables_dir)}
    return sql_over_views(spark, inputs, CLAIMS_BY_CONTRACT_TYPE_QUERY)


# A user query calling a named function: every claim id with its digest.
DIGEST_BY_NAMED_FUNCTION_QUERY = """
SELECT CLAIM_ID, DELIVERY_DATE, GENERATE_NSE_ID(CLAIM_ID) AS NSE_ID FROM CLAIMS
"""


def digest_by_named_function(
    spark: SparkSession, tables_dir: str, functions: tuple[str, ...] = ("GENERATE_NSE_ID",)
) -> DataFrame:
    """Register the named functions (an unknown name fails here) and run SQL that calls them."""
    register_functions(spark, list(functions))
    return sql_over_views(spark, {"CLAIMS": tables.claims(spark, tables_dir)}, DIGEST_BY_NAMED_FUNCTION_QUERY)


# A user query calling a table function: the losses of each contract as loss events.
LOSS_EVENTS_QUERY = """
WITH DAYS AS (
  SELECT CONTRAT_ID, DATE_OF_LOSS, COUNT(*) AS CLAIM_ROWS, CAST(SUM(AMOUNT) AS DECIMAL(26, 5)) AS TOTAL_AMOUNT
  FROM CLAIMS WHERE CONTRAT_ID IS NOT NULL AND DATE_OF_LOSS IS NOT NULL GROUP BY CONTRAT_ID, DATE_OF_LOSS)
SELECT * FROM LOSS_EVENTS(TABLE(DAYS) PARTITION BY CONTRAT_ID ORDER BY DATE_OF_LOSS)
"""


def loss_events(spark: SparkSession, tables_dir: str, functions: tuple[str, ...] = ("LOSS_EVENTS",)) -> DataFrame:
    """Register the named table functions (an unknown name fails here) and run SQL that calls them."""
    register_functions(spark, list(functions))
    return sql_over_views(spark, {"CLAIMS": tables.claims(spark, tables_dir)}, LOSS_EVENTS_QUERY)


# Loss events found one after the other, each from the first loss after the one before it.
LOSS_EVENTS_SQL = """
WITH RECURSIVE d AS (SELECT CONTRAT_ID AS C, DATE_OF_LOSS AS D, COUNT(*) AS N, SUM(AMOUNT) AS V FROM claims
                     WHERE CONTRAT_ID IS NOT NULL AND DATE_OF_LOSS IS NOT NULL GROUP BY 1, 2),
following AS (SELECT a.C, a.D, MIN(b.D) AS NEXT FROM d a JOIN d b ON b.C = a.C AND b.D > a.D + 6 GROUP BY 1, 2),
e AS (SELECT C, MIN(D) AS D FROM d GROUP BY 1
      UNION ALL SELECT e.C, f.NEXT FROM e JOIN following f ON f.C = e.C AND f.D = e.D)
SELECT e.C AS CONTRAT_ID, e.D AS EVENT_FROM, MAX(d.D) AS EVENT_TO, CAST(SUM(d.N) AS BIGINT) AS CLAIM_ROWS,
       CAST(SUM(d.V) AS DECIMAL(26,5)) AS TOTAL_AMOUNT
FROM e JOIN d ON d.C = e.C AND d.D BETWEEN e.D AND e.D + 6 GROUP BY 1, 2
"""


# A user query calling a named aggregate: rows and claim-id fingerprint of each delivery and recording system.
# A group is at most 2^17 consecutive rows of an input split, however large the split, as their fingerprints add up.
DELIVERY_FINGERPRINTS_QUERY = """
WITH PARTS AS (
  SELECT DELIVERY_DATE, SOURCE_SYSTEM, FINGERPRINT(CLAIM_ID) AS PART
  FROM CLAIMS GROUP BY DELIVERY_DATE, SOURCE_SYSTEM, SHIFTRIGHT(MONOTONICALLY_INCREASING_ID(), 17)),
PRINTS AS (
  SELECT DELIVERY_DATE, SOURCE_SYSTEM, FINGERPRINT_TOTAL(PART) AS FINGERPRINT FROM PARTS GROUP BY DELIVERY_DATE, SOURCE_SYSTEM),
ROWS_OF AS (SELECT DELIVERY_DATE, SOURCE_SYSTEM, COUNT(*) AS CLAIM_ROWS FROM CLAIMS GROUP BY DELIVERY_DATE, SOURCE_SYSTEM)
SELECT r.DELIVERY_DATE, r.SOURCE_SYSTEM, r.CLAIM_ROWS, p.FINGERPRINT
FROM ROWS_OF r JOIN PRINTS p ON r.DELIVERY_DATE <=> p.DELIVERY_DATE AND r.SOURCE_SYSTEM <=> p.SOURCE_SYSTEM
"""


def delivery_fingerprints(
    spark: SparkSession, tables_dir: str, functions: tuple[str, ...] = ("FINGERPRINT", "FINGERPRINT_TOTAL")
) -> DataFrame:
    """Register the named aggregates (an unknown name fails here) and run SQL that calls them."""
    register_functions(spark, list(functions))
    return sql_over_views(spark, {"CLAIMS": tables.claims(spark, tables_dir)}, DELIVERY_FINGERPRINTS_QUERY)


def digest_service(claim_id: str) -> str:
    """A per-key lookup answering like a hashing service: the MD4 hex of the id's UTF-8 bytes."""
    return md4_hex_bytes(claim_id.encode("utf-8"))


def digest_service_bulk(claim_ids: list[str]) -> list[str]:
    """The same service's bulk answer for many ids at once."""
    return md4_hex_array(pa.array(claim_ids, type=pa.string())).to_pylist()


def claim_digests_by_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with LOOKUP_VALUE from the lookup service, asked once per distinct non-NULL claim id."""
    claims = tables.claims(spark, tables_dir).select("CLAIM_ID", "DELIVERY_DATE")
    out = enrich_by_lookup(claims, "CLAIM_ID", digest_service, "LOOKUP_VALUE", batch_resolver=digest_service_bulk)
    return out.select("CLAIM_ID", "DELIVERY_DATE", "LOOKUP_VALUE", F.col(LOOKUP_ERROR))
