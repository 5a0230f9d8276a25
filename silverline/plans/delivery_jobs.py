"""Jobs over delivered CSV files, kept as one row per line in a landing table.

The landing table (FILE_NAME, LINE_NO, FEED, LINE) holds the claims files,
the contracts files and the legacy claims export exactly as delivered.
These jobs parse them under the declared schemas and dialects, validate
them, land them as typed bronze tables, and load transactions from them.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import paths
from silverline.operators import checks, files, merge
from silverline.operators.sql import sql_over_views
from silverline.operators.transactions import claims_to_transactions as build_transactions
from silverline.operators.transactions import hot_contracts, keyed_pairs, pair_claims_with_contracts
from silverline.plans.loads import load_batches, seed_target
from silverline.plans.transaction_jobs import LOAD_TIME
from silverline.schemas import (
    CLAIMS_CSV_SCHEMA,
    CONTRACT_KEYS,
    CONTRACTS_SCHEMA,
    TRANSACTION_KEYS,
    TRANSACTIONS_SCHEMA,
)
from silverline.sources import tables
from silverline.sources.csv import DELIVERED, LEGACY, data_lines, feed_lines, parse_lines

log = logging.getLogger(__name__)

CLAIMS_FEED = "claims"
CONTRACTS_FEED = "contracts"
LEGACY_FEED = "claims_legacy"


def delivered_claims(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the delivered claims files (header, comma, day-first dates)."""
    return parse_lines(feed_lines(landing, CLAIMS_FEED), CLAIMS_CSV_SCHEMA, DELIVERED, keep)


def delivered_contracts(landing: DataFrame) -> DataFrame:
    """Typed rows of the delivered contracts files."""
    return parse_lines(feed_lines(landing, CONTRACTS_FEED), CONTRACTS_SCHEMA, DELIVERED)


def legacy_claims(landing: DataFrame) -> DataFrame:
    """Typed rows of the legacy claims export (no header, pipe, ISO dates, times with seconds)."""
    return parse_lines(feed_lines(landing, LEGACY_FEED), CLAIMS_CSV_SCHEMA, LEGACY)


def _working_copy(spark: SparkSession, tables_dir: str, target_dir: str | None, label: str) -> str:
    target = target_dir or paths.fresh_dir(spark, label)
    if not paths.has_data_files(spark, target):
        seed_target(spark, tables.silver_transactions(spark, tables_dir), target)
    return target


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered claims files read under the declared claims schema."""
    return delivered_claims(tables.landing_lines(spark, tables_dir))


def csv_dialect_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy claims export read with its own dialect."""
    return legacy_claims(tables.landing_lines(spark, tables_dir))


def csv_temporal_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered contracts files with strictly parsed day-first dates and times."""
    return delivered_contracts(tables.landing_lines(spark, tables_dir))


def claims_line_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine the delivered claims lines that would load wrong or fail the load; the quarantined lines."""
    bad = checks.claims_line_problems(feed_lines(tables.landing_lines(spark, tables_dir), CLAIMS_FEED))
    path = quarantine_dir or paths.fresh_dir(spark, "claims-quarantine")
    bad.write.mode("append").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def good_claims_lines(claims_lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Data lines of the claims files that validation did not flag."""
    return data_lines(claims_lines, DELIVERED).join(
        quarantine.select("FILE_NAME", "LINE_NO"), ["FILE_NAME", "LINE_NO"], "left_anti"
    )


def csv_deliveries_to_transactions(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge each delivered claims file, in file-name order, into a copy of silver_transactions.

    Each file is one run against all delivered contracts. A run that pairs
    a malformed claim id, or pairs no rows at all, fails and changes
    nothing; later runs go on. Failed runs are logged.
    """
    landing = tables.landing_lines(spark, tables_dir)
    target = _working_copy(spark, tables_dir, target_dir, "csv-target")
    claims = delivered_claims(landing, keep=("FILE_NAME",))
    hot = hot_contracts(spark, claims)
    paired = keyed_pairs(pair_claims_with_contracts(claims, delivered_contracts(landing), ("FILE_NAME",), hot))
    runs = [r[0] for r in feed_lines(landing, CLAIMS_FEED).select("FILE_NAME").distinct().collect()]
    report = load_batches(
        spark,
        paired,
        target,
        "FILE_NAME",
        run="csv-files",
        system_timestamp=F.lit(load_time),
        on_failure="skip",
        batches=runs,
    )
    for failed in report.failed:
        log.warning("run %s %s; nothing was written for it", failed.batch, failed.status)
    return merge.read_target(spark, target)


def legacy_feed_to_transactions(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge the legacy claims export, as one batch, into a copy of silver_transactions.

    A malformed paired claim id fails the batch and leaves the target unchanged.
    """
    landing = tables.landing_lines(spark, tables_dir)
    target = _working_copy(spark, tables_dir, target_dir, "legacy-target")
    claims = legacy_claims(landing).withColumn("_BATCH", F.lit(LEGACY_FEED))
    hot = hot_contracts(spark, claims)
    paired = keyed_pairs(pair_claims_with_contracts(claims, delivered_contracts(landing), ("_BATCH",), hot))
    report = load_batches(
        spark,
        paired,
        target,
        "_BATCH",
        run="legacy-export",
        system_timestamp=F.lit(load_time),
        on_failure="stop",
        batches=[LEGACY_FEED],
    )
    for failed in report.failed:
        log.warning("legacy export %s; the target is unchanged", failed.status)
    return merge.read_target(spark, target)


def contracts_to_silver(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the delivered contracts into a new silver contracts table on (system, contract id)."""
    batch = delivered_contracts(tables.landing_lines(spark, tables_dir)).where(F.col("CONTRACT_ID").isNotNull())
    target = target_dir or paths.fresh_dir(spark, "silver-contracts")
    merge.merge_insert_only(spark, batch, target, CONTRACT_KEYS, CONTRACTS_SCHEMA)
    return merge.read_target(spark, target)


def layered_load(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Validate and land delivered CSV as bronze tables, then merge transactions from bronze.

    Stage one quarantines flagged claims lines and appends the good claims
    lines and all contracts lines, typed, to bronze tables. Stage two builds
    transactions from the whole bronze tables and merges them insert-only
    into a copy of silver_transactions, which is returned.
    """
    root = work_dir or paths.fresh_dir(spark, "layered")
    landing = tables.landing_lines(spark, tables_dir)
    claims_lines = feed_lines(landing, CLAIMS_FEED)
    flagged = checks.claims_line_problems(claims_lines)
    flagged.write.mode("append").parquet(f"{root}/quarantine/claims")
    quarantine = spark.read.schema(flagged.schema).parquet(f"{root}/quarantine/claims")
    good = good_claims_lines(claims_lines, quarantine)
    good_rows = parse_lines(good, CLAIMS_CSV_SCHEMA, DELIVERED)
    merge.write_append(spark, good_rows, f"{root}/bronze/claims", CLAIMS_CSV_SCHEMA)
    merge.write_append(spark, delivered_contracts(landing), f"{root}/bronze/contracts", CONTRACTS_SCHEMA)

    bronze_claims = spark.read.parquet(f"{root}/bronze/claims")
    bronze_contracts = spark.read.parquet(f"{root}/bronze/contracts")
    target = _working_copy(spark, tables_dir, f"{root}/silver/transactions", "layered-target")
    batch = build_transactions(bronze_claims, bronze_contracts, load_time, hot_contracts(spark, bronze_claims))
    merge.merge_insert_only(spark, batch, target, TRANSACTION_KEYS, TRANSACTIONS_SCHEMA)
    return merge.read_target(spark, target)


def all_claims_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze claims and the parsed legacy export as one claims set, matched by column name."""
    bronze = tables.claims(spark, tables_dir).withColumn("FEED", F.lit(CLAIMS_FEED))
    legacy = legacy_claims(tables.landing_lines(spark, tables_dir)).withColumn("FEED", F.lit(LEGACY_FEED))
    both = bronze.unionByName(legacy, allowMissingColumns=True)
    return both.select("FEED", *[f.name for f in CLAIMS_CSV_SCHEMA.fields], "DELIVERY_DATE")


# The CSV-and-SQL example: delivered claims with the amount less a constant.
AMOUNT_MINUS_CONSTANT_QUERY = (
    "SELECT CLAIM_ID, CONTRAT_ID, CAST(AMOUNT - {n} AS DECIMAL(17, 5)) AS AMOUNT_LESS_N FROM CLAIMS"
)


def amount_minus_constant(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Delivered claims' id, contract id and amount less ``n``, by SQL over the parsed files."""
    claims = delivered_claims(tables.landing_lines(spark, tables_dir))
    return sql_over_views(spark, {"CLAIMS": claims}, AMOUNT_MINUS_CONSTANT_QUERY.format(n=int(n)))


def resent_file_detection(spark: SparkSession, tables_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """Delivered files that repeat an earlier file line for line, with the file they copy.

    The delivered claims land in the bronze table ``bronze_dir`` without those copies.
    """
    landing = tables.landing_lines(spark, tables_dir)
    found = files.copied_files(landing)
    stored = paths.fresh_dir(spark, "copied-files")
    found.write.parquet(stored)
    copies = spark.read.schema(found.schema).parquet(stored)
    originals = files.drop_copied_files(feed_lines(landing, CLAIMS_FEED), copies)
    bronze = bronze_dir or paths.fresh_dir(spark, "bronze-claims")
    merge.write_append(spark, parse_lines(originals, CLAIMS_CSV_SCHEMA, DELIVERED), bronze, CLAIMS_CSV_SCHEMA)
    return copies


RESENT_FILE_DETECTION_SQL = """
WITH f AS (SELECT FEED, FILE_NAME, COUNT(*) AS LINES FROM landing_lines GROUP BY 1, 2),
pairs AS (
  SELECT a.FILE_NAME, b.FILE_NAME AS COPY_OF, a.LINES FROM f a JOIN f b
    ON a.FEED = b.FEED AND a.LINES = b.LINES AND b.FILE_NAME < a.FILE_NAME
  WHERE NOT EXISTS (
    SELECT 1 FROM landing_lines x WHERE x.FILE_NAME = a.FILE_NAME AND NOT EXISTS (
      SELECT 1 FROM landing_lines y WHERE y.FILE_NAME = b.FILE_NAME AND y.LINE_NO = x.LINE_NO AND y.LINE = x.LINE)))
SELECT FILE_NAME, MIN(COPY_OF) AS COPY_OF, MIN(LINES) AS LINES FROM pairs GROUP BY FILE_NAME
"""
