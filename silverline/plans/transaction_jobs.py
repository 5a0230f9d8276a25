"""Whole jobs over the claims tables: transactions, merges and loads.

Each job reads the tables it needs from a folder of Parquet tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame. Jobs that write
use a fresh location under the session's checkpoint folder unless given
one; the given tables are never modified, so a load into "the target"
starts from a working copy of ``silver_transactions``.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import paths
from silverline.operators import merge
from silverline.operators.enrich import add_key_digest, digest_missing_ids
from silverline.operators.layout import evenly_clustered
from silverline.operators.transactions import (
    claims_to_transactions as build_transactions,
)
from silverline.operators.transactions import (
    TRANSACTIONS_WITHOUT_DIGEST_SQL,
    finish_transactions,
    hot_contracts,
    keyed_pairs,
    pair_claims_with_contracts,
)
from silverline.plans.gold import contract_positions, load_with_positions
from silverline.plans.loads import incremental_load as load_deliveries
from silverline.plans.loads import latest_rows, replacing_load, seed_target, withdraw_delivery
from silverline.schemas import TRANSACTION_KEYS, TRANSACTIONS_SCHEMA
from silverline.sources import tables

# Load instant stamped on rows of a one-batch load when the caller gives none.
LOAD_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Claims delivered before this date make up the pre-computed digest table.
DIGEST_TABLE_CUTOFF = date(2023, 1, 1)


def _target(spark: SparkSession, target_dir: str | None, label: str) -> str:
    return target_dir or paths.fresh_dir(spark, label)


def _batch(spark: SparkSession, tables_dir: str, load_time: datetime) -> DataFrame:
    claims = tables.claims(spark, tables_dir)
    return build_transactions(claims, tables.contracts(spark, tables_dir), load_time, hot_contracts(spark, claims))


def _working_copy(spark: SparkSession, tables_dir: str, target_dir: str | None, label: str) -> str:
    target = _target(spark, target_dir, label)
    if not paths.has_data_files(spark, target):
        seed_target(spark, tables.silver_transactions(spark, tables_dir), target)
    return target


def claims_to_transactions(spark: SparkSession, tables_dir: str, load_time: datetime = LOAD_TIME) -> DataFrame:
    """Transaction rows of all claims and contracts, stamped with ``load_time``."""
    return _batch(spark, tables_dir, load_time)


def add_key_digest_to_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claims row's CLAIM_ID and DELIVERY_DATE with NSE_ID, the MD4 of the claim id."""
    claims = tables.claims(spark, tables_dir).select("CLAIM_ID", "DELIVERY_DATE")
    return add_key_digest(claims, "CLAIM_ID", "NSE_ID")


def merge_batch_into_silver(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge all claims, as one batch, insert-only into a copy of silver_transactions; the merged rows."""
    target = _working_copy(spark, tables_dir, target_dir, "merge-target")
    merge.merge_insert_only(spark, _batch(spark, tables_dir, load_time), target, TRANSACTION_KEYS, TRANSACTIONS_SCHEMA)
    return merge.read_target(spark, target)


def new_keys_of_batch(spark: SparkSession, tables_dir: str, load_time: datetime = LOAD_TIME) -> DataFrame:
    """Batch transactions whose merge key silver_transactions lacks: what a merge would insert."""
    return merge.new_key_rows(
        _batch(spark, tables_dir, load_time), tables.silver_transactions(spark, tables_dir), TRANSACTION_KEYS
    )


def open_silver_or_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the silver transactions table, creating it empty and typed if nothing is stored there."""
    return merge.open_or_create(spark, tables.table_path(tables_dir, "silver_transactions"), TRANSACTIONS_SCHEMA)


# An existing target opens with its own rows unchanged.
SILVER_TRANSACTIONS_SQL = "SELECT * FROM silver_transactions"


def write_transactions_clustered(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Write all transactions clustered by the merge key; the written table's rows.

    Clustering samples the rows first, so the digest is added after it and
    computed once.
    """
    target = _target(spark, target_dir, "clustered")
    claims = tables.claims(spark, tables_dir)
    hot = hot_contracts(spark, claims)
    paired = keyed_pairs(pair_claims_with_contracts(claims, tables.contracts(spark, tables_dir), hot=hot))
    rows = finish_transactions(merge.clustered(paired, TRANSACTION_KEYS), load_time)
    merge.append_counted(rows, target, "write_clustered", merge.ROWS_PER_CLUSTERED_FILE)
    return merge.read_target(spark, target)


def write_transactions_evenly(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, load_time: datetime = LOAD_TIME, files: int = 128
) -> DataFrame:
    """Write all transactions so that a filter on any one merge key column skips most files; the written table's rows.

    The pairs are stored first, as the layout samples them, and digested on the way to their files.
    """
    target, pairs = _target(spark, target_dir, "evenly-clustered"), paths.fresh_dir(spark, "claim-pairs")
    claims = tables.claims(spark, tables_dir)
    paired = pair_claims_with_contracts(claims, tables.contracts(spark, tables_dir), hot=hot_contracts(spark, claims))
    keyed_pairs(paired).write.parquet(pairs)
    rows = finish_transactions(evenly_clustered(spark.read.parquet(pairs), TRANSACTION_KEYS, files), load_time)
    rows.write.parquet(target)
    return spark.read.parquet(target)


def append_batch_to_silver(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append all transactions, without a key check, to a copy of silver_transactions."""
    target = _working_copy(spark, tables_dir, target_dir, "append-target")
    merge.write_append(spark, _batch(spark, tables_dir, load_time), target, TRANSACTIONS_SCHEMA)
    return merge.read_target(spark, target)


def overwrite_silver_with_batch(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Replace the rows of a copy of silver_transactions with all transactions."""
    target = _working_copy(spark, tables_dir, target_dir, "overwrite-target")
    merge.write_overwrite(spark, _batch(spark, tables_dir, load_time), target, TRANSACTIONS_SCHEMA)
    return merge.read_target(spark, target)


def digest_new_rows_only(spark: SparkSession, tables_dir: str, load_time: datetime = LOAD_TIME) -> DataFrame:
    """Batch rows with a merge key new to silver_transactions, digested after the key check.

    The anti join runs on the undigested pairs, so the MD4 step only sees
    rows that survive it.
    """
    claims = tables.claims(spark, tables_dir)
    hot = hot_contracts(spark, claims)
    paired = keyed_pairs(pair_claims_with_contracts(claims, tables.contracts(spark, tables_dir), hot=hot))
    fresh = merge.new_key_rows(paired, tables.silver_transactions(spark, tables_dir), TRANSACTION_KEYS)
    return finish_transactions(fresh, load_time, digest=True)


def digests_from_table(
    spark: SparkSession,
    tables_dir: str,
    digest_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    cutoff: date = DIGEST_TABLE_CUTOFF,
) -> DataFrame:
    """Transactions whose NSE_ID comes from a stored digest table, digesting only the ids it lacks.

    The digest table is first built from the claim ids delivered before
    ``cutoff``, then topped up with the ids of this batch it does not hold.
    Claims and contracts are joined once; both later steps read the stored pairs.
    """
    claims = tables.claims(spark, tables_dir)
    table = _target(spark, digest_dir, "claim-digests")
    digest_missing_ids(spark, claims.where(F.col("DELIVERY_DATE") < F.lit(cutoff)), table)
    pairs = paths.fresh_dir(spark, "claim-pairs")
    pair_claims_with_contracts(
        claims, tables.contracts(spark, tables_dir), hot=hot_contracts(spark, claims)
    ).write.parquet(pairs)
    paired = spark.read.parquet(pairs)
    digest_missing_ids(spark, paired, table)
    digests = spark.read.parquet(table)
    with_digest = paired.join(digests, "CLAIM_ID", "inner")
    return finish_transactions(with_digest, load_time, digest=False)


def load_deliveries_into_silver(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load every claims delivery in order, insert-only, into a copy of silver_transactions."""
    target = _working_copy(spark, tables_dir, target_dir, "incremental-target")
    load_deliveries(spark, tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir), target)
    return merge.read_target(spark, target)


def correct_redelivered_claims(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load every claims delivery in order into a copy of silver_transactions, re-delivered claims replacing
    their earlier transactions; the rows that hold after the last delivery."""
    target = _working_copy(spark, tables_dir, target_dir, "correcting-target")
    replacing_load(spark, tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir), target)
    return latest_rows(spark, target)


# The delivery that proved faulty and is taken back out.
FAULTY_DELIVERY = date(2022, 6, 30)


def withdraw_faulty_delivery(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, delivery: date = FAULTY_DELIVERY
) -> DataFrame:
    """Load every claims delivery into a copy of silver_transactions, then withdraw one; the corrected rows."""
    target = _working_copy(spark, tables_dir, target_dir, "withdrawal-target")
    claims, contracts = tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir)
    load_deliveries(spark, claims, contracts, target)
    withdraw_delivery(spark, claims, contracts, target, delivery)
    return merge.read_target(spark, target)


def positions_of_loaded_contracts(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, gold_dir: str | None = None
) -> DataFrame:
    """Load every claims delivery into a copy of silver_transactions with its gold table of contract positions beside it; the positions."""
    target = _working_copy(spark, tables_dir, target_dir, "positions-target")
    gold = _target(spark, gold_dir, "contract-positions")
    load_with_positions(spark, tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir), target, gold)
    return contract_positions(spark, gold)


def move_target_to_orc(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Move the transactions target from Parquet to ORC and load every delivery there; the ORC table's rows."""
    parquet = _working_copy(spark, tables_dir, None, "parquet-target")
    target = _target(spark, target_dir, "orc-target")
    seed_target(spark, spark.read.parquet(parquet), target, "orc")
    claims, contracts = tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir)
    load_deliveries(spark, claims, contracts, target, table_format="orc")
    return merge.read_target(spark, target, "orc")


def replay_loaded_deliveries(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load all deliveries, then load them all again as a retried job would; the final rows."""
    target = _working_copy(spark, tables_dir, target_dir, "replay-target")
    claims, contracts = tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir)
    load_deliveries(spark, claims, contracts, target, run="load")
    load_deliveries(spark, claims, contracts, target, run="replay", timestamp_offset_days=2)
    return merge.read_target(spark, target)


class _Interrupted(RuntimeError):
    """Raised inside a load to stop it in the middle of a delivery."""


def resume_interrupted_load(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, stop_after: int = 12
) -> DataFrame:
    """Load deliveries, stop after ``stop_after`` of them, stop again in the middle of the next one
    (its rows written but not yet published), then restart the same load; the final rows."""
    target = _working_copy(spark, tables_dir, target_dir, "resume-target")
    claims, contracts = tables.claims(spark, tables_dir), tables.contracts(spark, tables_dir)
    load_deliveries(spark, claims, contracts, target, max_deliveries=stop_after)

    def stop_mid_delivery(delivery) -> None:
        raise _Interrupted(f"stopped after writing delivery {delivery}")

    try:
        load_deliveries(spark, claims, contracts, target, max_deliveries=1, before_publish=stop_mid_delivery)
    except _Interrupted:
        pass
    load_deliveries(spark, claims, contracts, target)
    return merge.read_target(spark, target)


def keys_new_vs_loaded(spark: SparkSession, tables_dir: str, load_time: datetime = LOAD_TIME) -> DataFrame:
    """Each distinct merge key of the batch or the target, with its row counts on both sides."""
    keys = TRANSACTION_KEYS
    batch = _batch(spark, tables_dir, load_time).groupBy(*keys).agg(F.count(F.lit(1)).alias("BATCH_ROWS"))
    target = tables.silver_transactions(spark, tables_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("TARGET_ROWS"))
    b, t = batch.alias("b"), target.alias("t")
    cond = None
    for k in keys:
        c = F.col(f"b.{k}").eqNullSafe(F.col(f"t.{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(t, cond, "full_outer")
    in_b = F.col("b.BATCH_ROWS").isNotNull()
    in_t = F.col("t.TARGET_ROWS").isNotNull()
    return joined.select(
        *[F.coalesce(F.col(f"b.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        F.when(in_b & in_t, "both").when(in_b, "batch_only").otherwise("target_only").alias("STATUS"),
        F.coalesce(F.col("b.BATCH_ROWS"), F.lit(0)).alias("BATCH_ROWS"),
        F.coalesce(F.col("t.TARGET_ROWS"), F.lit(0)).alias("TARGET_ROWS"),
    )


KEYS_NEW_VS_LOADED_SQL = f"""
WITH b AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID, COUNT(*) AS N
           FROM ({TRANSACTIONS_WITHOUT_DIGEST_SQL}) GROUP BY 1, 2, 3),
t AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID, COUNT(*) AS N
      FROM silver_transactions GROUP BY 1, 2, 3)
SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID,
       CASE WHEN b.N IS NOT NULL AND t.N IS NOT NULL THEN 'both'
            WHEN b.N IS NOT NULL THEN 'batch_only' ELSE 'target_only' END AS STATUS,
       COALESCE(b.N, 0) AS BATCH_ROWS, COALESCE(t.N, 0) AS TARGET_ROWS
FROM b FULL OUTER JOIN t USING (CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID)
"""
