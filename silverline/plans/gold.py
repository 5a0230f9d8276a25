"""A gold table of contract positions, kept in step with the transactions target.

After each delivery only the contracts with new transactions are worked out
again. Their positions are published together with the delivery's
transactions and join those of earlier deliveries, so the table also holds
how each position came about; ``contract_positions`` reads the newest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import paths
from silverline.operators.merge import LOADS, open_or_create, read_target
from silverline.operators.positions import CONTRACT, newest_positions, positions_by_batch
from silverline.plans.loads import BATCH_NO, STAGED, LoadReport, finish_publishing, incremental_load
from silverline.schemas import TRANSACTIONS_SCHEMA

# Batch number of the transactions that the target held before the load.
BEFORE = -1


def _same_contract(left: DataFrame, right: DataFrame):
    """Whether the contracts are equal, NULL being a value like others."""
    return left[CONTRACT[0]].eqNullSafe(right[CONTRACT[0]]) & left[CONTRACT[1]].eqNullSafe(right[CONTRACT[1]])


def load_with_positions(
    spark: SparkSession, claims: DataFrame, contracts: DataFrame, target_path: str, gold_path: str, **options
) -> LoadReport:
    """Load the claims deliveries insert-only and keep the gold positions at ``gold_path`` current.

    A new gold table starts with the positions of everything the target
    holds, worked out in one pass with those of the first load. From then on
    every load of the target must go through here, or the positions fall
    behind. ``options`` are those of ``incremental_load``. A load stopped between a
    delivery's transactions and its positions is completed by the next one.
    """
    finish_publishing(spark, target_path)
    gold = gold_path.rstrip("/")
    before = open_or_create(spark, target_path, TRANSACTIONS_SCHEMA, options.get("table_format", "parquet"))
    work = f"{gold}/{LOADS}/{STAGED}/{uuid.uuid4().hex}"
    new = not paths.has_data_files(spark, gold)

    def positions(staged: DataFrame, target: DataFrame) -> dict[int, tuple[str, str]]:
        held = target
        if not new:
            changed = staged.select(*CONTRACT).distinct()
            held = target.join(changed, _same_contract(target, changed), "left_semi")
        found = positions_by_batch(held.withColumn(BATCH_NO, F.lit(BEFORE)).unionByName(staged), BATCH_NO)
        if not new:
            found = found.where(F.col(BATCH_NO) > BEFORE)
        found.hint("rebalance", BATCH_NO).write.partitionBy(BATCH_NO).parquet(f"{work}/batches")
        names = [n for n in paths.list_names(spark, f"{work}/batches") if n.startswith(f"{BATCH_NO}=")]
        folders = {int(n.split("=")[1]): f"{work}/batches/{n}" for n in names}
        if BEFORE in folders:
            paths.move(spark, folders.pop(BEFORE), f"{gold}/start")
        return {n: (folder, f"{gold}/positions-{uuid.uuid4().hex[:12]}") for n, folder in folders.items()}

    report = incremental_load(spark, claims, contracts, target_path, beside=positions, **options)
    if not paths.has_data_files(spark, gold):  # no delivery was pending, or there are no transactions at all
        start = positions_by_batch(before.withColumn(BATCH_NO, F.lit(BEFORE)), BATCH_NO).drop(BATCH_NO)
        start.write.parquet(f"{work}/start")
        paths.move(spark, f"{work}/start", f"{gold}/start")
    paths.remove_own(spark, work)  # kept when the load stops, as the next one may publish from it
    return report


def contract_positions(spark: SparkSession, gold_path: str) -> DataFrame:
    """The gold table as it stands: one row per contract that has transactions."""
    return newest_positions(read_target(spark, gold_path))
