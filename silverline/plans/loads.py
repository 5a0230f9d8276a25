"""Ordered loads of batches (deliveries or files) into a target.

An ordered load must behave as if each batch were merged on its own, in
order: a row is inserted when no target row, as it stood before that
batch, shares its key. That is the same as asking, once for all pending
batches together:

* is the key absent from the target as it stands now (a left anti join), and
* is this the earliest pending batch that carries the key (a ``min`` over
  a window partitioned by the key, on the anti join's own partitioning)?

Rows with a NULL key part never match and are always inserted. One
distributed job makes the decisions and writes the rows, already in the
target's schema and format, to a hidden staging folder of the target, one
subfolder per batch. Publishing a batch then renames its folder into the
table and writes its commit marker: no row is read or written again, and no
Spark job runs per batch.

The rename shows all rows of a batch at once. A batch stopped before it
leaves no rows visible, and the restarted load decides it anew. The intended
rename is stored first, so a load stopped between the rename and the commit
marker is finished by the next one (``finish_publishing``), which neither
loses nor repeats rows. Where a file system renames folders file by file, as
object stores do, a reader may see part of a batch meanwhile.

Batch folders are numbered in the order they were published. A replacing load
(``replacing_load``) uses that: it inserts every row, and ``latest_rows`` reads
each digest's rows from the newest batch that has it.

A batch that pairs a claim whose number token is unusable fails. With
``on_failure="stop"`` it and all later batches are not loaded and earlier
ones stay; with ``"skip"`` only that batch is left out and later batches go
on. With ``"skip"``, a batch that pairs no rows at all also fails (an empty
result is not loaded), and all batches are published together: one stored
plan decides them all, so they may be moved in any order and many at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from silverline import paths
from silverline.functions.columns import claim_number_or_null, day_start_utc
from silverline.functions.md4 import md4_hex
from silverline.operators.conform import conform_to_schema
from silverline.operators.merge import FILE_FORMATS, LOADS, new_key_rows, open_or_create, read_target
from silverline.operators.transactions import (
    NUMBER,
    hot_contracts,
    keyed_pairs,
    pair_claims_with_contracts,
)
from silverline.schemas import TRANSACTION_KEYS, TRANSACTIONS_SCHEMA

COMMITS = LOADS
STAGED = "_staged"
PUBLISHING = "_publishing"
TOGETHER = "_publishing_together"
WITHDRAWN = "_withdrawn"
PUBLISHED = "batch-"
BATCH_NO = "BATCH_NO"
BAD = "BAD"

# Largest number of rows in one published file.
ROWS_PER_FILE = 1_000_000

# Batches moved into the target at the same time when many are published together.
MOVES_AT_ONCE = 16


@dataclass
class BatchResult:
    batch: Any
    rows_inserted: int
    status: str  # "loaded", "nothing_new", "failed" or "empty"


@dataclass
class LoadReport:
    target: str
    run: str
    batches: list[BatchResult] = field(default_factory=list)
    skipped_committed: int = 0

    @property
    def failed(self) -> list[BatchResult]:
        """Batches that failed or had no rows."""
        return [b for b in self.batches if b.status in ("failed", "empty")]

    @property
    def rows_inserted(self) -> int:
        """Rows appended to the target by this load."""
        return sum(b.rows_inserted for b in self.batches)


def _marker_name(value: Any) -> str:
    text = value.isoformat() if isinstance(value, date) else str(value)
    return quote(text, safe="") + ".json"


FAILED = "_failed"


def _record_failure(spark: SparkSession, target_path: str, run: str, value: Any, status: str) -> None:
    """Log a failed or empty batch under the run's commit log (it is retried on the next run)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    paths.write_marker(
        spark,
        f"{target_path}/{COMMITS}/{run}/{FAILED}/{stamp}-{_marker_name(value)}",
        json.dumps({"batch": value.isoformat() if isinstance(value, date) else str(value), "status": status}),
    )


def failed_batches(spark: SparkSession, target: str, run: str) -> list[dict]:
    """Every failure recorded for ``run`` in ``target``, oldest first."""
    folder = f"{target}/{COMMITS}/{run}/{FAILED}"
    return [json.loads(paths.read_text(spark, f"{folder}/{n}")) for n in paths.list_names(spark, folder)]


def committed_batches(spark: SparkSession, target: str, run: str) -> set[str]:
    """Marker names of the batches committed under ``run`` in ``target``."""
    return {n for n in paths.list_names(spark, f"{target}/{COMMITS}/{run}") if n.endswith(".json")}


def committed_values(spark: SparkSession, target: str, run: str) -> list[str]:
    """The committed batch values of ``run`` as text, in commit-marker name order."""
    return sorted(unquote(n[: -len(".json")]) for n in committed_batches(spark, target, run))


def batch_values(df: DataFrame, batch_col: str) -> list[Any]:
    """Distinct non-NULL batch values in order (one small aggregate: batches are few)."""
    rows = df.select(batch_col).where(F.col(batch_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def stage_decisions(
    paired: DataFrame,
    target: DataFrame,
    system_timestamp: Column,
    keys: Sequence[str] = TRANSACTION_KEYS,
) -> DataFrame:
    """Rows each batch of ``paired`` inserts, plus its unusable-claim rows flagged ``BAD``.

    ``paired`` holds keyed claim-contract pairs of the pending batches only,
    numbered in load order by ``BATCH_NO``. The result has the target's
    columns, ``BATCH_NO`` and ``BAD``; the digest is only computed for
    inserted rows. Without ``keys`` every row is inserted.
    """
    decided = paired
    if keys:
        any_null = None
        for k in keys:
            c = F.col(k).isNull()
            any_null = c if any_null is None else any_null | c
        # The anti join leaves its output partitioned and sorted by the key, so the
        # earliest batch per key is a window over that same layout: no further
        # shuffle, and the batch rows are computed once.
        first = F.min(BATCH_NO).over(Window.partitionBy(*keys))
        decided = new_key_rows(paired, target, keys).withColumn("_FIRST", first)
        decided = decided.where(any_null | (F.col(BATCH_NO) == F.col("_FIRST")))
    bad = F.col(NUMBER).isNull()
    out = (
        decided.withColumn(BAD, bad)
        .withColumn("SYSTEM_TIMESTAMP", system_timestamp)
        .withColumn("NSE_ID", F.when(~bad, md4_hex("CLAIM_ID")))
    )
    flags = [StructField(BATCH_NO, IntegerType()), StructField(BAD, BooleanType())]
    return conform_to_schema(out, StructType(target.schema.fields + flags))


def _numbered(paired: DataFrame, batch_col: str, values: Sequence[Any]) -> DataFrame:
    """Rows of ``paired`` in one of the batches ``values``, with the batch's place in that list.

    The filter repeats what the join does, but Spark applies it to the claims before they are paired.
    """
    schema = StructType([StructField("_VALUE", paired.schema[batch_col].dataType), StructField(BATCH_NO, IntegerType())])
    order = paired.sparkSession.createDataFrame([(v, i) for i, v in enumerate(values)], schema)
    paired = paired.where(F.col(batch_col).isin(list(values)))
    return paired.join(order, F.col(batch_col) == F.col("_VALUE"), "inner").drop("_VALUE")


def _with_pairs(
    paired: DataFrame, batch_col: str, pending: Sequence[Any], staged: set[int], keys: Sequence[str]
) -> list[Any]:
    """The ``pending`` batches that pair rows; ``staged`` has the places of those with rows to insert.

    Without ``keys`` every paired row is inserted. With them, a batch may hold only rows that the target has.
    """
    quiet = [v for i, v in enumerate(pending) if i not in staged]
    old = batch_values(paired.where(F.col(batch_col).isin(quiet)), batch_col) if quiet and keys else []
    return [v for v in pending if v not in quiet or v in old]


def load_batches(
    spark: SparkSession,
    paired: DataFrame,
    target_path: str,
    batch_col: str,
    *,
    run: str = "load",
    system_timestamp: Column,
    on_failure: str = "stop",
    max_batches: int | None = None,
    keys: Sequence[str] = TRANSACTION_KEYS,
    before_publish: Callable[[Any], None] | None = None,
    batches: Sequence[Any] | None = None,
    candidates: Sequence[Any] | None = None,
    commit_note: dict | None = None,
    table_format: str = "parquet",
    beside: Callable[[DataFrame, DataFrame], Mapping[int, tuple[str, str]]] | None = None,
) -> LoadReport:
    """Merge the batches of ``paired`` (keyed claim-contract pairs) into the target in order.

    ``run`` names the load in the target's commit log; batches committed
    under it are skipped. ``max_batches`` stops after that many batches (a
    restart continues). ``before_publish`` is called when a batch's rows are
    written but not yet visible in the target. ``batches`` lists every
    batch when some may pair no rows at all (they are reported ``empty``).
    ``candidates`` lists them too, but those that pair no rows are left out, as if
    they had not been listed; it saves pairing all rows only to find the batches.
    It is not used with ``max_batches`` or ``on_failure="skip"``.
    ``commit_note`` is stored in each commit marker (for example the stream
    micro-batch that committed the batch). ``table_format`` is the target's
    format, one of ``FILE_FORMATS``. ``beside`` keeps another table in step: it
    gets the staged rows (with their ``BATCH_NO``) and the target before any
    is published, and returns by batch number a folder to publish with the
    batch and the place it goes to.
    """
    if on_failure not in ("stop", "skip"):
        raise ValueError("on_failure must be 'stop' or 'skip'")
    if table_format not in FILE_FORMATS:
        raise ValueError(f"ordered loads publish files; the target's format must be one of {FILE_FORMATS}")
    if on_failure == "skip" or batches is not None or max_batches is not None:
        candidates = None  # a limit counts only batches that pair rows
    finish_publishing(spark, target_path)
    target = open_or_create(spark, target_path, TRANSACTIONS_SCHEMA, table_format)
    done = committed_batches(spark, target_path, run)
    report = LoadReport(target_path, run)

    if on_failure == "skip":
        stats = {
            r[batch_col]: (int(r["rows"]), int(r["bad"]))
            for r in paired.groupBy(batch_col)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(NUMBER).isNull()).alias("bad"))
            .collect()
        }
        values = sorted(batches) if batches is not None else sorted(v for v in stats if v is not None)
    else:
        stats = {}
        known = batches if batches is not None else candidates
        values = sorted(known) if known is not None else batch_values(paired, batch_col)

    pending = [v for v in values if _marker_name(v) not in done]
    report.skipped_committed = len(values) - len(pending)
    if max_batches is not None:
        pending = pending[:max_batches]
    if not pending:
        return report

    refused = {}
    if on_failure == "skip":
        for v in pending:
            rows, bad_rows = stats.get(v, (0, 0))
            if rows == 0 or bad_rows:
                refused[v] = "empty" if rows == 0 else "failed"
    to_stage = [v for v in pending if v not in refused]
    number = {v: i for i, v in enumerate(to_stage)}

    staged_path = f"{target_path.rstrip('/')}/{COMMITS}/{STAGED}/{uuid.uuid4().hex}"
    half_published = False
    try:
        decisions = stage_decisions(_numbered(paired, batch_col, to_stage), target, system_timestamp, keys)
        # rebalancing gathers a batch's rows in few files and still splits a large batch over tasks
        (
            decisions.hint("rebalance", BATCH_NO)
            .write.format(table_format)
            .partitionBy(BATCH_NO, BAD)
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .save(staged_path)
        )
        staged = spark.read.schema(decisions.schema).format(table_format).load(staged_path)
        counts = {(r[BATCH_NO], r[BAD]): int(r["count"]) for r in staged.groupBy(BATCH_NO, BAD).count().collect()}
        if candidates is not None:
            pending = _with_pairs(paired, batch_col, pending, {n for n, _ in counts}, keys)
        companions = beside(staged.where(~F.col(BAD)).drop(BAD), target) if beside is not None else {}
        published = [n for n in paths.list_names(spark, target_path) if n.startswith(PUBLISHED)]
        place = max((int(n.split("-")[1]) for n in published), default=0)
        together = {} if on_failure == "skip" and before_publish is None else None
        for v in pending:
            status = refused.get(v) or ("failed" if counts.get((number[v], True)) else None)
            if status:
                report.batches.append(BatchResult(v, 0, status))
                _record_failure(spark, target_path, run, v, status)
                if on_failure == "stop":
                    break
                continue
            inserts = counts.get((number[v], False), 0)
            if before_publish is not None:
                before_publish(v)
            half_published = together is None
            record = {"batch": v.isoformat() if isinstance(v, date) else str(v), "rows_inserted": inserts}
            moves = []
            if inserts:
                place += 1
                record["folder"] = f"{PUBLISHED}{place:06d}-{uuid.uuid4().hex[:12]}"
                staged_batch = f"{staged_path}/{BATCH_NO}={number[v]}/{BAD}=false"
                moves = [(staged_batch, f"{target_path.rstrip('/')}/{record['folder']}")]
            if number[v] in companions:
                moves.append(companions[number[v]])
            if together is None:
                _publish(spark, target_path, run, v, moves, record | (commit_note or {}))
                half_published = False
            else:
                together[_marker_name(v)] = _plan(moves, record | (commit_note or {}))
            report.batches.append(BatchResult(v, inserts, "loaded" if inserts else "nothing_new"))
        if together:
            half_published = True
            paths.write_marker(
                spark, f"{target_path}/{COMMITS}/{run}/{TOGETHER}/{uuid.uuid4().hex}.json", json.dumps(together)
            )
            _finish_plans(spark, target_path, run, together)
            half_published = False
    finally:
        # The folder of a batch stopped halfway stays for the next load to finish. Everything
        # else in the folder was made by this call and is either moved or not needed.
        if not half_published:
            paths.remove_own(spark, staged_path)
    return report


def _plan(moves: Sequence[tuple[str, str]], record: dict) -> dict:
    return {"moves": moves, "record": record | {"committed_at": datetime.now(timezone.utc).isoformat()}}


def _publish(
    spark: SparkSession, target_path: str, run: str, value: Any, moves: Sequence[tuple[str, str]], record: dict
) -> None:
    """Move a batch's staged folder into the target and commit the batch.

    The plan is stored first; from then on the batch is decided, and
    ``finish_publishing`` completes it after a stop.
    """
    plan = _plan(moves, record)
    if moves:
        paths.write_marker(
            spark, f"{target_path}/{COMMITS}/{run}/{PUBLISHING}/{_marker_name(value)}", json.dumps(plan)
        )
    _finish_plan(spark, target_path, run, _marker_name(value), plan)


def _finish_plan(spark: SparkSession, target_path: str, run: str, marker: str, plan: dict) -> None:
    for folder, destination in plan["moves"]:
        paths.move(spark, folder, destination)
    paths.write_marker(spark, f"{target_path}/{COMMITS}/{run}/{marker}", json.dumps(plan["record"]))


def _finish_plans(spark: SparkSession, target_path: str, run: str, plans: Mapping[str, dict]) -> None:
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(lambda marker: _finish_plan(spark, target_path, run, marker, plans[marker]), plans))


def finish_publishing(spark: SparkSession, target_path: str) -> None:
    """Complete every batch whose load stopped between its rename into the target and its commit."""
    for run in paths.list_names(spark, f"{target_path}/{COMMITS}"):
        if run in (STAGED, WITHDRAWN):
            continue
        plans = f"{target_path}/{COMMITS}/{run}/{PUBLISHING}"
        done = committed_batches(spark, target_path, run)
        for marker in paths.list_names(spark, plans):
            if marker.endswith(".json") and marker not in done:
                _finish_plan(spark, target_path, run, marker, json.loads(paths.read_text(spark, f"{plans}/{marker}")))
        shared = f"{target_path}/{COMMITS}/{run}/{TOGETHER}"
        for name in paths.list_names(spark, shared):
            if name.endswith(".json"):
                planned = json.loads(paths.read_text(spark, f"{shared}/{name}"))
                _finish_plans(spark, target_path, run, {m: p for m, p in planned.items() if m not in done})


def commit_record(spark: SparkSession, target: str, run: str, value: Any) -> dict | None:
    """The commit marker of ``value`` under ``run`` in ``target``, or None when it is not committed."""
    path = f"{target}/{COMMITS}/{run}/{_marker_name(value)}"
    return json.loads(paths.read_text(spark, path)) if paths.exists(spark, path) else None


def incremental_load(
    spark: SparkSession,
    claims: DataFrame,
    contracts: DataFrame,
    target_path: str,
    *,
    run: str = "load",
    timestamp_offset_days: int = 1,
    max_deliveries: int | None = None,
    keys: Sequence[str] = TRANSACTION_KEYS,
    before_publish: Callable[[Any], None] | None = None,
    table_format: str = "parquet",
    balance_hot_contracts: bool = True,
    beside: Callable[[DataFrame, DataFrame], Mapping[int, tuple[str, str]]] | None = None,
) -> LoadReport:
    """Load the claims deliveries in DELIVERY_DATE order into the transactions target, insert-only.

    SYSTEM_TIMESTAMP of a delivery's rows is midnight UTC of the delivery
    date plus ``timestamp_offset_days``. The first delivery that pairs an
    unusable claim id fails and stops the load; earlier deliveries stay.
    With ``balance_hot_contracts`` the claims of very large contracts are
    salted across tasks in the join (one extra count per contract id).
    """
    sizes = dict(claims.where(F.col("CLAIM_ID").isNotNull()).groupBy("DELIVERY_DATE").count().collect())
    hot = hot_contracts(spark, claims, total=sum(sizes.values())) if balance_hot_contracts else None
    paired = keyed_pairs(pair_claims_with_contracts(claims, contracts, keep=("DELIVERY_DATE",), hot=hot))
    return load_batches(
        spark,
        paired,
        target_path,
        "DELIVERY_DATE",
        run=run,
        system_timestamp=day_start_utc("DELIVERY_DATE", timestamp_offset_days),
        on_failure="stop",
        max_batches=max_deliveries,
        keys=keys,
        before_publish=before_publish,
        candidates=[d for d in sizes if d is not None],
        table_format=table_format,
        beside=beside,
    )


def replacing_load(
    spark: SparkSession, claims: DataFrame, contracts: DataFrame, target_path: str, **options
) -> LoadReport:
    """Load the claims deliveries in order so that a re-delivered claim replaces its earlier transactions.

    Every row is inserted and no stored file is read or changed: a delivery
    costs what it holds, however large the target is. Read the result with
    ``latest_rows``. ``options`` are those of ``incremental_load``.
    """
    return incremental_load(spark, claims, contracts, target_path, keys=(), **options)


def latest_rows(
    spark: SparkSession, target_path: str, id_col: str = "NSE_ID", table_format: str = "parquet"
) -> DataFrame:
    """The rows of a replacing load's target: of each ``id_col``, those of the newest batch that has it.

    Rows that were there before the first batch count as the oldest; rows
    without ``id_col`` are never replaced. To drop replaced rows for good, start a new
    target from this (``seed_target``).
    """
    number = F.regexp_extract("_metadata.file_path", rf"/{PUBLISHED}(\d+)-\w+/[^/]*$", 1)
    rows = read_target(spark, target_path, table_format).withColumn("_PLACE", F.when(number != "", number.cast("int")).otherwise(0))
    # only identifiers found in several batches are joined, and each task first sums up its own rows
    seen = rows.groupBy(id_col).agg(F.min("_PLACE").alias("_OLDEST"), F.max("_PLACE").alias("_NEWEST"))
    replaced = seen.where("_OLDEST < _NEWEST").select(F.col(id_col).alias("_ID"), "_NEWEST")
    old = (F.col(id_col) == F.col("_ID")) & (F.col("_PLACE") < F.col("_NEWEST"))
    return rows.join(replaced, old, "left_anti").drop("_PLACE")


def withdraw_delivery(
    spark: SparkSession,
    claims: DataFrame,
    contracts: DataFrame,
    target_path: str,
    delivery: date,
    run: str = "load",
    table_format: str = "parquet",
) -> LoadReport:
    """Take a loaded delivery out of an insert-only target, as if it had never been loaded.

    Its folder is moved out of the table in one step and stays among the
    target's load records. Then the claims of later deliveries that ``run`` has
    loaded are merged again where the withdrawn delivery had held their key,
    each with its own delivery's SYSTEM_TIMESTAMP. A stopped withdrawal
    is completed by calling it again. Withdrawing a delivery twice, or one
    that was never loaded, changes nothing.
    """
    finish_publishing(spark, target_path)
    root, again = target_path.rstrip("/"), f"{run}-without-"
    loaded = [date.fromisoformat(v) for v in committed_values(spark, target_path, run)]
    if delivery not in loaded:
        return LoadReport(target_path, run)
    aside = f"{root}/{COMMITS}/{WITHDRAWN}"
    if not paths.exists(spark, f"{aside}/{_marker_name(delivery)}"):
        paths.write_marker(spark, f"{aside}/{_marker_name(delivery)}", "{}")
    freed = []
    for name in paths.list_names(spark, f"{root}/{COMMITS}"):
        # after earlier withdrawals, rows of this delivery may have come in later
        record = commit_record(spark, target_path, name, delivery) if name == run or name.startswith(again) else None
        if record and record.get("folder"):
            freed.append(f"{aside}/{record['folder']}")
            if paths.exists(spark, f"{root}/{record['folder']}"):
                paths.move(spark, f"{root}/{record['folder']}", freed[-1])
    withdrawn = paths.list_names(spark, aside)
    later = [d for d in loaded if d > delivery and _marker_name(d) not in withdrawn]
    if not freed or not later:
        return LoadReport(target_path, again + delivery.isoformat())
    keys = spark.read.format(table_format).load(freed).select("CONTRACT_SOURCE_SYSTEM_ID", "SOURCE_SYSTEM_ID")
    held = (F.col("CONTRAT_ID") == keys["CONTRACT_SOURCE_SYSTEM_ID"]) & (
        claim_number_or_null("CLAIM_ID") == keys["SOURCE_SYSTEM_ID"]
    )
    # few claims are left, and the load reads them several times
    waiting = f"{root}/{COMMITS}/{STAGED}/{uuid.uuid4().hex}"
    try:
        claims.where(F.col("DELIVERY_DATE").isin(later)).join(keys, held, "left_semi").write.parquet(waiting)
        return incremental_load(
            spark,
            spark.read.parquet(waiting),
            contracts,
            target_path,
            run=again + delivery.isoformat(),
            table_format=table_format,
        )
    finally:
        paths.remove_own(spark, waiting)


def seed_target(spark: SparkSession, source: DataFrame, target_path: str, table_format: str = "parquet") -> str:
    """Start a target, in any table format, as a copy of an existing table; the source is never modified."""
    if paths.has_data_files(spark, target_path):
        raise FileExistsError(f"{target_path} already holds a table")
    source.write.format(table_format).mode("append").save(target_path)
    return target_path
