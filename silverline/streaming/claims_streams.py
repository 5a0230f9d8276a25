"""Structured Streaming versions of the claims loads.

All streams keep their progress in a checkpoint folder, so a stopped query
restarted on the same folders continues where it stopped:

* ``ingest_csv_stream`` -- a file stream of delivered CSV files under the
  declared schema, appended to a bronze Parquet table; the file source's
  log records every file read and the file sink's log commits each batch
  exactly once;
* ``stream_incremental_load`` -- each micro-batch of claims deliveries is
  merged insert-only into the transactions target, delivery by delivery,
  by the same ordered loader as the batch job (its per-delivery commit
  markers make a replayed micro-batch a no-op);
* ``stream_first_claims`` -- the first row of every claim id, with the seen
  ids kept in the query's checkpointed state (``dropDuplicates``);
* ``stream_daily_totals`` -- per UTC creation day, with a 30-day event-time
  watermark: rows for days that closed before the watermark are dropped.

The stream sources are folders of files (one delivery per file, or per
folder, arriving in order); ``max_files_per_trigger`` sets how many files a
micro-batch takes. ``available_now`` processes what is there and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from silverline.functions.columns import day_start_utc
from silverline.operators.merge import open_or_create
from silverline.operators.transactions import hot_contracts, keyed_pairs, pair_claims_with_contracts
from silverline.plans.loads import commit_record, committed_values, finish_publishing, load_batches
from silverline.schemas import CLAIMS_SCHEMA, TRANSACTIONS_SCHEMA
from silverline.sources.csv import DELIVERED, CsvDialect

TOTAL = "decimal(26,5)"

# Name of the streamed load in the target's commit log.
STREAM_RUN = "stream"


class SplitDeliveryError(RuntimeError):
    """Rows of a delivery arrived after it, or a later delivery, was committed."""

# Session setting that lets several stateful operators share a query; off, a
# late row is judged against the watermark of the micro-batch it arrives in.
SINGLE_OPERATOR_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


#: Files are read however old they are: a late file may carry an early modification time.
MAX_FILE_AGE = "36500d"


# Session settings that keep a stream's state on the executors' disks. In memory, the
# whole state is copied for every micro-batch; here, a micro-batch costs what it changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """A stream started in this block keeps its state on disk; one that already has a checkpoint goes on as it began."""
    previous = {k: spark.conf.get(k, None) for k in DISK_STATE}
    for k, v in DISK_STATE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


class DeliveryFailedError(RuntimeError):
    """Raised when a streamed delivery cannot be loaded, so that the stream stops before it."""


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery, stop_after_batches: int | None) -> None:
    """Wait for an available-now query; with ``stop_after_batches``, stop it early (a simulated stop)."""
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        progress = query.recentProgress
        done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
        if done >= stop_after_batches:
            query.stop()
            break
        query.awaitTermination(0.2)
    query.awaitTermination()


def _claims_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE).parquet(source_dir)


def ingest_csv_stream(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    dialect: CsvDialect = DELIVERED,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    stop_after_batches: int | None = None,
) -> StreamingQuery:
    """Append every CSV file landing under ``source_dir`` to the bronze table, each file once."""
    opts = dialect.reader_options()
    opts.pop("recursiveFileLookup", None)
    stream = (
        spark.readStream.schema(schema)
        .options(**opts)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .csv(source_dir)
    )
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    query = _start(writer.option("path", bronze_dir), available_now)
    _run(query, stop_after_batches)
    return query


def stream_incremental_load(
    spark: SparkSession,
    claims_source_dir: str,
    contracts: DataFrame,
    target_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    stop_after_batches: int | None = None,
    timestamp_offset_days: int = 1,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Merge each arriving claims delivery insert-only into the transactions target.

    Every micro-batch is loaded delivery by delivery in DELIVERY_DATE order,
    exactly as the batch incremental load does, against the target as it
    then stands; SYSTEM_TIMESTAMP is midnight UTC after the delivery date.
    A delivery must arrive whole within one micro-batch, and deliveries in
    order: rows of a delivery that an earlier micro-batch already committed,
    or a delivery older than one already loaded, stop the stream
    (``SplitDeliveryError``) rather than being merged against the wrong
    target state. A replayed micro-batch (same id) is a no-op. A delivery
    that cannot be loaded stops the stream (``DeliveryFailedError``): neither
    it nor a later one is passed over, and a restart tries it again. A backlog
    loads much faster with several deliveries in a micro-batch
    (``max_files_per_trigger``), as they share one Spark job; each is still
    merged and committed on its own.
    """
    finish_publishing(spark, target_path)
    open_or_create(spark, target_path, TRANSACTIONS_SCHEMA)
    claims = _claims_stream(spark, claims_source_dir, CLAIMS_SCHEMA, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read more than once (its deliveries, then its rows).
        batch.persist()
        try:
            deliveries = [r[0] for r in batch.select("DELIVERY_DATE").distinct().collect() if r[0] is not None]
            latest = max((date.fromisoformat(v) for v in committed_values(spark, target_path, STREAM_RUN)), default=None)
            for d in deliveries:
                record = commit_record(spark, target_path, STREAM_RUN, d)
                if record is not None and record.get("stream_batch") != batch_id:
                    raise SplitDeliveryError(
                        f"rows of delivery {d} arrived in micro-batch {batch_id} after micro-batch "
                        f"{record.get('stream_batch')} committed it; a delivery must arrive whole"
                    )
                if record is None and latest is not None and d < latest:
                    raise SplitDeliveryError(
                        f"delivery {d} arrived after the later delivery {latest} was loaded; deliveries must arrive in order"
                    )
            hot = hot_contracts(spark, batch)
            paired = keyed_pairs(pair_claims_with_contracts(batch, contracts, keep=("DELIVERY_DATE",), hot=hot))
            report = load_batches(
                spark,
                paired,
                target_path,
                "DELIVERY_DATE",
                run=STREAM_RUN,
                system_timestamp=day_start_utc("DELIVERY_DATE", timestamp_offset_days),
                on_failure="stop",
                batches=deliveries,
                commit_note={"stream_batch": batch_id},
            )
            failed = [b for b in report.batches if b.status == "failed"]
            if failed:
                raise DeliveryFailedError(f"micro-batch {batch_id} holds a delivery that cannot be loaded: {failed[0]}")
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    writer = claims.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    query = _start(writer, available_now)
    _run(query, stop_after_batches)
    return query


def stream_first_claims(
    spark: SparkSession,
    claims_source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    stop_after_batches: int | None = None,
) -> StreamingQuery:
    """Pass on each claim id once, from the first delivery carrying it; later copies are dropped.

    Seen ids live in the query's state store, checkpointed with the query,
    and are kept for the whole stream, on disk as they only grow.
    """
    claims = _claims_stream(spark, claims_source_dir, CLAIMS_SCHEMA, max_files_per_trigger)
    first = claims.where(F.col("CLAIM_ID").isNotNull()).dropDuplicates(["CLAIM_ID"])
    writer = (
        first.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
        .outputMode("append")
    )
    with state_on_disk(spark):
        query = _start(writer, available_now)
    _run(query, stop_after_batches)
    return query


def daily_totals_updates(claims: DataFrame, allowance: str = "30 days") -> DataFrame:
    """Streaming per-UTC-day rows and money of claims, with an event-time watermark of ``allowance``."""
    return (
        claims.where(F.col("CREATION_DATE").isNotNull())
        .withWatermark("CREATION_DATE", allowance)
        .groupBy(F.window("CREATION_DATE", "1 day"))
        .agg(F.count(F.lit(1)).alias("ROWS"), F.sum("AMOUNT").cast(TOTAL).alias("TOTAL_AMOUNT"))
        .select(F.col("window.start").alias("_TS"), "ROWS", "TOTAL_AMOUNT")
    )


def stream_daily_totals(
    spark: SparkSession,
    claims_source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    allowance: str = "30 days",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    stop_after_batches: int | None = None,
) -> StreamingQuery:
    """Keep per-day totals of a claims stream, dropping rows later than the allowance.

    Each micro-batch's updated days are written under ``output_dir`` by
    batch id (re-running a batch rewrites its own folder); ``daily_totals``
    reads the latest value of every day.
    """
    claims = _claims_stream(spark, claims_source_dir, CLAIMS_SCHEMA, max_files_per_trigger)
    updates = daily_totals_updates(claims, allowance)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("BATCH_ID", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output_dir}/batch={batch_id}"
        )

    writer = updates.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    # With a single stateful operator, drop late rows against the watermark the
    # current micro-batch runs with (all earlier batches), not the one before it.
    previous = spark.conf.get(SINGLE_OPERATOR_WATERMARK, None)
    spark.conf.set(SINGLE_OPERATOR_WATERMARK, "false")
    try:
        query = _start(writer, available_now)
        _run(query, stop_after_batches)
    finally:
        if previous is None:
            spark.conf.unset(SINGLE_OPERATOR_WATERMARK)
        else:
            spark.conf.set(SINGLE_OPERATOR_WATERMARK, previous)
    return query


def daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest totals of every day written by ``stream_daily_totals``."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(output_dir)
    latest = rows.groupBy("_TS").agg(F.max_by(F.struct("ROWS", "TOTAL_AMOUNT"), "BATCH_ID").alias("_L"))
    return latest.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("_TS") / 86400).cast("int")).alias("DAY"),
        F.col("_L.ROWS").alias("ROWS"),
        F.col("_L.TOTAL_AMOUNT").alias("TOTAL_AMOUNT"),
    )


# Daily totals as the stream computes them, in SQL over the whole claims table:
# before each delivery the allowance line W is the latest creation time of all
# earlier deliveries less 30 days, and rows whose creation day ended by W drop out.
STREAMING_DAILY_CLAIM_TOTALS_SQL = """
WITH d AS (SELECT DELIVERY_DATE, MAX(CREATION_DATE) AS M FROM claims GROUP BY DELIVERY_DATE),
w AS (
  SELECT DELIVERY_DATE,
         MAX(M) OVER (ORDER BY DELIVERY_DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 DAY AS W
  FROM d),
c AS (
  SELECT CAST(timezone('UTC', c.CREATION_DATE) AS DATE) AS DAY, c.AMOUNT, w.W
  FROM claims c JOIN w ON w.DELIVERY_DATE = c.DELIVERY_DATE
  WHERE c.CREATION_DATE IS NOT NULL)
SELECT DAY, COUNT(*) AS ROWS, CAST(SUM(AMOUNT) AS DECIMAL(26,5)) AS TOTAL_AMOUNT
FROM c WHERE W IS NULL OR timezone('UTC', CAST(DAY + 1 AS TIMESTAMP)) > W
GROUP BY DAY
"""
