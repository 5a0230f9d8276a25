import os
from collections import Counter

from pyspark.sql import functions as F

from silverline import paths
from silverline.operators.merge import read_target
from silverline.plans.loads import incremental_load, seed_target
from silverline.schemas import CLAIMS_CSV_SCHEMA, TRANSACTIONS_SCHEMA
from silverline.streaming import claims_streams as streams
from tests.conftest import data_dir
from tests.streams import claims_arrivals
from tests.test_loads import START, frames


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _deliveries(spark, claims, src):
    for d in sorted(r[0] for r in claims.select("DELIVERY_DATE").distinct().collect()):
        claims.where(F.col("DELIVERY_DATE") == F.lit(d)).coalesce(1).write.mode("append").partitionBy(
            "DELIVERY_DATE"
        ).parquet(src)


def test_streamed_load_equals_the_batch_load_across_restarts(spark, scratch):
    claims, contracts = frames(spark)
    src = f"{scratch}/arrivals"
    _deliveries(spark, claims, src)
    batch_target = f"{scratch}/batch"
    seed_target(spark, spark.createDataFrame(START, TRANSACTIONS_SCHEMA), batch_target)
    incremental_load(spark, claims, contracts, batch_target)

    target, ckpt = f"{scratch}/stream", f"{scratch}/ckpt"
    seed_target(spark, spark.createDataFrame(START, TRANSACTIONS_SCHEMA), target)
    streams.stream_incremental_load(spark, src, contracts, target, ckpt, stop_after_batches=2)
    streams.stream_incremental_load(spark, src, contracts, target, ckpt)
    assert rows(read_target(spark, target)) == rows(read_target(spark, batch_target))


def test_a_backlog_in_one_micro_batch_is_loaded_delivery_by_delivery(spark, scratch):
    claims, contracts = frames(spark)
    _deliveries(spark, claims, f"{scratch}/arrivals")
    for path in (batch := f"{scratch}/batch", target := f"{scratch}/stream"):
        seed_target(spark, spark.createDataFrame(START, TRANSACTIONS_SCHEMA), path)
    incremental_load(spark, claims, contracts, batch)
    streams.stream_incremental_load(spark, f"{scratch}/arrivals", contracts, target, f"{scratch}/ckpt", max_files_per_trigger=9)
    assert rows(read_target(spark, target)) == rows(read_target(spark, batch))


def test_first_claims_keep_one_row_per_id_from_its_first_delivery(spark):
    d = data_dir("sf0.01")
    src, out, ckpt = claims_arrivals(spark, d)
    streams.stream_first_claims(spark, src, out, ckpt)
    first = spark.read.parquet(out)
    claims = spark.read.parquet(f"{d}/claims.parquet")
    assert first.count() == first.select("CLAIM_ID").distinct().count()
    assert first.count() == claims.where(F.col("CLAIM_ID").isNotNull()).select("CLAIM_ID").distinct().count()
    earliest = claims.groupBy("CLAIM_ID").agg(F.min("DELIVERY_DATE").alias("D"))
    joined = first.join(earliest, "CLAIM_ID")
    assert joined.where(F.col("DELIVERY_DATE") != F.col("D")).count() == 0
    cols = claims.columns
    assert first.select(*cols).exceptAll(claims.select(*cols)).count() == 0


def test_the_seen_claim_ids_are_kept_on_disk(spark, scratch):
    claims, _ = frames(spark)
    _deliveries(spark, claims, f"{scratch}/arrivals")
    before = {k: spark.conf.get(k, None) for k in streams.DISK_STATE}
    query = streams.stream_first_claims(spark, f"{scratch}/arrivals", f"{scratch}/out", f"{scratch}/ckpt")
    assert any(k.startswith("rocksdb") for k in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert {k: spark.conf.get(k, None) for k in streams.DISK_STATE} == before


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    assert paths.fresh_dir(spark, "x").startswith(paths.checkpoint_root(spark))


def test_a_delivery_split_over_micro_batches_stops_the_stream(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    claims, contracts = frames(spark)
    src = f"{scratch}/arrivals"
    # two files for one delivery, so one-file triggers split it
    claims.repartition(2).write.partitionBy("DELIVERY_DATE").parquet(src)
    target, ckpt = f"{scratch}/stream", f"{scratch}/ckpt"
    seed_target(spark, spark.createDataFrame(START, TRANSACTIONS_SCHEMA), target)
    with pytest.raises((PySparkException, Exception), match="must arrive whole|SplitDeliveryError"):
        streams.stream_incremental_load(spark, src, contracts, target, ckpt)


def test_a_late_file_with_an_old_date_is_read(spark, scratch):
    import time

    src, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    os.makedirs(src)
    for i, age in enumerate((0, 20)):
        with open(f"{src}/f{i}.csv", "w", encoding="utf-8") as fh:
            fh.write(f"H\nS,CL_{i},X,{i},1,01.01.2021,{i}.5,02.01.2021 10:00\n")
        then = time.time() - age * 86400
        os.utime(f"{src}/f{i}.csv", (then, then))
        streams.ingest_csv_stream(spark, src, bronze, ckpt, CLAIMS_CSV_SCHEMA)
    assert spark.read.parquet(bronze).count() == 2


def test_a_delivery_that_cannot_be_loaded_stops_the_stream(spark, scratch):
    import pytest

    claims, contracts = frames(spark)
    second = sorted(r[0] for r in claims.select("DELIVERY_DATE").distinct().collect())[1]
    # the claim ids of the second delivery are malformed on purpose
    claims = claims.withColumn("CLAIM_ID", F.when(F.col("DELIVERY_DATE") == F.lit(second), F.lit("CL_x")).otherwise(F.col("CLAIM_ID")))
    _deliveries(spark, claims, f"{scratch}/arrivals")
    batch, target = f"{scratch}/batch", f"{scratch}/stream"
    for path in (batch, target):
        seed_target(spark, spark.createDataFrame(START, TRANSACTIONS_SCHEMA), path)
    incremental_load(spark, claims, contracts, batch)
    for _ in range(2):  # a restart stops there again
        with pytest.raises(Exception, match="cannot be loaded"):
            streams.stream_incremental_load(spark, f"{scratch}/arrivals", contracts, target, f"{scratch}/ckpt")
        assert rows(read_target(spark, target)) == rows(read_target(spark, batch))
