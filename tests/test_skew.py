from collections import Counter

from pyspark.sql import functions as F

from silverline.operators.skew import hot_key_buckets, salted_inner_join
from silverline.operators.transactions import claims_to_transactions, hot_contracts
from tests.conftest import data_dir


def test_hot_keys_are_bounded_and_sized(spark):
    df = spark.createDataFrame([(0 if i % 3 == 0 else i % 50, i) for i in range(6000)], "k int, v int")
    hot = hot_key_buckets(spark, df, "k", min_share=0.01, rows_per_bucket=200)
    assert {tuple(r) for r in hot.collect()} == {(0, 11)}  # 2080 rows of key 0, 200 per bucket


def test_salted_join_equals_the_plain_join_and_spreads_the_hot_key(spark):
    large = spark.createDataFrame([(0 if i % 3 == 0 else i % 50, i) for i in range(6000)], "k int, v int")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (7, "c"), (None, "d")], "key int, s string")
    hot = hot_key_buckets(spark, large, "k", min_share=0.01, rows_per_bucket=200)
    salted = salted_inner_join(large, small, "k", "key", hot)
    plain = salted_inner_join(large, small, "k", "key", None)
    assert Counter(tuple(r) for r in salted.select("key", "s", "k", "v").collect()) == Counter(
        tuple(r) for r in plain.select("key", "s", "k", "v").collect()
    )
    # with tiny test data Spark would broadcast or merge partitions; force a plain shuffle join
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        shuffled = salted_inner_join(large, small, "k", "key", hot)
        tasks = shuffled.where(F.col("k") == 0).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert tasks > 1


def test_transactions_with_salted_pool_contract_are_unchanged(spark):
    d = data_dir("sf0.01")
    claims = spark.read.parquet(f"{d}/claims.parquet")
    contracts = spark.read.parquet(f"{d}/contracts.parquet")
    hot = hot_key_buckets(
        spark, claims.where(F.col("CLAIM_ID").isNotNull()).select("CONTRAT_ID"), "CONTRAT_ID", rows_per_bucket=100
    )
    assert 500001 in {r[0] for r in hot.collect()}
    a = claims_to_transactions(claims, contracts, "2024-01-01 00:00:00", hot)
    b = claims_to_transactions(claims, contracts, "2024-01-01 00:00:00")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert hot_contracts(spark, claims.limit(0)) is None


def test_as_of_match_with_a_salted_pool_contract_is_unchanged(spark):
    from silverline.operators.history import contract_as_of_claim

    d = data_dir("sf0.01")
    claims = spark.read.parquet(f"{d}/claims.parquet")
    contracts = spark.read.parquet(f"{d}/contracts.parquet")
    hot = hot_key_buckets(spark, claims.select("CONTRAT_ID"), "CONTRAT_ID", rows_per_bucket=100)
    a = contract_as_of_claim(claims, contracts, hot)
    b = contract_as_of_claim(claims, contracts)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
