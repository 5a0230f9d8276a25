import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from silverline.functions.fingerprints import fingerprint_udf
from silverline.functions.md4 import md4_hex, md4_hex_array, md4_hex_bytes
from silverline.operators.sql import UnknownFunctionError
from silverline.plans import sql_jobs
from tests.conftest import data_dir
from tests.oracle import compare, duck


def test_user_query_over_named_inputs_equals_its_sql(spark):
    d = data_dir("sf0.01")
    assert compare(sql_jobs.claims_by_contract_type_sql(spark, d), duck(d), sql_jobs.CLAIMS_BY_CONTRACT_TYPE_QUERY) is None


def test_named_function_in_sql_equals_the_column_function(spark):
    d = data_dir("odd")
    out = sql_jobs.digest_by_named_function(spark, d)
    direct = spark.read.parquet(f"{d}/claims.parquet").select("CLAIM_ID", "DELIVERY_DATE", md4_hex("CLAIM_ID").alias("NSE_ID"))
    assert out.exceptAll(direct).count() == 0 and direct.exceptAll(out).count() == 0


def test_unknown_function_name_fails_before_any_work(spark):
    with pytest.raises(UnknownFunctionError):
        sql_jobs.digest_by_named_function(spark, data_dir("odd"), functions=("make_hash",))


def test_lookup_job_answers_like_the_digest(spark):
    out = sql_jobs.claim_digests_by_lookup(spark, data_dir("odd"))
    assert out.where(F.col("LOOKUP_ERROR").isNotNull()).count() == 0
    mismatch = out.where(~F.col("LOOKUP_VALUE").eqNullSafe(md4_hex("CLAIM_ID")))
    assert mismatch.count() == 0


def test_filtering_on_a_named_function_evaluates_it_once(spark):
    from silverline.operators.sql import register_functions, sql_over_views

    d = data_dir("odd")
    register_functions(spark, ["GENERATE_NSE_ID"])
    query = """
    WITH t AS (SELECT k.CONTRACT_ID, c.CLAIM_ID, GENERATE_NSE_ID(c.CLAIM_ID) AS NSE_ID
               FROM CONTRACTS k JOIN CLAIMS c ON c.CONTRAT_ID = k.CONTRACT_ID)
    SELECT * FROM t WHERE NSE_ID IS NOT NULL
    """
    inputs = {"CLAIMS": spark.read.parquet(f"{d}/claims.parquet"), "CONTRACTS": spark.read.parquet(f"{d}/contracts.parquet")}
    out = sql_over_views(spark, inputs, query)
    assert out._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert out.where(F.col("NSE_ID") != md4_hex("CLAIM_ID")).count() == 0


def test_views_of_a_query_leave_the_session_as_it_was(spark):
    from silverline.operators.sql import sql_over_views

    spark.range(3).createOrReplaceTempView("MINE")
    out = sql_over_views(spark, {"MINE": spark.range(5), "NEW_NAME": spark.range(1)}, "SELECT COUNT(*) AS N FROM MINE")
    assert out.first().N == 5
    assert spark.table("MINE").count() == 3
    assert not spark.catalog.tableExists("NEW_NAME")
    spark.catalog.dropTempView("MINE")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_a_table_function_groups_losses_into_events(spark, tables):
    d = data_dir(tables)
    assert compare(sql_jobs.loss_events(spark, d), duck(d), sql_jobs.LOSS_EVENTS_SQL) is None


def test_unknown_table_functions_fail_before_any_work(spark):
    with pytest.raises(UnknownFunctionError):
        sql_jobs.loss_events(spark, "/nowhere", functions=("Loss_Events", "loss_causes"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_a_named_aggregate_adds_up_the_digests_of_each_delivery(spark, tables):
    d = data_dir(tables)
    rows, sums = defaultdict(int), defaultdict(int)
    for r in spark.read.parquet(f"{d}/claims.parquet").select("DELIVERY_DATE", "SOURCE_SYSTEM", "CLAIM_ID").collect():
        group = (r.DELIVERY_DATE, r.SOURCE_SYSTEM)
        rows[group] += 1
        sums[group] += int(md4_hex_bytes(r.CLAIM_ID.encode()), 16) if r.CLAIM_ID is not None else 0
    got = sql_jobs.delivery_fingerprints(spark, d).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((*g, rows[g], f"{sums[g] % 2**128:032x}") for g in rows), key=repr)


def test_a_fingerprint_depends_on_neither_order_nor_spread(spark):
    from silverline.operators.sql import register_functions, sql_over_views

    register_functions(spark, ["Fingerprint"])
    ids = spark.range(1000).select(F.when(F.col("id") % 7 > 0, F.concat(F.lit("CL_"), F.col("id") % 300)).alias("ID"))
    query = "SELECT FINGERPRINT(ID) AS P FROM IDS"
    prints = {sql_over_views(spark, {"IDS": df}, query).first().P for df in (ids, ids.orderBy(F.desc("ID")), ids.repartition(5))}
    assert len(prints) == 1
    assert prints != {sql_over_views(spark, {"IDS": ids.distinct()}, query).first().P}
    assert sql_over_views(spark, {"IDS": ids.where("ID IS NULL")}, query).first().P == "0" * 32


def test_unknown_aggregates_fail_before_any_work(spark):
    with pytest.raises(UnknownFunctionError):
        sql_jobs.delivery_fingerprints(spark, "/nowhere", functions=("FINGERPRINT", "CHECKSUM"))


def test_a_large_group_is_fingerprinted_in_little_memory():
    ids = pa.array([f"CL_{i}" for i in range(100_000)])
    tracemalloc.start()
    try:
        got = fingerprint_udf.func(ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert got == f"{sum(int(d, 16) for d in md4_hex_array(ids).to_pylist()) % 2**128:032x}"
    assert peak < 30_000_000
