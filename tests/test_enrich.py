from collections import Counter

from silverline.operators.enrich import LOOKUP_ERROR, add_key_digest, digest_missing_ids, enrich_by_lookup


def test_lookup_skips_nulls_and_turns_failures_into_null_and_a_note(spark):
    df = spark.createDataFrame([("test1",), ("test2",), (None,), ("boom",), ("test1",)], "k string")
    calls = spark.sparkContext.accumulator(0)

    # A made-up resolver standing in for a remote service.
    def resolver(key):
        calls.add(1)
        if key == "boom":
            raise TimeoutError("service did not answer")
        return {"test1": "aaa", "test2": "bbb"}[key]

    out = enrich_by_lookup(df, "k", resolver, "V", max_parallel_calls=2).collect()
    got = Counter((r.k, r.V, r[LOOKUP_ERROR]) for r in out)
    assert got == Counter(
        {
            ("test1", "aaa", None): 2,
            ("test2", "bbb", None): 1,
            (None, None, None): 1,
            ("boom", None, "TimeoutError: service did not answer"): 1,
        }
    )
    assert calls.value == 3  # once per distinct non-NULL key


def test_digest_table_grows_only_by_missing_ids(spark, scratch):
    table = f"{scratch}/digests"
    ids = spark.createDataFrame([("CL_101",), ("CL_101",), (None,), ("a&b",)], "CLAIM_ID string")
    assert digest_missing_ids(spark, ids, table) == 2
    more = spark.createDataFrame([("CL_101",), ("abc",)], "CLAIM_ID string")
    assert digest_missing_ids(spark, more, table) == 1
    got = {r.CLAIM_ID: r.NSE_ID for r in spark.read.parquet(table).collect()}
    assert got == {
        "CL_101": "7ee821314bde906ace4bcbaf9359aee6",
        "a&b": "b371b92ae0037a96fef72cad1f5ac798",
        "abc": "a448017aaf21d8525fc10ae87aa6729d",
    }


def test_other_digest_algorithms_use_built_ins(spark):
    df = spark.createDataFrame([("abc",)], "k string")
    r = add_key_digest(df, "k", "D", algorithm="md5").first()
    assert r.D == "900150983cd24fb0d6963f7d28e17f72"


def test_bulk_lookup_falls_back_to_single_lookups_when_it_fails(spark):
    df = spark.createDataFrame([("a",), ("b",), ("boom",), (None,)], "k string")

    # Made-up bulk and single lookups: the bulk call fails on a batch holding "boom".
    def bulk(keys):
        if "boom" in keys:
            raise ConnectionError("bulk endpoint down")
        return [k.upper() for k in keys]

    def single(key):
        if key == "boom":
            raise KeyError(key)
        return key.upper()

    got = {r.k: (r.V, r[LOOKUP_ERROR]) for r in enrich_by_lookup(df, "k", single, "V", batch_resolver=bulk).collect()}
    assert got["a"] == ("A", None) and got["b"] == ("B", None)
    assert got["boom"][0] is None and got["boom"][1].startswith("KeyError")
    assert got[None] == (None, None)
    only_bulk = {r.k: r.V for r in enrich_by_lookup(df.where("k != 'boom'"), "k", None, "V", batch_resolver=bulk).collect()}
    assert only_bulk == {"a": "A", "b": "B"}
