import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from silverline.operators import merge

SCHEMA = StructType([StructField("id", IntegerType(), True), StructField("name", StringType(), True)])


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_target_is_created_empty_and_typed(spark, scratch):
    path = f"{scratch}/t"
    out = merge.open_or_create(spark, path, SCHEMA)
    assert out.count() == 0
    assert out.schema.simpleString() == "struct<id:int,name:string>"


def test_empty_folder_counts_as_missing(spark, scratch):
    path = f"{scratch}/t"
    os.makedirs(path)
    assert merge.open_or_create(spark, path, SCHEMA).count() == 0


def test_existing_table_is_read_unchanged_and_never_replaced(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "aaa"), (2, "bbb")], SCHEMA).write.parquet(path)
    other = StructType([StructField("x", StringType(), True)])
    out = merge.open_or_create(spark, path, other)
    assert rows(out) == Counter({(1, "aaa"): 1, (2, "bbb"): 1})
    assert rows(merge.open_or_create(spark, path, other)) == rows(out)


@pytest.mark.parametrize(
    "before,incoming,after",
    [
        ([(1, "aaa"), (2, "bbb")], [(2, "bbb"), (3, "ccc")], [(1, "aaa"), (2, "bbb"), (3, "ccc")]),
        ([(2, "bbb")], [(2, "zzz")], [(2, "bbb")]),
        ([], [(1, "a"), (1, "b")], [(1, "a"), (1, "b")]),
        ([(None, "n")], [(None, "n")], [(None, "n"), (None, "n")]),
    ],
    ids=["merge", "no_update", "repeated_new_key", "null_key"],
)
def test_insert_only_merge(spark, scratch, before, incoming, after):
    path = f"{scratch}/t"
    spark.createDataFrame(before, SCHEMA).write.parquet(path)
    res = merge.merge_insert_only(spark, spark.createDataFrame(incoming, SCHEMA), path, ["id"], SCHEMA)
    assert rows(spark.read.parquet(path)) == Counter(after)
    assert res.rows_written == len(after) - len(before)


def test_merge_conforms_by_name_with_casts(spark, scratch):
    path = f"{scratch}/t"
    batch = spark.createDataFrame([("x", "7")], "NAME string, ID string")
    merge.merge_insert_only(spark, batch, path, ["id"], SCHEMA)
    out = spark.read.parquet(path)
    assert out.columns == ["id", "name"] and rows(out) == Counter({(7, "x"): 1})


def test_merge_needs_a_key(spark, scratch):
    with pytest.raises(ValueError):
        merge.merge_insert_only(spark, spark.createDataFrame([(1, "a")], SCHEMA), f"{scratch}/t", [], SCHEMA)


key_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.sampled_from(["a", "b", "c", None])), max_size=12
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=key_rows, batch=key_rows)
def test_merge_laws(spark, tmp_path_factory, before, batch):
    path = str(tmp_path_factory.mktemp("law")) + "/t"
    spark.createDataFrame(before, SCHEMA).write.parquet(path)
    b = spark.createDataFrame(batch, SCHEMA)
    merge.merge_insert_only(spark, b, path, ["id"], SCHEMA)
    after = rows(spark.read.parquet(path))
    # target rows never change: they are a sub-multiset of the result
    assert not (Counter(before) - after)
    # brute force: batch rows whose key no target row has
    target_keys = {k for k, _ in before if k is not None}
    expected = Counter(before) + Counter(r for r in batch if r[0] is None or r[0] not in target_keys)
    assert after == expected
    # merging the same batch again adds only the NULL-key rows
    merge.merge_insert_only(spark, b, path, ["id"], SCHEMA)
    again = rows(spark.read.parquet(path))
    assert again - after == Counter(r for r in batch if r[0] is None)


def test_append_keeps_everything(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(path)
    merge.write_append(spark, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), path, SCHEMA)
    assert rows(spark.read.parquet(path)) == Counter({(1, "a"): 2, (2, "b"): 1})


def test_overwrite_replaces_rows(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(path)
    result = merge.write_overwrite(spark, spark.createDataFrame([(2, "b")], SCHEMA), path, SCHEMA)
    assert rows(spark.read.parquet(path)) == Counter({(2, "b"): 1})
    assert rows(spark.read.parquet(result.replaced)) == Counter({(1, "a"): 1})


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_replacement_that_fails_leaves_the_old_rows_readable(spark, scratch, monkeypatch, stop_at):
    path, move, moved = f"{scratch}/t", merge.paths.move, []
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(path)

    def stopping(session, source, destination):
        moved.append(source)
        if len(moved) == stop_at:
            raise OSError("simulated failure")
        move(session, source, destination)

    monkeypatch.setattr(merge.paths, "move", stopping)
    with pytest.raises(OSError):
        merge.write_overwrite(spark, spark.createDataFrame([(2, "b")], SCHEMA), path, SCHEMA)
    assert rows(spark.read.parquet(path)) == Counter({(1, "a"): 1})


def test_overwrite_refuses_its_input_however_the_path_is_written(spark, scratch):
    import os

    path = f"{scratch}/with space/t"
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(path)
    for written in (path, f"file:{path}", f"file://{path}", os.path.relpath(path), path + "/"):
        with pytest.raises(merge.TargetIsInputError):
            merge.write_overwrite(spark, spark.read.parquet(path), written, SCHEMA)
    assert rows(spark.read.parquet(path)) == Counter({(1, "a"): 1})


def test_a_batch_that_fails_leaves_the_target_as_it_was(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(path)
    batch = spark.createDataFrame([(2, "b")], SCHEMA).withColumn("name", F.raise_error(F.lit("broken")).cast("string"))
    with pytest.raises(Exception, match="broken"):
        merge.write_overwrite(spark, batch, path, SCHEMA)
    assert rows(spark.read.parquet(path)) == Counter({(1, "a"): 1})


def test_overwrite_refuses_a_target_it_reads(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(path)
    batch = spark.read.parquet(path).withColumn("name", F.lit("z"))
    with pytest.raises(merge.TargetIsInputError):
        merge.write_overwrite(spark, batch, path, SCHEMA)
    assert rows(spark.read.parquet(path)) == Counter({(1, "a"): 1})


def test_clustered_files_are_sorted_and_do_not_overlap(spark, scratch):
    path = f"{scratch}/c"
    data = [(i % 97 if i % 11 else None, f"n{i % 13}") for i in range(3000)]
    df = spark.createDataFrame(data, SCHEMA)
    merge.write_clustered(df, path, ["id", "name"], partitions=6)
    assert rows(spark.read.parquet(path)) == rows(df)
    ranges = []
    for f in sorted(os.listdir(path)):
        if not f.endswith(".parquet"):
            continue
        t = pq.read_table(os.path.join(path, f)).to_pylist()
        keys = [((r["id"] is not None, r["id"] or 0), (r["name"] is not None, r["name"] or "")) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_merge_can_cluster_the_inserted_rows(spark, scratch):
    path = f"{scratch}/t"
    batch = spark.createDataFrame([(i % 50, f"n{i}") for i in range(500)], SCHEMA)
    res = merge.merge_insert_only(spark, batch, path, ["id"], SCHEMA, cluster_by=["id"])
    assert res.rows_written == 500
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            ids = [r["id"] for r in pq.read_table(os.path.join(path, f)).to_pylist()]
            assert ids == sorted(ids)


def test_clustered_transactions_keep_the_layout_law(spark, scratch):
    from silverline.operators.transactions import claims_to_transactions
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    tx = claims_to_transactions(
        spark.read.parquet(f"{d}/claims.parquet"), spark.read.parquet(f"{d}/contracts.parquet"), "2024-01-01 00:00:00"
    )
    cols = ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID", "SOURCE_SYSTEM_ID"]
    merge.write_clustered(tx, f"{scratch}/c", cols, rows_per_file=2000)
    out = spark.read.parquet(f"{scratch}/c")
    assert rows(out) == rows(tx)
    ranges = []
    for f in out.inputFiles():
        t = pq.read_table(f.replace("file:", ""), columns=cols).to_pylist()
        keys = [((r[cols[0]] or "").encode(), r[cols[1]], r[cols[2]]) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_appends_and_merges_take_the_table_format(spark, scratch):
    from silverline.operators import merge

    rows = spark.createDataFrame([(1, "a"), (2, "")], "k int, v string")
    path = f"{scratch}/orc"
    merge.write_append(spark, rows, path, rows.schema, table_format="orc")
    more = spark.createDataFrame([(2, "x"), (3, None)], "k int, v string")
    assert merge.merge_insert_only(spark, more, path, ["k"], rows.schema, table_format="orc").rows_written == 1
    assert {tuple(r) for r in spark.read.orc(path).collect()} == {(1, "a"), (2, ""), (3, None)}
    merge.write_overwrite(spark, more, path, rows.schema, table_format="orc")
    assert {tuple(r) for r in spark.read.orc(path).collect()} == {(2, "x"), (3, None)}
