import zlib
from collections import defaultdict

from silverline.llm.sharding import kd_shards

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, shard string, at int"


def corpus(spark):
    rows = [(i, "x" * (20 + i * 37 % 300), f"s{i % 9 if i % 3 else 0}", "en" if i % 2 else "fr", 20 + i * 37 % 300, "x", 1) for i in range(3000)]
    rows += [(i, "copy", "s0", "en", 4, "x", 1) for i in range(5000, 6500)]
    rows += [(None, None, None, None, None, None, None), (7, "é" * 400, None, None, -5, None, None), (7, "é" * 400, None, None, -5, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(6, "doc_id")


def test_shards_are_near_equal_and_slots_gapless(spark):
    for shards in (1, 7, 40):
        size, slots = defaultdict(int), defaultdict(list)
        got = kd_shards(corpus(spark), shards=shards).collect()
        for r in got:
            size[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert len(got) == 4503 and sorted(size) == list(range(shards))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(size.values()) - min(size.values()) <= 2 * 816 + 0.02 * max(size.values())


def test_sizes_and_checksums(spark):
    texts = {r.doc_id: r.text for r in corpus(spark).collect()}
    for r in kd_shards(corpus(spark), target_bytes=50_000).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data)) or r.doc_id == 7


def test_shards_hold_a_box_of_metadata(spark):
    rows = [(i, "x" * 50, f"s{i % 2}", "en", 50, "", 0) for i in range(1000)]
    got = kd_shards(spark.createDataFrame(rows, SCHEMA), shards=2).collect()
    assert len({(r.doc_id % 2, r.shard) for r in got}) == 2


def test_no_rows_and_more_shards_than_rows(spark):
    assert kd_shards(spark.createDataFrame([], SCHEMA), shards=3).count() == 0
    few = kd_shards(spark.createDataFrame([(i, "a", "s", "l", 1, "", 0) for i in range(3)], SCHEMA), shards=9).collect()
    assert len(few) == 3 and all(0 <= r.shard < 9 for r in few)


def test_no_task_gets_a_row_per_document(spark, monkeypatch):
    docs, most = corpus(spark), []
    grouped = type(docs.groupBy("doc_id"))
    apply = grouped.applyInPandas

    def counted(self, *args):
        most.append(self._df.groupBy("node").count().agg({"count": "max"}).first()[0])
        return apply(self, *args)

    monkeypatch.setattr(grouped, "applyInPandas", counted)
    kd_shards(docs, shards=2)
    assert most and max(most) <= 3 * 1024
