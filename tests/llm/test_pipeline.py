import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(120)) + "\n end."
    item = text()
    # columns with names that the stages might want for themselves
    extra = {"_row": F.lit(1), "_run": F.lit("x"), "_found": F.lit(2), "_key": F.lit(3)}
    rows = [(i, text(), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[7][1], "en", "s1", 1), (101, item, "en", "s1", 1), (102, "123 !!", "en", "s1", 1), (103, None, None, None, None), (104, text(), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(extra).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, texts, after = spark.read.parquet(f"{tmp_path}/documents.parquet"), {r[0]: r[1] for r in rows}, []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{name}")
        assert sorted(docs.columns) == sorted(columns + ["shard", "slot"] * (i == 4))
        after.append(sorted(r.doc_id for r in docs.collect()))
    assert after[0] == [*range(60), 100, 101, 104]
    assert after[1] == [*range(60), 101, 104]
    assert after[2] == [*range(60), 104]
    assert len(after[3]) == len(after[4]) > 60
    rows = docs.collect()
    assert all((r._row, r._run, r._found, r._key) == (1, "x", 2, 3) for r in rows)
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in rows)
    words = lambda ts: sum(len((t or "").split()) for t in ts)
    assert abs(words(r.text for r in rows) - 1.5 * words(texts[i] for i in after[2])) <= 4
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)


def test_one_row_of_each_group_stays_without_or_with_repeated_identifiers(spark, tmp_path):
    rng = random.Random(3)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(4))
    rows = [(None, a), (None, a), (None, b), (7, b), (1, c), (1, c), (1, d), (2, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (7, b), (1, c), (1, d)])


def test_each_text_is_parsed_once_for_its_language(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "a b c", "en"), (2, "d e f", None)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/d")
    corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{tmp_path}/d"), str(tmp_path)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
