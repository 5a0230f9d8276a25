import random
import re

import numpy as np

from silverline.llm.decontamination import FmIndex, find_contamination, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    """Hit words and items by comparing every place with every window."""
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        body = words(body)
        for i in range(max(1, len(body) - window + 1) if body else 0):
            part = body[i : i + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.update([str(item)] if item is not None else [])
    return len(doc), hit, sorted(found)


def test_an_index_finds_all_places():
    rng = np.random.default_rng(3)
    text = np.concatenate([np.append(0, rng.integers(1, 4, n)) for n in (1, 50, 200, 3, 200)] + [np.append(0, np.ones(60, int))])
    index = FmIndex(text)
    phrases = np.array([[1, 0, 0, 0], [1, 2, 0, 0], [3, 3, 2, 0], [1, 1, 1, 1], [2, 1, 3, 2], [9, 1, 0, 0]])
    for phrase, low, high in zip(phrases.tolist(), *index.search(phrases)):
        phrase = [x for x in phrase if x]
        places = [i for i in range(len(text) - len(phrase) + 1) if text[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == places


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(1)
    vocabulary = ["a", "b", "C", "dé", "e5", "É"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(40)] + [(3, "a b c"), (50, None), (51, "..."), (None, "a")]
    docs = [(i, text(rng.randint(0, 60)), "x") for i in range(80)]
    docs += [(100, None, None), (101, "", ""), (102, "zz " * 60_000 + items[0][1], ""), (5, docs[5][1], "x"), (103, items[1][1] * 50, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, contamination string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = {i: t for i, t, _ in docs}
    for block_items in (1000, 15):
        got = find_contamination(frame, bench, window=5, block_items=block_items).withColumn("bad", is_contaminated()).collect()
        assert len(got) == len(docs)
        for r in got:
            size, hit, found = expected(texts[r.doc_id], items, 5)
            c = r.contamination
            assert (c.n_words, {w for s in c.spans for w in range(s.start, s.end)}, c.items) == (size, hit, found)
            assert all(a.end < b.start for a, b in zip(c.spans, c.spans[1:]))
            assert r.bad == (len(hit) > 0 and 20 * len(hit) >= size)


def test_no_rows(spark):
    docs, bench = spark.createDataFrame([], "text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, bench).count() == 0
    assert find_contamination(spark.createDataFrame([("a b",)], "text string"), bench).first().contamination.n_words == 2
