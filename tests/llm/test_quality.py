import random

import numpy as np
import pandas as pd

from silverline.llm.permutation import scramble
from silverline.llm.quality import BASE, BUCKETS, QualityModel, features, score_quality

DOCS, LABELS = "doc_id long, text string, score string, held_out int", "doc_id long, quality int, text string"


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 90))]
    return " ".join(words) if good else " ".join(w + rng.choice(["%%%", "$$$"]) for w in words)


def test_held_out_scores_part_the_labels(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 > 0), "x", 1) for i in range(400)]
    odd = [(900, None, None, None), (901, "", None, None), (902, made_up(rng, False) * 900, None, None), (None, "word", None, None), (7, "word", None, None)]
    labels = [(i, int(i % 4 > 0), "x") for i in range(380)] + [(3, None, None), (None, 1, None), (5000, 0, None), (900, 1, None), (12, 0, None)]
    got = score_quality(spark.createDataFrame(rows + odd, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 405 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(held) > 40 and all(r.predicted == (r.doc_id % 4 > 0) for r in held)
    assert next(r.score for r in got if r.doc_id == 902) < 0.3


def test_no_labels_and_no_rows(spark):
    docs, labels = spark.createDataFrame([(1, "a b", "", 0)], DOCS), spark.createDataFrame([], LABELS)
    assert score_quality(docs, labels).first().score == 0.5
    assert score_quality(docs.limit(0), labels).count() == 0


def plain_features(text):
    """The features of one text, each worked out on its own."""
    def bucket(hashed, kind):
        return int(scramble(np.array([(hashed + (kind << 56)) % 2**64], np.uint64))[0] % np.uint64(BUCKETS - 1)) + 1

    data, found = b" " + text + b" ", [0]
    for n in (2, 3, 4):
        found += [bucket(sum((b + 1) * BASE ** (n - 1 - j) for j, b in enumerate(data[i : i + n])), n) for i in range(len(data) - n + 1)]
    words = [sum((b + 1) * BASE**j for j, b in enumerate(w)) for w in text.split()]
    return sorted(found + [bucket(w, 1) for w in words] + [bucket(b - a, 0) for a, b in zip(words, words[1:])])


def test_no_feature_crosses_texts_and_whole_words_count():
    texts = [b"one two two", b"", b"x", b" \n ", "héé wörld".encode(), b"a" * 100 + b"b c", b"a" * 100 + b"d c"]
    for order in (texts, texts[::-1]):
        buckets, owner = features(order)
        assert [sorted(buckets[owner == i].tolist()) for i in range(len(order))] == [plain_features(t) for t in order]
    assert plain_features(texts[-1]) != plain_features(texts[-2])


def test_a_score_does_not_depend_on_the_rows_beside_it():
    rng = random.Random(4)
    texts = pd.Series([made_up(rng, i % 2) for i in range(40)] + [None, "", "w" * 300_000])
    model = QualityModel(np.random.default_rng(1).normal(0, 50, BUCKETS), 0.1)
    alone = [float(model.score(pd.Series([t]))[0]) for t in texts]
    assert model.score(texts).tolist() == alone and model.score(texts[::-1]).tolist() == alone[::-1]
