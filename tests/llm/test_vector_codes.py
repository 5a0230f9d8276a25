import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from silverline.llm.vector_codes import NeighbourTree, compress_vectors, embedding_codes
from silverline.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def nearest(book, point):
    return min((sum((a - b) ** 2 for a, b in zip(point, entry)), n) for n, entry in enumerate(book))


def expected(rows, parts=8, entries=16, rounds=6):
    """Every part compared with every entry, in Python integers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for v in cut:
                groups[nearest(book, v[p])[1]].append(v[p])
            for n, members in groups.items():
                book[n] = [sum(x) // len(members) for x in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(book, v[p]) for p, book in enumerate(books)] for v in cut]
    total = defaultdict(int)
    for (_, _, label), f in zip(kept, found):
        total[label] += sum(e for e, _ in f)
    return sorted((i, "".join(f"{n:02x}" for _, n in f), sum(e for e, _ in f), total[label], digest) for (i, _, label), f in zip(kept, found))


def test_the_tree_finds_the_lowest_of_the_nearest():
    rng = np.random.default_rng(1)
    for case in range(80):
        reach = [2, 50, 2**28][case % 3]
        book = rng.integers(-reach, reach + 1, (int(rng.integers(1, 257)), int(rng.integers(1, 9))))
        points = np.concatenate((rng.integers(-reach, reach + 1, (200, book.shape[1])), book[:50]))
        squared = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        number, error = NeighbourTree(book).nearest(points)
        assert (number == squared.argmin(axis=1)).all() and (error == squared.min(axis=1)).all()


def test_the_tree_leaves_out_far_entries(monkeypatch):
    compared = []
    book = np.concatenate([np.arange(64)[:, None] + far for far in (0, 10**6, 2 * 10**6, 3 * 10**6)])
    tree = NeighbourTree(book)
    measured = "silverline.llm.vector_codes.squared_distances"
    monkeypatch.setattr(measured, lambda points, point: compared.append(len(points)) or ((points - point) ** 2).sum(axis=1))
    tree.nearest(book)
    assert sum(compared) < len(book) ** 2 / 4


def test_codes_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.1, 16)], [None, 1, 1, 1, 2][i % 5]) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(200)] + [(2000 + i, [float(i % 3)] * 16, 3) for i in range(40)]
    rows += [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [0.5] * 15 + [None], None), (-4, [float("inf")] * 16, 2), (-5, [0.0] * 15 + [-float("inf")], 2)]
    got = compress_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_few_or_no_vectors(spark):
    rows = [(5, [1.0, 2.0, 3.0, 4.0], None), (4, [1.0, 2.0, 3.0, 4.5], 1)]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert sorted(map(tuple, compress_vectors(frame, parts=2).collect())) == expected(rows, parts=2)
    assert compress_vectors(frame.limit(0)).count() == 0
    for bad in ([1.0, 2.0, 3.0], [1e30, 0.0, 0.0, 0.0]):
        with pytest.raises(ValueError):
            compress_vectors(frame.union(spark.createDataFrame([(6, bad, 1, None, None)], SCHEMA)), parts=2)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stored_embeddings(spark, tables):
    rows = [tuple(r) for r in read_table(spark, data_dir(tables), "embeddings").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, embedding_codes(spark, data_dir(tables)).collect())) == expected(rows)
