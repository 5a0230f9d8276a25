import random

import xxhash

from silverline.llm.components import connected_components
from silverline.llm.simhash import dealt_fingerprints, fingerprint, linked_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, print int"


def components(nodes, linked):
    """Least node reachable from each, by repeated search."""
    root = {}
    for start in sorted(nodes):
        todo = [] if start in root else [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += [n for n in nodes if n not in root and linked(node, n)]
    return root


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_bit_by_bit_count():
    for text in (None, "", "  ", "one", "one Two", "a b c d e a b c d e", "x " * 60_000, "déjà vu déjà lu"):
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_shard_trees_lose_no_link(spark):
    rng = random.Random(4)
    prints = {0, -1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 25])):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
            prints.add(base - (1 << 64) if base >> 63 else base)
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    expected = components(prints, near)
    found = connected_components(linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 2, shard_rows=100))
    got = {r.node: r.root for r in found.collect()}
    assert {p: got.get(p, p) for p in prints} == expected and len(set(expected.values())) < len(prints)


def test_fingerprints_that_agree_in_half_their_bits_are_dealt_further_without_losing_a_link(spark):
    rng = random.Random(8)
    same, prints = rng.getrandbits(32) << 32, set()
    for _ in range(400):
        low = rng.getrandbits(32)
        for _ in range(rng.choice([1, 1, 2, 12])):
            low ^= sum(1 << b for b in rng.sample(range(32), rng.randint(0, 3)))
            prints.add((same | low) - (1 << 64) if same >> 63 else same | low)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    assert dealt_fingerprints(table, 2, 100).groupBy("piece", "bits").count().agg({"count": "max"}).first()[0] <= 100 < len(prints)
    expected = components(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    got = {r.node: r.root for r in connected_components(linked_fingerprints(table, 2, shard_rows=100)).collect()}
    assert {p: got.get(p, p) for p in prints} == expected and len(set(expected.values())) < len(prints)


def test_long_chains_and_stars_are_joined(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 900)] + [(7, 7), (3, 900), (900, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 900)} | {3: 3, 900: 3}


def test_documents_get_the_least_reachable_identifier(spark):
    rng = random.Random(9)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(150)] for _ in range(15)]
    rows = []
    for i in range(300):
        words = list(base[i % 15])
        if i % 2:
            words[rng.randrange(150)] = "changed"
        rows.append((1000 - i, " ".join(words), "x", 1))
    rows += [(5, None, None, None), (9, "", None, None), (None, " \n", None, None), (2000, "Copy of it", "", 0), (2000, "copy of  it", "", 0)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows if i is not None}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(got) == len(rows)
    assert all(r.component_id == expected[5 if r.doc_id is None else r.doc_id] for r in got)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
