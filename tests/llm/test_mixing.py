from collections import defaultdict

import numpy as np

from silverline.llm.mixing import mix_sources, source_targets
from silverline.llm.permutation import permuted

SCHEMA = "doc_id long, text string, source string, size string, row int, number int"


def test_a_permutation_reaches_every_index_once():
    for size in (1, 2, 5, 16, 1000):
        there = permuted(np.arange(size), size, 7)
        assert sorted(there) == list(range(size))
        assert (permuted(there, size, 7, inverse=True) == np.arange(size)).all()
    assert (permuted(np.arange(1000), 1000, 7) != permuted(np.arange(1000), 1000, 8)).any()


def test_excess_is_shared_again_by_weight():
    assert source_targets(np.array([10, 100, 1000]), np.array([5.0, 2, 1]), 600, 2).tolist() == [20, 200, 380]
    assert source_targets(np.array([0, 100]), np.array([5.0, 2]), 150, 2).tolist() == [0, 150]


def corpus(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 50)), f"s{i % 4}" if i % 4 else None, "x", 1, 2) for i in range(800)]
    rows += [(i, "hot word " * 20, "s1", "x", 1, 2) for i in range(1000, 1400)]
    rows += [(2000, None, "s2", None, None, None), (2001, "", "s9", None, None, None), (None, "long " * 30_000, "s2", None, None, None), (3, "a b", "s3", "", 0, 0), (3, "a b", "s3", "", 0, 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


def test_sources_give_their_targets_and_no_word_comes_too_often(spark):
    for block_words, shard_blocks in ((64, 50), (1000, 4096), (7, 1000)):
        mix = mix_sources(corpus(spark), block_words=block_words, shard_blocks=shard_blocks)
        sizes = {r.row: r for r in mix.sizes.collect()}
        pieces = mix.pieces.collect()
        taken, counts, slots = defaultdict(int), defaultdict(lambda: defaultdict(int)), defaultdict(int)
        for p in pieces:
            assert 0 <= p.first_word and p.first_word + p.words <= sizes[p.row].size
            taken[sizes[p.row].target, sizes[p.row].source_size] += p.words
            slots[p.shard, p.slot] += p.words
            for word in range(p.first_word, p.first_word + p.words):
                counts[p.row][word] += 1
        assert all(abs(words - target) < 1 for (target, _), words in taken.items())
        assert max(max(c.values()) for c in counts.values()) <= 2
        assert max(slots.values()) <= block_words
        assert abs(sum(taken.values()) - 1.5 * sum(r.size for r in sizes.values())) < len(taken) + 1


def test_a_rerun_draws_the_same_mix(spark):
    a, b = (sorted(mix_sources(corpus(spark), block_words=64).pieces.collect()) for _ in range(2))
    assert a == b


def test_the_mix_does_not_depend_on_how_rows_are_spread(spark):
    def taken(docs):
        mix = mix_sources(docs, block_words=64)
        words = mix.pieces.join(mix.sizes, "row").groupBy("doc_id", "size", "pass").sum("words")
        return sorted(map(str, words.collect()))

    docs = corpus(spark).distinct()
    assert taken(docs.repartition(3)) == taken(docs.repartition(7, "text"))


def test_no_rows_and_no_words(spark):
    for rows in ([], [(1, None, None, None, None, None)]):
        mix = mix_sources(spark.createDataFrame(rows, SCHEMA))
        assert mix.sizes.count() == len(rows) and mix.pieces.count() == 0
