"""Find benchmark passages in training documents with FM-indexes.

Each batch of documents is a training shard with an index of its own: the
words as numbers, sorted by what follows them, with a wavelet tree that
counts any word up to any place. All benchmark windows are searched backwards,
word by word, side by side. Their occurrences are located through sampled
suffix positions and merged into spans to remove. Stretches of text too
short for any window, or broken by a word no window has, are not indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources.tables import read_table

#: Bytes of lower-cased words stay; all others part words: ASCII except letters and digits.
TO_WORDS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
SAMPLE = 8


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(TO_WORDS).split() if isinstance(text, str) else []


class WaveletTree:
    """Counts of any symbol before any place of a sequence: a bit per level, with running sums."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.ones, self.zeros = [], []
        for bit in reversed(range(bits)):
            level = (symbols >> bit & 1).astype(np.int32)
            self.ones.append(np.concatenate(([0], np.cumsum(level, dtype=np.int32))))
            self.zeros.append(len(symbols) - int(level.sum()))
            symbols = np.concatenate((symbols[level == 0], symbols[level == 1]))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``."""
        start, end = np.zeros_like(place), place
        for i, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (symbol >> (len(self.ones) - 1 - i) & 1) == 1
            start, end = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start


class FmIndex:
    """Finds any phrase in a sequence of numbers from 1; 0 parts stretches that no phrase spans."""

    def __init__(self, symbols: np.ndarray):
        n, places = len(symbols), np.arange(len(symbols))
        # sort suffixes by 1, 2, 4, ... symbols; a 0 is unlike any other, so ties end with the stretches
        order = np.lexsort((np.where(symbols == 0, places, 0), symbols))
        rank, step = np.empty(n, np.int64), 1
        new = np.append(True, (np.diff(symbols[order]) != 0) | (symbols[order][1:] == 0)) if n else np.zeros(0, bool)
        rank[order] = np.cumsum(new) - 1
        while n and rank[order[-1]] < n - 1:
            after = np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))[:n]
            key = rank * (n + 1) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.append(True, np.diff(key[order]) != 0)) - 1
            step *= 2
        before = symbols[order - 1] if n else symbols
        self.first = np.searchsorted(symbols[order], np.arange(int(symbols.max(initial=0)) + 2))
        self.tree = WaveletTree(before, max(1, int(symbols.max(initial=0)).bit_length()))
        self.before = before
        # a stretch's first place is always sampled, so no walk back leaves its stretch
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.position = np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; a row of ``phrases`` ends in zeros if short."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            symbol = column[live]
            known = symbol < len(self.first) - 1
            high[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live], high[live] = (self.first[symbol] + self.tree.rank(symbol, x[live]) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place in the sequence where each suffix starts."""
        found, walked, at, todo = np.zeros(len(rows), np.int64), 0, rows.copy(), np.arange(len(rows))
        while len(todo):
            here = self.position[at]
            found[todo[here >= 0]] = here[here >= 0] + walked
            todo, at = todo[here < 0], at[here < 0]
            symbol = self.before[at]
            at = self.first[symbol] + self.tree.rank(symbol, at)
            walked += 1
        return found


@dataclass
class Phrases:
    """Benchmark windows as word numbers, one per row, with their lengths and the items that have them."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    def hits(self, texts: list[str | None]) -> pd.DataFrame:
        """n_words, spans (start and end word of each merged span) and items of each text."""
        numbers, shortest = self.numbers, int(self.lengths.min(initial=1 << 30))
        sizes, parts, places = np.zeros(len(texts), np.int64), [], []
        base = 0
        for i, text in enumerate(texts):
            words = words_of(text)
            sizes[i] = len(words)
            symbols = np.fromiter((numbers.get(w, 0) for w in words), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate(([0], symbols > 0, [0]))))
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if end - start >= shortest:
                    parts += [np.zeros(1, np.int64), symbols[start:end]]
                    places.append(np.arange(base + start - 1, base + end))
            base += len(words)
        spans, items = [[] for _ in texts], [set() for _ in texts]
        if parts:
            index, at = FmIndex(np.concatenate(parts)), np.concatenate(places)
            low, high = index.search(self.windows)
            found = np.repeat(np.arange(len(low)), high - low)
            rows = np.arange(len(found)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
            start = at[index.locate(rows)]
            ends = np.cumsum(sizes)
            owner = np.searchsorted(ends, start, side="right")
            for i, window in set(zip(owner.tolist(), found.tolist())):
                items[i].update(self.items[window])
            covered = np.zeros(base + 1, np.int64)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + self.lengths[found], -1)
            hit = np.cumsum(covered[:-1]) > 0
            for i in set(owner.tolist()):
                begin = ends[i] - sizes[i]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[begin : ends[i]], [0])))).tolist()
                spans[i] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
        return pd.DataFrame({"n_words": sizes, "spans": spans, "items": [sorted(x) for x in items]})


def benchmark_phrases(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """All windows of ``window`` words of the items; an item with fewer words, but some, is one window.

    The windows of an item without identifier are there, too, but name no item.
    """
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[i : i + window]), set()).update(() if item is None else (item,))
    rows = np.zeros((len(found), window), np.int64)
    for i, words in enumerate(found):
        rows[i, : len(words)] = words
    return Phrases(numbers, rows, (rows > 0).sum(axis=1), [sorted(x) for x in found.values()])


def contamination_column(spark: SparkSession, phrases: Phrases, shard_bytes: int = 16_000_000) -> Callable:
    """A column function: text to a struct of n_words, spans and items. A shard ends at ``shard_bytes`` of text."""
    shared = spark.sparkContext.broadcast(vars(phrases))

    @F.pandas_udf("n_words long, spans array<struct<start: int, end: int>>, items array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Phrases(**shared.value)
        for texts in batches:
            shard, size, out = [], 0, []
            for text in texts:
                shard.append(text)
                size += len(text) if isinstance(text, str) else 0
                if size >= shard_bytes:
                    out.append(known.hits(shard))
                    shard, size = [], 0
            yield pd.concat([*out, known.hits(shard)], ignore_index=True)

    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       window: int = 13, block_items: int = 20_000, out: str = "contamination") -> DataFrame:
    """``docs`` with a column ``out``: n_words, spans to remove (in words, merged) and items of every row.

    An item occurs where ``window`` of its words in a row do, or all of them if
    it has fewer. NULL text has no words. An item without
    identifier gives spans, but is not among the items; repeated items count
    once by their identifier. The benchmark is searched in
    blocks of ``block_items`` items, each a pass over the documents, so what
    is sent to the tasks is bounded. ``out`` replaces a column of its name.
    """
    blocks = -(-benchmark.count() // block_items)
    number = F.pmod(F.xxhash64(item_text_col), F.lit(max(1, blocks)))
    docs = docs.withColumn(out, F.lit(None))
    columns = []
    for block in range(max(1, blocks)):
        items = [(None if r[0] is None else str(r[0]), r[1]) for r in benchmark.where(number == block).select(F.col(item_col), F.col(item_text_col)).collect()]
        columns.append(contamination_column(docs.sparkSession, benchmark_phrases(items, window))(text_col))
    if len(columns) == 1:
        return docs.withColumn(out, columns[0])
    found = docs.withColumn(out, F.array(*columns))
    spans = F.array_sort(F.flatten(F.col(out)["spans"]))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def merged(done, span):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined).otherwise(F.concat(done, F.array(span)))

    items = F.array_sort(F.array_distinct(F.flatten(F.col(out)["items"])))
    return found.withColumn(out, F.struct(F.col(out)[0]["n_words"].alias("n_words"), F.aggregate(spans, none, merged).alias("spans"), items.alias("items")))


def hit_words(found: str = "contamination"):
    """How many words of a document lie in spans to remove."""
    return F.aggregate(F.col(found)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: str = "contamination"):
    """Whether a twentieth or more of a document's words lie in benchmark passages."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(found)["n_words"])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark passages it holds, counted in words and items."""
    found = find_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    found = found.select("doc_id", "contamination").withColumn("n_hit", hit_words())
    return found.select(
        "doc_id", "contamination.n_words", "n_hit", F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
