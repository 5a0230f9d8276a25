"""Count the tokens of texts by byte-pair merging, without making the tokens.

A text is cut into words. A word starts as one symbol per byte, in a linked
list; a heap gives the adjacent pair with the lowest merge rank, again and
again, until no pair can merge. Each merge takes one symbol away, so the count
is the bytes less the merges. Words come again and again, so each task
remembers the counts of those it has seen.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from silverline.sources.tables import read_table

#: How byte-level vocabularies cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: its own if visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def recent_characters() -> frozenset[str]:
    """Characters that ``regex`` knows and Python's own, older tables do not; tokenizers take them for symbols."""
    known = regex.compile(r"\P{Cn}")
    return frozenset(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn" and known.match(c))


@dataclass
class BytePairs:
    """Merge ranks of a byte-level vocabulary, its special strings, and the characters that need its library's own cutting."""

    ranks: dict[tuple[bytes, bytes], int]
    special: list[str]
    recent: frozenset[str]

    def merged_size(self, word: bytes) -> int:
        """The symbols left of ``word`` when no adjacent pair can merge."""
        size = len(word)
        symbols: list[bytes | None] = [word[i : i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapify(heap)
        left = size
        while heap:
            _, i, (first, second) = heappop(heap)
            j = after[i]
            if symbols[i] != first or j >= size or symbols[j] != second:
                continue  # a neighbour has merged since
            symbols[i], symbols[j] = first + second, None
            after[i] = k = after[j]
            left -= 1
            if k < size:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < size and (rank := self.ranks.get(pair := (symbols[a], symbols[b]))) is not None:
                    heappush(heap, (rank, a, pair))
        return left

    def counter(self, remembered: int = 300_000) -> Callable[[str | None], int]:
        """A function from a text to its tokens; it remembers up to ``remembered`` short words."""
        cut, alphabet = regex.compile(WORDS), byte_characters()
        library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

        class Sizes(dict):
            def __missing__(sizes, word: str) -> int:
                size = self.merged_size(word.encode("utf-8", "replace"))
                if len(word) <= 64:
                    if len(sizes) >= remembered:
                        sizes.clear()
                    sizes[word] = size
                return size

        sizes = Sizes()

        def counted(text: str | None) -> int:
            if not isinstance(text, str):
                return 0
            if special and special.search(text):
                parts = special.split(text)
                return len(parts) - 1 + sum(map(counted, parts))
            if text.isascii() or self.recent.isdisjoint(text):
                return sum(map(sizes.__getitem__, cut.findall(text)))
            return sum(self.merged_size(bytes(map(alphabet.__getitem__, word))) for word, _ in library.pre_tokenize_str(text))

        return counted


def read_byte_pairs(path: str) -> BytePairs:
    """Read a byte-level vocabulary from a tokenizer's JSON file, where the session's own process can open it.

    Raises ``ValueError`` for a file whose texts are cut, changed or merged in another way.
    """
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    model, cutting, added = whole["model"], whole["pre_tokenizer"] or {}, whole.get("added_tokens", [])
    plain = cutting.get("type") == "ByteLevel" and not cutting.get("add_prefix_space") and cutting.get("use_regex", True)
    stripped = any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip"))
    if model.get("type", "BPE") != "BPE" or not plain or whole.get("normalizer") or stripped or model.get("ignore_merges") or model.get("dropout"):
        raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
    alphabet = byte_characters()
    if not alphabet.keys() <= model["vocab"].keys():
        raise ValueError(f"{path} lacks symbols for some bytes")
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    ranks = {tuple(bytes(map(alphabet.__getitem__, side)) for side in pair): rank for rank, pair in enumerate(pairs)}
    return BytePairs(ranks, [t["content"] for t in added], recent_characters())


def token_count_column(spark: SparkSession, pairs: BytePairs) -> Callable:
    """A column function: text to its number of tokens, 0 for NULL. The vocabulary is broadcast."""
    shared = spark.sparkContext.broadcast(vars(pairs))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = BytePairs(**shared.value).counter()
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counted


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``vocabulary`` is a tokenizer's JSON file. A special string inside a text
    counts as one token; none are added. NULL and empty texts have no bytes
    and no tokens. Repeated rows each get a row; other columns are ignored.
    """
    tokens = token_count_column(docs.sparkSession, read_byte_pairs(vocabulary))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    counted = docs.select(F.col(id_col), size.alias("n_bytes"), tokens(text_col).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """The tokens of every document; ``vocabularies`` is the folder of tokenizer files, by default ``TOKENIZER_DIR``."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
