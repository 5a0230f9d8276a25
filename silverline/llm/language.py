"""Tell a text's language by cross-parsing entropy.

For each language, labelled text is indexed in a suffix automaton. A new text
is parsed against it greedily: each phrase is the longest match that the
labelled text has, and the next phrase starts where it ends. The language that
needs the fewest phrases, weighed by the bits it takes to name one, wins.
Many texts are parsed side by side, one byte of each per step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.sources.tables import read_table

UNKNOWN = "und"
#: Texts are parsed in pieces of this many bytes, so a long text takes no more steps than a short one.
PIECE = 2048
#: ASCII bytes that are no letter become a space.
TO_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def letters_of(text: str) -> bytes:
    """The text in lower case as UTF-8, with one space for what stands between letters; empty if it has no letter."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(TO_LETTERS).split()) + b" "


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``data``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for byte in data:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in moves[state]:
            moves[state][byte] = new
            state = link[state]
        if state >= 0:
            target = moves[state][byte]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(byte) == target:
                    moves[state][byte] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return moves


@dataclass
class CrossParser:
    """Suffix automata of labelled text, one per language, as one table of moves.

    A cell of ``table`` holds twice the row offset of the next state, plus 1
    if the move starts a new phrase. Offsets are in cells, so a step is one
    look-up. ``code`` gives a byte's column, ``roots`` each language's start
    and ``bits`` the cost of naming one of its phrases.
    """

    languages: list[str]
    code: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def phrases(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Phrases that each language needs for each text; text i is ``data[bounds[i]:bounds[i + 1]]``."""
        codes = self.code[np.frombuffer(data, np.uint8)]
        pieces = -(-np.diff(bounds) // PIECE)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        start = bounds[:-1][owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(bounds[1:][owner] - start, PIECE)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        at = np.repeat(self.roots[:, None], len(owner), axis=1)
        count = np.zeros(at.shape, np.int32)
        open_ = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")  # pieces longer than each step
        for step, n in enumerate(open_.tolist()):
            at[:, :n] = self.table[(at[:, :n] >> 1) + codes[start[:n] + step]]
            count[:, :n] += (at[:, :n] & 1).astype(np.int32)
        total = np.zeros((len(pieces), len(self.languages)))
        np.add.at(total, owner[order], count.T)
        return total

    def predict(self, texts: pd.Series, part_chars: int = 4_000_000) -> pd.DataFrame:
        """``lang`` and ``score`` of each text; memory follows ``part_chars`` and the longest text, not the number of texts."""
        part = np.cumsum([len(t) if isinstance(t, str) else 0 for t in texts]) // part_chars
        return pd.concat([self._predict(t) for _, t in texts.groupby(part)] or [self._predict(texts)], ignore_index=True)

    def _predict(self, texts: pd.Series) -> pd.DataFrame:
        clean = [letters_of(t) if isinstance(t, str) else b"" for t in texts]
        bounds = np.cumsum([0, *map(len, clean)])
        cost = self.phrases(b"".join(clean), bounds) * self.bits if self.languages else np.ones((len(clean), 1))
        ranked = np.sort(np.append(cost, np.full((len(cost), 1), np.inf), axis=1), axis=1)
        known = (np.diff(bounds) > 0) & bool(self.languages)
        names = np.array(self.languages or [UNKNOWN], object)
        score = np.where(known, 1 - 0.5 * ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
        return pd.DataFrame({"lang": np.where(known, names[cost.argmin(axis=1)], UNKNOWN), "score": score})


def cross_parser(samples: dict[str, bytes]) -> CrossParser:
    """Index a sample of each language."""
    languages = sorted(samples)
    used = sorted({b for sample in samples.values() for b in sample})
    code = np.zeros(256, np.uint8)  # UTF-8 uses fewer than 255 byte values
    code[used] = np.arange(1, len(used) + 1)
    width, tables, roots, base = len(used) + 1, [np.zeros((0, len(used) + 1), np.int64)], [], 0
    for language in languages:
        moves = suffix_automaton(samples[language])
        root = np.full(width, base * width * 2 + 1, np.int64)
        for b, to in moves[0].items():
            root[code[b]] = (base + to) * width * 2 + 1
        table = np.tile(root, (len(moves), 1))
        for state, to in enumerate(moves):
            if state and to:  # every move from the start opens a phrase
                table[state, code[list(to)]] = (np.array(list(to.values())) + base) * width * 2
        roots.append(base * width * 2)
        base += len(moves)
        tables.append(table)
    table = np.concatenate(tables).ravel()
    bits = np.array([math.log2(len(samples[x]) + 2) for x in languages])
    return CrossParser(languages, code, table.astype(np.int32 if len(table) < 2**30 else np.int64), np.array(roots, np.int64), bits)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", documents: int = 200, sample_bytes: int = 20_000) -> CrossParser:
    """A parser from the labelled rows, a bounded sample of them: per language ``documents`` texts, ``sample_bytes`` bytes.

    The texts with the smallest hashes are taken, each text once; every text
    gives an equal share of the bytes. Rows without text or label teach nothing.
    """
    texts = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    share = 4 * max(1, sample_bytes // documents)
    first = Window.partitionBy("lang").orderBy("hash", "text")
    # a passage from the middle of each text, long enough to fill the sample when some texts are short
    middle = F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - share // 2)
    texts = texts.select("lang", F.xxhash64("text").alias("hash"), F.substring("text", middle, F.lit(share)).alias("text"))
    texts = texts.groupBy("lang", "hash").agg(F.min("text").alias("text"))
    chosen = texts.withColumn("n", F.row_number().over(first)).where(F.col("n") <= documents).orderBy("lang", "n").collect()
    samples: dict[str, bytes] = {}
    for r in chosen:
        samples[r.lang] = samples.get(r.lang, b"") + letters_of(r.text)
    return cross_parser({lang: data[:sample_bytes] for lang, data in samples.items() if data})


def language_column(spark: SparkSession, parser: CrossParser) -> Callable:
    """A column function: text to a struct of ``lang`` (UNKNOWN for NULL or no letter) and ``score`` (0 to 1; 0.5: a tie)."""
    shared = spark.sparkContext.broadcast(vars(parser))

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = CrossParser(**shared.value)
        for texts in batches:
            yield known.predict(texts)

    # else a filter on the language would have every text parsed twice
    return identified.asNondeterministic()


def held_out(id_column: str, folds: int, fold: int):
    """Whether a row belongs to the fold kept from learning; a NULL identifier never does."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", folds: int = 3, fold: int = 1) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, held_out, lang_pred and score.

    The parser learns from the labelled rows outside ``fold``; predictions
    read the whole text and nothing else. With no labelled row every language
    is unknown. Other columns are ignored.
    """
    parser = learn_languages(docs.where(~held_out(id_col, folds, fold)), text_col, lang_col)
    found = docs.select(F.col(id_col), held_out(id_col, folds, fold).alias("held_out"), language_column(docs.sparkSession, parser)(text_col).alias("found"))
    return found.select(id_col, "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
