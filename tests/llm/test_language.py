import random

import numpy as np
import pytest

from silverline.llm.language import UNKNOWN, cross_parser, identify_languages, letters_of, suffix_automaton

SCHEMA = "doc_id long, text string, lang string, held_out string, score int"
SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["ßen", "sch", "üt"], "cc": ["语", "文", "字"]}


def phrase(rng, lang, n=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def corpus(spark):
    rng = random.Random(5)
    rows = [(i, phrase(rng, lang), lang, "x", 1) for i in range(300) for lang in [sorted(SYLLABLES)[i % 3]]]
    rows += [(900, None, "aa", None, None), (901, "", None, None, None), (902, "12 !! 34", "aa", None, None), (903, phrase(rng, "bb", 20_000), None, "", 0)]
    rows += [(None, phrase(rng, "cc").upper(), None, None, None), (3, phrase(rng, "aa"), "aa", "", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_an_automaton_reads_all_substrings_and_nothing_else():
    data = b"abracadabra banana"
    moves = suffix_automaton(data)

    def reads(part):
        state = 0
        for b in part:
            state = moves[state].get(b)
            if state is None:
                return False
        return True

    parts = {data[i:j] for i in range(len(data)) for j in range(i + 1, len(data) + 1)}
    assert all(map(reads, parts))
    assert not any(reads(p + bytes([b])) for p in parts for b in b"abxn" if p + bytes([b]) not in parts)


def test_phrases_equal_a_greedy_parse():
    samples = {"x": b"the cat sat on the mat ", "y": b"a dog dug a hole "}
    parser, texts = cross_parser(samples), [b"the dog sat ", b"", b"zz top ", b"a hole on the mat a hole "]
    bounds = [0]
    for t in texts:
        bounds.append(bounds[-1] + len(t))
    got = parser.phrases(b"".join(texts), np.array(bounds))
    for text, counts in zip(texts, got):
        for lang, count in zip(parser.languages, counts):
            phrases, at = 0, 0
            while at < len(text):
                n = 1
                while at + n < len(text) and text[at : at + n + 1] in samples[lang]:
                    n += 1
                phrases, at = phrases + 1, at + n
            assert phrases == count


def test_held_out_languages_are_right(spark):
    labels = {r.doc_id: r.lang for r in corpus(spark).collect()} | {903: "bb", None: "cc", 900: UNKNOWN, 901: UNKNOWN, 902: UNKNOWN}
    got = identify_languages(corpus(spark)).collect()
    assert len(got) == 306 and {r.held_out for r in got} == {True, False}
    assert all(r.lang_pred == labels[r.doc_id] and 0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_and_no_rows(spark):
    assert identify_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert identify_languages(spark.createDataFrame([(1, "abc", None, "", 1)], SCHEMA)).first().lang_pred == UNKNOWN


@pytest.mark.parametrize("text, clean", [("Ab, c1d!", b"ab c d "), ("", b""), ("--", b""), ("É", "é ".encode())])
def test_letters(text, clean):
    assert letters_of(text) == clean
