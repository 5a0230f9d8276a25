import json
import os
import random

import pytest
from tokenizers import Tokenizer

from silverline.llm.token_counts import count_tokens, document_token_counts, read_byte_pairs
from silverline.sources.tables import read_table
from tests.conftest import data_dir


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokens_of_the_vocabularys_library():
    rng, library, count = random.Random(2), Tokenizer.from_file(vocabulary()), read_byte_pairs(vocabulary()).counter(remembered=50)
    texts = ["", " ", "a", "\n\n  x", "It's they'LL we've  ", "12345 1", "aaaaaaaaaaaaaaaaaaaaa" * 30, "naïve café 语文字 🙂🙂", "\x00\x1c\x85\xa0 b", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext", "x" * 40_000]
    letters = "abcde fgh  tion ing'sTHE\n\t.,!?0123éßüΩж语字🙂​́֋Ᲊꟍ<|"
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(300)]
    assert [count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert count(None) == 0


def test_every_row_gets_its_counts(spark):
    rows = [(1, "two words", "x", 1), (1, "two words", "x", 1), (2, None, None, None), (None, "", None, None), (3, "word " * 512, "", 0), (4, "word" + " word" * 511, "", 0), (5, "é", "", 0)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int"), vocabulary())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 9, 2, False), (1, 9, 2, False), (2, 0, 0, False), (None, 0, 0, False), (3, 2560, 513, True), (4, 2559, 512, False), (5, 2, 1, False)], key=str
    )
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary()).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents_have_the_librarys_counts(spark, tables):
    library = Tokenizer.from_file(vocabulary())
    texts = [(r.doc_id, r.text or "") for r in read_table(spark, data_dir(tables), "documents").collect()]
    tokens = [len(e.ids) for e in library.encode_batch([t for _, t in texts], add_special_tokens=False)]
    expected = sorted((i, len(t.encode()), n, n > 512) for (i, t), n in zip(texts, tokens))
    assert sorted(map(tuple, document_token_counts(spark, data_dir(tables)).collect())) == expected


def test_other_kinds_of_vocabularies_are_refused(tmp_path):
    whole = json.load(open(vocabulary(), encoding="utf-8"))
    for change in ({"normalizer": {"type": "NFC"}}, {"pre_tokenizer": None}, {"model": whole["model"] | {"ignore_merges": True}}, {"model": whole["model"] | {"vocab": {"a": 0}}}):
        path = tmp_path / "other.json"
        path.write_text(json.dumps(whole | change), encoding="utf-8")
        with pytest.raises(ValueError):
            read_byte_pairs(str(path))
