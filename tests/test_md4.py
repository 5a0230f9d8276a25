import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from silverline.functions.md4 import md4_hex, md4_hex_array

# RFC 1320 test suite, padding boundaries, non-ASCII text and a URL-special character.
VECTORS = [
    ("", "31d6cfe0d16ae931b73c59d7e0c089c0"),
    ("a", "bde52cb31de33e46245e05fbdbd6fb24"),
    ("abc", "a448017aaf21d8525fc10ae87aa6729d"),
    ("message digest", "d9130a8164549fe818874806e1c7014b"),
    ("1234567890" * 8, "e33b4ddc9c38f2199c3e7b164fcc0536"),
    ("a" * 55, "c889c81dd86c4d2e025778944ea02881"),
    ("a" * 56, "d5f9a9e9257077a5f08b0b92f348b0ad"),
    ("a" * 64, "52f5076fabd22680234a3fa9f9dc5732"),
    ("žluť", "c1be77fd23830c2e2fdf9a6a5061ce53"),
    ("a&b", "b371b92ae0037a96fef72cad1f5ac798"),
    ("CL_101", "7ee821314bde906ace4bcbaf9359aee6"),
]


@pytest.mark.parametrize("text,digest", VECTORS)
def test_vectors_in_arrow(text, digest):
    assert md4_hex_array(pa.array([text])).to_pylist() == [digest]


def test_mixed_lengths_and_nulls_in_one_batch():
    values = [v for v, _ in VECTORS] + [None]
    expected = [d for _, d in VECTORS] + [None]
    assert md4_hex_array(pa.array(values)).to_pylist() == expected
    # a sliced array keeps its offsets
    assert md4_hex_array(pa.array(values).slice(2, 3)).to_pylist() == expected[2:5]


def test_vectors_on_spark(spark):
    rows = [(v,) for v, _ in VECTORS] + [(None,)]
    df = spark.createDataFrame(rows, "id string").repartition(3)
    got = {r["id"]: r["d"] for r in df.select("id", md4_hex("id").alias("d")).collect()}
    assert got == {**dict(VECTORS), None: None}


def test_equal_ids_give_equal_digests(spark):
    df = spark.range(5000).select(F.concat(F.lit("CL_"), (F.col("id") % 7).cast("string")).alias("id"))
    out = df.select("id", md4_hex("id").alias("d")).distinct()
    assert out.count() == 7
    assert out.select("d").distinct().count() == 7
