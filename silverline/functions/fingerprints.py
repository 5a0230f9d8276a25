"""Fingerprints of sets of texts that add up: they show whether a delivery arrived complete and unchanged.

A fingerprint is the sum of the texts' MD4 digests modulo 2^128, repeats
counted, as 32 hex digits. The order and spread of the texts don't matter,
and the fingerprints of two sets add up to that of both together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from silverline.functions.md4 import md4_hex_array


# Texts digested at a time; a digest's working memory is many times its text.
TEXTS_AT_A_TIME = 10_000


def sum_of_hex(numbers: pa.Array) -> str:
    """The sum modulo 2^128 of numbers of 32 hex digits; NULLs are left out."""
    digits = "".join(numbers.drop_null().to_pylist())
    words = np.frombuffer(bytes.fromhex(digits), ">u4").reshape(-1, 4).sum(axis=0, dtype=np.uint64)
    total = sum(int(word) << shift for word, shift in zip(words, (96, 64, 32, 0)))
    return f"{total % 2**128:032x}"


@arrow_udf(StringType())
def fingerprint_udf(texts: pa.Array) -> str:
    parts = [sum_of_hex(md4_hex_array(texts.slice(i, TEXTS_AT_A_TIME))) for i in range(0, len(texts), TEXTS_AT_A_TIME)]
    return sum_of_hex(pa.array(parts, pa.string()))


@arrow_udf(StringType())
def fingerprint_total_udf(fingerprints: pa.Array) -> str:
    return sum_of_hex(fingerprints)
