"""MD4 message digest (RFC 1320), vectorised over Arrow string batches.

Neither Spark, Python's ``hashlib`` (on OpenSSL 3) nor common SQL engines
ship MD4, yet the transactions target identifies every claim by the MD4 of
its id. The digest is therefore computed here, on the executors, one Arrow
batch at a time: every string of a batch that pads to the same number of
64-byte blocks is hashed in one set of NumPy ``uint32`` array operations,
so there is no per-row Python loop.

The hash is taken over the exact UTF-8 bytes of the value (no trimming,
case change or escaping) and rendered as 32 lower-case hex characters.
NULL gives NULL.
"""

from __future__ import annotations

import binascii

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Initial chaining values A, B, C, D (RFC 1320, section 3.3).
_INIT = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)

# Additive constants of rounds 2 and 3 (RFC 1320, section 3.4).
_ROUND2_K = 0x5A827999
_ROUND3_K = 0x6ED9EBA1

# Word order and shift amounts of the three rounds (RFC 1320, section 3.4).
_ROUND1_WORDS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15)
_ROUND2_WORDS = (0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15)
_ROUND3_WORDS = (0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15)
_ROUND1_SHIFTS = (3, 7, 11, 19)
_ROUND2_SHIFTS = (3, 5, 9, 13)
_ROUND3_SHIFTS = (3, 9, 11, 15)


def _rotl(x: np.ndarray, s: int) -> np.ndarray:
    return (x << np.uint32(s)) | (x >> np.uint32(32 - s))


def _compress(state: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """Apply the three MD4 rounds to one 16-word block of every row.

    ``state`` holds four arrays of shape (n,); ``x`` has shape (n, 16).
    """
    a, b, c, d = state
    k2 = np.uint32(_ROUND2_K)
    k3 = np.uint32(_ROUND3_K)
    regs = [a, b, c, d]

    def step(i: int, value: np.ndarray, s: int) -> None:
        # Registers rotate a, d, c, b: step i updates register (-i) mod 4.
        j = (-i) % 4
        regs[j] = _rotl(regs[j] + value, s)

    for i, w in enumerate(_ROUND1_WORDS):
        j = (-i) % 4
        bb, cc, dd = regs[(j + 1) % 4], regs[(j + 2) % 4], regs[(j + 3) % 4]
        step(i, ((bb & cc) | (~bb & dd)) + x[:, w], _ROUND1_SHIFTS[i % 4])
    for i, w in enumerate(_ROUND2_WORDS):
        j = (-i) % 4
        bb, cc, dd = regs[(j + 1) % 4], regs[(j + 2) % 4], regs[(j + 3) % 4]
        step(i, ((bb & cc) | (bb & dd) | (cc & dd)) + x[:, w] + k2, _ROUND2_SHIFTS[i % 4])
    for i, w in enumerate(_ROUND3_WORDS):
        j = (-i) % 4
        bb, cc, dd = regs[(j + 1) % 4], regs[(j + 2) % 4], regs[(j + 3) % 4]
        step(i, (bb ^ cc ^ dd) + x[:, w] + k3, _ROUND3_SHIFTS[i % 4])
    return [a + regs[0], b + regs[1], c + regs[2], d + regs[3]]


def _digest_rows(data: np.ndarray, starts: np.ndarray, lens: np.ndarray) -> np.ndarray:
    """MD4 of byte strings that all pad to the same block count.

    ``data`` is a flat uint8 buffer; row i is ``data[starts[i]:starts[i]+lens[i]]``.
    Returns an (n, 16) uint8 array of digests.
    """
    n = len(lens)
    blocks = int((lens.max() + 8) // 64 + 1)
    width = blocks * 64
    cols = np.arange(width, dtype=np.int64)
    padded = np.zeros((n, width), dtype=np.uint8)
    inside = cols[None, :] < lens[:, None]
    padded[inside] = data[(starts[:, None] + cols[None, :])[inside]]
    padded[np.arange(n), lens] = 0x80
    bit_len = (lens.astype(np.uint64) * np.uint64(8)).astype("<u8")
    padded[:, width - 8:] = bit_len.view(np.uint8).reshape(n, 8)
    words = padded.view("<u4").astype(np.uint32).reshape(n, blocks * 16)

    state = [np.full(n, v, dtype=np.uint32) for v in _INIT]
    with np.errstate(over="ignore"):
        for blk in range(blocks):
            state = _compress(state, words[:, blk * 16:(blk + 1) * 16])
    out = np.stack(state, axis=1).astype("<u4")
    return out.view(np.uint8).reshape(n, 16)


def md4_hex_array(values: pa.Array) -> pa.Array:
    """Lower-case hex MD4 of every UTF-8 string of an Arrow array; NULL stays NULL."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_string())
    n = len(values)
    if n == 0:
        return pa.array([], type=pa.string())
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:values.offset + n + 1]
    data_buf = values.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    starts = offsets[:-1]
    lens = offsets[1:] - starts
    valid = ~np.asarray(values.is_null(), dtype=bool)

    digests = np.zeros((n, 16), dtype=np.uint8)
    blocks = (lens + 8) // 64 + 1
    for nb in np.unique(blocks[valid]):
        rows = np.nonzero(valid & (blocks == nb))[0]
        digests[rows] = _digest_rows(data, starts[rows], lens[rows])

    hexed = np.frombuffer(binascii.hexlify(digests.tobytes()), dtype="S32").astype(str)
    return pa.array(hexed, type=pa.string(), mask=~valid)


def md4_hex_bytes(value: bytes) -> str:
    """MD4 of one byte string as hex, for tests and small driver-side checks."""
    arr = pa.array([value.decode("utf-8")], type=pa.string())
    return md4_hex_array(arr)[0].as_py()


@arrow_udf(StringType())
def _md4_udf(values: pa.Array) -> pa.Array:
    return md4_hex_array(values)


def md4_hex(col: Column | str) -> Column:
    """Column of the lower-case hex MD4 of ``col``'s UTF-8 bytes (NULL for NULL)."""
    return _md4_udf(col)


def _md4_for_sql(values: pa.Array) -> pa.Array:
    return md4_hex_array(values)


# A separate UDF object for registration under a SQL name, marked non-deterministic there
# without touching the column function above.
md4_udf = arrow_udf(StringType())(_md4_for_sql)
