"""64-bit FarmHash fingerprint (Fingerprint64) of UTF-8 text.

Warehouse surrogate keys are the signed 64-bit fingerprint of a natural key's
UTF-8 bytes, the same value SQL engines expose as ``FARM_FINGERPRINT``. Spark
has no built-in for it, so the hash is computed here in Python and applied
through an Arrow-batched pandas UDF. It only ever runs over distinct dimension
members (a few thousand values even at full scale), never over fact rows: facts
get their keys by joining to the dimension on the natural key.
"""

from __future__ import annotations

import struct
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

_M = 0xFFFFFFFFFFFFFFFF
# FarmHash's three 64-bit multiplier constants k0, k1, k2.
_K0 = 0xC3A5C85C97CB3127
_K1 = 0xB492B66FBE98F273
_K2 = 0x9AE16A3B2F90404F


def _f64(b: bytes, i: int) -> int:
    return struct.unpack_from("<Q", b, i)[0]


def _f32(b: bytes, i: int) -> int:
    return struct.unpack_from("<I", b, i)[0]


def _rot(v: int, s: int) -> int:
    return ((v >> s) | (v << (64 - s))) & _M


def _mix(v: int) -> int:
    return v ^ (v >> 47)


def _len16(u: int, v: int, mul: int) -> int:
    a = ((u ^ v) * mul) & _M
    a ^= a >> 47
    b = ((v ^ a) * mul) & _M
    b ^= b >> 47
    return (b * mul) & _M


def _upto16(b: bytes) -> int:
    n = len(b)
    if n >= 8:
        mul = (_K2 + n * 2) & _M
        a = (_f64(b, 0) + _K2) & _M
        c = _f64(b, n - 8)
        x = (_rot(c, 37) * mul + a) & _M
        y = ((_rot(a, 25) + c) * mul) & _M
        return _len16(x, y, mul)
    if n >= 4:
        mul = (_K2 + n * 2) & _M
        return _len16((n + (_f32(b, 0) << 3)) & _M, _f32(b, n - 4), mul)
    if n > 0:
        y = b[0] + (b[n >> 1] << 8)
        z = n + (b[n - 1] << 2)
        return (_mix(((y * _K2) ^ (z * _K0)) & _M) * _K2) & _M
    return _K2


def _upto32(b: bytes) -> int:
    n = len(b)
    mul = (_K2 + n * 2) & _M
    a = (_f64(b, 0) * _K1) & _M
    c = _f64(b, 8)
    d = (_f64(b, n - 8) * mul) & _M
    e = (_f64(b, n - 16) * _K2) & _M
    return _len16(
        (_rot((a + c) & _M, 43) + _rot(d, 30) + e) & _M,
        (a + _rot((c + _K2) & _M, 18) + d) & _M,
        mul,
    )


def _upto64(b: bytes) -> int:
    n = len(b)
    mul = (_K2 + n * 2) & _M
    a = (_f64(b, 0) * _K2) & _M
    c = _f64(b, 8)
    d = (_f64(b, n - 8) * mul) & _M
    e = (_f64(b, n - 16) * _K2) & _M
    y = (_rot((a + c) & _M, 43) + _rot(d, 30) + e) & _M
    z = _len16(y, (a + _rot((c + _K2) & _M, 18) + d) & _M, mul)
    f = (_f64(b, 16) * mul) & _M
    g = _f64(b, 24)
    h = ((y + _f64(b, n - 32)) * mul) & _M
    i = ((z + _f64(b, n - 24)) * mul) & _M
    return _len16(
        (_rot((f + g) & _M, 43) + _rot(h, 30) + i) & _M,
        (f + _rot((g + a) & _M, 18) + h) & _M,
        mul,
    )


def _weak32(b: bytes, i: int, a: int, c: int) -> tuple[int, int]:
    w, x, y, z = _f64(b, i), _f64(b, i + 8), _f64(b, i + 16), _f64(b, i + 24)
    a = (a + w) & _M
    c = _rot((c + a + z) & _M, 21)
    keep = a
    a = (a + x + y) & _M
    c = (c + _rot(a, 44)) & _M
    return (a + z) & _M, (c + keep) & _M


def _long(b: bytes) -> int:
    n = len(b)
    seed = 81
    x = seed
    y = (seed * _K1 + 113) & _M
    z = (_mix((y * _K2 + 113) & _M) * _K2) & _M
    v0 = v1 = w0 = w1 = 0
    x = (x * _K2 + _f64(b, 0)) & _M
    end = ((n - 1) // 64) * 64
    last = end + ((n - 1) & 63) - 63
    s = 0
    while True:
        x = (_rot((x + y + v0 + _f64(b, s + 8)) & _M, 37) * _K1) & _M
        y = (_rot((y + v1 + _f64(b, s + 48)) & _M, 42) * _K1) & _M
        x ^= w1
        y = (y + v0 + _f64(b, s + 40)) & _M
        z = (_rot((z + w0) & _M, 33) * _K1) & _M
        v0, v1 = _weak32(b, s, (v1 * _K1) & _M, (x + w0) & _M)
        w0, w1 = _weak32(b, s + 32, (z + w1) & _M, (y + _f64(b, s + 16)) & _M)
        z, x = x, z
        s += 64
        if s == end:
            break
    mul = (_K1 + ((z & 0xFF) << 1)) & _M
    s = last
    w0 = (w0 + ((n - 1) & 63)) & _M
    v0 = (v0 + w0) & _M
    w0 = (w0 + v0) & _M
    x = (_rot((x + y + v0 + _f64(b, s + 8)) & _M, 37) * mul) & _M
    y = (_rot((y + v1 + _f64(b, s + 48)) & _M, 42) * mul) & _M
    x ^= (w1 * 9) & _M
    y = (y + v0 * 9 + _f64(b, s + 40)) & _M
    z = (_rot((z + w0) & _M, 33) * mul) & _M
    v0, v1 = _weak32(b, s, (v1 * mul) & _M, (x + w0) & _M)
    w0, w1 = _weak32(b, s + 32, (z + w1) & _M, (y + _f64(b, s + 16)) & _M)
    z, x = x, z
    return _len16(
        (_len16(v0, w0, mul) + _mix(y) * _K0 + z) & _M,
        (_len16(v1, w1, mul) + x) & _M,
        mul,
    )


def fingerprint64(text: str | None) -> int | None:
    """Signed 64-bit FarmHash fingerprint of ``text`` encoded as UTF-8."""
    if text is None:
        return None
    b = text.encode("utf-8")
    n = len(b)
    if n <= 16:
        h = _upto16(b)
    elif n <= 32:
        h = _upto32(b)
    elif n <= 64:
        h = _upto64(b)
    else:
        h = _long(b)
    return h - (1 << 64) if h >= (1 << 63) else h


# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(LongType())
def _fingerprint_udf(s: pd.Series) -> pd.Series:
    return pd.Series([fingerprint64(v) for v in s], dtype="Int64")


def farm_fingerprint(col: Column | str) -> Column:
    """Column expression: FarmHash Fingerprint64 of a string column (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return _fingerprint_udf(c.cast("string"))
