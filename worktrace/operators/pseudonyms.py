"""Codes in the place of names, so that a log can be given out without telling who is in it.

A code is the HMAC-SHA-256 of the column's name and the value under a secret key. It depends on
nothing else, so tables coded with one key still join, and nobody without the key can work out a
code from a name or try names until one fits.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The least number of bytes in a key; a shorter one could be found by trying.
LEAST_KEY = 16
_BLOCK = 64


def keyed_code(text: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text column's UTF-8 bytes as 64 hexadecimal digits; NULL stays NULL.

    The key is part of the query plan: don't publish plans or event logs with the result.
    """
    if len(key) < LEAST_KEY:
        raise ValueError(f"the key must have at least {LEAST_KEY} bytes")
    padded = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymize(table: DataFrame, key: bytes, columns: tuple[str, ...] = ("user_name", "host")) -> DataFrame:
    """``table`` with the names in ``columns`` replaced by codes; all other values and all rows stay.

    Names are told apart exactly, by case and spaces too. The same name in two columns has two codes.
    """
    return table.withColumns({c: keyed_code(F.concat(F.lit(f"{c}:"), F.col(c)), key) for c in columns})
