"""A bitmap of bounded size that says which keys a table may hold.

Tasks use it to leave out most rows that a later join would drop.  It lets some
others pass, more of them as a table outgrows it, and stops none that the table holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap has so many bits for each key, but no more than the bound: 32 MB.
BITS_EACH = 32
MOST_BITS = 1 << 28


def bitmap(keys: DataFrame, n: int) -> np.ndarray:
    """The bitmap of about `n` keys (key), which are hashes."""
    bits = min(MOST_BITS, 1 << max(10, (n * BITS_EACH).bit_length()))
    place = F.shiftrightunsigned(F.col("key").bitwiseAND(F.lit(bits - 1)), 6).alias("place")
    table = keys.groupBy(place).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(bits // 64, dtype="<i8")
    out[table["place"].to_numpy()] = table["bits"].to_numpy()
    return out.view("u1")


def may_hold(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table behind a bitmap may hold each of `keys`, unsigned."""
    at = keys & np.uint64(len(marks) * 8 - 1)
    return marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("u1") & 1 > 0
