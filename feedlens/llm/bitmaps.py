"""A bitmap of fixed size that tells which keys a set may hold.

It spares shuffling rows that a later join would drop. The map is 1 MB by default however large the set
grows: a fuller map lets more rows through, and the join behind it stays exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bitmap_of(keys: DataFrame, col: str, bits: int = BITS) -> bytes:
    """Bitmap of the non-null 64-bit values in ``col``, combined on the executors.

    ``bits`` is a power of two; ``held`` reads it from the length of the map.
    """
    low = F.col(col).bitwiseAND(F.lit(bits - 1))
    set_bits = keys.filter(F.col(col).isNotNull()).select(
        F.shiftright(low, 3).cast("int").alias("at"), F.expr(f"shiftleft(1, cast({col} & 7 as int))").alias("bit")
    )
    out = np.zeros(bits // 8, np.uint8)
    found = set_bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return out.tobytes()


def held(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The same test on an array of unsigned 64-bit keys; ``bitmap`` as an array of bytes."""
    low = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def may_hold(bitmap: bytes, col: str) -> Column:
    """Whether the set may hold the value of ``col``; never false for one that it holds.

    The map travels with the function, not inside the query plan. Null counts as 0.
    """
    table = np.frombuffer(bitmap, np.uint8)

    def test(values: pd.Series) -> pd.Series:
        return pd.Series(held(table, values.to_numpy().astype(np.uint64)))

    return F.pandas_udf(test, "boolean")(F.coalesce(F.col(col), F.lit(0).cast("long")))
