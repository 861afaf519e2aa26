"""A bitmap of fixed size that tells tasks which rows may be needed.

It spares a shuffle of the texts to the few keys that are asked for. With more keys than bits it
lets more rows pass, so what follows must not rely on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bitmap(keys: DataFrame, name: str) -> np.ndarray:
    """Bits (8 MB) of the integers in column ``name``."""
    place = F.col(name).bitwiseAND(BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))
    found = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(BITS // 64, np.uint64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return words


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the bitmap; False is certain."""
    place = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
