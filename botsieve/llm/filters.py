"""Filters of hashes that Python workers look up before they pass rows on.

A filter lets everything through that it was built from and little else, so an exact step must follow. It
spares that step rows, never decides about them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BITS = 1 << 28  # 32 MB in every worker; beyond about 100 million hashes the filter lets more and more through


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """A filter for the values of column ``hash`` of a stored table, which are evenly spread numbers.

    Spark sets the bits, so however many hashes there are, only the filter itself comes to the driver.
    """
    size = min(MAX_FILTER_BITS, 1 << max(10, (64 * hashes.count()).bit_length()))
    cell = F.col("hash").bitwiseAND(F.lit(size - 1))
    bits = hashes.select((cell / 32).cast("int").alias("at"), F.expr("1L").alias("one"), (cell % 32).cast("int").alias("bit"))
    cells = bits.groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    found = np.zeros(size // 32, "<u4")
    found[cells.column("at").to_numpy()] = cells.column("bits").to_numpy().astype(np.uint32)
    return found.view(np.uint8)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` the filter lets through."""
    at = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0
