"""Reproducible random draws derived from hashes of a seed and row keys.

Draws never depend on partitioning or task order, so results repeat exactly for one
seed however the data is split, and a recomputed task after an executor loss draws the
same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def hashed_uniform(seed: int, *keys) -> Column:
    """A uniform draw in [0, 1) from the 53 low bits of ``xxhash64(seed, keys...)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def poisson_cdf(mean: float, upto: int) -> list[float]:
    """Cumulative probabilities P(X <= k) for k = 0..upto."""
    out, term, acc = [], math.exp(-mean), 0.0
    for k in range(upto + 1):
        acc += term
        out.append(acc)
        term *= mean / (k + 1)
    return out


def poisson_from_uniform(u: Column, mean: float = 1.0, tail: float = 1e-16) -> Column:
    """Inverse CDF of a Poisson variable applied to a uniform draw, as a CASE chain.

    The chain stops where the remaining probability falls below ``tail``; for mean 1 that
    is 18 branches, and the last branch takes the rest of the mass.
    """
    cdf = []
    k = 0
    while True:
        cdf = poisson_cdf(mean, k)
        if 1.0 - cdf[-1] < tail:
            break
        k += 1
    expr = F.lit(len(cdf) - 1)
    for k in range(len(cdf) - 2, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr
