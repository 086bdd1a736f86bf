"""Deterministic hash-based splits that depend only on a row's key and a seed.

Unlike ``randomSplit``, they need no sort and are stable across restarts, across clusters and when
rows are added.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_draw(key: Column, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a uniform value in [0, 1), independent across keys."""
    # Hash the key as a string so the draw is the same whether it was read as INT or BIGINT.
    key_hash = F.xxhash64(F.lit(seed), key.cast("string"))
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )


def portable_draw(key: Column, seed: int) -> Column:
    """Return a value in [0, 1) from the first 32 bits of the MD5 of ``seed:key``.

    Slower than :func:`random_draw`, but reproducible in any other system.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(1 << 32)


def assign_split(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map ``draw`` to a split name using the normalized cumulative weights, in the given order."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError(f"split weights must be positive, not {dict(weights)}")
    *upper_bounds, total = accumulate(weights.values())
    *split_names, last_split = weights
    cases = [
        F.when(draw < bound / total, name)
        for name, bound in zip(split_names, upper_bounds)
    ]
    return F.coalesce(*cases, F.lit(last_split))
