"""Combining aggregates that share a grouping, and ratio helpers.

Aggregates of different inputs over the same keys (sales and returns per month, say) are put
side by side by stacking them and grouping once more: each value column comes from exactly one
input, so ``max`` just picks it up. Unlike a join, this treats NULL keys as one group and keeps
keys found in any input, and it moves only the already small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_TYPE = "decimal(10,2)"


def combine_on(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Outer-combine aggregates on ``keys``; every non-key column must come from one frame."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    values = []
    for f in frames:
        values.extend(c for c in f.columns if c not in keys and c not in values)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])


def percent_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 in double precision, rounded half up to decimal(10,2).

    NULL when either side is NULL or the denominator is 0, whatever the session's ANSI setting.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return (ratio * F.lit(100.0)).try_cast(RATE_TYPE)
