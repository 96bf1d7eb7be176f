"""Stacking tables that share a layout.

The yearly sales exports are stacked column by column. A file whose columns are named or
ordered differently would be silently misaligned by a positional union, so that is an error;
``by_name=True`` aligns by name instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


class LayoutMismatch(ValueError):
    """Frames to be stacked do not share column names and order."""


def stack(frames: Sequence[DataFrame], *, by_name: bool = False, labels: Sequence[str] | None = None) -> DataFrame:
    """Union all rows of ``frames``, keeping duplicates."""
    if not frames:
        raise ValueError("nothing to stack")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), frames)
    first = frames[0].columns
    for i, f in enumerate(frames[1:], start=1):
        if f.columns != first:
            name = labels[i] if labels else f"input {i}"
            raise LayoutMismatch(f"{name} has columns {f.columns}, expected {first}")
    return reduce(lambda a, b: a.union(b), frames)
