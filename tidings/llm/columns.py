"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    An expression that stands inside the function of ``transform`` or
    ``aggregate`` is computed again for every element; a bound one is not.
    """
    return F.get(F.transform(F.array(value), lambda bound: use(bound)), F.lit(0))
