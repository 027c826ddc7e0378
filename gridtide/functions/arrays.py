"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Inside a higher-order array function, Spark would otherwise re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def sum_over(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and return the sum as a double."""
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + func(x))
