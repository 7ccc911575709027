"""Helpers that shape a query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Keep expensive columns of ``df`` from being recomputed by later filters.

    Catalyst pushes a filter below the projection that defines the filtered
    column, inlining its expression into the filter condition, so a column
    built by parsing would be parsed again for the filter.  A filter cannot
    move below a generator whose output it reads, so passing each row through
    a one-element ``inline`` stops the push-down at no shuffle cost.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
