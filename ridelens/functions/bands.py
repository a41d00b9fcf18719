"""Left-closed bands from a list of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride-count band edges and tenure band edges (days) used in the band reports.
RIDE_BAND_EDGES = (200, 400, 600, 800)
TENURE_BAND_EDGES = (20, 40, 60, 80)


def band_labels(edges: Sequence[float]) -> list[str]:
    """'0 - e1', 'e1 - e2', ..., 'ek+'."""
    lows = [0, *edges]
    labels = [f"{_fmt(lo)} - {_fmt(hi)}" for lo, hi in zip(lows, edges)]
    return [*labels, f"{_fmt(edges[-1])}+"]


def band(value: Column, edges: Sequence[float], null_in_last: bool = False) -> Column:
    """Band of ``value``: below e1 is the first band, at or above ek the last.

    Null stays null, unless ``null_in_last`` (a catch-all branch, as the
    original analysis had) puts it in the last band.
    """
    labels = band_labels(edges)
    expr = F.when(value < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(value < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if null_in_last else expr.when(value.isNotNull(), F.lit(labels[-1]))


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)
