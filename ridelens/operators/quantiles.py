"""Exact order statistics and linearly interpolated quantiles, per group, without sorting the values.

A mergeable sketch gives about ``SPLITS`` values that divide each group into
cells of nearly equal size.  One more pass counts exactly how many rows lie in
every cell, which tells the cell of each wanted rank: it is either one of the
dividing values, and so the answer, or a gap between two of them.  Only rows in
such gaps are looked at again, a thousandth or so of the rows per rank; once few
enough are left they are read and counted off.  No row is shuffled, and the
result never depends on how good the sketch was.

Quantiles interpolate between order statistics at position 1 + p * (n - 1), the
usual default of statistics packages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = 2000
SKETCH_ACCURACY = 20_000
#: Rows that are read to the Spark driver at most, as distinct values with their counts.
FEW_ROWS = 100_000

_Ranks = dict[int, set[int]]


def _rank_pair(p: float, n: int) -> tuple[int, int, float]:
    h = 1.0 + p * (n - 1)
    lo = int(math.floor(h))
    return lo, min(n, lo + 1), h - lo


def _count_off(rows: DataFrame, wanted: _Ranks) -> dict[tuple[int, int], float]:
    counted: dict[int, list[tuple[float, int]]] = {g: [] for g in wanted}
    for row in rows.groupBy("_g", "_v").agg(F.sum("_c").alias("n")).collect():
        counted[row["_g"]].append((row["_v"], row["n"]))
    out = {}
    for g, ranks in wanted.items():
        values = np.array(sorted(counted[g], key=lambda pair: (math.isnan(pair[0]), pair[0])))
        upto = np.cumsum(values[:, 1])
        out.update({(g, rank): float(values[np.searchsorted(upto, rank), 0]) for rank in ranks})
    return out


def _cell_counts(rows: DataFrame, splits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Rows per cell: cell 2j + 1 holds the values equal to split j, cell 2j those between it and the one before."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {g: np.zeros(2 * len(at) + 1) for g, at in splits.items()}
        for batch in batches:
            groups, values, counts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_g", "_v", "_c"))
            for g in np.unique(groups).tolist():
                v, at = values[groups == g], splits[g]
                cell = np.searchsorted(at, v)
                near = at[np.minimum(cell, len(at) - 1)]
                cell = 2 * cell + ((near == v) | (np.isnan(near) & np.isnan(v)))
                totals[g] += np.bincount(cell, weights=counts[groups == g], minlength=len(totals[g]))
        for g, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), g, dtype=np.int32)), pa.array(used),
                                              pa.array(total[used].astype(np.int64))], names=["_g", "_cell", "_n"])

    out = {g: np.zeros(2 * len(at) + 1, dtype=np.int64) for g, at in splits.items()}
    cells = rows.mapInArrow(count, "_g int, _cell long, _n long").groupBy("_g", "_cell").agg(F.sum("_n").alias("n"))
    for row in cells.collect():
        out[row["_g"]][row["_cell"]] = row["n"]
    return out


def _select_ranks(rows: DataFrame, wanted: _Ranks, n_rows: int, few_rows: int) -> dict[tuple[int, int], float]:
    """Value of every wanted (group, rank) of ``rows``, which holds ``_g``, ``_v`` and the count ``_c`` of each value."""
    if n_rows <= few_rows:
        return _count_off(rows, wanted)
    parts = F.array(*[F.lit(i / SPLITS) for i in range(SPLITS + 1)])
    sketch = rows.groupBy("_g").agg(F.percentile_approx("_v", parts, SKETCH_ACCURACY).alias("at"),
                                    F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    splits = {r["_g"]: np.unique([r["lo"], *r["at"], r["hi"]]) for r in sketch.collect()}
    out, gaps, label = {}, {}, F.lit(None).cast("int")
    left = 0
    for g, counts in _cell_counts(rows, splits).items():
        upto = np.cumsum(counts)
        for rank in sorted(wanted[g]):
            cell = int(np.searchsorted(upto, rank))
            if cell % 2:
                out[g, rank] = float(splits[g][cell // 2])
                continue
            if (g, cell) not in gaps:
                gaps[g, cell] = len(gaps), {}
                low, high = (F.lit(float(v)) for v in splits[g][cell // 2 - 1:cell // 2 + 1])
                inside = (F.col("_g") == g) & (F.col("_v") > low) & (F.col("_v") < high)
                label = F.when(inside, F.lit(gaps[g, cell][0])).otherwise(label)
                left += int(counts[cell])
            gaps[g, cell][1][rank - int(upto[cell - 1])] = g, rank
    if gaps:
        inner = rows.select(label.alias("_g"), "_v", "_c").where(F.col("_g").isNotNull())
        of_gap = dict(gaps.values())
        found = _select_ranks(inner, {gap: set(ranks) for gap, ranks in of_gap.items()}, left, few_rows)
        out.update({of_gap[gap][rank]: value for (gap, rank), value in found.items()})
    return out


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                    count: str | None = None, few_rows: int = FEW_ROWS) -> list[dict]:
    """Quantiles of non-null ``value`` per group.

    Returns one dict per group present: the group values, ``n``, ``min``,
    ``max`` and ``q<i>`` for each probability in ``probs`` (in order).
    The number of groups must be small.  With ``count``, rows are already
    counted: that column holds how many times each row's value occurs.

    ``df`` is read two to four times (more only beyond billions of rows), so
    checkpoint it first if it is costly to derive.  Up to ``few_rows`` rows are
    counted off at once.
    """
    groups = list(groups)
    counts = F.lit(1) if count is None else F.col(count)
    values = (df.select(*groups, F.col(value).cast("double").alias("_v"), counts.cast("long").alias("_c"))
              .where(F.col("_v").isNotNull() & (F.col("_c") > 0)))
    stats = values.groupBy(*groups).agg(F.sum("_c").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    found = [row for row in stats.collect() if row["_n"]]
    if not found:
        return []

    def of_group(row) -> Column:
        same = F.lit(True)
        for name in groups:
            same = same & F.col(name).eqNullSafe(F.lit(row[name]))
        return same

    number = F.lit(None).cast("int")
    for i, row in enumerate(found):
        number = F.when(of_group(row), F.lit(i)).otherwise(number)
    pairs = [[_rank_pair(p, row["_n"]) for p in probs] for row in found]
    wanted = {i: {rank for lo, hi, _ in of_row for rank in (lo, hi)} for i, of_row in enumerate(pairs)}
    at = _select_ranks(values.select(number.alias("_g"), "_v", "_c"), wanted, sum(row["_n"] for row in found), few_rows)
    out = []
    for i, row in enumerate(found):
        record = {name: row[name] for name in groups} | {"n": row["_n"], "min": row["_min"], "max": row["_max"]}
        for q, (lo, hi, part) in enumerate(pairs[i]):
            record[f"q{q}"] = at[i, lo] + (at[i, hi] - at[i, lo]) * part
        out.append(record)
    return out
