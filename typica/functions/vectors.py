"""Distance and projection expressions over ``array<double>`` columns.

Centres and bases are model-sized (k vectors of m numbers), so they are
inlined as literals and the per-row arithmetic is unrolled into plain
column arithmetic that whole-stage codegen compiles; no Python UDF runs
per row.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


UNROLL_LIMIT = 256


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(v, c) -> Column:
    """Squared Euclidean distance between two array columns of equal length."""
    v, c = _col(v), _col(c)
    diffs = F.zip_with(v, c, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(v, c) -> Column:
    return F.sqrt(squared_distance(v, c))


def squared_distance_to(v, center: Sequence[float]) -> Column:
    """Squared distance from an array column to a fixed point, unrolled."""
    v = _col(v)
    terms = [(v.getItem(i) - F.lit(float(x))) * (v.getItem(i) - F.lit(float(x)))
             for i, x in enumerate(center)]
    return reduce(add, terms) if terms else F.lit(0.0)


def distance_to(v, center: Sequence[float], metric: str) -> Column:
    d = squared_distance_to(v, center)
    return F.sqrt(d) if metric == "euclidean" else d


def nearest(v, centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d, c)``: squared distance to and index of the nearest centre.

    A tie goes to the lower index, because structs order field by field.
    """
    cands = [F.struct(squared_distance_to(v, c).alias("d"), F.lit(i).alias("c"))
             for i, c in enumerate(centers)]
    return F.array_min(F.array(*cands))


def dot_with(v, w: Sequence[float]) -> Column:
    v = _col(v)
    terms = [v.getItem(i) * F.lit(float(x)) for i, x in enumerate(w) if x != 0.0]
    return reduce(add, terms) if terms else F.lit(0.0)


def project(v, mean: Sequence[float], components: Sequence[Sequence[float]]) -> Column:
    """Array of dot products of ``v - mean`` with each component.

    Narrow inputs are unrolled into column arithmetic; wide ones use one
    higher-order ``aggregate`` per component so the plan stays small.
    """
    v = _col(v)
    d = len(mean)
    if d * max(1, len(components)) <= UNROLL_LIMIT:
        centred = [v.getItem(i) - F.lit(float(mean[i])) for i in range(d)]
        outs = []
        for comp in components:
            terms = [centred[i] * F.lit(float(comp[i])) for i in range(d) if comp[i] != 0.0]
            outs.append(reduce(add, terms) if terms else F.lit(0.0))
        return F.array(*outs)
    centred = F.zip_with(v, F.lit([float(x) for x in mean]), lambda x, m: x - m)
    outs = [F.aggregate(F.zip_with(centred, F.lit([float(x) for x in comp]), lambda x, y: x * y),
                        F.lit(0.0), lambda acc, x: acc + x) for comp in components]
    return F.array(*outs)


def array_of(cols: Sequence[str], cast: str = "double") -> Column:
    return F.array(*[F.col(c).cast(cast) for c in cols])
