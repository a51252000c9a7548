"""NumPy kernels run inside Spark tasks through ``mapInPandas`` and ``mapInArrow``.

Scoring a point against every candidate clustering at once (a sweep over
k = 2..9 holds 44 centres) is dense arithmetic that overflows Spark's
generated-code limits when written as column expressions.  These kernels
do it per Arrow batch with NumPy and emit one small row per (clustering,
cluster) and partition, so the shuffle that follows carries only partial
sums.  Spark still partitions the points and combines the results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext


def nearest_labels(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest centre; ties to the lower index."""
    diff = x[:, None, :] - centers[None, :, :]
    d2 = np.einsum("ijk,ijk->ij", diff, diff)
    lab = d2.argmin(axis=1)
    return lab, d2[np.arange(x.shape[0]), lab]


def _matrix(series: pd.Series) -> np.ndarray:
    return np.stack(series.to_numpy()).astype(np.float64) if len(series) else np.zeros((0, 0))


def _settled(x: np.ndarray, centers: dict, reach: dict) -> np.ndarray:
    """Which points keep their labels under every clustering while none of its centres moves farther than its ``reach``."""
    out = np.ones(len(x), dtype=bool)
    for k, c in centers.items():
        if len(c) > 1:
            diff = x[:, None, :] - c[None, :, :]
            near = np.sqrt(np.partition(np.einsum("ijk,ijk->ij", diff, diff), 1, axis=1)[:, :2])
            out &= near[:, 1] - near[:, 0] > 2 * reach[k] + 1e-9 * near[:, 1]     # the last term is for rounding
    return out


def lloyd_kernel(spec: list, m: int, reach: dict | None = None):
    """Per partition: weighted sums, counts and changed weight per (clustering, cluster).

    ``spec`` holds ``(number of the clustering, current centres, previous centres or None)``.
    With ``reach`` only points settled within it are summed.
    """
    spec = [(k, np.asarray(c, dtype=np.float64), None if p is None else np.asarray(p, dtype=np.float64))
            for k, c, p in spec]

    def run(batches):
        acc = {k: [np.zeros(len(c)), np.zeros(len(c)), np.zeros((len(c), m))] for k, c, _ in spec}
        for batch in batches:
            x, w = _vectors(batch.column(0), m), batch.column(1).to_numpy().astype(np.float64)
            if reach is not None:
                kept = _settled(x, {k: c for k, c, _ in spec}, reach)
                x, w = x[kept], w[kept]
            if not len(w):
                continue
            for k, cur, prev in spec:
                lab, _ = nearest_labels(x, cur)
                changed = np.ones(len(w), dtype=bool) if prev is None else lab != nearest_labels(x, prev)[0]
                n, ch, s = acc[k]
                n += np.bincount(lab, weights=w, minlength=len(cur))
                ch += np.bincount(lab, weights=w * changed, minlength=len(cur))
                for i in range(m):
                    s[:, i] += np.bincount(lab, weights=w * x[:, i], minlength=len(cur))
        rows = [(k, c, n[c], ch[c], *s[c]) for k, (n, ch, s) in acc.items() for c in range(len(n)) if n[c] > 0]
        if rows:
            k, c, *sums = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(k, pa.int32()), pa.array(c, pa.int32()), *[pa.array(x, pa.float64()) for x in sums]],
                names=["k", "c", "n", "changed", *[f"s{i}" for i in range(m)]])

    return run


def unsettled_kernel(centers: dict, reach: dict, m: int):
    """Keep the points, rows ``v, w``, that aren't settled within ``reach``."""
    centers = {k: np.asarray(c, dtype=np.float64) for k, c in centers.items()}

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(~_settled(_vectors(batch.column(0), m), centers, reach)))

    return run


def lloyd_schema(m: int) -> str:
    return "k int, c int, n double, changed double" + "".join(f", s{i} double" for i in range(m))


def label_kernel(centers_list: list):
    """Append ``lab``: the nearest-centre label under each clustering, in order."""
    cs = [np.asarray(c, dtype=np.float64) for c in centers_list]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(lab=pd.Series([], dtype=object))
                continue
            x = _matrix(pdf["v"])
            labs = np.stack([nearest_labels(x, c)[0] for c in cs], axis=1).astype(np.int32)
            yield pdf.assign(lab=list(labs))

    return run


def silhouette_kernel(stats: list):
    """Per partition: ``(t, sum of w * s, sum of w)`` for squared-distance silhouettes.

    ``stats[t]`` is ``(ids, N, mu, scatter)`` for labelling t: the mean
    squared distance from x to cluster j is ``|x - mu_j|^2 + scatter_j / N_j``.
    """
    prepared = [(np.asarray(ids), np.asarray(n, dtype=np.float64), np.asarray(mu, dtype=np.float64),
                 np.asarray(sc, dtype=np.float64)) for ids, n, mu, sc in stats]

    def run(batches):
        tot = np.zeros((len(prepared), 2))
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf["v"])
            w = pdf["w"].to_numpy().astype(np.float64)
            labs = np.stack(pdf["lab"].to_numpy()).astype(np.int64)
            for t, (ids, n, mu, sc) in enumerate(prepared):
                if len(ids) < 2:
                    continue
                diff = x[:, None, :] - mu[None, :, :]
                mean_d = np.einsum("ijk,ijk->ij", diff, diff) + sc / n
                pos = np.searchsorted(ids, labs[:, t])
                rows = np.arange(len(w))
                own_n = n[pos]
                with np.errstate(divide="ignore", invalid="ignore"):
                    a = mean_d[rows, pos] * own_n / (own_n - 1)
                    other = mean_d.copy()
                    other[rows, pos] = np.inf
                    b = other.min(axis=1)
                    top = np.maximum(a, b)
                    s = np.where((own_n <= 1) | (top <= 0), 0.0, (b - a) / np.where(top > 0, top, 1.0))
                tot[t, 0] += (w * s).sum()
                tot[t, 1] += w.sum()
        yield pd.DataFrame({"t": np.arange(len(prepared), dtype=np.int32),
                            "ws": tot[:, 0], "w": tot[:, 1]})

    return run


def farthest_kernel(seeds: list, mean: list | None):
    """Per partition, the best next seed candidate as ``(d, v)``.

    With no seeds yet the candidate is the point nearest ``mean`` (``d`` is
    its squared distance); otherwise it is the point farthest from its
    nearest seed (``d`` is minus that distance).  Ties go to the
    lexicographically smallest vector, so the global minimum over
    partitions is the same however the points are split.
    """
    cs = None if not seeds else np.asarray(seeds, dtype=np.float64)
    mu = None if mean is None else np.asarray(mean, dtype=np.float64)[None, :]

    def run(batches):
        best = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf["v"])
            if cs is None:
                diff = x - mu
                d = np.einsum("ij,ij->i", diff, diff)
            else:
                d = -nearest_labels(x, cs)[1]
            lo = d.min()
            cand = x[d == lo]
            order = np.lexsort(cand.T[::-1])
            row = (float(lo), cand[order[0]].tolist())
            if best is None or (row[0], row[1]) < (best[0], best[1]):
                best = row
        if best is not None:
            yield pd.DataFrame({"d": [best[0]], "v": [best[1]]})

    return run


def draw_kernel(seeds: list, seed: int):
    """Per partition and run: a point drawn in proportion to its weight times the squared distance to the run's seeds.

    Rows are ``(run, key, v)``.  Every point draws an exponential key with that rate, and the
    smallest key wins, so the smallest over all partitions is such a draw from all points.
    Without seeds the weight alone counts; points on a seed can't be drawn.
    """
    seeds = [np.asarray(s, dtype=np.float64) for s in seeds]

    def run(batches):
        draws = np.random.default_rng([seed, TaskContext.get().partitionId()])
        best = [(np.inf, None)] * len(seeds)
        for pdf in batches:
            if pdf.empty:
                continue
            x, w = _matrix(pdf["v"]), pdf["w"].to_numpy(dtype=np.float64)
            for r, own in enumerate(seeds):
                rate = w * nearest_labels(x, own)[1] if len(own) else w
                keys = np.full(len(w), np.inf)
                np.divide(draws.exponential(size=len(w)), rate, out=keys, where=rate > 0)
                i = int(keys.argmin())
                if keys[i] < best[r][0]:
                    best[r] = (float(keys[i]), x[i].tolist())
        rows = [(r, key, v) for r, (key, v) in enumerate(best) if v is not None]
        yield pd.DataFrame(rows, columns=["run", "key", "v"])

    return run


def cost_kernel(centers: list):
    """Per partition and clustering ``t``: the weighted sum of squared distances to the nearest centre."""
    centers = [np.asarray(c, dtype=np.float64) for c in centers]

    def run(batches):
        total = np.zeros(len(centers))
        for pdf in batches:
            if len(pdf):
                x, w = _matrix(pdf["v"]), pdf["w"].to_numpy(dtype=np.float64)
                total += [w @ nearest_labels(x, c)[1] for c in centers]
        yield pd.DataFrame({"t": np.arange(len(centers), dtype=np.int32), "cost": total})

    return run


def repair_columns(cols: np.ndarray, factor: float) -> np.ndarray:
    """Each row of values with those outside its own midpoint quartile fences replaced by its median."""
    ordered, top = np.sort(cols, axis=1), cols.shape[1] - 1
    q1, median, q3 = ((ordered[:, math.floor(top * p)] + ordered[:, math.ceil(top * p)])[:, None] / 2 for p in (0.25, 0.5, 0.75))
    margin = factor * (q3 - q1)
    return np.where((cols < q1 - margin) | (cols > q3 + margin), median, cols)


def gram_kernel(n_rows: int, iqr_factor: float | None = None):
    """Per partition of columns ``x`` (one value per row): the sum of their shares of ``Y Y^T``, as rows ``(a, g)``.

    With ``iqr_factor`` every column is first repaired by its own fences.
    """

    def run(batches):
        g = np.zeros((n_rows, n_rows))
        for pdf in batches:
            if len(pdf):
                cols = _matrix(pdf["x"])
                cols = cols if iqr_factor is None else repair_columns(cols, iqr_factor)
                cols -= cols.mean(axis=1, keepdims=True)
                g += cols.T @ cols
        yield pd.DataFrame({"a": np.arange(n_rows, dtype=np.int32), "g": list(g)})

    return run


def sum_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    """Element-wise sum of the arrays ``g`` of one ``a``."""
    return pd.DataFrame({"a": pdf["a"].iloc[:1], "g": [_matrix(pdf["g"]).sum(axis=0)]})


def block_products_kernel(width: int):
    """Per partition of rows ``mean, q``: sums of ``q q^T`` as rows 0 to ``width - 1`` and of ``mean q`` as the last row."""

    def run(batches):
        total = np.zeros((width + 1, width))
        for pdf in batches:
            if len(pdf):
                q = _matrix(pdf["q"])
                total[:width] += q.T @ q
                total[width] += pdf["mean"].to_numpy() @ q
        yield pd.DataFrame({"i": np.arange(width + 1, dtype=np.int32), "g": list(total)})

    return run


def turned_kernel(turn: np.ndarray):
    """Multiply every array ``q`` by the matrix ``turn``."""

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(q=list(_matrix(pdf["q"]) @ turn))

    return run


def influence_kernel(centers: list):
    """Per partition, labelling ``t`` and cluster ``c``: the weight and the weighted distances to the cluster's mean."""

    def run(batches):
        sums = [np.zeros((len(means), 2)) for means in centers]
        for pdf in batches:
            if len(pdf):
                x, w, labs = _matrix(pdf["v"]), pdf["w"].to_numpy(dtype=np.float64), np.stack(pdf["lab"].to_numpy())
                for t, means in enumerate(centers):
                    far = np.linalg.norm(x - means[labs[:, t]], axis=1)
                    np.add.at(sums[t], labs[:, t], np.stack([w, w * far], axis=1))
        yield pd.DataFrame([(t, c, *row) for t, part in enumerate(sums) for c, row in enumerate(part)], columns=["t", "c", "n", "far"])

    return run


def witness_kernel(centers: list, totals: list, size: int):
    """Draw points to stand for their clusters, each with a chance in proportion to its influence on summed distances.

    Half of the chance follows the point's weight and half its distance from the cluster's mean, so
    points far out are never missed.  ``u`` is the point's own number between 0 and 1.  Rows are
    ``(t, c, v, far, f)``: the drawn point stands for a weight of ``f``.
    """

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            x, w, labs, u = _matrix(pdf["v"]), pdf["w"].to_numpy(dtype=np.float64), np.stack(pdf["lab"].to_numpy()), pdf["u"].to_numpy()
            for t, means in enumerate(centers):
                own = labs[:, t]
                n, spread = totals[t][own].T
                far = np.linalg.norm(x - means[own], axis=1)
                chance = np.minimum(1.0, size * w * (1 / n + np.where(spread > 0, far / np.where(spread > 0, spread, 1.0), 1 / n)) / 2)
                at = np.flatnonzero(u < chance)
                if len(at):     # an empty column of vectors has no type that Arrow could take
                    yield pd.DataFrame({"t": np.full(len(at), t, np.int32), "c": own[at].astype(np.int32), "v": list(x[at]),
                                        "far": far[at], "f": w[at] / chance[at]})

    return run


def witness_sums_kernel(witnesses: list):
    """Replace ``v`` by ``s``: summed distances to each cluster, estimated from its witnesses ``(points, weights)``."""

    def run(batches):
        for pdf in batches:
            if len(pdf):
                x = _matrix(pdf["v"])
                sums = np.zeros((len(x), len(witnesses)))
                for j, (y, f) in enumerate(witnesses):
                    for at in range(0, len(x), 256):
                        d2 = np.zeros((len(x[at:at + 256]), len(y)))
                        for i in range(x.shape[1]):
                            d2 += (x[at:at + 256, i, None] - y[None, :, i]) ** 2
                        sums[at:at + 256, j] = np.sqrt(d2) @ f
                yield pd.DataFrame({"w": pdf["w"], "lab": pdf["lab"], "s": list(sums)})

    return run


CENTERS_AT_ONCE = 64


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column as a matrix; a missing vector or value is NaN."""
    x = np.full((len(column), width), np.nan)
    x[column.is_valid().to_numpy(zero_copy_only=False)] = \
        column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return x


def _center_slices(x: np.ndarray, centers: np.ndarray):
    """First index of a slice of centres, and the squared distance of every row to each of them."""
    for at in range(0, len(centers), CENTERS_AT_ONCE):
        near = centers[at:at + CENTERS_AT_ONCE]
        d2 = np.zeros((len(x), len(near)))
        for i in range(x.shape[1]):
            d2 += (x[:, i, None] - near[None, :, i]) ** 2
        yield at, d2


def _distances(d2: np.ndarray) -> pa.Array:
    return pa.array(np.sqrt(d2), mask=np.isnan(d2))


def assign_kernel(ids: list, centers: list):
    """Replace the last column, a vector, by the nearest centre's id and the distance to it."""
    ids, centers = np.asarray(ids, dtype=np.int32), np.asarray(centers, dtype=np.float64)

    def run(batches):
        for batch in batches:
            x = _vectors(batch.column(batch.num_columns - 1), centers.shape[1])
            best, label = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
            for at, d2 in _center_slices(x, centers):
                lab = d2.argmin(axis=1)
                low = d2[np.arange(len(x)), lab]
                closer = low < best
                best[closer], label[closer] = low[closer], at + lab[closer]
            missing = np.isnan(x).any(axis=1)
            best[missing] = np.nan
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(ids[label], mask=missing), _distances(best)],
                names=[*batch.schema.names[:-1], "cluster", "dist"])

    return run


def reason_kernel(centers: list, thresholds: list, medians: list, components: list, squared: bool):
    """Keep the rows farther from their nearest centre than its threshold and find the feature that explains each best.

    Rows come as ``keys, stored, filled, scores``.  Every feature in turn is put back to its median,
    which moves the scores along its loadings, and the move that ends nearest to a centre wins; a
    tie goes to the first feature.
    """
    centers, thresholds, medians, components = (np.asarray(x, dtype=np.float64) for x in (centers, thresholds, medians, components))
    measured = (lambda d2: d2) if squared else np.sqrt

    def nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, label = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
        for at, d2 in _center_slices(x, centers):
            low = d2.min(axis=1)
            closer = low < best
            best[closer], label[closer] = low[closer], at + d2.argmin(axis=1)[closer]
        return measured(best), label

    def run(batches):
        for batch in batches:
            dist, label = nearest(_vectors(batch.column(3), components.shape[0]))
            unusual = np.flatnonzero(dist > thresholds[label])
            rows = batch.take(pa.array(unusual))
            filled, scores = _vectors(rows.column(2), len(medians)), _vectors(rows.column(3), components.shape[0])
            tried = [nearest(scores - (filled[:, [i]] - medians[i]) * components[:, i]) for i in range(len(medians))]
            left, where = (np.stack(column, axis=1) for column in zip(*tried))
            at, n = left.argmin(axis=1), np.arange(len(unusual))
            values = rows.column(1).flatten().take(pa.array(n * len(medians) + at))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(dist[unusual]), pa.array(thresholds[label[unusual]]), pa.array(at.astype(np.int32)), values,
                 pa.array(left[n, at]), pa.array(left[n, at] <= thresholds[where[n, at]])],
                names=["keys", "dist", "threshold", "at", "value", "dist_without", "normal_without"])

    return run


def pairs_kernel(ids: list, centers: list):
    """Replace the last column, a vector, by one row per centre with its id and distance."""
    ids, centers = np.asarray(ids, dtype=np.int32), np.asarray(centers, dtype=np.float64)

    def run(batches):
        for batch in batches:
            x = _vectors(batch.column(batch.num_columns - 1), centers.shape[1])
            for at, d2 in _center_slices(x, centers):
                rows = pa.array(np.repeat(np.arange(len(x)), d2.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [*[c.take(rows) for c in batch.columns[:-1]],
                     pa.array(np.tile(ids[at:at + d2.shape[1]], len(x))), _distances(d2.reshape(-1))],
                    names=[*batch.schema.names[:-1], "cluster", "dist"])

    return run


def pair_sums_kernel(sizes: list, same: bool):
    """Cogroup kernel: summed distances from each point of a block to every cluster of another block.

    Rows are ``(pid, w, lab, s)`` with ``s`` over all clusters of all labellings.  Where both sides
    hold the same points, a pair of blocks meets once and serves the points of both.
    """
    offsets = np.concatenate([[0], np.cumsum(sizes)])[:-1]

    def members(pdf: pd.DataFrame) -> np.ndarray:
        weights = np.zeros((len(pdf), sum(sizes)))
        clusters = np.stack(pdf["lab"].to_numpy()).astype(np.int64) + offsets
        weights[np.arange(len(pdf))[:, None], clusters] = pdf["w"].to_numpy(dtype=np.float64)[:, None]
        return weights

    def run(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"pid": [], "w": [], "lab": [], "s": []}, dtype=object)
        x, y = _matrix(left["v"]), _matrix(right["v"])
        both = same and key[0] != key[1]
        of_left, of_right = members(left) if both else None, members(right)
        to_right, to_left = np.empty((len(x), sum(sizes))), np.zeros((len(y), sum(sizes)))
        step = max(1, 4_000_000 // (len(y) * max(1, x.shape[1])))
        for at in range(0, len(x), step):
            diff = x[at:at + step, None, :] - y[None, :, :]
            dist = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
            to_right[at:at + step] = dist @ of_right
            if both:
                to_left += dist.T @ of_left[at:at + step]
        out = left[["pid", "w", "lab"]].assign(s=list(to_right))
        return pd.concat([out, right[["pid", "w", "lab"]].assign(s=list(to_left))]) if both else out

    return run


def euclidean_kernel(counts: list):
    """Per partition: ``(t, sum of w * s, sum of w)`` from each point's summed distances to all clusters.

    ``counts[t]`` holds the size of every cluster of labelling t, zero for an unused id.
    """
    counts = [np.asarray(n, dtype=np.float64) for n in counts]

    def run(batches):
        tot = np.zeros((len(counts), 2))
        for pdf in batches:
            if pdf.empty:
                continue
            sums, w = _matrix(pdf["s"]), pdf["w"].to_numpy(dtype=np.float64)
            labs, rows, at = np.stack(pdf["lab"].to_numpy()).astype(np.int64), np.arange(len(pdf)), 0
            for t, n in enumerate(counts):
                own, part = labs[:, t], sums[:, at:at + len(n)]
                at += len(n)
                a = part[rows, own] / np.maximum(n[own] - 1, 1)
                other = np.where(n > 0, part / np.maximum(n, 1), np.inf)
                other[rows, own] = np.inf
                b = other.min(axis=1)
                top = np.maximum(a, b)
                usable = (n[own] > 1) & (top > 0) & np.isfinite(top)
                s = np.where(usable, np.where(usable, b - a, 0.0) / np.where(usable, top, 1.0), 0.0)
                tot[t] += (w * s).sum(), w.sum()
        yield pd.DataFrame({"t": np.arange(len(counts), dtype=np.int32), "ws": tot[:, 0], "w": tot[:, 1]})

    return run
