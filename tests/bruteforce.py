"""A plain NumPy version of the profiling pipeline, for differential tests on small tables."""

import math

import numpy as np


def midpoint(col: np.ndarray, p: float):
    xs = np.sort(col[~np.isnan(col)])
    if len(xs) == 0:
        return math.nan
    h = (len(xs) - 1) * p
    return (xs[math.floor(h)] + xs[math.ceil(h)]) / 2


def repair_fill(x: np.ndarray) -> np.ndarray:
    out = x.copy()
    for j in range(x.shape[1]):
        q1, med, q3 = (midpoint(x[:, j], p) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        col = out[:, j]
        bad = ~np.isnan(col) & ((col < lo) | (col > hi))
        col[bad] = med
        col[np.isnan(col)] = med
    return out


def pca(x: np.ndarray, target: float = 0.65):
    mean = x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x - mean, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0, None), vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    ratios = vals / vals.sum()
    before = np.concatenate([[0.0], np.cumsum(ratios)[:-1]])
    m = int((before < target).sum())
    return mean, vecs[:, :m].T, ratios, m


def _lex_first(cands: np.ndarray) -> np.ndarray:
    return cands[np.lexsort(cands.T[::-1])[0]]


def repeatable_kmeans(pts: np.ndarray, w: np.ndarray, k: int, max_iter: int):
    mean = (pts * w[:, None]).sum(axis=0) / w.sum()
    d = ((pts - mean) ** 2).sum(axis=1)
    seeds = [_lex_first(pts[d == d.min()])]
    while len(seeds) < k:
        c = np.array(seeds)
        mind = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        seeds.append(_lex_first(pts[mind == mind.max()]))
    centres = np.array(seeds, dtype=float)
    prev = None
    for _ in range(max_iter):
        lab = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        if prev is not None and np.array_equal(lab, prev):
            break
        prev = lab
        for c in range(k):
            sel = lab == c
            if sel.any():
                centres[c] = (pts[sel] * w[sel, None]).sum(axis=0) / w[sel].sum()
    return np.array(sorted(map(tuple, centres)))


def labels(pts: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)


def silhouette(pts: np.ndarray, w: np.ndarray, lab: np.ndarray, squared: bool):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    if squared:
        d = d ** 2
    ids = sorted(set(lab.tolist()))
    if len(ids) < 2:
        return None
    n = {c: w[lab == c].sum() for c in ids}
    sums = {c: (d[:, lab == c] * w[lab == c]).sum(axis=1) for c in ids}
    s = np.zeros(len(pts))
    for i in range(len(pts)):
        own = lab[i]
        if n[own] <= 1:
            continue
        a = sums[own][i] / (n[own] - 1)
        b = min(sums[c][i] / n[c] for c in ids if c != own)
        top = max(a, b)
        s[i] = 0.0 if top <= 0 else (b - a) / top
    return float((s * w).sum() / w.sum())


def profile(x: np.ndarray, ks, max_iter: int, squared: bool, fixed_k=None, min_density=10, alpha=1.5):
    """Profile rows ``(cluster, min, max, mean, density, centre, threshold)`` and the chosen k."""
    filled = repair_fill(x)
    mean, comps, _, _ = pca(filled)
    scores = (filled - mean) @ comps.T
    pts, w = np.unique(scores, axis=0, return_counts=True)
    w = w.astype(float)
    if fixed_k is not None:
        chosen = fixed_k
        centres = repeatable_kmeans(pts, w, fixed_k, max_iter)
    else:
        best = None
        for k in ks:
            if k >= len(pts):
                continue
            c = repeatable_kmeans(pts, w, k, max_iter)
            sil = silhouette(pts, w, labels(pts, c), squared)
            if sil is not None and sil > 0 and (best is None or sil > best[1]):
                best = (k, sil, c)
        chosen, _, centres = best
    lab = labels(pts, centres)
    d2 = ((pts - centres[lab]) ** 2).sum(axis=1)
    dist = d2 if squared else np.sqrt(d2)
    rows = []
    for c in range(len(centres)):
        sel = lab == c
        n = w[sel].sum()
        if n >= min_density:
            mean_d = (dist[sel] * w[sel]).sum() / n
            rows.append((c, dist[sel].min(), dist[sel].max(), mean_d, int(n), list(centres[c]),
                         alpha * mean_d + dist[sel].max()))
    return rows, chosen
