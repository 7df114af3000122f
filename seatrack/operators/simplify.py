"""Douglas-Peucker line thinning, returning the kept positions.

The recursion has no built-in Spark form, so it runs per row in an
Arrow-batched ``mapInPandas`` task with a small NumPy kernel; Spark still
partitions the rows. Returning kept indices lets callers thin every aligned
array of a segment the same way.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Worker tasks get this module's code with the task, so the package need not
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEPT_SCHEMA = "id long, xs array<double>, ys array<double>, kept array<int>"


def kept_indices(xs: np.ndarray, ys: np.ndarray, tolerance: float) -> list[int]:
    """Ascending indices Douglas-Peucker keeps: the ends, and recursively the
    point farthest from the chord (distance to the segment, first on ties)
    while it is farther than ``tolerance``."""
    n = len(xs)
    if n <= 2:
        return list(range(n))
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[n - 1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j - i < 2:
            continue
        px, py = xs[i + 1:j], ys[i + 1:j]
        ax, ay, bx, by = xs[i], ys[i], xs[j], ys[j]
        vx, vy = bx - ax, by - ay
        l2 = vx * vx + vy * vy
        if l2 == 0:
            t = np.zeros_like(px)
        else:
            t = np.clip(((px - ax) * vx + (py - ay) * vy) / l2, 0.0, 1.0)
        d = np.hypot(px - (ax + t * vx), py - (ay + t * vy))
        k = int(np.argmax(d))
        if d[k] > tolerance:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return np.flatnonzero(keep).astype(int).tolist()


def simplify_lines(traj: DataFrame, tolerance: float = 0.001, id_col: str = "id",
                   line_col: str = "coordinates") -> DataFrame:
    """One row per line: ``kept`` indices and the thinned ``coordinates``."""
    lines = traj.select(F.col(id_col).alias("id"),
                        F.transform(line_col, lambda p: p["lon"]).alias("xs"),
                        F.transform(line_col, lambda p: p["lat"]).alias("ys"))

    def run(batches):
        for pdf in batches:
            pdf["kept"] = [kept_indices(np.asarray(x, dtype=float), np.asarray(y, dtype=float), tolerance)
                           if x is not None else None
                           for x, y in zip(pdf["xs"], pdf["ys"])]
            yield pdf

    kept = lines.mapInPandas(run, KEPT_SCHEMA)
    return kept.select(
        F.col("id").alias(id_col), "kept",
        F.transform("kept", lambda i: F.struct(F.get(F.col("xs"), i).alias("lon"),
                                               F.get(F.col("ys"), i).alias("lat"))).alias(line_col))
