"""Split points of a weighted key range, found by refining histograms.

Each pass sums the exact weight of the rows in equal cells of the key range and
looks closer only at the cells in which a wanted share ends. What reaches the
driver is one histogram of bounded size per pass, however many rows there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys are whole numbers from 0 up to this, exclusive.
KEY_BITS = 62
_CELL_BITS = 8


def split_points(rows: DataFrame, goals: list[float], tolerance: float) -> list[int]:
    """For each goal, the key below which rows weigh as much, within ``tolerance``.

    ``rows`` has long columns key (0 to 2**62 - 1) and weight. The search ends
    early where a cell holds one row, whose nearer edge is taken, or one key.
    Edges are multiples of large powers of two while the tolerance allows.
    """
    points: dict[float, int] = {}
    cells = {goal: (0, KEY_BITS, 0) for goal in goals}  # start, bits of its width, weight below
    while cells:
        wanted = sorted({(start, bits) for start, bits, _ in cells.values()})
        cell = reduce(lambda rest, c: F.when((F.col("key") >= c[0]) & (F.col("key") < c[0] + (1 << c[1])),
                                             F.shiftright("key", max(0, c[1] - _CELL_BITS))).otherwise(rest), wanted, F.lit(None).cast("long"))
        step = {c: max(0, c[1] - _CELL_BITS) for c in wanted}
        found = rows.groupBy(cell.alias("cell"), F.coalesce(*(F.when((F.col("key") >= s) & (F.col("key") < s + (1 << b)), F.lit(i))
                                                              for i, (s, b) in enumerate(wanted))).alias("part")).agg(
            F.sum("weight").alias("weight"), F.count("*").alias("rows")).where("part IS NOT NULL").collect()
        sums = {i: sorted((r["cell"], r["weight"], r["rows"]) for r in found if r["part"] == i) for i in range(len(wanted))}
        for goal, (start, bits, below) in list(cells.items()):
            narrow = step[(start, bits)]
            cells.pop(goal)
            points[goal] = start + (1 << bits)
            for at, weight, count in sums[wanted.index((start, bits))]:
                low, high = at << narrow, (at + 1) << narrow
                if below + weight < goal - tolerance:
                    below += weight
                    continue
                if abs(below + weight - goal) <= tolerance or abs(goal - below) <= tolerance or count == 1 or not narrow:
                    points[goal] = low if abs(goal - below) < abs(below + weight - goal) else high
                else:
                    cells[goal] = (low, narrow, below)
                break
    return [points[g] for g in goals]


def unit_key(*columns: str | Column) -> Column:
    """A hash of the columns as a key, spread evenly over the key range."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)
