"""Area, gate and speed searches over stored segments and points.

A search first prunes by month (a partition filter on ``year_month``) and by
bounds (plain column comparisons, pushed to the Parquet scan when the table
stores bounds columns), and only then runs the exact edge test on the rows
that remain. Rows come back whole and unclipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.geometry import line_bounds, line_meets_box

BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]


def scan_months(traj: DataFrame, months: Iterable[str] | None) -> DataFrame:
    """Rows of the listed months; the list is a set and unknown months are empty."""
    if months is None:
        return traj
    wanted = sorted(set(months))
    return traj.where(F.col("year_month").isin(wanted))


def with_bounds(traj: DataFrame, line_col: str = "coordinates") -> DataFrame:
    """Add bounds columns computed from the line when the table lacks them."""
    if all(c in traj.columns for c in BOUNDS):
        return traj
    return traj.withColumns(dict(zip(BOUNDS, line_bounds(F.col(line_col)))))


def _bounds_overlap(box) -> F.Column:
    x0, y0, x1, y1 = box
    return ((F.col("min_lon") <= x1) & (F.col("max_lon") >= x0)
            & (F.col("min_lat") <= y1) & (F.col("max_lat") >= y0))


def trajectories_in_bbox(traj: DataFrame, box: tuple[float, float, float, float],
                         months: Iterable[str] | None = None, line_col: str = "coordinates") -> DataFrame:
    """Segments whose line meets the closed box ``(min_lon, min_lat, max_lon, max_lat)``.

    The box may have zero height or width, in which case it is a gate line.
    """
    x0, y0, x1, y1 = box
    stored_bounds = all(c in traj.columns for c in BOUNDS)
    rows = scan_months(traj, months)
    if stored_bounds:
        rows = rows.where(_bounds_overlap(box))
    else:
        rows = with_bounds(rows, line_col).where(_bounds_overlap(box))
    rows = rows.where(line_meets_box(F.col(line_col), x0, y0, x1, y1))
    return rows if stored_bounds else rows.drop(*BOUNDS)


def reaches_speed(speed: float, col: str = "speed_over_ground") -> F.Column:
    """Some non-null speed element is at least ``speed``."""
    return F.coalesce(F.exists(F.col(col), lambda s: s >= speed), F.lit(False))


def never_below(speed: float, col: str = "speed_over_ground") -> F.Column:
    """No non-null speed element is below ``speed`` (an empty or null array passes)."""
    return ~F.coalesce(F.exists(F.col(col), lambda s: s < speed), F.lit(False))


def trajectories_any_speed(traj: DataFrame, box, months, speed: float) -> DataFrame:
    """Box search, keeping segments that reach ``speed`` anywhere along them."""
    return trajectories_in_bbox(traj.where(reaches_speed(speed)), box, months)


def trajectories_min_speed(traj: DataFrame, box, months, min_speed: float) -> DataFrame:
    """Box search, keeping segments never reported below ``min_speed``."""
    return trajectories_in_bbox(traj.where(never_below(min_speed)), box, months)


def points_in_bbox(points: DataFrame, box: tuple[float, float, float, float],
                   lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Points inside or on the edge of the box; both filters reach the scan."""
    x0, y0, x1, y1 = box
    return points.where(F.col(lon).between(x0, x1) & F.col(lat).between(y0, y1))
