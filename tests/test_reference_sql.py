"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from seatrack.plans import  ingest, reports, storage
from tests.helpers import assert_same_rows


def test_table_stats_row_counts(spark, sf_small):
    from tests.helpers import duck_rows
    got = {r["table_name"]: r["row_count"] for r in storage.run_table_stats(spark, sf_small).collect()}
    _, rows = duck_rows(storage.TABLE_ROW_COUNTS_SQL, sf_small)
    assert got == dict(rows)
    sizes = [r["total_bytes"] for r in storage.run_table_stats(spark, sf_small).collect()]
    assert sizes == sorted(sizes, reverse=True)


def test_voyage_views(spark, sf_small):
    got = reports.run_voyage_views_sql(spark, sf_small)
    assert_same_rows(got.drop("status_by_speed", "status_by_report"), reports.VOYAGE_VIEWS_SQL, sf_small)
    from seatrack.functions.status import status_by_report, status_by_speed
    status = [f(got["reported"], got["speed_over_ground"]) for f in (status_by_speed, status_by_report)]
    assert got.where((got["status_by_speed"] != status[0]) | (got["status_by_report"] != status[1])).count() == 0


def test_delivery_report_adds_up(spark, sf_small):
    rows = reports.run_delivery_report(spark, sf_small).collect()
    kept = {r[0]: r[1] for r in ingest.run_clean_reports(spark, sf_small).groupBy("source_file").count().collect()}
    assert {r.source_file: r.kept_lines for r in rows if r.kept_lines} == kept
    assert all(r.lines == r.repeated_lines + r.incomplete_lines + r.unparsable_lines + r.kept_lines for r in rows)
    assert all((r.first_dt is None) == (r.kept_lines == 0) and (r.month != "Unknown" or not r.kept_lines) for r in rows)
