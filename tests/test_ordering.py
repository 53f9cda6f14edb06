"""Queries whose order is part of the result."""

from helpers import rows_of
from vetload.jobs import pipeline_jobs, snapshot_jobs, source_jobs


def test_monthly_count_ordered_by_year_month_centre(spark, small_dir):
    rows = rows_of(snapshot_jobs.snapshot_sorted_monthly_count(spark, small_dir))
    keys = [(r[1], r[2], r[0]) for r in rows]
    assert keys == sorted(keys)
    assert len(set(keys)) == len(keys)


def test_stays_newest_first_nulls_last(spark, odd_dir):
    rows = rows_of(source_jobs.stays_newest_first(spark, odd_dir))
    dates = [r[2] for r in rows]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True)
    assert all(d is None for d in dates[len(present):])
    out = rows_of(pipeline_jobs.hospital_stays(spark, odd_dir))
    present = [r[1] for r in out if r[1] is not None]
    assert present == sorted(present, reverse=True)


def test_class_distribution_largest_first(spark, small_dir):
    counts = [r[1] for r in rows_of(snapshot_jobs.snapshot_class_distribution(spark, small_dir))]
    assert counts == sorted(counts, reverse=True)


def test_distinct_classes_in_binary_order(spark, small_dir):
    labels = [r[0] for r in rows_of(snapshot_jobs.snapshot_distinct_classes(spark, small_dir))]
    assert labels == sorted(labels, key=lambda s: s.encode("utf-8"))


def test_first_creation_times_in_id_order(spark, small_dir):
    rows = rows_of(source_jobs.first_creation_times(spark, small_dir))
    assert len(rows) == 5 and [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert all(r[1] is not None for r in rows)


def test_matrix_columns_in_time_order(spark, small_dir):
    m = snapshot_jobs.snapshot_sorted_hours_matrix(spark, small_dir)
    assert m.columns[0] == "Centro"
    assert m.columns[1:] == sorted(m.columns[1:])
    centres = [r[0] for r in m.select("Centro").collect()]
    assert centres == sorted(centres)
