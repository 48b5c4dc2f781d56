"""The archive of landing files after one and after many runs."""

from __future__ import annotations

from snapwright.sources import archive
from snapwright.sources.tables import event_files


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_empty_run(spark, small_dir, scratch):
    archive.archive_files(spark, event_files(spark, small_dir).limit(0), scratch)
    assert archive.archived_files(spark, scratch).isEmpty()
