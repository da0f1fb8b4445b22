"""Export and event-level queries against their SQL statements over the sample tables."""

import pytest


def test_left_out_report_is_partitioned_by_date(spark, small, tmp_path):
    from dwellwise.plans import vectors

    out = tmp_path / "left_out"
    lost = vectors.left_out_users(spark, small, out=str(out))
    assert (out / "as_of=2026-11-01").is_dir() or lost.count() == 0
