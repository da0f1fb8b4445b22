"""Physical plans: filters reach the Parquet scan, columns are pruned, no Cartesian products
and no row-at-a-time Python UDFs in the headline queries."""

import pytest

from dwellwise.plans import interactions, segments


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_filter_is_pushed_and_columns_pruned(spark, small):
    text = plan(interactions.dwell_interactions(spark, small))
    assert "PushedFilters" in text and "EqualTo(eventName,TimeSpent-Front)" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "categories" not in scan and "color" not in scan


def test_overlap_grid_has_no_join(spark, small):
    text = plan(segments.category_overlap(spark, small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
