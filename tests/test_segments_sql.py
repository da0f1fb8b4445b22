"""Segmentation queries against their SQL statements over the sample tables."""

import pytest

from dwellwise.plans import segments as q
from tests.support import assert_same

CASES = [
    (q.monthly_decile_panel, q.MONTHLY_DECILE_PANEL_SQL),
    (q.panel_stats, q.PANEL_STATS_SQL),
    (q.stability_labels, q.STABILITY_LABELS_SQL),
    (q.interest_documents, q.INTEREST_DOCUMENTS_SQL),
    (q.consistent_interests, q.CONSISTENT_INTERESTS_SQL),
    (q.category_groups, q.CATEGORY_GROUPS_SQL),
    (q.category_overlap, q.CATEGORY_OVERLAP_SQL),
    (q.overlap_regions, q.OVERLAP_REGIONS_SQL),
    (q.interest_breadth, q.INTEREST_BREADTH_SQL),
    (q.impute_group_mean, q.IMPUTE_GROUP_MEAN_SQL),
    (q.top_categories_per_user, q.TOP_CATEGORIES_PER_USER_SQL),
    (q.user_sample, q.USER_SAMPLE_SQL),
    (q.cohort_split, q.COHORT_SPLIT_SQL),
    (q.decile_drift, q.DECILE_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), medium, sql)


def test_segmentation_job_writes_every_stage(spark, small, tmp_path):
    counts = {r.table: r.rows for r in q.interest_segmentation(spark, small, out=str(tmp_path / "seg")).collect()}
    assert set(counts) == {"panel", "panel_stats", "labels", "documents_run", "all_negative"}
    assert counts["panel"] > 0 and counts["labels"] == counts["panel_stats"]
    assert counts["documents_run"] <= counts["labels"]
