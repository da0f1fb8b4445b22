"""Affinity queries against their SQL statements over the sample tables."""

import pytest

from dwellwise.plans import affinity as q
from tests.support import assert_same

CASES = [
    (q.category_cleaning, q.CATEGORY_CLEANING_SQL),
    (q.category_totals, q.CATEGORY_TOTALS_SQL),
    (q.days_active, q.DAYS_ACTIVE_SQL),
    (q.engagement_ratios, q.ENGAGEMENT_RATIOS_SQL),
    (q.modal_relevancy_colour, q.MODAL_RELEVANCY_COLOUR_SQL),
    (q.category_profile, q.CATEGORY_PROFILE_SQL),
    (q.session_positions, q.SESSION_POSITIONS_SQL),
    (q.depth_band_scores, q.DEPTH_BAND_SCORES_SQL),
    (q.composite_scores, q.COMPOSITE_SCORES_SQL),
    (q.affinity_deciles, q.AFFINITY_DECILES_SQL),
    (q.like_counts, q.LIKE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), medium, sql)
