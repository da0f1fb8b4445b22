"""Interaction queries against their SQL statements over the sample tables."""

import pytest

from dwellwise.plans import interactions as q
from tests.support import assert_same

CASES = [
    (q.dwell_interactions, q.DWELL_INTERACTIONS_SQL),
    (q.clean_view_events, q.CLEAN_VIEW_EVENTS_SQL),
    (q.interaction_detail, q.INTERACTION_DETAIL_SQL),
    (q.notification_interactions, q.NOTIFICATION_INTERACTIONS_SQL),
    (q.item_popularity, q.ITEM_POPULARITY_SQL),
    (q.engaged_views, q.ENGAGED_VIEWS_SQL),
    (q.item_idf, q.ITEM_IDF_SQL),
    (q.active_users, q.ACTIVE_USERS_SQL),
    (q.user_item_activity, q.USER_ITEM_ACTIVITY_SQL),
    (q.raw_view_interactions, q.RAW_VIEW_INTERACTIONS_SQL),
    (q.raw_notification_interactions, q.RAW_NOTIFICATION_INTERACTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), medium, sql)
