"""Vector queries against their SQL statements over the sample tables."""

import pytest

from dwellwise.plans import vectors as q
from tests.support import assert_same

CASES = [
    (q.valid_item_vectors, q.VALID_ITEM_VECTORS_SQL),
    (q.idf_user_vectors, q.IDF_USER_VECTORS_SQL),
    (q.decayed_user_vectors, q.DECAYED_USER_VECTORS_SQL),
    (q.user_item_dot_scores, q.USER_ITEM_DOT_SCORES_SQL),
    (q.left_out_users, q.LEFT_OUT_USERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), medium, sql)
