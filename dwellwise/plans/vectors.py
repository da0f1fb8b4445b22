"""Queries and jobs over item and user vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import shift_day
from dwellwise.operators import interactions as inter
from dwellwise.operators import vectors as vec
from dwellwise.plans.interactions import CLEAN_VIEW_EVENTS_SQL, engaged_views_sql
from dwellwise.sources.tables import read_table
from dwellwise.session import fresh_dir, stored

log = logging.getLogger(__name__)

VECTOR_DIM = 50
DEFAULT_ANCHOR = "2026-10-31"
WINDOW_DAYS = 41


def item_vectors(spark: SparkSession, root: str, report: bool = False) -> DataFrame:
    """The clean vector per root item; with ``report``, logs and stores the rejected count."""
    best, rejected = vec.valid_item_vectors(read_table(spark, root, "item_vectors"))
    if report:
        n = rejected.count()
        log.warning("rejected %d item-vector rows holding null or NaN elements", n)
        spark.createDataFrame([(n,)], "rejected_rows long").coalesce(1).write.mode("overwrite").json(
            fresh_dir(spark, "item_vectors_rejected")
        )
    return best


def valid_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One clean vector per root item from the wide table; invalid rows are counted and dropped."""
    return item_vectors(spark, root, report=True)


def window_for(anchor: str, days: int = WINDOW_DAYS) -> tuple[str, str]:
    return shift_day(anchor, -(days - 1)), anchor


def idf_vectors_for(spark: SparkSession, root: str, begin: str, end: str, items: DataFrame | None = None) -> DataFrame:
    """IDF-weighted mean user vectors from engaged views with event_date in [begin, end]."""
    pairs = inter.dwell_interactions(read_table(spark, root, "front_events"), begin, end)
    engaged = stored(inter.engaged_views(pairs), "engaged-views")
    idf = inter.item_idf(engaged)
    items = items if items is not None else item_vectors(spark, root)
    return vec.idf_user_vectors(engaged, idf, items, VECTOR_DIM)


def idf_user_vectors(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Per user, the mean IDF-weighted vector of items engaged with in the 41 days to ``anchor``."""
    begin, end = window_for(anchor)
    return idf_vectors_for(spark, root, begin, end)


def idf_user_vector_backtest(spark: SparkSession, root: str, anchors: list[str], out: str) -> list[str]:
    """Write the user vectors of each anchor date to ``out/<anchor>``, overwriting that folder."""
    items = item_vectors(spark, root)
    written = []
    for anchor in anchors:
        begin, end = window_for(anchor)
        path = f"{out.rstrip('/')}/{anchor}"
        idf_vectors_for(spark, root, begin, end, items).write.mode("overwrite").parquet(path)
        written.append(path)
    return written


def decayed_user_vectors(spark: SparkSession, root: str) -> DataFrame:
    """User vectors weighted by dwell deviation from the user's median and ten-day recency decay."""
    clean = inter.clean_view_events(read_table(spark, root, "front_events"))
    return vec.decayed_user_vectors(clean, item_vectors(spark, root))


def user_item_dot_scores(spark: SparkSession, root: str) -> DataFrame:
    """Dot product of user and item vectors for labelled pairs, with the item's squared norm."""
    levels = read_table(spark, root, "levels")
    pairs = levels.select(F.col("deviceid").alias("deviceId"), F.substring_index("hashid", "-", 1).alias("hashId")).distinct()
    return vec.dot_scores(pairs, idf_user_vectors(spark, root), item_vectors(spark, root))


def left_out_users(spark: SparkSession, root: str, as_of: str = "2026-11-01", out: str | None = None) -> DataFrame:
    """Labelled users lost for lack of a user vector, stamped with ``as_of``; appended to a CSV report."""
    base = read_table(spark, root, "levels").select("deviceid").distinct()
    kept = idf_user_vectors(spark, root).select(F.col("deviceId").alias("deviceid"))
    lost = base.join(kept, "deviceid", "left_anti").withColumn("as_of", F.lit(as_of).cast("date"))
    out = out or fresh_dir(spark, "left_out_users")
    lost.write.mode("append").partitionBy("as_of").option("header", True).csv(out)
    return lost


_VECTOR_LIST = ", ".join(f"e{i}" for i in range(VECTOR_DIM))

VALID_ITEM_VECTORS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM item_vectors),
v AS (SELECT hid, embed_date, [{_VECTOR_LIST}]::DOUBLE[] AS vector FROM d),
ok AS (SELECT * FROM v WHERE len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY hid ORDER BY embed_date DESC, vector ASC) AS rn FROM ok)
SELECT hid, embed_date, vector FROM r WHERE rn = 1
"""


def idf_user_vectors_sql(begin: str, end: str) -> str:
    return f"""
WITH e AS ({engaged_views_sql(begin, end)}),
n AS (SELECT count(DISTINCT hashId) AS n FROM e),
idf AS (SELECT hashId, ln(any_value(n.n) / count(DISTINCT deviceId)) AS idf FROM e, n GROUP BY hashId),
v AS ({VALID_ITEM_VECTORS_SQL}),
j AS (SELECT e.deviceId, idf.idf, v.vector FROM e JOIN idf USING (hashId) JOIN v ON v.hid = e.hashId),
x AS (SELECT deviceId, idf, unnest(range(1, len(vector) + 1)) AS pos, unnest(vector) AS x FROM j),
a AS (SELECT deviceId, pos, avg(idf * x) AS m FROM x GROUP BY 1, 2),
u AS (SELECT deviceId, list(m ORDER BY pos) AS vec FROM a GROUP BY 1)
SELECT d.deviceId, coalesce(u.vec, list_transform(range({VECTOR_DIM}), lambda i: NULL::DOUBLE)) AS topic_avg_embedding
FROM (SELECT DISTINCT deviceId FROM e) d LEFT JOIN u USING (deviceId)
"""


IDF_USER_VECTORS_SQL = idf_user_vectors_sql(*window_for(DEFAULT_ANCHOR))

DECAYED_USER_VECTORS_SQL = f"""
WITH c AS ({CLEAN_VIEW_EVENTS_SQL}),
p AS (
  SELECT deviceId, split_part(hashId, '-', 1) AS hashId, max(overallTimeSpent) AS dwell,
         max(CASE WHEN eventTimestamp < 15000000000 THEN eventTimestamp * 1000 ELSE eventTimestamp END) AS t
  FROM c GROUP BY 1, 2
),
m AS (SELECT deviceId, median(dwell) AS med FROM p GROUP BY 1),
tm AS (SELECT max(t) AS tmax FROM p),
w AS (SELECT p.deviceId, p.hashId, (dwell - med) * exp(-(tmax - t) / 864000000.0) AS w FROM p JOIN m USING (deviceId), tm),
v AS ({VALID_ITEM_VECTORS_SQL}),
x AS (SELECT w.deviceId, w.w, v.vector FROM w JOIN v ON v.hid = w.hashId),
e AS (SELECT deviceId, w, unnest(range(1, len(vector) + 1)) AS pos, unnest(vector) AS x FROM x),
s AS (SELECT deviceId, pos, sum(w * x) AS sx FROM e GROUP BY 1, 2),
tw AS (SELECT deviceId, sum(w) AS sw FROM x GROUP BY 1)
SELECT deviceId, CASE WHEN any_value(sw) <> 0 THEN list(sx / sw ORDER BY pos) END AS vector
FROM s JOIN tw USING (deviceId) GROUP BY deviceId
"""

USER_ITEM_DOT_SCORES_SQL = f"""
WITH p AS (SELECT DISTINCT deviceid AS deviceId, split_part(hashid, '-', 1) AS hashId FROM levels),
u AS ({IDF_USER_VECTORS_SQL}),
v AS ({VALID_ITEM_VECTORS_SQL})
SELECT p.deviceId, p.hashId,
       list_sum(list_transform(range(1, len(v.vector) + 1), lambda k: u.topic_avg_embedding[k] * v.vector[k])) AS dot,
       list_sum(list_transform(v.vector, lambda x: x * x)) AS item_sq_norm
FROM p JOIN u USING (deviceId) JOIN v ON v.hid = p.hashId
WHERE len(list_filter(u.topic_avg_embedding, lambda x: x IS NULL)) = 0
"""

LEFT_OUT_USERS_SQL = f"""
WITH u AS ({IDF_USER_VECTORS_SQL})
SELECT DISTINCT deviceid, DATE '2026-11-01' AS as_of FROM levels
WHERE deviceid NOT IN (SELECT deviceId FROM u)
"""
