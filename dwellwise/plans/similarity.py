"""Item similarity, pending embeddings, whitening, text embedding and PCA queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.operators import embeddings as emb
from dwellwise.operators import interactions as inter
from dwellwise.operators import similarity as sim
from dwellwise.plans.interactions import RAW_VIEW_INTERACTIONS_SQL, dwell_interactions_sql
from dwellwise.plans.vectors import VALID_ITEM_VECTORS_SQL, VECTOR_DIM, item_vectors
from dwellwise.session import fresh_dir
from dwellwise.sources import raw_logs, sinks
from dwellwise.sources.tables import read_table

BEGIN, END = "2026-10-25 00:00:00", "2026-11-01 00:00:00"
DWELL_BEGIN, DWELL_END = "2026-10-25", "2026-10-31"
AS_OF = "2026-11-01 00:00:00"
WHITENING_K = 16


def _items(spark: SparkSession, root: str, begin: str = BEGIN, end: str = END) -> DataFrame:
    eligible = sim.eligible_items(read_table(spark, root, "content"), begin, end)
    vectors = item_vectors(spark, root).select(F.col("hid").alias("hashId"), "vector")
    return eligible.join(vectors, "hashId")


def eligible_items(spark: SparkSession, root: str, begin: str = BEGIN, end: str = END,
                   language: str = "english", country: str = "IN") -> DataFrame:
    """Root ids of items published in the window, in the language, first published in the country."""
    return sim.eligible_items(read_table(spark, root, "content"), begin, end, language, country)


def item_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every ordered pair of eligible items with vectors."""
    return sim.item_cosine(_items(spark, root))


def _window_mean_dwell(spark: SparkSession, root: str) -> DataFrame:
    history = inter.dwell_interactions(read_table(spark, root, "front_events"), DWELL_BEGIN, DWELL_END)
    lines = read_table(spark, root, "raw_lines").filter(F.col("stream") == "views")
    parsed = raw_logs.parse_view_lines(lines)
    raw_logs.bad_line_count(parsed)
    live = raw_logs.view_records(parsed).groupBy("deviceId", "hashId").agg(F.max("timeSpent").cast("double").alias("overallTimeSpent"))
    return sim.plain_mean_dwell(history.unionByName(live))


def item_similarity_scores(spark: SparkSession, root: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Daily job: row-normalised cosine times the target's mean dwell for every ordered pair,
    published as one document per source item. Returns the pair scores (ids as root + '-1')."""
    scores = sim.dwell_weighted_scores(_items(spark, root), _window_mean_dwell(spark, root))
    path = fresh_dir(spark, "similarity_scores")
    scores.write.mode("overwrite").parquet(path)
    scores = spark.read.parquet(path)
    sinks.publish(spark, sim.similarity_documents(scores, as_of), store or fresh_dir(spark, "similarity_store"))
    return scores.select(F.concat("src", F.lit("-1")).alias("src"), F.concat("dst", F.lit("-1")).alias("dst"), "score")


def pending_embedding_items(spark: SparkSession, root: str) -> DataFrame:
    """Eligible items with no stored vector yet, with the text to embed."""
    content = read_table(spark, root, "content")
    return sim.pending_items(content, sim.eligible_rows(content, BEGIN, END), read_table(spark, root, "item_vectors"))


def _fit(spark: SparkSession, root: str, k: int) -> dict:
    return emb.fit_whitening(item_vectors(spark, root), k, VECTOR_DIM)


def whitening_fit(spark: SparkSession, root: str, k: int = WHITENING_K, out: str | None = None) -> DataFrame:
    """Whitening transform of the item vectors (mean, eigenvalues, leading k kernel columns), saved."""
    frame = emb.whitening_frame(spark, _fit(spark, root, k))
    out = out or fresh_dir(spark, "whitening")
    frame.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def whitened_item_vectors(spark: SparkSession, root: str, k: int = WHITENING_K) -> DataFrame:
    """Item vectors centred, projected by the fitted kernel and scaled to unit length."""
    return emb.apply_whitening(item_vectors(spark, root).select("hid", "vector"), _fit(spark, root, k))


def text_embeddings(spark: SparkSession, root: str, pooling: str = "mean", encoder=None) -> DataFrame:
    """Pending item texts encoded in batches by ``encoder`` (a hashing encoder by default) with mean pooling."""
    return emb.embed_texts(pending_embedding_items(spark, root), encoder or emb.hashing_encoder(VECTOR_DIM), pooling)


def embedding_refresh(spark: SparkSession, root: str, embed_date: str = "2026-11-01", store: str | None = None,
                      transform: str | None = None, k: int = WHITENING_K, encoder=None) -> DataFrame:
    """Incremental job: embed pending items that ``store`` lacks, whiten with the saved transform
    (fitted and saved on first use) and append them to the store under their embed date."""
    transform = transform or fresh_dir(spark, "whitening")
    if not sinks.path_exists(spark, transform):
        emb.whitening_frame(spark, _fit(spark, root, k)).write.mode("errorifexists").parquet(transform)
    model = emb.load_whitening(spark.read.parquet(transform))
    store = store or fresh_dir(spark, "vector_store")
    encoded = text_embeddings(spark, root, encoder=encoder).withColumnRenamed("hashId", "hid")
    if sinks.path_exists(spark, store):
        encoded = encoded.join(spark.read.parquet(store).select("hid").distinct(), "hid", "left_anti")
    whitened = emb.apply_whitening(encoded, model).withColumn("embed_date", F.lit(embed_date).cast("date"))
    whitened.write.mode("append").partitionBy("embed_date").parquet(store)
    return spark.read.schema(whitened.schema).parquet(store).filter(F.col("embed_date") == F.lit(embed_date).cast("date"))


def item_vector_pca(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Item vectors projected onto their first k principal components."""
    return emb.pca_vectors(item_vectors(spark, root).select("hid", "vector"), min(k, VECTOR_DIM))


# SQL statements of the same results.

ELIGIBLE_ROWS_SQL = f"""
SELECT * FROM content
WHERE createdAt > TIMESTAMPTZ '{BEGIN}+00' AND createdAt < TIMESTAMPTZ '{END}+00'
  AND newsLanguage = 'english' AND publishGroupList[1].countryCode = 'IN'
"""

ELIGIBLE_ITEMS_SQL = f"SELECT DISTINCT split_part(_id, '-', 1) AS hashId FROM ({ELIGIBLE_ROWS_SQL}) r"

ITEM_COSINE_SQL = f"""
WITH v AS ({VALID_ITEM_VECTORS_SQL}),
i AS (SELECT e.hashId, v.vector, sqrt(list_dot_product(v.vector, v.vector)) AS nrm
      FROM ({ELIGIBLE_ITEMS_SQL}) e JOIN v ON v.hid = e.hashId)
SELECT a.hashId AS src, b.hashId AS dst,
       CASE WHEN a.nrm > 0 AND b.nrm > 0 THEN list_dot_product(a.vector, b.vector) / (a.nrm * b.nrm) END AS cosine
FROM i a, i b
"""

ITEM_SIMILARITY_SCORES_SQL = f"""
WITH c AS ({ITEM_COSINE_SQL}),
r AS (SELECT src, sum(cosine) AS r FROM c GROUP BY 1),
d AS (
  SELECT hashId, overallTimeSpent FROM ({dwell_interactions_sql(DWELL_BEGIN, DWELL_END)}) h
  UNION ALL
  SELECT hashId, CAST(timeSpent AS DOUBLE) FROM ({RAW_VIEW_INTERACTIONS_SQL}) l
),
m AS (SELECT hashId, avg(overallTimeSpent) AS md FROM d WHERE overallTimeSpent < 100 GROUP BY 1)
SELECT c.src || '-1' AS src, c.dst || '-1' AS dst,
       CASE WHEN r.r <> 0 THEN c.cosine / r.r * coalesce(m.md, 1.0) END AS score
FROM c JOIN r USING (src) LEFT JOIN m ON m.hashId = c.dst
"""

PENDING_EMBEDDING_ITEMS_SQL = f"""
WITH r AS ({ELIGIBLE_ROWS_SQL}),
k AS (
  SELECT split_part(_id, '-', 1) AS hashId, title, content,
         row_number() OVER (PARTITION BY split_part(_id, '-', 1) ORDER BY _id) AS rn
  FROM r WHERE split_part(_id, '-', 1) NOT IN (SELECT DISTINCT hid FROM item_vectors)
)
SELECT hashId, coalesce(title, '') || '.' || coalesce(content, '') AS text FROM k WHERE rn = 1
"""
