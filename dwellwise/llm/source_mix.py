"""Mix sources to target weights by repeating and sampling whole documents.

A source that should contribute more than it has repeats its documents: everyone gets the same
whole number of copies for certain, and the remaining fraction is a sample of one more copy.
That sample is a Pareto order sample: a document's rank is the odds of a random number over the
odds of its inclusion probability, and the lowest ranks win. Inclusion is proportional to size
within a source's size class, samples have a fixed number of documents in each class, and a few
more documents per source, the next in rank, close what is missing to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_RANKED_TOGETHER = 200


def text_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words (null text: 0)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, cap: float = 3.0) -> DataFrame:
    """Words each source should give: ``weight`` shares of the total, at most ``cap`` times its size.

    ``sizes`` has source, source_size and weight. What a capped source can't give is shared by
    weight among the others. In order of size over weight, capped sources come first, so running
    sums give every level at which sharing could settle; the first that caps no further source is it.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    shares = sizes.withColumns({
        "given": F.coalesce(F.sum("source_size").over(before) * cap, F.lit(0.0)),
        "left": F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)),
        "all": F.sum("source_size").over(everyone),
    }).withColumn("level", (F.col("all") - F.col("given")) / F.col("left"))
    settled = F.min(F.when(F.col("level") * F.col("weight") <= F.col("source_size") * cap, F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(everyone)["level"]
    target = F.least(F.col("source_size") * F.lit(cap), F.col("weight") * F.coalesce(settled, F.lit(float("inf"))))
    return shares.select("source", "source_size", target.cast("double").alias("target"))


def ranked_weights(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words per source, with ``weights`` dealt in turn to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return documents.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", dealt)


def mix_sources(documents: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Add source_size, target and copies (0 or more) to ``documents``, which have doc_id, source and size.

    The random numbers hash the document id and ``seed``: a rerun takes the same documents. Rows
    that repeat a document share its random number. Documents without words get no extra copy.
    """
    share = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    docs = (
        documents.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumns({"whole": F.floor(share + 1e-12).cast("long"), "part": F.greatest(share - F.floor(share + 1e-12), F.lit(0.0)), "level": F.floor(F.log2(F.greatest("size", F.lit(1)).cast("double")) * 4).cast("int")})
    )
    classes = docs.groupBy("source", "level").agg(F.count("*").alias("members"), F.avg("size").alias("mean_size")).withColumnsRenamed({"source": "_source", "level": "_level"})
    odds = lambda p: p / (1 - p)
    chance = F.least(F.greatest(F.col("part") * F.col("size") / F.greatest("mean_size", F.lit(1.0)), F.lit(1e-9)), F.lit(1 - 1e-9))
    chance = F.when(F.col("part") > 0, chance).otherwise(0.5)  # nothing to draw: spread over all stretches
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    ranked = (
        docs.join(classes, F.col("source").eqNullSafe(F.col("_source")) & (F.col("level") == F.col("_level")))
        .drop("_source", "_level")
        .withColumn("rank", odds(random) / odds(chance))
        # the rank's share of its scale: a class is dealt into stretches of ranks, so that none is ordered in one task
        .withColumn("stretch", F.floor(F.col("rank") / (1 + F.col("rank")) * F.ceil(F.col("members") / _RANKED_TOGETHER)).cast("int"))
    )
    key = ["source", "level", "stretch"]
    stretches = ranked.groupBy(*key).agg(F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("source", "level").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = stretches.select(*(F.col(c).alias(f"_{c}") for c in key), earlier.alias("earlier"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("level") == F.col("_level")) & (F.col("stretch") == F.col("_stretch"))
    placed = ranked.join(offsets, same).drop("_source", "_level", "_stretch").withColumn("place", F.col("earlier") + F.row_number().over(Window.partitionBy(*key).orderBy("rank", "doc_id")))
    fixed = F.greatest(F.floor(F.col("part") * F.col("members")) - 1, F.lit(0))
    placed = placed.withColumns({"sampled": (F.col("place") <= fixed) & (F.col("size") > 0), "next": (F.col("place") > fixed) & (F.col("place") <= fixed + 4) & (F.col("size") > 0) & (F.col("part") > 0)})

    # At most four candidates a size class: taken from the largest down where they still fit.
    missing = F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("sampled").cast("long")))
    spare = F.sort_array(F.collect_list(F.when(F.col("next"), F.struct("size", F.col("place"), "level"))), asc=False)
    start = F.struct(F.col("missing").alias("left"), F.array().cast("array<struct<place:bigint,level:int>>").alias("taken"))
    half = lambda x, s: x["size"] <= s["left"] + F.lit(0.5)
    step = lambda s, x: F.struct(F.when(half(x, s), s["left"] - x["size"]).otherwise(s["left"]).alias("left"), F.when(half(x, s), F.concat(s["taken"], F.array(F.struct(x["place"].cast("long").alias("place"), x["level"].alias("level"))))).otherwise(s["taken"]).alias("taken"))
    fill = (
        placed.groupBy("source").agg(missing.alias("missing"), spare.alias("spare"))
        .select("source", F.explode(F.aggregate("spare", start, step)["taken"]).alias("t"))
        .select(F.col("source").alias("_source"), F.col("t.place").alias("_place"), F.col("t.level").alias("_level"), F.lit(1).alias("filled"))
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("level") == F.col("_level")) & (F.col("place") == F.col("_place"))
    copies = F.col("whole") + F.col("sampled").cast("long") + F.coalesce("filled", F.lit(0))
    return placed.join(fill, same, "left").select(*documents.columns, "source_size", "target", copies.alias("copies"))
