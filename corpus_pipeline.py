"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder of the tables. All
but the last return the columns of ``documents``. ``run`` writes every result to the shared folder
and reads it back, so a stage never computes an earlier one again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.llm import jaccard_join, packing, quality_rules, source_mix, substring_dedup
from dwellwise.llm.components import stored


def drop_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality rules reject, those without text among them. Repeated rows stay."""
    return quality_rules.keep_ordinary(docs, quality_rules.corpus_references(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows with one id, one stays. Texts without words, and rows without an id, have no duplicates.
    """
    groups = stored(jaccard_join.similar_documents(docs), "groups")
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document has; documents with nothing else in them go.

    ``n_chars`` follows the text, if there is such a column. Null and empty texts stay as they are.
    """
    cut = substring_dedup.remove_repeats(docs).filter("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 1, 2, 3 in turn; a copy is a row of its own.

    Documents without words get no extra copy.
    """
    sizes = stored(source_mix.text_sizes(docs), "sizes")
    mixed = source_mix.mix_sources(sizes, source_mix.source_targets(source_mix.ranked_weights(sizes)))
    copies = mixed.filter("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    both = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return both.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_junk),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
