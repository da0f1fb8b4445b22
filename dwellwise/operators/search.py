"""What users search for, and which articles answer it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwise.session import stored

PORTION = 50_000  # terms or titles that one task compares at a time


def normal_term(text: str) -> Column:
    """Lower case, trimmed, each run of white space as one blank; null when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " ")), F.lit(""))


def _matches(terms: pd.DataFrame, titles: pd.DataFrame) -> pd.DataFrame:
    """For a portion of the terms and one of the titles: the titles that hold all words of each term, and the newest of them."""
    titles = titles.sort_values("createdAt", ascending=False, na_position="last")  # so a match's first title is its newest
    places = pd.Series(np.repeat(np.arange(len(titles)), titles["words"].str.len()), dtype="int64")
    holds = {word: p.to_numpy() for word, p in places.groupby(np.concatenate([*titles["words"], []]))}
    flags = {}  # frequent words as one flag for each title
    for word, at in holds.items():
        if len(at) * 64 > len(titles):
            flags[word] = np.zeros(len(titles), bool)
            flags[word][at] = True
    created, found = titles["createdAt"].to_numpy(), []
    for term, wanted in zip(terms["id"], terms["wanted"]):
        if not all(word in holds for word in wanted):
            continue
        first, *others = sorted(wanted, key=lambda word: len(holds[word]))
        at = holds[first]
        for word in others:
            at = at[flags[word][at]] if word in flags else np.intersect1d(at, holds[word], assume_unique=True)
        if len(at):
            found.append((term, len(at), created[at[0]]))
    return pd.DataFrame(found, columns=["id", "articles", "newest"]).astype({"newest": "datetime64[ns]"})


def content_gaps(searches: DataFrame, content: DataFrame) -> DataFrame:
    """Per search term: searches, users, articles whose title holds all its words, and the newest of them.

    Terms and titles are dealt into portions of bounded size. Each pair of portions is compared in one
    task by lists of the titles that hold a word, so no row is made for a term and a title that share words.
    """
    terms = searches.withColumn("term", normal_term("searchTerm")).filter("term is not null")
    asked = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("deviceId").alias("users"))
    asked = stored(asked.withColumn("wanted", F.array_sort(F.array_distinct(F.split("term", " ")))), "search-terms")
    titles = content.filter(~F.coalesce("deleted", F.lit(False))).select("createdAt", F.array_distinct(F.split(normal_term("title"), " ")).alias("words"))
    titles = stored(titles.filter("words is not null"), "titles")
    # Terms with the same words in another order have the same articles.
    wanted = stored(asked.select("wanted").distinct().withColumn("id", F.monotonically_increasing_id()), "wanted-words")
    n_terms = max(wanted.sparkSession.sparkContext.defaultParallelism, -(-wanted.count() // PORTION))
    n_titles = -(-titles.count() // PORTION) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.floor(F.rand(1) * n).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = dealt(wanted, "term_part", n_terms, "title_part", n_titles).groupBy("term_part", "title_part")
    right = dealt(titles, "title_part", n_titles, "term_part", n_terms).groupBy("term_part", "title_part")
    found = left.cogroup(right).applyInPandas(_matches, "id long, articles long, newest timestamp")
    found = found.groupBy("id").agg(F.sum("articles").alias("articles"), F.max("newest").alias("newest")).join(wanted, "id")
    return asked.join(found, "wanted", "left").select("term", "searches", "users", F.coalesce("articles", F.lit(0)).alias("articles"), "newest")
