"""Articles that answer a search."""

import datetime as dt
import itertools

from dwellwise.operators import search


def test_articles_are_counted_over_many_portions(spark, monkeypatch):
    monkeypatch.setattr(search, "PORTION", 7)
    words = ["rail", "fare", "city", "heat", "vote"]
    subsets = [c for n in (1, 2, 3) for c in itertools.combinations(words, n)]
    day = dt.datetime(2026, 1, 1)
    titles = [(" ".join(reversed(s)).upper(), day + dt.timedelta(days=k) if k % 4 else None, None) for k, s in enumerate(subsets * 2)]
    content = spark.createDataFrame([*titles, ("rail", day, True), (None, day, None)], "title string, createdAt timestamp, deleted boolean")
    terms = [" ".join(s) for s in subsets] + ["fare  rail", "rail rail", "railway"]
    searches = spark.createDataFrame([(t, "u") for t in terms], "searchTerm string, deviceId string")
    got = {r.term: (r.articles, r.newest) for r in search.content_gaps(searches, content).collect()}
    assert len(got) == len(terms)
    for term, (articles, newest) in got.items():
        found = [at for title, at, _ in titles if set(term.split()) <= set(title.lower().split())]
        assert (articles, newest) == (len(found), max((at for at in found if at), default=None)), term


def test_searches_without_any_article(spark):
    searches = spark.createDataFrame([("Rail", "u")], "searchTerm string, deviceId string")
    content = spark.createDataFrame([], "title string, createdAt timestamp, deleted boolean")
    assert [tuple(r) for r in search.content_gaps(searches, content).collect()] == [("rail", 1, 1, 0, None)]
