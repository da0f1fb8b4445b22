"""All pipeline stages and the corpus queries on small made-up documents."""

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from dwellwise.llm import queries

STEMS = "river stone garden window morning letter bridge forest small under with the and of a to in is that was".split()


def documents(rng, n):
    # made-up prose; every tenth document copies an earlier one, every ninth quotes one passage
    quote, out = " ".join(rng.choice(STEMS, 60)), []
    for i in range(n):
        text = "\n".join(" ".join(rng.choice(STEMS, 12)) + "." for _ in range(8))
        if i % 10 == 9:
            text = out[i - 5][1]
        elif i % 9 == 5:
            text += "\n" + quote
        out.append((i, text, "en", f"s{i % 3}", "x", 1))
    return out + [(n, "### $$$ " * 50, "en", "s0", "x", 1), (n + 1, None, "en", "s1", "x", 1), (n + 2, "", None, None, "x", 1), out[3], out[3], (None, out[7][1] + " more", "en", "s1", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(np.random.default_rng(4), 120), "doc_id long, text string, lang string, source string, _id string, copies int").repartition(3)


def test_stages_hand_on_all_columns(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, ""), "stage")
        assert kept.columns == docs.columns, name
        ids = [r.doc_id for r in kept.collect()]
        assert set(ids) >= {0, 1, 2, 3} or name == "source mix"
        if name == "quality rules":
            assert not set(ids) & {120, 121, 122} and ids.count(3) == 3
        if name == "near-duplicates":
            assert ids.count(3) == 1 and not {9, 19, 29} & set(ids)
    packed = corpus_pipeline.pack(spark, kept, "").toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024 and len(packed) >= kept.count()


def test_pipeline_reads_the_table(spark, tmp_path, docs):
    docs.filter("doc_id < 40").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 20


def test_verdicts_do_not_depend_on_partitions(spark, docs):
    from dwellwise.llm.quality_rules import assess_documents, corpus_references

    def verdicts(parts):
        rows = docs.repartition(parts)
        return sorted((str(tuple(r)) for r in assess_documents(rows, corpus_references(rows)).collect()))

    assert verdicts(1) == verdicts(40)


def test_queries_hold_out_their_folds(spark, tmp_path, docs):
    docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, i % 3 == 0) for i in range(120)], "doc_id long, quality int, toxic boolean").selectExpr("doc_id", "quality", "int(toxic) toxic").write.parquet(str(tmp_path / "labels.parquet"))
    for query, left in ((queries.quality_scores, 0), (queries.toxicity_scores, 0), (queries.language_model_scores, 1)):
        rows = query(spark, str(tmp_path)).collect()
        assert len(rows) == 123 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == left) for r in rows)
    mixed = queries.source_mixture(spark, str(tmp_path)).collect()
    assert len(mixed) == 123 and all(r.taken <= 3 * r.size for r in mixed)
    assert os.environ["TOKENIZER_DIR"] and queries.token_file_index(spark, str(tmp_path)).count() == 123
