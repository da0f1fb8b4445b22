"""Queries that run the corpus operators over the tables ``documents`` and ``embeddings``.

Each takes a session and the folder of the tables and returns one row per document, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.llm import jaccard_join, language_model, license_scan, packing, quality_classifier, quality_rules, source_audit, source_mix, substring_dedup, token_files, toxicity, vector_dedup
from dwellwise.llm.components import stored
from dwellwise.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix in which the sources weigh 1, 2, 3 in turn."""
    sizes = stored(source_mix.text_sizes(_table(spark, root, "documents")), "sizes")
    targets = source_mix.source_targets(source_mix.ranked_weights(sizes))
    mixed = source_mix.mix_sources(sizes, targets)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts, distance from ordinary text, and whether each document is kept."""
    docs = _table(spark, root, "documents")
    return quality_rules.assess_documents(docs, quality_rules.corpus_references(docs))


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and say where each document lies."""
    folder = fresh_dir(spark, "token-files")
    manifest = token_files.write_token_files(_table(spark, root, "documents"), folder, _vocabulary("word_bpe_49k.json", tokenizer_dir), end_id=2, drops_space=True)
    return token_files.read_documents(manifest, folder)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir))


def _fold(folds: int = 5) -> Column:
    """A fixed fifth of the documents, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels").filter(_fold() != 0))
    return toxicity.score_toxicity(docs, model).withColumn("held_out", F.coalesce(_fold() == 0, F.lit(False))).select("doc_id", "held_out", "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more, whatever their labels."""
    return vector_dedup.link_vectors(_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to passages of 20 words that occur earlier, and a checksum of the rest."""
    cut = substring_dedup.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model trained on all but the held-out fifth."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold() == 1, F.lit(False))
    model = language_model.train(docs.filter(~held_out))
    scores = language_model.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_join.similar_documents(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document: which, where, and how much of each."""
    return license_scan.find_notices(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, root, "documents")
    model = quality_classifier.fit_quality(docs, _table(spark, root, "labels").filter(_fold() != 0))
    return quality_classifier.score_quality(docs, model).withColumn("held_out", F.coalesce(_fold() == 0, F.lit(False))).select("doc_id", "held_out", "score", "predicted")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words are from every other source of its language, and its most typical terms."""
    return source_audit.audit_sources(_table(spark, root, "documents"))
