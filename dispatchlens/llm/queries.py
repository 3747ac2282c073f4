"""Whole-table jobs over the corpus tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm import (
    decontamination,
    jaccard_join,
    kd_sharding,
    language_model,
    line_frequency,
    neighbour_classifier,
    packing,
    page_wrappers,
    quality_rules,
    secret_links,
)
from dispatchlens.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by quality rules whose accuracies are learned from their votes."""
    rated = quality_rules.rate_quality(_table(spark, tables_dir, "documents"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and of which."""
    found = decontamination.find_benchmark_hits(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    )
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, similar documents together, copies never apart."""
    found = kd_sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=8)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids, packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), ranks_file())


def ranks_file() -> str:
    """Vocabulary of the byte-level tokenizer, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their site repeats on a large share of its pages."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_frequency.drop_boilerplate_lines(docs)


#: Documents below this score are rejected.
MIN_QUALITY = 0.7


def held_out() -> Column:
    """The quarter of the documents whose labels are kept out of training, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame) -> neighbour_classifier.LabelledVectors:
    """Quality model of the labelled documents outside the held-out fold."""
    sample = neighbour_classifier.sample_labelled(docs, labels.where(~held_out()), "quality")
    return neighbour_classifier.fit(sample, "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of high quality, by its nearest labelled neighbours."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, tables_dir, "labels"))
    scored = neighbour_classifier.score_documents(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def likelihood_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a network trained on the whole corpus predicts each document's words."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.rate_likelihood(docs).drop("text")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page, found by its site's wrapper."""
    found = page_wrappers.extract_articles(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def secrets_in_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: those plain by themselves, and parts of credentials."""
    found = secret_links.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in secret_links.ALONE],
        F.sha2(secret_links.span_list(of_kinds(*secret_links.ALONE)), 256).alias("base_sha256"),
        secret_links.span_list(F.col("secrets")).alias("spans"),
    )
