"""From raw documents to packed training sequences, one written table after each stage.

Each stage takes the documents that the stage before kept and returns those it keeps, with the
columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm import decontamination, jaccard_join, line_frequency, neighbour_classifier, packing, queries
from dispatchlens.llm.texts import keeping_columns
from dispatchlens.llm.turns import WORD
from dispatchlens.operators.storage import stored
from dispatchlens.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose nearest labelled neighbours are of low quality."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = queries.fit_quality(docs, labels)
    return keeping_columns(
        docs, ["score"],
        lambda own: neighbour_classifier.score_documents(own, model).where(F.col("score") >= queries.MIN_QUALITY),
    )


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats, and documents without a word left."""
    def clean(own: DataFrame) -> DataFrame:
        cleaned = line_frequency.drop_boilerplate_lines(own)
        changed = F.when(F.col("n_dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
        return cleaned.where(F.col("text").rlike(WORD)).withColumn("n_chars", changed)

    return keeping_columns(docs, ["n_dropped_lines"], clean)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, queries.ranks_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_site_boilerplate),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
