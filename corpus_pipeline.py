"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept, as a DataFrame read
from Parquet, and returns those it keeps, with the columns of the documents
table. The last stage returns pieces placed in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm import lines, mixing, packing, queries, simhash, toxicity
from litlake.session import checkpoint_root, new_run_id


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the folder's labelled
    documents, calls toxic."""
    scored = toxicity.fit_and_score(queries.open_labels(spark, sf_dir), docs, output="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC_SCORE).drop("_toxicity")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in many documents from all but one of them."""
    kept = lines.drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs, words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all words in training sequences of the permitted lengths."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("simhash near-dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's documents. Each stage's result is
    written below the session's shared checkpoint folder and read again, so a
    lost executor costs one stage at most."""
    folder = f"{checkpoint_root(spark)}/corpus-{new_run_id()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
