"""Jobs over the corpus tables of one folder. Each reads its whole table,
runs one operator with production settings and reports one row per document,
vector or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm import grid_join, interactions, lines, mixing, packing, repeats, simhash, tokens, topk, toxicity, warc
from litlake.session import checkpoint_root, new_run_id

TOKEN_LIMIT = 512


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit.

    The vocabulary is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.count_tokens(table(spark, root, "documents").select("doc_id", "text"), path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"), words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many are dropped as repeated across
    documents, and the digest of what stays."""
    kept = lines.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def held_out() -> Column:
    """Documents whose labels are never learnt: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def open_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that may be learnt."""
    return table(spark, root, "labels").where(~held_out())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of
    the held-out third."""
    scored = toxicity.fit_and_score(open_labels(spark, root), table(spark, root, "documents"), keep=["doc_id"])
    toxic = (F.col("score") >= toxicity.TOXIC_SCORE).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", toxic.alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every document and where they lie in the training sequences."""
    return packing.pack(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at 5:2:1 takes from every document."""
    return mixing.mix(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.top_products(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every vector at cosine 0.9."""
    return grid_join.near_duplicate_vectors(table(spark, root, "embeddings"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document covered by 400-byte strings that occur
    elsewhere too, and the digest of what is left."""
    kept = repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read all records back and report their payloads and
    which of them only refer to another."""
    folder = f"{checkpoint_root(spark)}/archives-{new_run_id()}"
    records = warc.read_records(warc.write_archives(table(spark, root, "pages"), folder), folder)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return interactions.audit(table(spark, root, "documents"), table(spark, root, "labels"))
