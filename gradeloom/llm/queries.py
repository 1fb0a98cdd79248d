"""Report queries that run each corpus operator with production settings on a full table in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.llm import recipe
from gradeloom.llm.byte_bpe import encode_texts, read_ranks
from gradeloom.llm.embedding_dedup import near_duplicate_vectors
from gradeloom.llm.language_id import identify_languages, train_language_model
from gradeloom.llm.line_dedup import dedup_lines
from gradeloom.llm.mixing import Mixture, mix_corpus
from gradeloom.llm.near_dedup import ChosenPathJoin, near_duplicate_groups
from gradeloom.llm.quality import judge_quality
from gradeloom.llm.sharding import shard_by_bytes
from gradeloom.llm.text import split_words
from gradeloom.llm.url_filter import judge_urls, build_rule_table


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of equal byte size, ordered by content hash so identical texts are adjacent."""
    text_bytes = F.col("text").cast("binary")
    metadata_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.length(text_bytes), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(text_bytes, F.lit(b""))).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    sharded_df = shard_by_bytes(
        metadata_df, ["text_hash", "doc_id"], F.col("size"), shards
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, group and keep flag at a cosine similarity of 0.9."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def token_digests(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs_df = read_table(spark, sf_dir, "documents")
    return encode_texts(
        docs_df, read_ranks(spark, vocabulary), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag at 0.85 Jaccard similarity on 3-word shingles."""
    docs_df = read_table(spark, sf_dir, "documents")
    return near_duplicate_groups(
        docs_df, ChosenPathJoin(threshold=0.85, shingle_words=3)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from model training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs_df = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    verdicts_df = judge_quality(
        read_table(spark, sf_dir, "documents"), carry=["doc_id"]
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture using the recipe's weights, with at most two epochs per document."""
    docs_df = read_table(spark, sf_dir, "documents").withColumn(
        "domain", recipe.domain_of(F.col("source"))
    )
    mixed_df = mix_corpus(docs_df, Mixture(recipe.MIXTURE_WEIGHTS, max_epochs=2))
    n_tokens = F.size(split_words(F.col("text"))).cast("long").alias("n_tokens")
    return mixed_df.select("doc_id", "domain", "lang", "source", "epoch", n_tokens)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents, removing lines with at least 0.8 word-level Jaccard similarity to an earlier line."""
    deduplicated_df = dedup_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", F.size("removed_lines").cast("long").alias("n_removed_lines"), "text"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict and deciding rule: ``rule`` for site rules only, ``pattern`` for keyword rules too."""
    verdicts_df = judge_urls(
        read_table(spark, sf_dir, "pages"), build_rule_table(spark, recipe.URL_RULES)
    )
    site_rule = F.when(F.col("priority") == recipe.SITE_PRIORITY, F.col("rule"))
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        F.col("rule").alias("pattern"),
    )
