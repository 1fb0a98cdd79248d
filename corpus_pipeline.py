"""Corpus preprocessing pipeline: language filtering, deduplication, data mixing and tokenization.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last return the ``documents`` schema, so a stage can be skipped or run independently. Extra columns are
dropped regardless of name, empty input produces empty output, and texts are never truncated.
Ties are broken by lowest id, nulls last. Duplicate rows are processed identically until
near-duplicate removal keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.llm import recipe
from gradeloom.llm.byte_bpe import encode_texts, read_ranks
from gradeloom.llm.frames import limit_arrow_batch_size, stage
from gradeloom.llm.language_id import identify_languages, train_language_model
from gradeloom.llm.line_dedup import dedup_lines
from gradeloom.llm.mixing import Mixture, mix_corpus
from gradeloom.llm.near_dedup import drop_near_duplicates
from gradeloom.llm.queries import read_table
from gradeloom.llm.text import has_word
from gradeloom.runtime import frees_scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Low enough to keep documents with long quotations in a second language.
MIN_LANGUAGE_SCORE = 0.4
# Sampling is without replacement, so some documents must be dropped to reach the target weights.
MIXTURE = Mixture(recipe.MIXTURE_WEIGHTS, corpus_share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the labelled languages.

    The model is trained on the documents' own labels, so fully unlabelled input yields no rows. Missing
    labels are filled with the predicted language.
    """
    limit_arrow_batch_size(spark)
    predictions = identify_languages(docs, train_language_model(docs))
    filtered_docs = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    deduped_docs = dedup_lines(docs).filter(has_word(F.col("text")))
    return deduped_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster.

    Documents with no words are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the recipe's mixture weights.

    Unlisted or null sources count as web text, and a null language is treated as a separate language.
    """
    with_domain = docs.withColumn("domain", recipe.domain_of(F.col("source")))
    return mix_corpus(with_domain, MIXTURE).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed ``token_ids``; ``round_trip`` flags whether they decode to the original."""
    limit_arrow_batch_size(spark)
    encoded = encode_texts(docs, read_ranks(spark), packed=True, round_trip=True)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
