"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample that Spark draws from the labelled documents. Inference
splits the full text into overlapping windows and averages their probabilities, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.batches import slices_by_bytes
from gradeloom.llm.byte_cnn import ByteNetwork, NetworkSettings, pad_windows
from gradeloom.llm.frames import literal_table, unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOWS_PER_DOCUMENT = 4
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``languages`` is in class index order; if it is empty, ``network`` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int

    def predict(self, texts: Sequence[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Return each UTF-8 text's most likely language and its probability, or ``und`` and 0 if null or empty."""
        if self.network is None or not any(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        stride = self.window_bytes - self.network.reach + 1
        starts = [range(0, len(text or b""), stride) for text in texts]
        chunks = [
            text[i : i + self.window_bytes]
            for text, offsets in zip(texts, starts, strict=True)
            for i in offsets
        ]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(offsets) for offsets in starts]
        )
        weights = np.minimum(np.fromiter(map(len, chunks), float), stride)
        totals = np.zeros((len(texts), len(self.languages)))
        probabilities = self.network.probabilities(
            pad_windows(chunks, self.window_bytes)
        )
        np.add.at(totals, text_indices, probabilities * weights[:, None])
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1)
        predictions = zip(totals.argmax(axis=1), scores, strict=True)
        return [
            self.languages[class_id] if score else UNDETERMINED
            for class_id, score in predictions
        ], scores


def train_language_model(
    labelled_df: DataFrame,
    sample_documents: int = 8000,
    settings: NetworkSettings = NetworkSettings(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train the network on a few windows from each of at most ``sample_documents`` distinct texts.

    The sample is stratified evenly by language and selected by a seeded hash of the text, so it is
    independent of row order and partitioning. Rows with no label or no letters are skipped;
    if no rows remain, the model always predicts ``und``.
    """
    text = F.col(text_column)
    label = F.col(label_column)
    sample_key = F.pmod(F.xxhash64(F.lit(settings.seed), text), F.lit(1 << 53)) / (
        1 << 53
    )
    valid_df = labelled_df.filter(label.isNotNull() & _has_letter(text))
    valid_df = valid_df.select(
        label.cast("string").alias("label"),
        sample_key.alias("lot"),
        text.cast("binary").alias("bytes"),
    )
    label_stats = (
        valid_df.groupBy("label")
        .agg(F.count_distinct("lot"), F.min("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_stats) > min(MAX_LANGUAGES, sample_documents):
        raise ValueError(
            f"found more than {min(MAX_LANGUAGES, sample_documents)} languages"
        )
    if not label_stats:
        return LanguageModel((), None, settings.window_bytes)

    # Scaling the sample key by the language's text count approximates a text's rank within that language.
    stats_df = F.broadcast(
        literal_table(
            labelled_df.sparkSession,
            label_stats,
            "label string, texts long, least double",
        )
    )
    ranked_df = valid_df.join(stats_df, "label").withColumn(
        "rank", (F.col("lot") - F.col("least")) * F.col("texts")
    )
    candidates_df = ranked_df.filter(
        F.col("rank") <= 1.2 * sample_documents / len(label_stats)
    )
    windows_df = candidates_df.select(
        "rank", "label", _sample_windows(settings.window_bytes).alias("windows")
    ).distinct()
    sample = windows_df.orderBy("rank", "label").limit(sample_documents).collect()

    languages, class_ids = np.unique([row.label for row in sample], return_inverse=True)
    windows = pad_windows(
        [chunk for row in sample for chunk in row.windows], settings.window_bytes
    )
    network = ByteNetwork.trained(
        windows, np.repeat(class_ids, WINDOWS_PER_DOCUMENT), settings
    )
    return LanguageModel(tuple(languages.tolist()), network, settings.window_bytes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Texts that are null or have no letters get ``und`` with a score of 0. Ties are broken by language name.
    Rows are scored independently, so duplicate rows get identical results and no shuffle is needed.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices_by_bytes(texts, SLICE_BYTES):
                languages, scores = model.predict(texts[row_slice].to_pylist())
                yield pa.StructArray.from_arrays(
                    [pa.array(languages), pa.array(scores)], ["lang", "score"]
                )

    # Mark the UDF nondeterministic so that a filter on its result does not run inference twice.
    predict_udf = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    text = F.col(text_column)
    temp_column = unique_column_name(docs, "predicted")
    outputs = {
        "lang_pred": F.col(temp_column)["lang"],
        "score": F.col(temp_column)["score"],
    }
    text_bytes = F.when(_has_letter(text), text.cast("binary"))
    return (
        docs.withColumn(temp_column, predict_udf(text_bytes))
        .withColumns(outputs)
        .drop(temp_column)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_windows(length: int) -> Column:
    num_starts = F.greatest(F.length("bytes") - length + 1, F.lit(1))
    offsets = (
        F.pmod(F.hash("lot", F.lit(i)), num_starts) for i in range(WINDOWS_PER_DOCUMENT)
    )
    return F.array(*(F.substring("bytes", offset + 1, length) for offset in offsets))
