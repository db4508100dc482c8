"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows, without truncation. The predicted language has the
highest mean probability across the windows, weighted by each window's letter count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import (
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
    to_byte_buffer,
)
from quoteloom.llm.byte_network import PAD_ID, MAX_KERNEL_WIDTH, ByteNetwork, train
from quoteloom.llm.columns import text, text_bytes, with_struct_fields
from quoteloom.llm.sampling import bounded_sample

UNDETERMINED = "und"
WINDOW_BYTES = 128

# Windows overlap just enough for the widest kernel to cover every byte n-gram.
_STRIDE = WINDOW_BYTES - MAX_KERNEL_WIDTH + 1

# Every non-ASCII character is treated as a letter.
_IS_LETTER_START = np.array(
    [b >= 0xC0 or bytes([b]).isalpha() for b in range(PAD_ID)] + [False]
)


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteNetwork | None


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded windows of all texts and the index of each text's first window."""
    data, offsets = to_byte_buffer(texts)
    window_counts = np.maximum((np.diff(offsets) - MAX_KERNEL_WIDTH) // _STRIDE + 1, 1)
    starts = (
        np.repeat(offsets[:-1], window_counts)
        + concat_ranges(0, window_counts) * _STRIDE
    )
    padded = np.append(data, np.zeros(WINDOW_BYTES, np.uint16))
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    window_offsets = lengths_to_offsets(window_counts)
    last_indices = window_offsets[1:] - 1
    padding_mask = (
        np.arange(WINDOW_BYTES) >= (offsets[1:] - starts[last_indices])[:, None]
    )
    windows[last_indices] = np.where(padding_mask, PAD_ID, windows[last_indices])
    return windows, window_offsets[:-1]


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8000,
    max_windows_per_doc: int = 8,
    steps: int = 600,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    Training uses at most ``max_documents`` rows, sampled evenly across languages by text hash, and
    at most ``max_windows_per_doc`` evenly spaced windows from each. Returns an untrained model if
    there are no training examples.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & text().rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(F.col("lang").cast("string"), text_bytes()).toDF(
        "lang", "content"
    )

    num_bytes = F.length("content").cast("bigint")
    num_windows = F.least(
        F.greatest(F.floor(num_bytes / WINDOW_BYTES), F.lit(1)),
        F.lit(max_windows_per_doc),
    )
    excerpts = F.transform(
        F.sequence(F.lit(0), num_windows - 1),
        lambda i: F.substring(
            "content", (i * num_bytes / num_windows + 1).cast("int"), WINDOW_BYTES
        ),
    )
    # Project excerpts instead of full texts at the scan, so the sample is also bounded in bytes.
    doc_excerpts = valid_docs.select(
        "lang", F.xxhash64("content").alias("hash"), excerpts.alias("own")
    )
    sample = bounded_sample(doc_excerpts, max_documents, "hash", "lang")
    examples = sample.select("lang", F.explode("own").alias("excerpt")).toArrow()
    if not len(examples):
        return LanguageModel([], None)
    examples = examples.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    classes = examples["lang"].combine_chunks().dictionary_encode()
    windows, _ = _build_windows(examples["excerpt"].combine_chunks())
    network = train(windows, classes.indices.to_numpy(), steps)
    return LanguageModel(classes.dictionary.to_pylist(), network)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model.network and has_letters.any():
        windows, window_offsets = _build_windows(texts.filter(has_letters))
        weights = _IS_LETTER_START.take(windows).sum(axis=1, dtype=float, keepdims=True)
        class_scores = np.add.reduceat(
            model.network.probabilities(windows) * weights, window_offsets
        )
        labels[has_letters] = np.array(model.languages, object)[
            class_scores.argmax(axis=1)
        ]
        scores[has_letters] = class_scores.max(axis=1) / class_scores.sum(axis=1)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model is untrained. Ties resolve to the language that sorts first.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_predict(model, texts) for texts in rebatch_by_size(batches))

    return with_struct_fields(docs, predict_language(F.make_valid_utf8(text())))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a known language.

    An untrained model cannot score texts, so every row whose text contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(text().rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")
