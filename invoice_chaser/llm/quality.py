"""Document quality scoring using gradient-boosted trees on full-text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from invoice_chaser.llm.arrays import (
    flatten_bytes,
    to_padded_matrix,
    offsets_to_parent_indices,
    mark_run_starts,
    split_words,
)
from invoice_chaser.llm.boosting import BoostedTrees, fit_trees
from invoice_chaser.llm.frames import select_id_and_text
from invoice_chaser.llm.tasks import Columns, map_texts

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@\\^_`|~",
    "brackets": b"()<>[]{}",
    "non_ascii": bytes(range(128, 256)),
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = 50_000,
    n_trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> BoostedTrees:
    """Train a classifier on up to `max_docs` sampled documents, using the `quality` (0 or 1) per `doc_id` in `labels`.

    Rows with a null id or any other label value are ignored. If an id has several labels, the
    lowest is used. With no labelled documents, the model scores every text 0.5.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    )
    doc_labels = (
        doc_labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    texts = select_id_and_text(docs)
    sample_key = xxhash64("doc_id", lit(seed))
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_docs)
    )

    def featurize_batch(batch: pa.Array) -> Columns:
        features = _extract_features(batch)
        return [pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])]

    featurized = map_texts(
        texts.join(broadcast(sampled_labels), "doc_id"),
        featurize_batch,
        "features array<double>",
    )
    sample = featurized.orderBy(sample_key, "features").limit(max_docs).toArrow()
    features = to_padded_matrix(sample["features"].combine_chunks())
    targets = sample["quality"].to_numpy()
    return fit_trees(
        features,
        targets,
        n_trees=n_trees,
        depth=depth,
        learning_rate=learning_rate,
        seed=seed,
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return `doc_id` and `score`, the probability of quality 1, for every row, including duplicates and null ids.

    The score depends only on the full text. A null text is scored as an empty string.
    """
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [model.probabilities(_extract_features(texts))],
        "score double",
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics for non-null texts, keyed by name. Ratios and means over empty input are 0."""
    data, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    byte_counts = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    class_counts = {
        name: byte_counts[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }

    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    lengths = (
        pc.binary_length(words.vocabulary).to_numpy()[words.codes].astype(np.float64)
    )
    is_alpha = np.asarray(pc.utf8_is_alpha(words.vocabulary))[words.codes]
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    bigrams = pa.array(
        words.codes[bigram_starts].astype(np.int64) << 32
        | words.codes[bigram_starts + 1]
    ).dictionary_encode()
    distinct_words, max_word_freq = _count_distinct_and_max_frequency(
        text_indices, words.codes, len(texts)
    )
    distinct_bigrams, max_bigram_freq = _count_distinct_and_max_frequency(
        text_indices[bigram_starts], bigrams.indices.to_numpy(), len(texts)
    )

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(n_words, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return divide_by_word_count(np.bincount(text_indices, values, len(texts)))

    return {
        "n_bytes": n_bytes,
        "n_words": n_words,
        **{
            name: count / np.maximum(n_bytes, 1) for name, count in class_counts.items()
        },
        "words_per_line": n_words / (class_counts["line_ends"] + 1),
        "word_length": average_over_words(lengths),
        "word_length_variance": average_over_words(lengths**2)
        - average_over_words(lengths) ** 2,
        "short_words": average_over_words(is_alpha & (lengths <= 3)),
        "plain_words": average_over_words(is_alpha),
        "repeated_words": divide_by_word_count(n_words - distinct_words),
        "repeated_bigrams": divide_by_word_count(
            np.maximum(n_words - 1, 0) - distinct_bigrams
        ),
        "top_word_repeats": divide_by_word_count(np.maximum(max_word_freq - 1, 0)),
        "top_bigram_repeats": divide_by_word_count(np.maximum(max_bigram_freq - 1, 0)),
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _count_distinct_and_max_frequency(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the count of the most frequent code for each text."""
    keys = np.sort(text_indices << 32 | codes)
    run_starts = np.flatnonzero(mark_run_starts(keys))
    run_text_indices = keys[run_starts] >> 32
    max_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_freq, run_text_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(run_text_indices, minlength=n_texts), max_freq
