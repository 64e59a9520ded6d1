"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, which the network processes in both directions. It outputs
per-byte language probabilities, which are mean-pooled over the document to predict its language.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from invoice_chaser.llm import gru
from invoice_chaser.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from invoice_chaser.llm.frames import Workspace, select_id_and_text

UNDETERMINED = "und"

WINDOW_BYTES = 96
WINDOWS_PER_BATCH = 1024

_OVERSAMPLING = 3


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `languages` is in label order; if it is empty, `network` is None."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language. Empty texts get all zeros."""
        data, offsets = flatten_bytes(texts)
        text_indices, starts, ends = _compute_window_bounds(offsets)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows, valid_mask = _extract_windows(data, starts[batch], ends[batch])
            np.add.at(
                prob_sums,
                text_indices[batch],
                (gru.probabilities(self.network, windows) * valid_mask).sum(axis=1).T,
            )
        return np.minimum(prob_sums / np.maximum(np.diff(offsets), 1)[:, None], 1)


def fit_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 1000,
    max_docs: int = 50_000,
    hidden: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on a stratified sample of the `text` and `lang` columns.

    The sample has at most `docs_per_language` distinct texts per language and `max_docs` in total, and
    includes every language if that limit allows. Sampling is independent of row order and duplicate
    texts. Training windows are drawn from the full length of each sampled text.
    Rows with a null language or no letters are ignored; if no rows remain, the model has no languages.
    """
    text = col("text").cast("string")
    labelled = docs.filter(col("lang").isNotNull() & _has_letter(text)).select(
        col("lang").cast("string"),
        xxhash64(text, lit(seed)).alias("draw"),
        text.cast("binary").alias("data"),
    )
    with Workspace(docs.sparkSession) as workspace:
        distinct_keys = workspace.keep(labelled.select("lang", "draw").distinct())
        sampled_keys = workspace.keep(
            _sample_per_language(distinct_keys, docs_per_language, max_docs)
        )
        if not (n_sampled := sampled_keys.count()):
            return LanguageModel((), None)
        texts = labelled.join(broadcast(sampled_keys), ["lang", "draw"]).dropDuplicates(
            ["lang", "draw"]
        )
        sample = _sample_windows(
            texts, math.ceil(steps * gru.WINDOWS_PER_STEP / n_sampled)
        ).toArrow()

    sample = sample.sort_by([(name, "ascending") for name in ("lang", "draw", "place")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(sample["window"].combine_chunks())
    network = gru.train(
        *_extract_windows(data, offsets[:-1], offsets[1:]),
        labels,
        hidden=hidden,
        steps=steps,
        seed=seed,
    )
    return LanguageModel(tuple(languages), network)


def _sample_per_language(
    keys: DataFrame, max_per_language: int, max_total: int
) -> DataFrame:
    """Sample distinct (`lang`, `draw`) pairs by taking each language's lowest hashes, up to `max_total` overall."""
    lang_stats = keys.groupBy("lang").agg(
        count("*").alias("size"), F.min("draw").alias("lowest")
    )
    lang_stats = lang_stats.orderBy(desc("size"), "lang").limit(max_total)
    # Only a language's lowest hashes can be sampled, so filter out the rest before the ranking shuffle.
    normalized_hash = (col("draw").cast("double") - col("lowest")) / 2.0**64
    candidates = keys.join(broadcast(lang_stats), "lang").filter(
        normalized_hash * col("size") < _OVERSAMPLING * max_per_language
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return (
        ranked.filter(col("rank") <= max_per_language)
        .orderBy("rank", "lang")
        .limit(max_total)
        .select("lang", "draw")
    )


def _sample_windows(texts: DataFrame, windows_per_text: int) -> DataFrame:
    """Sample up to `windows_per_text` evenly spaced windows from each text, starting at a random offset."""
    n_windows = ceil(length("data") / WINDOW_BYTES)
    n_sampled = least(n_windows, lit(windows_per_text))
    phase = pmod("draw", n_windows)

    def extract_window(index: Column) -> Column:
        start = floor((index * n_windows + phase) / n_sampled) * WINDOW_BYTES
        return substring("data", start.cast("int") + 1, WINDOW_BYTES)

    windows = transform(sequence(lit(0), n_sampled - 1), extract_window)
    return texts.select("lang", "draw", posexplode(windows).alias("place", "window"))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language (`lang_pred`) and its mean-pooled probability (`score`).

    Texts are never truncated, and ties go to the language that sorts first.
    Returns 'und' with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.shares(texts.fill_null(""))
        predictions = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)],
            ["lang_pred", "score"],
            mask=texts.is_null(),
        )

    return coalesce(predict_batch(when(_has_letter(text), text)), undetermined)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every row, including those with duplicate or null ids."""
    return (
        select_id_and_text(docs)
        .select("doc_id", predict_language(col("text"), model).alias("found"))
        .select("doc_id", "found.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, preserving all columns.

    Null texts and texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    text = col("text").cast("string")
    docs_with_letters = docs.filter(_has_letter(text))
    return (
        docs_with_letters.filter(predict_language(text, model)["score"] >= min_score)
        if model.languages
        else docs_with_letters
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _compute_window_bounds(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given text offsets, return each window's text index, its start offset and the end offset of its text."""
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    text_indices = offsets_to_parent_indices(window_offsets)
    starts = offsets[text_indices] + WINDOW_BYTES * (
        np.arange(len(text_indices)) - window_offsets[text_indices]
    )
    return text_indices, starts, offsets[text_indices + 1]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded byte windows and a mask of the non-padding bytes."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    valid_mask = positions < ends
    return (
        np.where(valid_mask, data.take(positions, mode="clip"), np.uint8(ord(" "))),
        valid_mask,
    )
