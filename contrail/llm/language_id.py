"""Language identification with string kernels.

Two texts are compared by the character n-grams of length one to three that
occur in both, whatever their number: the blended-spectrum presence kernel,
divided by the root of both texts' n-gram counts. Kernel ridge regression
learns one score per language against the rest. It uses Nyström landmarks: a
bounded set of labelled texts that stands for the whole sample, so a text is
scored by its kernel with the landmarks, one matrix product for a whole batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.char_grams import GramMarker, labelled_grams, letter_symbols

SAMPLE_PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 0.1
UNKNOWN = "und"
_BATCH = 256


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # the landmarks' n-grams
    landmarks: np.ndarray  # n-gram by landmark: indicator over the root of the landmark's count
    weights: np.ndarray  # landmark by language


def _indicators(grams: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    """Text by vocabulary: which n-grams a text has, over the root of its own number of n-grams."""
    rows = np.zeros((len(grams), len(vocabulary)), np.float32)
    for row, own in zip(rows, grams, strict=True):
        row[np.isin(vocabulary, own, assume_unique=True)] = len(own) ** -0.5
    return rows


def fit_languages(docs: DataFrame, labels: DataFrame, symbols: np.ndarray) -> LanguageModel:
    """Learns from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, label``).

    At most :data:`SAMPLE_PER_LANGUAGE` labelled texts per language are used.
    Without any labelled text the model knows no language.
    """
    names, grams = labelled_grams(docs, labels, symbols, SAMPLE_PER_LANGUAGE)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.empty(0, int), np.empty((0, 0), np.float32), np.empty((0, 0), np.float32))
    chosen = np.concatenate([np.flatnonzero(names == name)[:LANDMARKS_PER_LANGUAGE] for name in languages])
    vocabulary = np.unique(np.concatenate([grams[i] for i in chosen]))
    landmarks = _indicators([grams[i] for i in chosen], vocabulary).T.copy()
    kernel = np.concatenate(
        [_indicators(grams[i : i + _BATCH], vocabulary) @ landmarks for i in range(0, len(grams), _BATCH)]
    ).astype(float)
    targets = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    system = kernel.T @ kernel + RIDGE * kernel[chosen]
    weights = np.linalg.lstsq(system, kernel.T @ targets, rcond=1e-10)[0]
    return LanguageModel(languages, vocabulary, landmarks, weights.astype(np.float32))


def predict_language(text: Column, model: LanguageModel, symbols: np.ndarray) -> Column:
    """``language`` and ``score`` (0 to 1) of a whole text.

    ``und`` with score 0 when the text is NULL or has no letter.
    """

    @F.arrow_udf("struct<language: string, score: double>")
    def of_batch(texts: pa.Array) -> pa.Array:
        marker = GramMarker(symbols)
        languages = np.full(len(texts), UNKNOWN, object)
        scores = np.zeros(len(texts))
        for low in range(0, len(texts) if model.languages else 0, _BATCH):
            part = texts[low : low + _BATCH]
            rows, known = np.zeros((len(part), len(model.grams)), np.float32), np.zeros(len(part), bool)
            for i, text in enumerate(part):
                if marker.mark(text.as_py() or ""):
                    known[i] = True
                    rows[i] = marker.seen[model.grams]
                    rows[i] *= np.count_nonzero(marker.seen) ** -0.5
            margins = rows @ model.landmarks @ model.weights
            at = low + np.flatnonzero(known)
            languages[at] = np.array(model.languages, object)[margins[known].argmax(1)]
            scores[at] = np.clip((margins[known].max(1) + 1) / 2, 0, 1)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], names=["language", "score"])

    return of_batch(text)


def identify_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, language, score`` for every row of ``docs``, learned from ``labels`` (``doc_id, label``)."""
    symbols = letter_symbols()
    texts = docs.select("doc_id", "text")
    model = fit_languages(texts, labels, symbols)
    found = texts.select("doc_id", predict_language(F.col("text"), model, symbols).alias("found"))
    return found.select("doc_id", "found.language", "found.score")
