"""A quality classifier: support vectors over naive-Bayes scaled n-grams.

After Wang and Manning, "Baselines and Bigrams" (2012): each n-gram indicator
is scaled by the log ratio of its smoothed frequencies in good and bad texts,
and a linear hinge-loss model is fitted to the scaled features. The fit is
dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.char_grams import TABLE_SIZE, GramMarker, labelled_grams, layout_symbols

SAMPLE_PER_LABEL = 3000
COST = 1.0
EPOCHS = 30


class QualityModel(NamedTuple):
    ratios: np.ndarray  # log-count ratio per n-gram
    weights: np.ndarray  # hinge-loss weight per n-gram
    bias: float


def log_count_ratios(good: list[np.ndarray], bad: list[np.ndarray]) -> np.ndarray:
    """How much likelier each n-gram is in good texts than in bad ones, as a log."""
    counts = [1.0 + np.bincount(np.concatenate([[], *group]).astype(int), minlength=TABLE_SIZE) for group in (good, bad)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model with cost :data:`COST`."""
    weights, bias, duals = np.zeros(TABLE_SIZE), 0.0, np.zeros(len(rows))
    norms = [1.0 + v @ v for v in values]
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), COST)
            step = (dual - duals[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
            duals[i] = dual
        if moved < 1e-3:
            break
    return weights, bias


def _scaled(grams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    own = ratios[grams]
    return own / max(np.sqrt(own @ own), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame, symbols: np.ndarray) -> QualityModel:
    """Learns from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, label``: 1 good, 0 bad).

    At most :data:`SAMPLE_PER_LABEL` texts of each label are used. With one
    label only, every text gets that label; with none, every text is good.
    """
    marks, grams = labelled_grams(docs, labels, symbols, SAMPLE_PER_LABEL, richness=True)
    good, bad = ([g for g, m in zip(grams, marks, strict=True) if m == label] for label in (1, 0))
    if not good or not bad:
        return QualityModel(np.zeros(TABLE_SIZE), np.zeros(TABLE_SIZE), -1.0 if bad else 1.0)
    ratios = log_count_ratios(good, bad)
    weights, bias = dual_coordinate_descent(grams, [_scaled(g, ratios) for g in grams], np.where(marks == 1, 1.0, -1.0))
    return QualityModel(ratios, weights, bias)


def quality_score(text: Column, model: QualityModel, symbols: np.ndarray) -> Column:
    """Score 0 to 1 of a whole text; 0.5 or more means good. NULL counts as empty."""

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        marker, margins = GramMarker(symbols, richness=True), np.zeros(len(texts))
        for i, text in enumerate(texts):
            marker.mark(text.as_py() or "")
            grams = np.flatnonzero(marker.seen)
            margins[i] = model.weights[grams] @ _scaled(grams, model.ratios) + model.bias
        return pa.array(1 / (1 + np.exp(-2 * np.clip(margins, -50, 50))))

    return of_batch(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``score``, learned from ``labels`` (``doc_id, label``)."""
    symbols = layout_symbols()
    model = fit_quality(docs.select("doc_id", "text"), labels, symbols)
    return docs.withColumn("score", quality_score(F.col("text"), model, symbols))
