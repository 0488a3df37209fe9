"""Quality classifier: a factorisation machine over words, structure and length.

A text's features are its distinct words, hashed into buckets, and a few
numbers on structure and metadata. Every feature has a weight and a short
vector; each pair of features interacts by the product of its vectors. The sum
over all pairs needs only the sum of the vectors and the sum of their squares,
so scoring takes time linear in the number of words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import labelled_sample, map_rows
from carpulse.llm.rules import rule_statistics

WORD_BUCKETS = 2**15
# Behind the word buckets: seven rates, two lengths and the share of distinct words, each in steps.
NUMBERS, STEPS = 10, 12
FEATURES = WORD_BUCKETS + NUMBERS * STEPS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct words, and the step that each number on the whole text falls into."""
    (n_words, chars, *_), rates = rule_statistics(text)
    words = set((text or "").encode().lower().split())
    buckets = np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS
    numbers = np.log2(1 + 1000 * np.array([*rates, len(words) / max(1, n_words)]))
    steps = np.array([*numbers, np.log2(1 + n_words) / 2, np.log2(1 + chars) / 2]).round().clip(0, STEPS - 1)
    return buckets.astype(np.int32), (WORD_BUCKETS + STEPS * np.arange(NUMBERS) + steps).astype(np.int32)


def batch_of(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indexes and values of all rows end to end, and where each row starts."""
    index, value, starts, at = [], [], [], 0
    for buckets, steps in rows:
        index += [buckets, steps]
        value += [np.full(len(buckets), 1 / np.sqrt(max(1, len(buckets))), np.float32), np.ones(NUMBERS, np.float32)]
        starts.append(at)
        at += len(buckets) + NUMBERS
    return np.concatenate(index), np.concatenate(value), np.array(starts)


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray  # features
    factors: np.ndarray  # features x rank

    def raw(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of the rows, and the sum of each row's vectors."""
        vx = self.factors[index] * value[:, None]
        total, squares = np.add.reduceat(vx, starts), np.add.reduceat((vx * vx).sum(axis=1), starts)
        linear = np.add.reduceat(self.weight[index] * value, starts)
        return self.bias + linear + ((total * total).sum(axis=1) - squares) / 2, total

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        odds, _ = self.raw(*batch_of([features(t) for t in texts]))
        return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


def train(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, epochs: int = 12,
    step: float = 0.05, decay: float = 1e-5, seed: int = 0,
) -> FactorisationMachine:
    """Fit by minibatches with a step size of its own for every parameter."""
    rng, n = np.random.default_rng(seed), FEATURES
    fm = FactorisationMachine(0.0, np.zeros(n, np.float32), rng.normal(0, 0.01, (n, rank)).astype(np.float32))
    seen_w, seen_v = np.full(n, 1e-2, np.float32), np.full((n, rank), 1e-2, np.float32)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 128)):
            index, value, starts = batch_of([rows[i] for i in part])
            odds, total = fm.raw(index, value, starts)
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[part]
            each = np.repeat(np.arange(len(part)), np.diff([*starts, len(index)]))
            slope = error[each] * value / len(part)
            used, where = np.unique(index, return_inverse=True)
            grad_w = np.bincount(where, slope) + decay * fm.weight[used]
            push = slope[:, None] * (total[each] - fm.factors[index] * value[:, None])
            grad_v = np.stack([np.bincount(where, p) for p in push.T], axis=1) + decay * fm.factors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            fm.weight[used] -= step * grad_w / np.sqrt(seen_w[used])
            fm.factors[used] -= step * grad_v / np.sqrt(seen_v[used])
            fm.bias -= step * float(error.mean())
    return fm


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents, in hash order of their ids.

    Only texts are features; ids, languages and sources are not. Without labels
    every text scores 0.5.
    """
    def measure(texts: list, marks: list) -> list[list]:
        made = [features(t) for t in texts]
        return [[b.tolist() for b, _ in made], [x.tolist() for _, x in made], marks]

    sample = map_rows(labelled_sample(docs, labels, "quality", sample_rows), "buckets array<int>, steps array<int>, label int", measure)
    rows = sample.toPandas().sort_values("label", kind="stable", ignore_index=True)  # at most sample_rows
    if rows.empty:
        return FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32))
    made = [(np.asarray(b, np.int32), np.asarray(x, np.int32)) for b, x in zip(rows["buckets"], rows["steps"], strict=True)]
    order = np.argsort([crc32(b.tobytes() + x.tobytes()) for b, x in made], kind="stable")  # the same in every run
    return train([made[i] for i in order], (rows["label"].to_numpy() == 1).astype(np.float32)[order])


def quality_score(model: FactorisationMachine, text: Column | str = "text") -> Column:
    """How likely a text is good, 0 to 1. Null and empty texts get a score like any other."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = [t if isinstance(t, str) else None for t in texts]
        return pd.Series(np.concatenate([np.zeros(0), *(model.score(values[i:i + 256]) for i in range(0, len(values), 256))]))

    return score(F.col(text) if isinstance(text, str) else text)
