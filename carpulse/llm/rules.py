"""Quality rules judged by an isolation forest over rule statistics.

Fixed rules reject texts that are too short or mostly repetition. For the
others, random splits isolate a text's statistics: trees filled with all good
texts leave odd combinations alone after few splits. The path length at which a
text counts as odd is calibrated on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b".,;:!?\"'()[]{}-_=+/\\@~^`"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = 7


def count_of(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first time included."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] + h[1:-1] * np.uint64(0x9E3779B97F4A7C15) + h[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:k + len(twice)] |= twice
    return int(inside.sum())


def rule_statistics(text: str | None) -> tuple[tuple, tuple]:
    """The counts in ``STATISTICS``, and the rates that the forest judges."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    chars = len(text) - count_of(data, SPACE)
    symbols, repeats, dup_lines = count_of(data, SYMBOLS), repeated_words(words), len(lines) - len(set(lines))
    n, c = max(1, len(words)), max(1, chars)
    rates = (
        symbols / c, repeats / n, dup_lines / max(1, len(lines)), c / n / 20,
        count_of(data, CAPITALS) / c, count_of(data, DIGITS) / c, count_of(data, MARKS) / c,
    )
    return (len(words), chars, symbols, dup_lines, repeats), rates


def spread(rates: list) -> np.ndarray:
    """Rates on a logarithmic scale, so that random splits also fall between small ones."""
    return np.log2(1 + 1000 * np.array(rates, float))


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def mean_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of ``n`` rows."""
    m = np.maximum(n, 2)
    return np.where(np.less(n, 2), 0.0, 2 * (np.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m)


@dataclass
class IsolationForest:
    """Random trees over a box; a row's score nears 1 as its paths get shorter."""

    feature: np.ndarray  # trees x inner nodes
    split: np.ndarray
    path: np.ndarray  # trees x leaves
    scale: float = 1.0

    @classmethod
    def grow(cls, low: np.ndarray, high: np.ndarray, trees: int, height: int, seed: int):
        """Split the box from ``low`` to ``high`` at random; ``fill`` then says how full its parts are."""
        rng, inner = np.random.default_rng(seed), 2**height - 1
        feature, split = rng.integers(0, len(low), (trees, inner)), np.zeros((trees, inner))
        lower, upper = np.tile(low, (trees, 1, 1)), np.tile(high, (trees, 1, 1))
        tree = np.arange(trees)[:, None]
        for depth in range(height):
            node = np.arange(2**depth)
            f = feature[:, node + 2**depth - 1]
            at = split[:, node + 2**depth - 1] = rng.uniform(lower[tree, node, f], upper[tree, node, f])
            lower, upper = np.repeat(lower, 2, axis=1), np.repeat(upper, 2, axis=1)
            upper[tree, 2 * node, f] = lower[tree, 2 * node + 1, f] = at
        return cls(feature, split, np.full((trees, inner + 1), float(height)))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree."""
        inner, tree = self.feature.shape[1], np.arange(len(self.feature))
        node, row = np.zeros((len(rows), len(tree)), np.int64), np.arange(len(rows))[:, None]
        while node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.split[tree, node])
        return node - inner

    def fill(self, counts: np.ndarray) -> None:
        """Set the path lengths from the number of rows in each leaf. A path ends where a row is alone."""
        leaves = counts.shape[1]
        depth = leaves.bit_length() - 1
        self.path, self.scale = depth + mean_depth(counts), float(mean_depth(counts[0].sum())) or 1.0
        while depth:
            depth -= 1
            inside = counts.reshape(len(counts), 2**depth, -1).sum(axis=2)
            self.path[np.repeat(inside < 2, leaves >> depth, axis=1)] = depth

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores to four decimals, so that a table of any size has few different ones."""
        path = self.path[np.arange(len(self.path)), self.leaves(rows)]
        return (2.0 ** (-path.mean(axis=1) / self.scale)).round(4)


@dataclass
class RuleModel:
    forest: IsolationForest | None
    threshold: float = 1.0

    def scores(self, rates: list[tuple]) -> np.ndarray:
        return self.forest.score(spread(rates)) if self.forest and rates else np.zeros(len(rates))


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, clean_weight: float) -> float:
    """The score above which a row is odd: the cut with the least weighted share of errors.

    ``scores`` ascend without repeats; ``good`` and ``bad`` count the rows at each.
    """
    lost_good, kept_bad = 1 - np.cumsum(good) / good.sum(), np.cumsum(bad) / bad.sum()
    best = int(np.argmin(clean_weight * lost_good + kept_bad))
    return float(scores[best:best + 2].mean())


def labelled_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``rates`` of every labelled document that passes the fixed rules, and whether it is ``good``.

    Texts are measured where they are read; only their rates meet the labels.
    Null ids and labels are left out. An id with several labels has the lowest.
    """
    def measure(ids: list, texts: list) -> list[list]:
        made = [(i, *rule_statistics(t)) for i, t in zip(ids, texts, strict=True)]
        passed = [(i, list(r)) for i, c, r in made if not base_failed(c[0], c[4])]
        return [[i for i, _ in passed], [r for _, r in passed]]

    measured = map_rows(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id long, rates array<double>", measure)
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return measured.join(marks, "doc_id").select("rates", "good")


def count_leaves(rows: DataFrame, forest: IsolationForest) -> np.ndarray:
    """How many of ``rows`` each leaf of each tree holds."""
    counts = np.zeros(forest.path.shape, np.int64)
    first = np.arange(len(counts)) * counts.shape[1]

    def count(rates: list) -> tuple:
        return np.unique(first + forest.leaves(spread(rates)), return_counts=True)

    found = map_rows(rows.select("rates"), "leaf long, n long", count).groupBy("leaf").agg(F.sum("n").alias("n"))
    for leaf, n in found.collect():  # at most one row a leaf
        counts.flat[leaf] = n
    return counts


def fit_rules(
    docs: DataFrame, labels: DataFrame, trees: int = 100, height: int = 8, clean_weight: float = 10.0, seed: int = 0,
) -> RuleModel:
    """Fill the forest with all good labelled rows and calibrate its threshold on all labelled ones.

    Every tree counts every row. A good text wrongly dropped weighs
    ``clean_weight`` times a bad one kept. Without labels of both kinds only the
    fixed rules decide.
    """
    rows = labelled_rates(docs, labels).persist()
    try:
        rates = [F.col("rates")[k] for k in range(RATES)]
        low_high = rows.agg(F.array(*map(F.min, rates)), F.array(*map(F.max, rates)), F.min("good"), F.max("good")).first()
        if low_high[2] is not False or low_high[3] is not True:
            return RuleModel(None)
        forest = IsolationForest.grow(*spread(low_high[:2]), trees, height, seed)
        forest.fill(count_leaves(rows.where("good"), forest))
        scored = map_rows(rows, "score double, good long", lambda rates, good: [forest.score(spread(rates)), [int(g) for g in good]])
        found = scored.groupBy("score").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        at = found.toPandas().sort_values("score")  # at most 10,001 scores
        return RuleModel(forest, calibrate(*(at[c].to_numpy() for c in ("score", "good", "bad")), clean_weight))
    finally:
        rows.unpersist()


def apply_rules(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Judge every document.

    Returns ``doc_id``, the counts in ``STATISTICS``, ``base_failed``, ``kept``
    and ``oddness`` (the forest's score). Null and empty texts have no words and
    fail; null and repeated ids are judged row by row. Counts cover whole texts.
    """
    def judge(ids: list, texts: list) -> list:
        made = [rule_statistics(t) for t in texts]
        odd = model.scores([r for _, r in made])
        failed = [base_failed(c[0], c[4]) for c, _ in made]
        kept = [not f and o <= model.threshold for f, o in zip(failed, odd.tolist(), strict=True)]
        return [ids, *([c[k] for c, _ in made] for k in range(len(STATISTICS))), failed, kept, odd]

    counts = ", ".join(f"{c} long" for c in STATISTICS)
    return map_rows(docs.select("doc_id", "text"), f"doc_id long, {counts}, base_failed boolean, kept boolean, oddness double", judge)
