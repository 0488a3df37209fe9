"""Language identification, word by word, with spans for mixed texts.

The script of a word (Latin, Cyrillic, ...) narrows the languages it can
belong to. Among those, character trigrams score the word. The best labelling
of the whole text is found by the Viterbi algorithm, where each change of
language costs a fixed penalty, so single stray words do not break a span.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 2**16
UNKNOWN = "und"
# First code points of script ranges, in order; a range ends where the next begins.
SCRIPT_STARTS = np.array([0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0780, 0x0900, 0x0980, 0x0E00, 0x0E80,
                          0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xAC00, 0xD800])
# Words scored in one piece of the lattice; bounds memory, not the length of texts.
CELLS = 1_000_000


def script_of(word: str) -> int:
    return int(np.searchsorted(SCRIPT_STARTS, ord(word[0]), side="right")) - 1


def trigram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all words (with a blank at both ends), and where each word's begin."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(lengths + 2)])[:-1]
    h = code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + code[2:] * np.uint64(0x165667B19E3779F9)
    keep = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths) + np.arange(lengths.sum())
    return ((h[keep] ^ (h[keep] >> np.uint64(32))) % np.uint64(BUCKETS)).astype(np.int64), np.cumsum(lengths) - lengths


@dataclass
class LanguageModel:
    languages: list[str]
    log_share: np.ndarray  # trigram buckets x languages
    scripts: np.ndarray  # script ranges x languages: seen in training
    switch: float = 12.0
    known: dict[str, int] = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def word_rows(self, texts: list[list[str]]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each text the rows of its words in a table of scores, and the table."""
        if len(self.known) > 400_000:
            self.known, self.table = {}, None
        fresh = list({w for words in texts for w in words if w not in self.known})
        if fresh:
            buckets, starts = trigram_buckets(fresh)
            scores = np.add.reduceat(self.log_share[buckets], starts).astype(np.float32)
            allowed = self.scripts[[script_of(w) for w in fresh]]
            scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1e3
            scores -= scores.max(axis=1, keepdims=True)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.table = scores if self.table is None else np.concatenate([self.table, scores])
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts], self.table

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The language number of every word, on the best path through each text."""
        rows, table = self.word_rows(texts)
        out = [self._single(table[r]) if len(r) else np.zeros(0, np.int8) for r in rows]
        order = sorted((i for i in range(len(texts)) if out[i] is None), key=lambda i: -len(rows[i]))
        while order:
            group, order = order[:max(1, CELLS // len(rows[order[0]]))], order[max(1, CELLS // len(rows[order[0]])):]
            for i, path in zip(group, self._viterbi([rows[i] for i in group], table), strict=True):
                out[i] = path
        return out

    def _single(self, scores: np.ndarray) -> np.ndarray | None:
        """The path of one language throughout, if no stretch gains enough to pay for a switch.

        A stretch in other languages needs at least half a switch for each of its parts.
        """
        sums = scores.cumsum(axis=0)
        best = int(sums[-1].argmax())
        gain = sums - sums[:, best:best + 1]
        lowest = np.minimum(np.minimum.accumulate(gain), 0)
        stretch = (gain[1:] - lowest[:-1]).max(initial=0.0)
        return np.full(len(scores), best, np.int8) if max(stretch, gain[0].max()) <= self.switch / 2 else None

    def _viterbi(self, rows: list[np.ndarray], table: np.ndarray) -> list[np.ndarray]:
        """Label texts side by side, one word of each at a time; the longest comes first."""
        lengths = np.array([len(r) for r in rows])
        live = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(lengths[0])]  # texts longer than t
        value, number = np.zeros((len(rows), len(self.languages)), np.float32), np.arange(len(self.languages), dtype=np.int8)
        words = np.zeros((lengths[0], len(rows)), np.int64)
        for i, r in enumerate(rows):
            words[:len(r), i] = r
        back = np.zeros((lengths[0], len(rows), len(self.languages)), np.int8)
        for t, n in enumerate(live):
            now = value[:n]
            if t:
                best = now.argmax(axis=1)
                jump = now[np.arange(n), best][:, None] - self.switch
                stay = now >= jump
                back[t, :n] = np.where(stay, number, best[:, None])
                now = np.where(stay, now, jump)
            value[:n] = now + table[words[t, :n]]
        state, path = value.argmax(axis=1), np.zeros((lengths[0], len(rows)), np.int8)
        for t in range(lengths[0] - 1, -1, -1):
            n = live[t]
            path[t, :n] = state[:n]
            state[:n] = back[t, np.arange(n), state[:n]] if t else state[:n]
        return [path[:n, i] for i, n in enumerate(lengths)]


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case. Signs such as \u00b2 or \u2167 alone are none: a word has a letter."""
    return [w for w in WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def fit_languages(docs: DataFrame, sample_rows: int = 6_000, switch: float = 12.0) -> LanguageModel:
    """Learn trigram shares and scripts from at most ``sample_rows`` documents with a language.

    The rows are taken in hash order of their ids. Counts are summed in Spark;
    the driver gets one row for each language and bucket or script.
    """
    chosen = (
        docs.select("doc_id", "lang").where("lang is not null and doc_id is not null").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def count(texts: list, langs: list) -> list[list]:
        made = []
        for lang in sorted(set(langs)):
            words = [w for t, g in zip(texts, langs, strict=True) if g == lang for w in words_of(t)]
            if words:
                buckets = np.bincount(trigram_buckets(words)[0], minlength=BUCKETS)
                seen = np.bincount([script_of(w) for w in words], minlength=len(SCRIPT_STARTS))
                made += [(lang, int(b), int(buckets[b])) for b in buckets.nonzero()[0]]
                made += [(lang, -1 - int(s), int(seen[s])) for s in seen.nonzero()[0]]
        return [list(c) for c in zip(*made, strict=True)] if made else [[]] * 3

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "lang")
    sums = map_rows(texts, "lang string, bucket int, n long", count).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts, scripts = np.full((BUCKETS, len(languages)), 0.5), np.zeros((len(SCRIPT_STARTS), len(languages)))
    column = sums["lang"].map({g: i for i, g in enumerate(languages)}).to_numpy(int)
    bucket, n = sums["bucket"].to_numpy(int), sums["n"].to_numpy(float)
    grams = bucket >= 0
    counts[bucket[grams], column[grams]] += n[grams]
    scripts[-1 - bucket[~grams], column[~grams]] = n[~grams]
    # A script counts for a language if at least one word in a hundred uses it.
    usual = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0))
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), usual, switch)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every document with its main language and its language spans.

    Returns ``doc_id``, ``lang_pred`` (the language of most letters, ``und`` for
    null texts and texts without a letter), ``score`` (that share of the
    letters) and ``spans`` (language and number of words, in text order). With
    no learned language every text is ``und``. Ids may be null or repeated.
    """
    def judge(ids: list, texts: list) -> list[list]:
        words = [words_of(t) if model.languages else [] for t in texts]
        preds, scores, spans = [], [], []
        for own, path in zip(words, model.label(words), strict=True):
            if not own:
                preds.append(UNKNOWN), scores.append(0.0), spans.append([])
                continue
            letters = np.bincount(path, np.fromiter(map(len, own), float, len(own)), len(model.languages))
            starts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
            preds.append(model.languages[int(letters.argmax())])
            scores.append(float(letters.max() / letters.sum()))
            spans.append([{"lang": model.languages[path[a]], "words": int(b - a)} for a, b in zip(starts[:-1], starts[1:], strict=True)])
        return [ids, preds, scores, spans]

    return map_rows(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:int>>", judge, 1024)
