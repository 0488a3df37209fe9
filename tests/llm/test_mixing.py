"""The mix of sources against targets worked out one source at a time."""

import random
from collections import defaultdict

import pytest

from carpulse.llm.mixing import mix_sources


def targets_of(sizes, weights, most):
    """Share all words by weight; sources above their limit keep it, and the others share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not over:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: most * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_sources_meet_their_targets(spark):
    rng = random.Random(9)
    shares = {"big": 2000, "small": 30, "z": 300, "É": 150, None: 60, "one": 1, "blank": 3}
    docs = [(s, " ".join("w" * min(800, int(rng.paretovariate(1.1) * 5)))) for s, n in shares.items() for _ in range(n)]
    docs = [(i, s, "" if s == "blank" else t) for i, (s, t) in enumerate(docs)]
    sizes = defaultdict(int)
    for _, s, t in docs:
        sizes[s] += len(t.split())
    rows = spark.createDataFrame(docs, "doc_id long, source string, text string")
    mixed = mix_sources(rows.repartition(5)).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(len(docs)))
    expected, taken, longest = targets_of(sizes, (1, 2, 3), 3), defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r["size"] == len(docs[r["doc_id"]][2].split()) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["taken"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    assert all(abs(taken[s] - expected[s]) <= longest[s] / 2 + 1 for s in sizes)
    assert sorted(mixed) == sorted(mix_sources(rows.repartition(2)).collect())


def test_longer_documents_are_likelier(spark):
    rng = random.Random(2)
    docs = [(i, "a" if i % 3 else "b", " ".join("x" * rng.choice([4, 64]))) for i in range(9000)]
    mixed = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string"), weights=(1, 5), length_power=0.25).collect()
    mean = {n: [r["copies"] for r in mixed if r["source"] == "a" and r["size"] == n] for n in (4, 64)}
    short, long = (sum(mean[n]) / len(mean[n]) for n in (4, 64))
    assert long / short == pytest.approx(2, rel=0.15)  # four bits longer, to the power 1/4


def test_odd_rows(spark, odd_docs, no_docs):
    assert mix_sources(odd_docs).count() == odd_docs.count()
    assert mix_sources(no_docs).count() == 0
