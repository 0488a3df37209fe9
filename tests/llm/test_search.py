"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from carpulse.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_one_by_one(docs, items, best):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            score = 0
            for t in set(terms_of(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * c.total() * n_docs // total)))
            if score:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_ranks(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["École", "ÉCOLE", "x-y", "B2", "b2", " ", "日本"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 60))) for _ in range(700)]
    docs = list(enumerate(texts)) + [(700, None), (701, ""), (702, "w1 " * 5000), (703, texts[0]), (703, texts[1])]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)] + [(30, None), (31, "unseen"), (32, "--")]
    monkeypatch.setattr(search, "QUERIES_PER_BUNDLE", 8)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = search.rank_documents(rows, asked, best=20)
    assert sorted(tuple(r) for r in got.collect()) == ranked_one_by_one(docs, items, 20)


def test_odd_rows(spark, odd_docs, no_docs):
    asked = odd_docs.withColumnRenamed("doc_id", "item_id")
    found = search.rank_documents(odd_docs, asked).collect()
    # Both rows with the text "one" rank by their ids, the row without an id last.
    assert {r["doc_id"] for r in found if r["item_id"] is None} == {2, None}
    assert search.rank_documents(no_docs, asked).count() == 0
    assert search.rank_documents(odd_docs, asked.limit(0)).count() == 0
