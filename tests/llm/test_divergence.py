"""The comparison of sources against exact counts in plain Python."""

import random
import re
from collections import Counter, defaultdict

from carpulse.llm.divergence import audit_sources

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compared_plainly(docs, least_docs, top):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), "pair") for o in sources if o != s]
            term = [(q[t] - p[s][t], t.encode(), "term") for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for rows in (sorted(pair), sorted(term)[:top]):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item, part) in enumerate(rows, 1)]
    return sorted(out)


def made_up_docs():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"] + ["Été", "ÉTÉ", "é", "日本", "a1b", "_"]
    docs = []
    for _ in range(600):
        source = rng.choice(["s1", "s1", "s1", "s2", "s10", "É", None])
        weights = [1 / (1 + (i * (3 + len(source or "")) % len(words))) for i in range(len(words))]
        docs.append((" ".join(rng.choices(words, weights, k=rng.randint(0, 40))), rng.choice(["en", "en", "fr", None]), source))
    return docs + [(None, "en", "empty"), ("rare", "xx", "a"), ("other", "xx", "b")]


def test_against_plain_counts(spark):
    docs = made_up_docs()
    rows = spark.createDataFrame(docs, "text string, lang string, source string").repartition(3)
    expected = compared_plainly(docs, 30, 15)
    assert sorted(tuple(r) for r in audit_sources(rows, top_terms=15).collect()) == expected
    # With digests of four bits nearly all terms share theirs with others.
    assert sorted(tuple(r) for r in audit_sources(rows, top_terms=15, digest_bits=4).collect()) == expected


def test_odd_rows(spark, odd_docs, no_docs):
    assert audit_sources(odd_docs, least_docs=1).where("part = 'pair'").count() == 0
    assert audit_sources(no_docs).count() == 0
