"""Near-duplicates, repeated passages and the pipeline against plain versions."""

import os
import random
from hashlib import sha256

import pytest

import corpus_pipeline
from carpulse.llm import components, near_duplicates, repeats
from carpulse.llm.components import connected_components
from carpulse.llm.suffixes import suffix_array


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(1500):
        t = bytes(rng.choices(rng.choice([b"a", b"ab", b"abc", bytes(range(256))]), k=rng.randint(0, 25)))
        assert suffix_array(t) == sorted(range(len(t) + 1), key=lambda i, t=t: t[i:])


@pytest.mark.parametrize("at_once", [1_000_000, 20, 0])
def test_components(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS_PER_TASK", at_once)
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(40)]
    links = chain + [(100, 200 + i) for i in range(50)] + [(rng.randint(300, 340), rng.randint(300, 340)) for _ in range(15)]
    parent = {v: v for link in links for v in link}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[root(a)] = root(b)
    got = {r["vertex"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {v for a, b in links if a != b for v in (a, b)}
    assert set(got) == linked
    assert all((got[a] == got[b]) == (root(a) == root(b)) for a in linked for b in linked)


def near_copies(rng):
    """Made-up documents: groups of texts that differ in a few words."""
    docs = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(150)]
        for _ in range(rng.randint(1, 8)):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(150)] = f"v{rng.randint(0, 5000)}"
            docs.append(" ".join(text))
    rng.shuffle(docs)
    return docs


def test_near_duplicates_against_all_pairs(spark, odd_docs, no_docs):
    texts = near_copies(random.Random(4)) + ["Only Three Words", "only three words", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(zip(*(w[k:] for k in range(5)))) or ({tuple(w)} if w else set()) for w in ((t or "").lower().split() for t in texts)]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    got = {r["doc_id"]: r for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == least
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect()) == sorted({*least})
    assert near_duplicates.find_near_duplicates(odd_docs).count() == odd_docs.count()
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and [r["text"] for r in kept.collect()].count("one") == 1
    assert near_duplicates.find_near_duplicates(no_docs).count() == 0


def test_near_duplicates_within_one_template(spark):
    # Made-up documents: pairs that share some words of their own, all from one template that alone does not link them.
    rng = random.Random(8)
    template, texts = [f"t{i}" for i in range(300)], []
    for pair in range(400):
        both = [f"p{pair}w{i}" for i in range(22)]
        texts += [" ".join([*template, *both, *(f"p{pair}{side}{i}" for i in range(28))]) for side in "xy"]
    order = rng.sample(range(800), 800)
    docs = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == {order[i]: min(order[i], order[i ^ 1]) for i in range(800)}


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b", 7, 8), (1, "a b", 7, 8), (2, "c", 9, 9)], "doc_id long, text string, __hash long, text_hash long")
    assert sorted(map(tuple, near_duplicates.keep_one_of_each(docs).collect())) == [(1, "a b", 7, 8), (2, "c", 9, 9)]


def without_repeats(texts):
    """Removed bytes of every text, window by window."""
    seen, out = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - repeats.WINDOW + 1):
            w = data[p:p + repeats.WINDOW]
            if w in seen:
                gone[p:p + repeats.WINDOW] = b"\1" * repeats.WINDOW
            seen.add(w)
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), sha256(left).hexdigest()))
    return out


def check_repeats(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows] == without_repeats(texts)
    assert all(sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in rows)


def test_repeats_against_every_window(spark, monkeypatch):
    rng = random.Random(6)
    passages = ["".join(rng.choices("abc dé", k=rng.randint(60, 400))) for _ in range(8)]
    texts = ["".join(rng.choice([rng.choice(passages), "".join(rng.choices("abc ", k=50))]) for _ in range(6)) for _ in range(60)]
    texts += [None, "", "short", "ab" * 300, "x" * 500, texts[0]]
    check_repeats(spark, texts)
    monkeypatch.setattr(repeats, "LARGE_GROUP", 3)  # settle most groups window by window
    check_repeats(spark, texts)


def test_repeats_on_odd_rows(spark, odd_docs, no_docs):
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs).count() == 0


def test_pipeline(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), medium).columns == docs.columns
    packed = corpus_pipeline.run(spark, medium)
    assert 0.8 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
