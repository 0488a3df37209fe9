"""The learned operators: held-out accuracy, and exact rule statistics."""

import os
import re
from collections import Counter

from carpulse.llm import language, quality, queries, rules


def labels_of(spark, root):
    return {r["doc_id"]: r["quality"] for r in spark.read.parquet(os.path.join(root, "labels.parquet")).collect()}


def test_quality_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    good = labels_of(spark, root)
    rows = [r for r in queries.quality_scores(spark, root).where("held_out").collect() if r["doc_id"] in good]
    kept = [r["predicted"] for r in rows if good[r["doc_id"]] == 1]
    bad = [r["predicted"] for r in rows if good[r["doc_id"]] == 0]
    assert sum(kept) >= 0.99 * len(kept)
    assert sum(bad) <= 0.15 * len(bad)


def test_languages_on_held_out_documents(spark, medium):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()}
    rows = queries.document_languages(spark, medium).where("held_out").collect()
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in rows) >= 0.97 * len(rows)


def test_mixed_text_gives_spans(spark):
    # Two made-up languages with letters of their own, and a third in another script.
    rows = [(i, t, g) for i, (t, g) in enumerate([("aba bab abba baab " * 20, "ab"), ("xyx yxy xxyy yyxx " * 20, "xy"), ("где да еда " * 20, "ru")] * 5)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, "aba baab " * 10 + "xyx yyxx " * 15 + "да где")], "doc_id long, text string")
    row = language.identify_languages(mixed, model).first()
    assert row["lang_pred"] == "xy"
    assert [(s["lang"], s["words"]) for s in row["spans"]][:2] == [("ab", 20), ("xy", 30)]


def test_single_language_shortcut_equals_the_full_search():
    import numpy as np

    rng = np.random.default_rng(0)
    model = language.LanguageModel(["a", "b", "c"], np.zeros((1, 3)), np.ones((1, 3), bool), switch=3.0)
    for _ in range(300):
        table = -rng.exponential(1.0, (12, 3)).astype(np.float32)
        short = model._single(table)
        full = model._viterbi([np.arange(12)], table)[0]
        def value(path):
            return table[np.arange(12), path].sum() - 3.0 * (np.diff(path) != 0).sum()
        best = value(full)
        if short is not None:
            assert abs(value(short) - best) < 1e-4


def test_rule_statistics_against_plain_python(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet")).limit(150).collect()
    for r in docs:
        text = r["text"]
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines, dup, seen = text.split("\n"), 0, set()
        for line in lines:
            if re.search("[^\x20\x09-\x0d]", line):
                dup += line in seen
                seen.add(line)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside))
        assert rules.rule_statistics(text)[0] == expected


def test_rules_keep_good_and_drop_bad(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    good = labels_of(spark, root)
    rows = [r for r in queries.rule_verdicts(spark, root).collect() if r["doc_id"] in good and not r["base_failed"]]
    kept = [r["kept"] for r in rows if good[r["doc_id"]] == 1]
    bad = [r["kept"] for r in rows if good[r["doc_id"]] == 0]
    assert sum(kept) >= 0.99 * len(kept)
    assert sum(bad) <= 0.1 * len(bad)


def test_forest_and_threshold_count_every_labelled_row(spark):
    import numpy as np

    # Made-up texts of random words; every twentieth also has signs and is marked bad.
    words = "transform(sequence(1, 60 + id % 40), x -> left(md5(concat(id, ' ', x)), cast(3 + id % 7 as int)))"
    docs = spark.range(12_000).selectExpr("id as doc_id", f"concat(array_join({words}, ' '), repeat(' #', if(id % 20 = 0, 9, 0))) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 20 <> 0 as int) as quality")
    model = rules.fit_rules(docs, labels, trees=5)
    rows = sorted(rules.apply_rules(docs, model).collect())
    x = rules.spread([rules.rule_statistics(r["text"])[1] for r in docs.orderBy("doc_id").collect()])
    good = np.arange(len(x)) % 20 != 0

    def mean_path(n):
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 1 else 0.0

    def walk(tree, node, inside, depth):
        """Path lengths of the rows ``inside`` a node, by counting all good rows there."""
        n = good[inside].sum()
        if depth == 8 or n < 2:
            paths[tree, inside] = depth + mean_path(n)
            return
        right = x[inside, model.forest.feature[tree, node]] > model.forest.split[tree, node]
        walk(tree, 2 * node + 1, inside[~right], depth + 1)
        walk(tree, 2 * node + 2, inside[right], depth + 1)

    paths = np.zeros((5, len(x)))
    for tree in range(5):
        walk(tree, 0, np.arange(len(x)), 0)
    odd = 2 ** (-paths.mean(axis=0) / mean_path(good.sum()))
    assert not any(r["base_failed"] for r in rows)
    assert np.allclose([r["oddness"] for r in rows], odd, atol=1e-4)

    def errors(kept):
        return 10 * (good & ~kept).sum() / good.sum() + (~good & kept).sum() / (~good).sum()

    scores = np.array([r["oddness"] for r in rows])
    best = min(errors(scores <= s) for s in np.unique(scores))
    assert np.isclose(errors(np.array([r["kept"] for r in rows])), best)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (2, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, no_docs):
        n = docs.count()
        assert rules.apply_rules(docs, rules.fit_rules(docs, labels)).count() == n
        scores = docs.select(quality.quality_score(quality.fit_quality(docs, labels)).alias("s")).collect()
        assert len(scores) == n and all(0 <= r["s"] <= 1 for r in scores)
        found = language.identify_languages(odd_docs, language.fit_languages(docs)).collect()
        assert [r["lang_pred"] for r in found][:3] == ["und"] * 3


def test_signs_are_no_words():
    assert language.words_of("\u00b2 \u00bd \u2460 \u2167 7") == [] and language.words_of("m\u00b2 a") == ["m\u00b2", "a"]
