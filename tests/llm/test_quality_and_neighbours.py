"""Quality models on held-out documents, and neighbours against brute force."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from taquilla.llm import quality_classifier, quality_rules
from taquilla.llm.neighbours import nearest
from taquilla.llm.statistics import COUNTS, SHARES, repeated_words, text_statistics
from taquilla.llm.trees import fit_forest


def plain_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


def test_counts():
    text = "a b # c|\n\n a b # c|\na b # c|\nÉté x $\t\n"
    n, chars, symbols, dups, _ = text_statistics(text)[:5]
    assert (n, chars, symbols, dups) == (14, 5 * 3 + 6, 7, 1)
    assert text_statistics(None) == text_statistics(" \n") == (0,) * (len(COUNTS) + len(SHARES))
    rng = random.Random(1)
    for kinds in (2, 5, 40, 9000):
        words = [rng.randrange(kinds) for _ in range(rng.choice((3, 5, 300)))] + list(range(kinds)) * (2 if kinds == 9000 else 1)
        assert repeated_words(np.array(words)) == plain_repeats(words)


def test_trees_follow_the_trend():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    labels = (rows[:, 0] + 0.4 * np.sin(12 * rows[:, 0]) + 0.3 * rows[:, 1] + 0.05 * rng.standard_normal(3000) < 0.7).astype(float)
    forest = fit_forest(rows, labels, trend=(-1, 0, 0))
    assert (((forest.margins(rows) > 0) == labels).mean()) > 0.8
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5), np.full(200, 0.2)])
    assert (np.diff(forest.margins(line)) <= 1e-9).all()


def corpus(spark, n=400):
    """Made-up documents: plain sentences, and shouting or tables of words as junk."""
    rng = random.Random(8)
    words = ["lorem", "ipsum", "dolor", "sit", "amet", "tempor", "magna", "aliqua", "enim", "minim", "veniam", "quis"]
    rows = []
    for i in range(n):
        text = [rng.choice(words) + str(rng.randrange(90)) for _ in range(rng.randint(20, 120))]
        junk = i % 3
        rows.append((i, " | ".join(text) if junk == 1 else " ".join(w.upper() + "!!" for w in text) if junk == 2 else " ".join(text) + ".", int(not junk)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return docs.drop("quality"), docs.drop("text").where("doc_id % 2 = 0"), {r[0]: r[2] for r in rows}


def test_models_judge_documents_they_did_not_learn_from(spark):
    docs, labels, truth = corpus(spark)
    odd = docs.union(spark.createDataFrame([(None, None), (900, ""), (900, "")], docs.schema)).withColumn("score", F.lit("x"))
    forest = quality_rules.fit_quality_trees(docs, labels)
    judged = quality_rules.judge_quality(odd, forest).collect()
    assert len(judged) == 403 and not any(r.kept for r in judged if r.doc_id in (None, 900))
    assert all(r.kept == truth[r.doc_id] for r in judged if r.doc_id is not None and r.doc_id < 900 and not r.base_failed)
    model = quality_classifier.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(odd, model).collect()}
    assert 0 < len(model.rules) < 30 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == truth[i] for i in truth)


def test_models_without_labels_or_documents(spark):
    docs, labels, _ = corpus(spark, 12)
    forest = quality_rules.fit_quality_trees(docs, labels.limit(0))
    assert {round(r.quality, 3) for r in quality_rules.judge_quality(docs, forest).collect()} == {0.5}
    model = quality_classifier.fit_quality_model(docs.limit(0), labels)
    assert quality_classifier.score_quality(docs, model).select("score").distinct().count() == 1
    assert quality_classifier.score_quality(docs.limit(0), model).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 24)).astype(np.float32)
    vectors[300:700] = vectors[5]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2002, [0.0] * 24), (2004, [float("nan")] * 24), (2006, [float("inf")] + [1.0] * 23), (2008, [None] + [1.0] * 23), (2010, [1.0]), (None, rows[0][1]), rows[10]]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").withColumn("id", F.lit(1)).repartition(6)
    found = nearest(df, F.col("vec_id") % 10 == 0, k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == set(range(0, 1500, 10))
    hits = 0
    for q, got in by_query.items():
        far = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(axis=1))
        assert got == sorted(got, key=lambda x: (x[1], x[0])) and np.allclose([far[i] for i, _ in got], [s for _, s in got])
        best = [i for i in np.lexsort((np.arange(1500), far)) if i != q][:10]
        hits += len(set(best) & {i for i, _ in got})
    assert hits >= 0.9 * 10 * len(by_query)
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 300] == [5, *range(301, 310)]


def test_isolated_queries_find_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 16))
    vectors[::50] *= 40  # far from all others
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    far = {q: ((vectors - vectors[q]) ** 2).sum(axis=1) for q in range(0, 600, 50)}
    assert found == {q: [i for i in np.argsort(far[q]) if i != q][:10] for q in far}


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(df, F.col("vec_id") == 1).collect()] == [(1, 1, 2), (1, 2, 3)]
    assert nearest(df.limit(0), F.lit(True)).count() == 0
