"""Quality ranking, exact whitening and periodic runs, against plain versions of each."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import exact_whitening, periodic_runs, preference_ranking
from quayside.llm.queries import text_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            part = words[start : start + length]
            shorter = any(part[q:] == part[:-q] for q in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        kinds = rng.choice([1, 2, 3, 50])
        part = [rng.randint(0, kinds) for _ in range(rng.randint(1, rng.choice([3, 10, 30])))]
        words += [part[i % len(part)] for i in range(rng.randint(1, 8 * len(part)))]
    return words


def test_runs_equal_a_plain_search():
    rng, total = random.Random(5), 0
    for _ in range(60):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 5))]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(int)
        got = [tuple(map(int, run)) for run in periodic_runs.runs_of(np.array(sum(texts, []), np.int64), first)]
        want = [(int(at) + start, length, period) for at, text in zip(first, texts) for start, length, period in plain_runs(text)]
        assert got == want
        total += len(want)
    assert total > 100


def test_runs_of_long_texts():
    one_word = np.zeros(100_000, np.int64)
    assert periodic_runs.runs_of(one_word, np.array([0, 100_000])).tolist() == [[0, 100_000, 1]]
    long_period = np.arange(90_000) % 20_000
    assert periodic_runs.runs_of(long_period, np.array([0, 90_000])).tolist() == [[0, 90_000, 20_000]]


def test_runs_of_odd_texts(spark):
    rows = [(1, "a b\na b  a b a b c", "x"), (2, None, "y"), (3, "", None), (4, "z " * 5, "x"), (5, "z " * 6, "x"), (6, "é ü " * 4 + "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 8, 2)] and found[1].collapsed == "a b c"
    assert (found[2].runs, found[2].collapsed, found[2].n_words) == ([], "", 0) == (found[3].runs, found[3].collapsed, found[3].n_words)
    assert found[4].runs == [] and found[4].collapsed == "z z z z z"
    assert found[5].collapsed == "z" and found[5].source == "x"
    assert found[6].collapsed == "é ü"
    reported = {r.doc_id: r for r in text_runs(docs).collect()}
    assert (reported[1].n_runs, reported[1].start, reported[1].length, reported[1].period, reported[1].exponent_milli) == (1, 0, 8, 2, 4000)
    assert (reported[2].n_runs, reported[2].length) == (0, None)
    assert text_runs(docs.where("false")).count() == 0


@pytest.mark.parametrize("greatest", [3, 300, 2**62])
def test_scatter_is_exact(greatest):
    rng = np.random.default_rng(3)
    values = rng.integers(-greatest, greatest, (131, 5))
    sums, products = exact_whitening.scatter(values)
    plain = values.astype(object)
    assert sums == list(plain.sum(axis=0))
    assert products == (plain.T @ plain).tolist()


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [list(map(float, row)) for row in rng.normal(size=(300, 6)) * [4, 3, 2, 1, 1, 1]]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:40])]
    rows += [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", exact_whitening.integer_entries("v", 256).alias("entries")).repartition(3)
    fitted = exact_whitening.fit_whitening(frame)
    found = {r.vec_id: r for r in exact_whitening.whiten(frame, fitted).collect()}
    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    assert fitted.n == 300 and set(found) == set(range(340))
    assert [found[i].deviation for i in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    whitened = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(whitened.T @ whitened / 300, np.eye(4), atol=1e-9)
    variances, vectors_of = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.explained, variances[::-1][:4] / variances.sum())
    assert np.allclose(np.abs(np.sum(fitted.components * vectors_of[:, ::-1][:, :4].T, axis=1)), 1)
    assert found[300].whitened == found[0].whitened and fitted.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, entries array<long>")
    fitted = exact_whitening.fit_whitening(same)
    assert [(r.deviation, r.whitened) for r in exact_whitening.whiten(same, fitted).collect()] == [(0, []), (0, [])]
    assert exact_whitening.fit_whitening(same.where("false")) is None


def test_preferences_are_learned():
    rng = np.random.default_rng(2)
    good, bad = rng.normal([1, 0, 0], 1, (400, 3)), rng.normal([-1, 0, 0], 1, (90, 3))
    for first, second in ((good, bad), (bad, good)):
        weights = preference_ranking.fit_preferences(first, second)
        won = (first @ weights)[:, None] > second @ weights
        assert won.mean() > 0.9 and abs(weights[0]) > 5 * np.abs(weights[1:]).max()


def test_preferences_compare_all_pairs():
    rng = np.random.default_rng(4)
    good, bad = rng.normal([0.7, 0, 0], 1, (300, 3)), rng.normal([-0.3, 0.5, 0], 1, (170, 3))
    weights = preference_ranking.fit_preferences(good, bad)
    difference = (good[:, None] - bad).reshape(-1, 3)
    lost = 1 / (1 + np.exp(difference @ weights))
    assert np.abs(1e-3 * weights - lost @ difference / len(difference)).max() < 1e-3


def test_ranking_learns_from_every_label(spark):
    # Made-up texts: among many plain ones, a few shouted ones are good, and only they tell what is preferred.
    docs = spark.range(24_000).selectExpr("id AS doc_id", "if(id % 1000 = 7, 'WHAT A FINE DAY', 'what a fine day') AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 1000 = 7) AS quality")
    model = preference_ranking.learn_ranking(docs, labels, ["doc_id"])
    capitals = 24 / 24_000 * np.sqrt(12 / 15)
    assert np.isclose(model.mean[0], capitals, rtol=1e-9)
    scored = preference_ranking.score_quality(docs, model, ["doc_id"]).where("score >= 0.7")
    assert scored.selectExpr("count(*)", "count_if(doc_id % 1000 = 7)").first() == (24, 24)


def test_quality_of_held_out_texts(spark, data_root):
    tables = data_root / "sf0.01"
    docs, labels = (spark.read.parquet(str(tables / f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = preference_ranking.learn_ranking(docs, labels.where(~held_out), ["doc_id"])
    scored = preference_ranking.score_quality(docs, model, ["doc_id"]).join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id").toPandas()
    assert ((scored.score >= 0.7) == (scored.quality == 1)).mean() > 0.95


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "word " * 300_000, 1), (4, "One plain line.", 1), (5, "One plain line.", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(4, 1), (3, 0), (1, None), (2, 0)], "doc_id long, quality int")
    model = preference_ranking.learn_ranking(docs, labels, ["doc_id"])
    scores = {r.doc_id: r.score for r in preference_ranking.score_quality(docs, model, ["doc_id"]).collect()}
    assert scores[1] == scores[2] and scores[4] == scores[5] > scores[3] and all(0 <= s <= 1 for s in scores.values())
    assert preference_ranking.learn_ranking(docs, labels.where("quality = 1"), ["doc_id"]) is None
    assert {r.score for r in preference_ranking.score_quality(docs, None, ["doc_id"]).collect()} == {0.7}
