"""Accuracy on held-out labels, training without rows, and odd texts."""

import numpy as np

from vetload.llm import factorisation, toxicity
from vetload.llm.jobs import quality_scores, toxicity_scores


def accuracy(scored, small_dir, label):
    labels = scored.sparkSession.read.parquet(f"{small_dir}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return np.mean([r[0] == r[1] for r in rows])


def test_held_out_quality(spark, large_dir):
    scored = quality_scores(spark, large_dir)
    assert accuracy(scored, large_dir, "quality") > 0.95


def test_held_out_toxicity(spark, large_dir):
    scored = toxicity_scores(spark, large_dir)
    assert accuracy(scored, large_dir, "toxic") > 0.9


def test_pairwise_terms_in_linear_time():
    rng = np.random.default_rng(3)
    model = factorisation.FactorisationMachine(0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    places, values = np.array([1, 4, 7]), np.array([0.5, -1.0, 2.0])
    z = 0.1 + model.weights[places] @ values
    z += sum(model.vectors[places[i]] @ model.vectors[places[j]] * values[i] * values[j] for i in range(3) for j in range(i))
    assert np.isclose(model.score(places, values), 1 / (1 + np.exp(-z)))


def test_odd_texts_get_scores(spark):
    df = spark.createDataFrame([(1, None, None, "x"), (1, "", 0, "x"), (2, " \n", 5, "x"), (3, "x" * 50_000, 50_000, "x")],
                               "doc_id long, text string, n_chars long, score string")
    for scored in (factorisation.score_quality(df, factorisation.fit([])), toxicity.score_toxicity(df, toxicity.fit([], []))):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 4
        assert scored.limit(0).count() == 0


def test_misspellings_share_subwords():
    # made-up insults for the test
    texts = ["the worthless person is here"] * 20 + ["the weather here is fine today"] * 20
    model = toxicity.fit(texts, [1.0] * 20 + [0.0] * 20)
    table = toxicity._Words(model)
    assert table["worthles"].real / table["worthles"].imag > table["weather"].real / table["weather"].imag
