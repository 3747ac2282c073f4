"""The language model on sentences made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchlens.llm import language_model

SCHEMA = "doc_id long, text string"


def _walk(seed: int, words: int) -> str:
    """Each word allows three others to follow it, so that its neighbours tell a lot about it."""
    draw, at, out = random.Random(seed), seed % 60, []
    for _ in range(words):
        out.append(f"w{at}")
        at = (7 * at + draw.choice((1, 5, 11))) % 60
    return " ".join(out)


@pytest.fixture(scope="module")
def trained(spark):
    docs = spark.createDataFrame([(i, _walk(i, 200)) for i in range(200)] + [(999, None), (1000, " \n")], SCHEMA)
    vocab = language_model.vocabulary(docs)
    return vocab, language_model.train(docs, vocab, passes=10)


def test_probabilities_of_all_symbols_add_up_to_one(trained):
    vocab, network = trained
    symbols = np.arange(len(vocab.counts))
    for near in ([0, 1, 2, 3], [vocab.edge] * 4):
        found = network.slope(np.tile(near, (len(symbols), 1)), symbols, learn=False)[0]
        assert np.exp(found).sum() == pytest.approx(1, abs=1e-3)


def test_slope_is_that_of_the_likelihood(trained):
    vocab, network = trained
    near, symbol = np.array([[1, 2, 3, 4], [5, 1, 2, vocab.edge]]), np.array([7, 8])
    up = network.slope(near, symbol, learn=True)[1]
    for row, column in [(1, 3), (5, 0), (vocab.edge, 2), (len(network.values) - 2, 5), (2 * len(vocab.counts) - 1, 16)]:
        sides = []
        for shift in (0.01, -0.01):
            values = network.values.astype(np.float64)
            values[row, column] += shift
            moved = language_model.Network(network.tree, values)
            sides.append(moved.slope(near, symbol, learn=False)[0].sum())
        assert up[row, column] == pytest.approx((sides[0] - sides[1]) / 0.02, abs=1e-2)


def test_neighbours_tell_more_than_frequency_on_new_texts(spark, trained):
    vocab, network = trained
    new = spark.createDataFrame([(i, _walk(i, 200)) for i in range(1000, 1030)], SCHEMA)

    def mean(net):
        return language_model.score_likelihood(new, vocab, net).agg(F.avg("mean_log_likelihood")).first()[0]

    # 60 words are about equally frequent: 4.1. Of three followers of a word, the next words leave fewer.
    assert mean(language_model.untrained(vocab)) == pytest.approx(-4.1, abs=0.15)
    assert mean(network) > -2.6


def test_order_matters_and_odd_texts_have_a_score(spark, trained):
    text = _walk(5, 100)
    rows = [(1, text), (2, " ".join(sorted(text.split()))), (3, None), (4, "\n"), (5, "unseen"), (6, text), (7, _walk(5, 60_000))]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_words", F.lit("replaced"))
    got = {r.doc_id: r for r in language_model.score_likelihood(docs, *trained).collect()}
    assert got[1].mean_log_likelihood > got[2].mean_log_likelihood + 1
    assert [(got[k].n_words, got[k].log_likelihood) for k in (3, 4)] == [(0, 0)] * 2
    assert got[5].n_words == 1 and got[5].log_likelihood < -5
    assert got[6].log_likelihood == pytest.approx(got[1].log_likelihood)
    assert got[7].n_words == 60_000 and got[7].mean_log_likelihood == pytest.approx(got[1].mean_log_likelihood, abs=0.4)


def test_vocabulary_grows_with_the_corpus(spark):
    # Word k stands on every k-th text.
    def texts(n):
        return spark.range(1, n).select(
            F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(F.filter(F.sequence(F.lit(1), F.lit(400)), lambda k: F.col("id") % k == 0), lambda k: F.concat(F.lit("w"), k))).alias("text")
        )

    small, large = language_model.vocabulary(texts(300)), language_model.vocabulary(texts(3000))
    assert len(small.frequent) == 149 and len(large.frequent) == 400
    assert large.counts[: len(large.frequent)].sum() == large.n_words


def test_an_empty_table_gives_an_empty_result(spark):
    assert language_model.rate_likelihood(spark.createDataFrame([], SCHEMA)).collect() == []
