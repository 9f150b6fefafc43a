"""A hand-sized rating set whose answers were worked out exactly with fractions.

The titles, genres and ratings are made up for the test.
"""

import math

import pytest
from pyspark.sql import functions as F

from cinebias.operators import effects as fx
from cinebias.operators import evaluation, explore, recommend
from cinebias.operators.enrich import build_rated

MOVIES = [(1, "Alpha (1995)", "Comedy|Romance"), (2, "2001: Beta (1968)", "Sci-Fi"),
          (3, "Gamma (1984) (1956)", "Sci-Fi"), (4, "Delta", "Drama"), (5, "Epsilon (1995)", "Drama")]
TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0), (2, 4, 3.0), (3, 2, 4.0), (3, 4, 1.0), (3, 5, 2.0)]
TEST = [(1, 3, 3.0), (1, 4, 2.0), (2, 2, 4.0), (3, 1, 4.0)]


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id BIGINT, title STRING, genres STRING")

    def rated(rows):
        ratings = spark.createDataFrame([(u, m, r, 1000 + i) for i, (u, m, r) in enumerate(rows)],
                                        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
        return build_rated(ratings, movies)

    return movies, rated(TRAIN), rated(TEST)


def by_key(model, stage):
    table = model.tables[stage - 1]
    column = model.stages[stage - 1].column
    return {row[column]: row["effect"] for row in table.collect()}


def test_years_follow_the_first_four_digit_group(tables):
    _, train, _ = tables
    years = {r["movie_id"]: r["year"] for r in train.select("movie_id", "year").collect()}
    assert years == {1: "1995", 2: "1968", 3: "1984", 4: None, 5: "1995"}


def test_effects(tables):
    _, train, _ = tables
    plain = fx.fit(train, fx.PRESETS[3][1])
    assert plain.mu == 3.0
    assert by_key(plain, 1) == pytest.approx({1: 1.5, 2: 0.5, 3: -1.0, 4: -1.0, 5: -1.0})
    assert by_key(plain, 2) == pytest.approx({1: 0.0, 2: 1 / 6, 3: -1 / 6})
    full = fx.fit(train, fx.PRESETS[6][1])
    assert by_key(full, 1) == pytest.approx({1: 0.434783, 2: 0.144928, 3: -0.169492, 4: -0.289855,
                                             5: -0.169492}, abs=1e-6)
    assert by_key(full, 2) == pytest.approx({1: 0.205839, 2: 0.003109, 3: -0.213365}, abs=1e-6)
    assert by_key(full, 3) == pytest.approx({"1995": 0.434781, "1968": 0.358835, "1984": -0.833618,
                                             None: -0.605017}, abs=1e-6)
    assert by_key(full, 4) == pytest.approx({"Comedy|Romance": 0.028430, "Sci-Fi": 0.0,
                                             "Drama": -0.027682}, abs=1e-6)


def test_leaderboard(tables):
    _, train, test = tables
    board = {r["model_no"]: r for r in evaluation.leaderboard(train, test).collect()}
    expected = [0.866025, 0.612372, 0.552771, 0.736950, 0.522904, 0.514423]
    assert [board[i]["rmse"] for i in range(1, 7)] == pytest.approx(expected, abs=1e-6)
    assert board[6]["method"] == "Regularized Movie Mean and User Effects, with Year and Genre Effects"


def test_full_model_predictions(tables):
    _, train, test = tables
    model = fx.fit(train, fx.full_stages())
    got = {(r["user_id"], r["movie_id"]): r["prediction"] for r in model.transform(test).collect()}
    assert [got[(1, 3)], got[(1, 4)], got[(2, 2)], got[(3, 1)]] == pytest.approx(
        [2.202730, 2.283285, 3.506872, 3.684629], abs=1e-6)


def test_unseen_user_gives_null_prediction_and_rmse(spark, tables):
    movies, train, _ = tables
    extra = build_rated(spark.createDataFrame([(4, 1, 5.0, 1)], "user_id BIGINT, movie_id BIGINT, "
                                                                "rating DOUBLE, ts BIGINT"), movies)
    model = fx.fit(train, fx.PRESETS[3][1])
    row = evaluation.model_rmse(model, extra).first()
    assert row["n"] == 1 and row["rmse"] is None


def test_movie_effect_summary(tables):
    _, train, _ = tables
    summary = explore.effect_summary(fx.fit(train, [("movie", 0.0)]).tables[0]).first()
    assert summary["mean_effect"] == pytest.approx(-0.2)
    assert summary["sd_effect"] == pytest.approx(1.151086, abs=1e-6)


def test_recommendations_for_user_one(tables):
    movies, train, _ = tables
    model = fx.fit(train, fx.PRESETS[4][1])
    recs = recommend.recommend_for_user(model, train, movies, 1).orderBy("rank").collect()
    assert [r["movie_id"] for r in recs] == [3, 5, 4]


def test_histogram_edges(spark):
    effects = spark.createDataFrame([(float(x),) for x in [-0.05, 0.0, 0.05, 0.050001, 0.15]], "effect DOUBLE")
    rows = {r["bin"]: r["n"] for r in explore.effect_histogram(effects).collect()}
    assert rows == {-1: 1, 0: 2, 1: 2}


def test_rmse_is_exact(spark):
    frame = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0)], "a DOUBLE, p DOUBLE")
    value = frame.agg(fx.rmse(F.col("a"), F.col("p"))).first()[0]
    assert math.isclose(value, math.sqrt(0.5))
