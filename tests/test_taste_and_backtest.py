"""Small made-up ratings: users who have seen nearly everything, empty years and odd times."""

import random

import pandas as pd
import pytest

import oracle
from cinebias.operators import backtest
from cinebias.plans import jobs, reference_sql

YEAR = 31_556_952


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng, base = random.Random(8), tmp_path_factory.mktemp("tables")
    rows = [(u, m, rng.choice([0.5, 3.0, 4.5]), rng.choice([0, 1, 2, 5, 6]) * YEAR + rng.randrange(1000)) for u in range(1, 25) for m in range(14) if rng.random() < u / 25]
    rows += [(24, m, None, 5) for m in range(12)] + rows[:5] + [(1, 3, 4.0, None), (2, 3, 4.0, 10**15), (2, 4, 4.0, -10**15), (3, 3, 1.0, -10**10), (30, 99, 2.0, 7)]
    ratings = pd.DataFrame(rows, columns=["user_id", "movie_id", "rating", "ts"]).astype({"ts": "Int64"})
    ratings.to_parquet(base / "ratings.parquet")
    movies = [(m, f"M{m} (19{90 + m % 4})" if m % 5 else f"M{m}", [None, "Drama", "drama", "War|Drama", ""][m % 5]) for m in range(14)]
    pd.DataFrame(movies, columns=["movie_id", "title", "genres"]).to_parquet(base / "movies.parquet")
    return str(base)


def test_taste(spark, folder):
    recs = jobs.recommend_by_user_taste(spark, folder)
    assert oracle.compare(recs, reference_sql.RECOMMEND_BY_USER_TASTE, folder) == []
    assert recs.where("user_id = 24").count() < 5 < recs.count()


@pytest.mark.parametrize("at_once", [24, 2])
def test_backtest(spark, folder, monkeypatch, at_once):
    monkeypatch.setattr(backtest, "YEARS_AT_ONCE", at_once)
    assert oracle.compare(jobs.backtest_by_year(spark, folder), reference_sql.BACKTEST_BY_YEAR, folder) == []


def test_backtest_without_ratings(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 5)], "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    catalog = spark.createDataFrame([], "movie_id BIGINT, year STRING, genres STRING")
    assert backtest.backtest_by_year(ratings, catalog).count() == backtest.backtest_by_year(ratings.limit(0), catalog).count() == 0
