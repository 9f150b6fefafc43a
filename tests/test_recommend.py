"""Batch recommendations equal a brute-force ranking of every unseen movie."""

import pytest

from cinebias.operators import effects as fx
from cinebias.operators import recommend
from cinebias.plans.common import Inputs


def brute_force(model, history, k=5):
    movies = {r["movie_id"]: r["effect"] for r in model.tables[0].collect()}
    users = {r["user_id"]: r["effect"] for r in model.tables[1].collect()}
    seen = {}
    for r in history.select("user_id", "movie_id").collect():
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
    order = sorted(movies, key=lambda m: (-round(model.mu + movies[m], 9), m))
    out = {}
    for u, e in users.items():
        picks = [m for m in order if m not in seen.get(u, set())][:k]
        out[u] = [(m, model.mu + movies[m] + e) for m in picks]
    return out


@pytest.mark.parametrize("depth", [2, 1024])
def test_all_users_equal_brute_force(spark, sf_small, depth):
    job = Inputs(spark, sf_small, "recommend-tests")
    model = fx.fit(job.usable_rated(), fx.PRESETS[4][1])
    recs = recommend.recommend_all(recommend.movie_parts(model), recommend.user_effects(model),
                                   job.ratings(), job.movies(), depth=depth)
    got = {}
    for r in recs.orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["movie_id"], r["prediction"]))
    expected = brute_force(model, job.ratings())
    assert set(got) == {u for u, picks in expected.items() if picks}
    for u, picks in expected.items():
        if picks:
            assert [m for m, _ in got[u]] == [m for m, _ in picks]
            assert [p for _, p in got[u]] == pytest.approx([p for _, p in picks])


def test_users_who_saw_almost_everything(spark):
    # Made-up ratings: user 1 rated every movie but one, user 2 rated them all.
    rows = [(1, m, 3.0 + (m % 3) / 2, m) for m in range(1, 10)] + \
           [(2, m, 4.0, m) for m in range(1, 11)] + [(3, 10, 2.0, 1)]
    history = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    movies = spark.createDataFrame([(m, f"Film {m} (2000)", "Drama") for m in range(1, 11)],
                                   "movie_id BIGINT, title STRING, genres STRING")
    model = fx.fit(history, fx.PRESETS[4][1])
    recs = recommend.recommend_all(recommend.movie_parts(model), recommend.user_effects(model),
                                   history, movies, depth=2).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r["movie_id"])
    assert by_user[1] == [10]
    assert 2 not in by_user
    assert len(by_user[3]) == 5 and 10 not in by_user[3]
