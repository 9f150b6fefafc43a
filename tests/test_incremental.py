"""Batches folded into the saved sums give the same model as a refit (made-up ratings)."""

import random

import pytest

from cinebias.operators.effects import FULL_PENALTIES, fit, full_stages
from cinebias.operators.enrich import catalog_attributes
from cinebias.operators.incremental import EffectSums
from cinebias.plans import jobs, reference_sql, refresh
from cinebias.store import Store
import oracle

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"


def same_effects(a, b):
    a, b = ({(r["stage"], r["kind"], r["key"]): (r["n"], r["effect"]) for r in m.effect_rows().collect()} for m in (a, b))
    assert a.keys() == b.keys()
    for key, (n, effect) in a.items():
        assert (n, effect) == (b[key][0], pytest.approx(b[key][1], abs=1e-9)), key


def test_any_order_equals_a_refit(spark, tmp_path):
    rng = random.Random(4)
    rate = lambda users, movies, n: [(rng.choice(users), rng.choice(movies), rng.choice([1.0, 2.5, 5.0]), i) for i in range(n)]
    base = str(tmp_path / "tables")
    start = rate(range(20), range(8), 150) + [(1, 1, None, 5), (99, 7, None, None)]
    spark.createDataFrame(start, RATINGS).write.parquet(f"{base}/ratings.parquet")
    spark.createDataFrame([(m, f"M{m} ({1990 + m % 3})" if m % 4 else f"M{m}", [None, "Drama", "drama "][m % 3]) for m in range(9)],
                          "movie_id BIGINT, title STRING, genres STRING").write.parquet(f"{base}/movies.parquet")
    batches = {"a": rate([3], [2], 1), "b": rate(range(15, 30), range(5, 12), 40), "c": []}
    models = []
    for order in ("abc", "cba"):
        store = Store(spark, base, str(tmp_path / order))
        sums = EffectSums(store, FULL_PENALTIES)
        sums.catch_up()
        for name in order:
            store.append_ratings(name, spark.createDataFrame(batches[name], RATINGS))
            store.append_ratings(name, spark.createDataFrame(batches[name], RATINGS))  # delivered twice
            if name == "b":
                sums.catch_up()  # "a" and "b" together in one order
        EffectSums(store, FULL_PENALTIES).catch_up()  # as after a restart
        sums.catch_up()
        models.append(sums.model())
    refit = fit(store.ratings(), full_stages(), catalog=catalog_attributes(store.movies()))
    same_effects(models[0], refit)
    same_effects(models[1], refit)


def test_shared_workspace(spark, sf_small):
    """What the ingest appends in a workspace, the refresh folds in and later fits use."""
    jobs.ingest_rating_lines(spark, sf_small, workspace="shared")
    frame = refresh.incremental_effects_refresh(spark, sf_small, workspace="shared")
    assert oracle.compare(frame, reference_sql.INCREMENTAL_EFFECTS_REFRESH, sf_small) == []
    assert oracle.compare(jobs.fit_full_model(spark, sf_small, workspace="shared"), reference_sql.INCREMENTAL_EFFECTS_REFRESH, sf_small) == []


def test_refresh_by_file(spark, sf_odd):
    frame = refresh.incremental_effects_refresh(spark, sf_odd)
    assert oracle.compare(frame, reference_sql.INCREMENTAL_EFFECTS_REFRESH, sf_odd) == []


def test_waiting_batches_are_folded_together(spark, sf_small, tmp_path):
    store = Store(spark, sf_small, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, m, 3.0, m, f"batch-{m}") for m in range(1, 6)], f"{RATINGS}, batch STRING")
    sums = EffectSums(store, FULL_PENALTIES)
    for _ in range(2):
        store.append_rating_batches("made-up", rows, "batch")
        sums.catch_up()
    folds = store.batches(sums._kind())
    assert len(folds) == 6 and len(set(folds.values())) == 1 + 1
    assert store.ratings().count() == store.source("ratings").count() + 5
