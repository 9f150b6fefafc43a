"""Physical plans: no Python in the hot path, no all-pairs joins, no whole-stratum windows."""

import contextlib
import io
import re

import pytest

from cinebias.operators import effects as fx
from cinebias.operators import backtest, recommend, splits, taste
from cinebias.operators.enrich import catalog_attributes
from cinebias.plans.common import Inputs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(frame):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def job(spark, sf_small):
    return Inputs(spark, sf_small, "plan-tests")


def test_recommendation_plan_has_no_user_movie_product(job):
    model = fx.fit(job.usable_rated(), fx.PRESETS[4][1])
    text = plan(recommend.recommend_all(recommend.movie_parts(model), recommend.user_effects(model),
                                        job.ratings(), job.movies()))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in text


def test_split_ranks_only_within_digest_prefixes(job):
    text = plan(splits.stratified_sample(job.usable_ratings(), 0.1, 1))
    assert not any(node in text for node in PYTHON_NODES + PAIR_NODES)
    specs = [line for line in text.splitlines() if "windowspecdefinition(" in line]
    ranking = [line for line in specs if "_h#" in line]
    assert ranking
    # A window that orders rows by their digest is partitioned by the digest
    # prefix too, so no task ranks a whole stratum.
    for line in ranking:
        assert "_b#" in line.split("windowspecdefinition(")[1]


def test_popular_movies_are_summed_before_they_are_shuffled(spark, job):
    plans = {}

    def keep(name, frame):
        plans[name] = plan(frame)
        return job.scratch(name, frame)

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = fx.fit(job.usable_ratings(), fx.full_stages(), materialize=keep, catalog=catalog_attributes(job.movies()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" not in plans["effects_1_movie"] and "partial_sum" in plans["effects_1_movie"]
    assert "user_id" not in plans["effects_3_year"]
    enriched = fx.fit(job.usable_rated(), fx.full_stages(), materialize=job.scratch)
    effects = [{(r["stage"], r["key"]): (r["n"], r["effect"]) for r in m.effect_rows().collect()} for m in (plain, enriched)]
    assert effects[0].keys() == effects[1].keys()
    for key, (n, effect) in effects[0].items():
        assert n == effects[1][key][0] and abs(effect - effects[1][key][1]) < 1e-9


def test_splits_are_stored_without_titles(job):
    job.train_test()
    for name in ("holdout", "train_test"):
        assert set(job.split_store().read(name).columns) == {"user_id", "movie_id", "rating", "ts", "split"}


def test_approximate_sample_is_drawn_once(job):
    written = []
    splits.approx_holdout(job.usable_ratings(), materialize=lambda name, frame: written.append(name) or frame)
    assert written == ["flagged"]


def test_backtest_gathers_a_users_ratings_before_summing(job):
    plans = {}
    keep = lambda name, frame: plans.setdefault(name, plan(frame)) and job.scratch(name, frame)
    backtest.backtest_by_year(job.ratings(), catalog_attributes(job.movies()), materialize=keep)
    assert "REPARTITION_BY_COL" in plans["backtest_users"]


@pytest.fixture
def large_tables(spark):
    """Spark broadcasts nothing by itself, as when every table is large."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_tastes_shuffle_ratings_once_by_user(spark, job, large_tables):
    ordered = spark.createDataFrame([(1, 0.5, 1, 1, 1)], "movie_id BIGINT, part DOUBLE, shelf INT, pos INT, size INT")
    users = spark.createDataFrame([(1, 0.1)], "user_id BIGINT, effect DOUBLE")
    keys = re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan(taste.tastes(ordered, users, job.ratings())))
    assert len(keys) == 2 and all(re.fullmatch(r"user_id#\d+L?", key) for key in keys)
