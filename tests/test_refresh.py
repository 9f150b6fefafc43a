"""The nightly refresh folds deliveries in once; a rerun changes nothing."""

from cinebias.plans.common import Inputs
from cinebias.plans.refresh import nightly_refresh


def test_rerun_changes_nothing(spark, sf_small):
    first = sorted((tuple(r) for r in nightly_refresh(spark, sf_small).collect()), key=str)
    job = Inputs(spark, sf_small, "nightly_refresh")
    ratings_after = job.ratings().count()
    movies_after = job.movies().count()
    assert ratings_after > job.store.source("ratings").count()
    second = sorted((tuple(r) for r in nightly_refresh(spark, sf_small).collect()), key=str)
    assert first == second
    assert job.ratings().count() == ratings_after
    assert job.movies().count() == movies_after
    assert job.store.has(f"recommendations/{job.data_version()}")


def test_model_covers_new_movies(spark, sf_small):
    rows = nightly_refresh(spark, sf_small)
    movie_keys = {r["key"] for r in rows.where("kind = 'movie'").collect()}
    job = Inputs(spark, sf_small, "nightly_refresh")
    rated = {str(r["movie_id"]) for r in job.ratings().where("rating IS NOT NULL").select("movie_id").distinct().collect()}
    assert movie_keys == rated
