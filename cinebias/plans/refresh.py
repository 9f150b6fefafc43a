"""The nightly refresh: fold a day's deliveries into the tables, refit, re-recommend.

Steps, each skipped when its output is already committed, so a rerun after
success changes nothing and a rerun after a failure finishes only the
missing steps:

1. upsert the catalog from the day's dump (journaled per dump);
2. judge the day's rating lines and append the new ratings (journaled per delivery);
3. fit the full model on the updated tables and save it as a model version
   named after the content of those tables;
4. rewrite every user's recommendations from that model version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinebias.operators import ingest, recommend
from cinebias.operators.effects import FULL_PENALTIES
from cinebias.operators.incremental import EffectSums
from cinebias.plans.common import Inputs


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the refresh over the delivered tables; returns the new model's effect rows."""
    job = Inputs(spark, base, "nightly_refresh")
    store = job.store
    ingest.ingest_movie_lines(store, store.source("movie_lines"))
    ingest.ingest_rating_lines(store, store.source("rating_lines"))
    model = job.full_model()
    name = f"recommendations/{job.data_version()}"
    if not store.has(name):
        recs = recommend.recommend_all(recommend.movie_parts(model, job.movies()),
                                       recommend.user_effects(model), job.store.ratings(), job.movies(),
                                       materialize=job.scratch)
        store.write(name, recs)
    return model.effect_rows()


def incremental_effects_refresh(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Append the delivered ratings, file by file, and fold each batch into the saved full model.

    Returns the new model's effect rows.  Batches that other jobs of the workspace
    have appended are folded in too.  A rerun after a stop goes on where it stopped.
    """
    job = Inputs(spark, base, "incremental_effects_refresh", workspace)
    sums = EffectSums(job.store, FULL_PENALTIES)
    sums.catch_up()
    ingest.ingest_rating_lines(job.store, job.store.source("rating_lines"), by_file=True)
    sums.catch_up()
    path = job.full_model_path(FULL_PENALTIES)
    if not job.store.written(f"{path}/meta"):
        sums.model().save(path, extra={"penalties": list(FULL_PENALTIES)})
    return job.full_model().effect_rows()
