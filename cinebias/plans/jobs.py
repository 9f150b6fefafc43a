"""Jobs over a folder of delivered tables.

Every function here takes a session and the folder that holds the delivered
tables (``ratings.parquet``, ``movies.parquet``, ...) and returns the job's
result as a DataFrame.  Jobs that must leave a table behind write it under
the shared folder named by ``spark.checkpoint.dir`` first and return the
written rows.  Jobs that take a ``workspace`` and are given the same name work
on the same ratings and catalog: what one appends, the next one fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.operators import effects as fx
from cinebias.operators import (backtest, evaluation, explore, ingest, joint, monitor, quality, recommend,
                                releases, splits, taste, tuning)
from cinebias.operators.enrich import catalog_attributes, movie_years
from cinebias.plans.common import Inputs
from cinebias.sources import archives
from cinebias.sources.lines import scan_movie_lines, scan_rating_lines

SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "year", "split"]


# ------------------------------------------------------------------ enrichment
def build_rated(spark: SparkSession, base: str) -> DataFrame:
    """Every rating enriched with title, genres and release year, written as a table."""
    job = Inputs(spark, base, "build_rated")
    return job.store.write("rated", job.rated())


def extract_year(spark: SparkSession, base: str) -> DataFrame:
    """Each catalog movie's release year, from the first '(dddd)' in its title."""
    return movie_years(Inputs(spark, base, "extract_year").movies())


# ---------------------------------------------------------------------- splits
def rating_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """The rating strata every stratified split uses, with their sizes."""
    return splits.rating_strata(Inputs(spark, base, "rating_quartiles").usable_ratings())


def stratified_split(spark: SparkSession, base: str, fraction: float = 0.1,
                     seed: int = 1) -> DataFrame:
    """A repeatable exact-quota sample of usable ratings, stratified by rating."""
    job = Inputs(spark, base, "stratified_split")
    return splits.stratified_sample(job.usable_ratings(), fraction, seed,
                                    materialize=job.scratch)


def holdout_with_add_back(spark: SparkSession, base: str) -> DataFrame:
    """Development and validation rows; every validation user and movie occurs in dev."""
    return Inputs(spark, base, "holdout_with_add_back").holdout().select(*SPLIT_COLUMNS)


def train_test_with_drop(spark: SparkSession, base: str) -> DataFrame:
    """Train, test and dropped rows of the development set."""
    return Inputs(spark, base, "train_test_with_drop").train_test().select(*SPLIT_COLUMNS)


def approx_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """A one-pass 10% hold-out with independent per-row sampling and exact add-back."""
    job = Inputs(spark, base, "approx_holdout_split")
    split = splits.approx_holdout(job.usable_ratings(), 0.1, 1, materialize=job.scratch)
    job.with_titles(split).write.mode("overwrite").partitionBy("split").parquet(job.store.path("holdout"))
    return job.store.read("holdout").select(*SPLIT_COLUMNS)


def approx_rating_quartiles(spark: SparkSession, base: str,
                            accuracy: int = 10000) -> DataFrame:
    """Rating quartiles from a mergeable sketch, within 1/accuracy of the rank."""
    job = Inputs(spark, base, "approx_rating_quartiles")
    qs = [0.25, 0.5, 0.75]
    values = job.usable_ratings().agg(
        F.percentile_approx("rating", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")


# ---------------------------------------------------------------------- models
def _effects_job(spark: SparkSession, base: str, name: str, stages) -> DataFrame:
    job = Inputs(spark, base, name)
    return job.fit(job.usable_ratings(), stages).effect_rows()


def model_global_mean(spark: SparkSession, base: str) -> DataFrame:
    """The mean of all usable ratings and their number."""
    job = Inputs(spark, base, "model_global_mean")
    return job.usable_ratings().agg(F.avg("rating").alias("mu"),
                                    F.count(F.lit(1)).alias("n"))


def model_item_effects(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's mean deviation from the global mean, unshrunk."""
    job = Inputs(spark, base, "model_item_effects")
    model = job.fit(job.usable_ratings(), [("movie", 0.0)])
    return model.tables[0].select("movie_id", F.col("n").cast("bigint"), "effect")


def model_item_user_effects(spark: SparkSession, base: str) -> DataFrame:
    """Unshrunk movie effects, then each user's mean remaining deviation."""
    return _effects_job(spark, base, "model_item_user_effects", fx.PRESETS[3][1])


def model_regularized_effects(spark: SparkSession, base: str, penalty: float = 4.9) -> DataFrame:
    """Movie and user effects shrunk with one shared penalty."""
    return _effects_job(spark, base, "model_regularized_effects",
                        [("movie", penalty), ("user", penalty)])


def model_year_effects(spark: SparkSession, base: str) -> DataFrame:
    """The shrunken movie and user model plus an unshrunk release-year effect."""
    return _effects_job(spark, base, "model_year_effects", fx.PRESETS[5][1])


def model_genre_effects(spark: SparkSession, base: str) -> DataFrame:
    """The full model: movie, user, year and shrunken genre-string effects."""
    return _effects_job(spark, base, "model_genre_effects", fx.PRESETS[6][1])


def fit_full_model(spark: SparkSession, base: str, penalties: Sequence[float] | None = None,
                   workspace: str | None = None) -> DataFrame:
    """Fit the full model on all usable ratings and save it as a model version.

    ``penalties`` are those of the movie, user, year and genre effects; by default the tuned ones.
    """
    job = Inputs(spark, base, "fit_full_model", workspace)
    return job.full_model(penalties).effect_rows()


# ----------------------------------------------------------------- exploration
def _item_effects(job: Inputs) -> DataFrame:
    return job.fit(job.usable_ratings(), [("movie", 0.0)]).tables[0]


def item_effect_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Counts of movie effects in bins of width 0.1."""
    return explore.effect_histogram(_item_effects(Inputs(spark, base, "item_effect_histogram")))


def item_effect_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and sample standard deviation of the movie effects."""
    return explore.effect_summary(_item_effects(Inputs(spark, base, "item_effect_summary")))


def year_deviation(spark: SparkSession, base: str, mu: float | None = None) -> DataFrame:
    """Each release year's mean rating and its deviation from ``mu``, by default the overall mean."""
    job = Inputs(spark, base, "year_deviation")
    return explore.year_deviation(job.ratings(), mu, catalog_attributes(job.movies()))


def genre_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating, count and rank of every genre string."""
    job = Inputs(spark, base, "genre_profile")
    return explore.genre_profile(job.ratings(), catalog_attributes(job.movies()))


def top_genres(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The genre strings with the highest mean rating."""
    return explore.top_ranked(genre_profile(spark, base), k)


def bottom_genres(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The genre strings with the lowest mean rating, from the end of the ranking."""
    return explore.bottom_ranked(genre_profile(spark, base), k)


def top_movies_by_effect(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The movies with the largest movie effect, with their titles."""
    job = Inputs(spark, base, "top_movies_by_effect")
    return explore.top_by_effect(_item_effects(job), job.movies(), k)


# ------------------------------------------------------- evaluation and scoring
def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of the six nested models fitted on the training split, written as a table."""
    job = Inputs(spark, base, "model_leaderboard")
    board = evaluation.leaderboard(job.train(), job.test(), materialize=job.scratch)
    return job.store.write("leaderboard", board)


def validate_full_model(spark: SparkSession, base: str) -> DataFrame:
    """The full model refitted on dev with a fresh mean, scored on validation."""
    job = Inputs(spark, base, "validate_full_model")
    model = job.fit(job.dev_ratings(), fx.full_stages())
    return job.store.write("validation_result", evaluation.model_rmse(model, job.validation()))


def validate_item_user_model(spark: SparkSession, base: str) -> DataFrame:
    """The shrunken movie and user model refitted on dev, scored on validation."""
    job = Inputs(spark, base, "validate_item_user_model")
    model = job.fit(job.dev_ratings(), fx.PRESETS[4][1])
    return job.store.write("validation_result", evaluation.model_rmse(model, job.validation()))


def backtest_by_year(spark: SparkSession, base: str) -> DataFrame:
    """The full model's error in each calendar year, fitted on all earlier ratings alone."""
    job = Inputs(spark, base, "backtest_by_year")
    return backtest.backtest_by_year(job.ratings(), catalog_attributes(job.movies()), materialize=job.scratch)


def _valid_delivered(job: Inputs) -> DataFrame:
    """Valid delivered rating lines with their movie's year and genres."""
    lines = ingest.valid_lines(job.store.source("rating_lines"))
    attrs = catalog_attributes(job.movies()).select("movie_id", "year", "genres")
    return lines.join(attrs, "movie_id", "left")


def predict_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every valid delivered rating scored with the saved full model."""
    job = Inputs(spark, base, "predict_ratings")
    scored = job.full_model().transform(_valid_delivered(job))
    return scored.select("source_file", "line_no", "user_id", "movie_id", "rating", "prediction")


def score_new_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The saved full model's error on delivered ratings, per UTC day of arrival and overall."""
    job = Inputs(spark, base, "score_new_ratings")
    scored = job.full_model().transform(_valid_delivered(job))
    return monitor.daily_error(scored)


# ----------------------------------------------------------------------- tuning
def tune_item_user_penalty(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of the shared movie and user penalty over 0, 0.1, ..., 10."""
    job = Inputs(spark, base, "tune_item_user_penalty")
    sweep = tuning.sweep_stage(job.train_ratings(), job.test_ratings(), [("movie", 0.0), ("user", 0.0)], 0,
                               tuning.grid(0, 10, 0.1), tied=[1], materialize=job.scratch)
    return tuning.best_flag(sweep, "rmse", ["penalty"])


def penalty_curve_by_activity(spark: SparkSession, base: str) -> DataFrame:
    """The same sweep for users grouped by how much they rate, which shows where shrinkage helps."""
    job = Inputs(spark, base, "penalty_curve_by_activity")
    test = job.test_ratings().join(tuning.activity_bands(job.train_ratings()), "user_id")
    sweep = tuning.sweep_stage(job.train_ratings(), test, [("movie", 0.0), ("user", 0.0)], 0, tuning.grid(0, 10, 0.1),
                               tied=[1], materialize=job.scratch, by=["min_ratings"])
    return tuning.best_flag(sweep, "rmse", ["penalty"], within=["min_ratings"])


def _genre_sweep(spark: SparkSession, base: str, name: str, year_added: bool) -> DataFrame:
    job = Inputs(spark, base, name)
    stages = [("movie", 4.9), ("user", 4.9), ("year", 0.0), ("genres", 0.0)]
    sweep = tuning.sweep_stage(job.train(), job.test(), stages, 3, tuning.grid(33, 37, 0.5),
                               year_added=year_added, materialize=job.scratch)
    return tuning.best_flag(sweep, "rmse", ["penalty"])


def tune_genre_penalty(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of the genre penalty over 33, 33.5, ..., 37 with earlier stages fixed."""
    return _genre_sweep(spark, base, "tune_genre_penalty", False)


def tune_genre_penalty_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The genre sweep with the year effect added back in the genre residual."""
    return _genre_sweep(spark, base, "tune_genre_penalty_as_written", True)


def tune_year_penalty(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of a year penalty over 0, 5, ..., 100 with movie and user fixed."""
    job = Inputs(spark, base, "tune_year_penalty")
    stages = [("movie", 4.9), ("user", 4.9), ("year", 0.0)]
    sweep = tuning.sweep_stage(job.train(), job.test(), stages, 2, tuning.grid(0, 100, 5),
                               materialize=job.scratch)
    return tuning.best_flag(sweep, "rmse", ["penalty"])


def tune_item_user_penalties_separately(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE over a grid of separate movie and user penalties, 0 to 10 by 0.5 each."""
    job = Inputs(spark, base, "tune_item_user_penalties_separately")
    values = tuning.grid(0, 10, 0.5)
    sweep = tuning.sweep_two_penalties(job.train_ratings(), job.test_ratings(), values, values,
                                       materialize=job.scratch)
    return tuning.best_flag(sweep, "rmse", ["penalty_movie", "penalty_user"])


def cross_validate_penalty(spark: SparkSession, base: str) -> DataFrame:
    """5-fold cross-validated RMSE of the shared penalty over 0, 0.5, ..., 10 on dev."""
    job = Inputs(spark, base, "cross_validate_penalty")
    return tuning.cross_validate(job.dev_ratings(), tuning.grid(0, 10, 0.5), materialize=job.scratch)


def tune_all_penalties(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate search of all four stage penalties for the lowest full-model test RMSE."""
    job = Inputs(spark, base, "tune_all_penalties")
    result = tuning.coordinate_search(job.train_ratings(), job.test_ratings(), fx.FULL_PENALTIES,
                                      materialize=job.scratch, catalog=catalog_attributes(job.movies()))
    return job.store.write("penalty_search", result)


# --------------------------------------------------------------- recommendation
def _regularized(job: Inputs) -> fx.EffectsModel:
    return job.fit(job.usable_ratings(), fx.PRESETS[4][1])


def score_movies_for_user(spark: SparkSession, base: str, user_id: int | None = None) -> DataFrame:
    """One user's predicted rating for every movie with an effect."""
    job = Inputs(spark, base, "score_movies_for_user")
    user = recommend.sample_user(job.ratings()) if user_id is None else user_id
    return recommend.score_movies_for_user(_regularized(job), user)


def unseen_movies_for_user(spark: SparkSession, base: str, user_id: int | None = None) -> DataFrame:
    """The scored movies one user has not rated yet."""
    job = Inputs(spark, base, "unseen_movies_for_user")
    user = recommend.sample_user(job.ratings()) if user_id is None else user_id
    return recommend.unseen_movies_for_user(_regularized(job), job.ratings(), user)


def recommend_for_user(spark: SparkSession, base: str, user_id: int | None = None) -> DataFrame:
    """The five best-predicted unseen movies for one user, with titles."""
    job = Inputs(spark, base, "recommend_for_user")
    user = recommend.sample_user(job.ratings()) if user_id is None else user_id
    return recommend.recommend_for_user(_regularized(job), job.ratings(), job.movies(), user)


def recommend_for_user_as_written(spark: SparkSession, base: str,
                                  user_id: int | None = None) -> DataFrame:
    """Five movies for one user from the model fitted on train, excluding movies rated in dev."""
    job = Inputs(spark, base, "recommend_for_user_as_written")
    user = recommend.sample_user(job.ratings()) if user_id is None else user_id
    model = job.fit(job.train_ratings(), fx.PRESETS[4][1])
    return recommend.recommend_for_user(model, job.dev_ratings(), job.movies(), user)


def _all_users(job: Inputs, model: fx.EffectsModel) -> DataFrame:
    return recommend.recommend_all(recommend.movie_parts(model, job.movies()),
                                   recommend.user_effects(model), job.store.ratings(), job.movies(),
                                   materialize=job.scratch)


def recommend_all_users(spark: SparkSession, base: str) -> DataFrame:
    """Five unseen movies for every user with a user effect, written as a table."""
    job = Inputs(spark, base, "recommend_all_users")
    return job.store.write("recommendations", _all_users(job, _regularized(job)))


def recommend_all_users_full_model(spark: SparkSession, base: str) -> DataFrame:
    """Five unseen movies for every user from the full model, written as a table."""
    job = Inputs(spark, base, "recommend_all_users_full_model")
    return job.store.write("recommendations", _all_users(job, job.full_model()))


def recommend_by_user_taste(spark: SparkSession, base: str) -> DataFrame:
    """Five unseen movies for every user by the full model and their own taste in genres, written as a table."""
    job = Inputs(spark, base, "recommend_by_user_taste")
    recs = taste.recommend_by_taste(job.full_model(), job.ratings(), job.movies(), materialize=job.scratch)
    return job.store.write("recommendations", recs)


def serve_rec_requests(spark: SparkSession, base: str) -> DataFrame:
    """Each stored request answered with its user's five recommendations; others reported."""
    job = Inputs(spark, base, "serve_rec_requests")
    recs = job.store.write("recommendations", _all_users(job, _regularized(job)))
    answers, unanswered = recommend.serve_requests(job.store.source("rec_requests"), recs)
    job.store.write("unanswered_requests", unanswered)
    return job.store.write("answers", answers)


def recommend_for_new_users(spark: SparkSession, base: str) -> DataFrame:
    """Stored requests of users without ratings, answered with the best movies by the movie part alone."""
    job = Inputs(spark, base, "recommend_for_new_users")
    model = _regularized(job)
    return recommend.serve_newcomers(job.store.source("rec_requests"), recommend.movie_parts(model), recommend.user_effects(model),
                                     job.ratings(), job.movies(), materialize=job.scratch)


def recommendation_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per rank, how often users rated a recommended movie in the deliveries that came afterwards."""
    job = Inputs(spark, base, "recommendation_hit_rate")
    statuses = ingest.line_statuses(job.store.source("rating_lines"), job.ratings())
    loaded = job.scratch("loaded", statuses.where("status = 'loaded'").select("user_id", "movie_id", "rating"))
    return recommend.hit_rates(_all_users(job, _regularized(job)), loaded)


# ------------------------------------------------------------ sources and ingest
def scan_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered rating line parsed into typed fields, unvalidated."""
    return scan_rating_lines(Inputs(spark, base, "scan_ratings").store.source("rating_lines"))


def scan_movies(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog dump line cut into movie id, title and genres."""
    return scan_movie_lines(Inputs(spark, base, "scan_movies").store.source("movie_lines"))


def ingest_rating_lines(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Judge the delivered rating lines and append the new ratings; idempotent."""
    job = Inputs(spark, base, "ingest_rating_lines", workspace)
    return ingest.ingest_rating_lines(job.store, job.store.source("rating_lines"))


def ingest_movie_lines(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Upsert the catalog from the dump, last line per id winning; idempotent."""
    job = Inputs(spark, base, "ingest_movie_lines", workspace)
    return ingest.ingest_movie_lines(job.store, job.store.source("movie_lines"))


def scan_archive_member(spark: SparkSession, base: str, member: str = "ratings.dat") -> DataFrame:
    """The text lines of one member of every stored zip archive; archives lacking it reported."""
    job = Inputs(spark, base, "scan_archive_member")
    scanned = job.store.write("scan", archives.scan_member(job.store.source("archives"), member))
    job.store.write("missing_member", scanned.where(~F.col("found")).select("archive_id", "path"))
    return scanned.where(F.col("found")).select("archive_id", "path", "line_no", "line")


def ingest_archives(spark: SparkSession, base: str) -> DataFrame:
    """Every zipped release's ratings, typed and enriched with that release's titles."""
    job = Inputs(spark, base, "ingest_archives")
    rows, quarantine = releases.release_ratings(job.store.source("archives"), job.scratch)
    job.store.write("quarantine", quarantine)
    return job.store.write("rated", rows)


def load_releases_from_storage(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings of every zipped or unpacked release in ``folder``, typed and enriched with its titles."""
    job = Inputs(spark, folder, "load_releases_from_storage")
    rows, quarantine, missing = releases.stored_ratings(spark, folder, job.scratch)
    job.store.write("quarantine", quarantine)
    job.store.write("releases_without_ratings", missing)
    return job.store.write("rated", rows)


def wrangle_archives_to_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Each release's ratings split alone into dev and a 10% validation set with add-back."""
    job = Inputs(spark, base, "wrangle_archives_to_holdout")
    rows, quarantine = releases.release_ratings(job.store.source("archives"), job.scratch)
    job.store.write("quarantine", quarantine)
    split = releases.release_holdout(rows.drop("year"), materialize=job.scratch)
    split.write.mode("overwrite").partitionBy("split").parquet(job.store.path("holdout"))
    return job.store.read("holdout").select("archive_id", "user_id", "movie_id", "rating", "ts",
                                            "title", "genres", "split")


# ---------------------------------------------------------------------- quality
def rating_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each kind of defect in the ratings table."""
    job = Inputs(spark, base, "rating_quality_report")
    return quality.rating_quality_report(job.ratings(), job.movies())


def resolve_repeat_ratings(spark: SparkSession, base: str) -> DataFrame:
    """One current rating per user and movie, the latest winning."""
    return quality.resolve_repeat_ratings(Inputs(spark, base, "resolve_repeat_ratings").ratings())


def orphan_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rated movie ids missing from the catalog, with volume and dump presence."""
    job = Inputs(spark, base, "orphan_ratings")
    return quality.orphan_ratings(job.ratings(), job.movies(), job.store.source("movie_lines"))


def catalog_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Movie ids listed on more than one catalog dump line."""
    job = Inputs(spark, base, "catalog_duplicate_ids")
    return quality.catalog_duplicate_ids(job.store.source("movie_lines"), job.movies())


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users, movies and user-movie pairs."""
    return quality.approx_distinct_counts(Inputs(spark, base, "approx_distinct_counts").ratings())


def fit_item_user_joint(spark: SparkSession, base: str) -> DataFrame:
    """Movie and user effects solving the joint penalised least-squares problem."""
    job = Inputs(spark, base, "fit_item_user_joint")
    return joint.fit_joint(job.usable_ratings(), 4.9, materialize=job.scratch)
