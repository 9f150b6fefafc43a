"""Every job with reference SQL returns the same rows as DuckDB does on the same tables."""

import pytest

import oracle
from cinebias.plans import jobs, reference_sql

# Job name -> reference SQL constant, for every job whose result SQL states exactly.
CASES = {
    "build_rated": "BUILD_RATED",
    "extract_year": "EXTRACT_YEAR",
    "rating_quartiles": "RATING_QUARTILES",
    "stratified_split": "STRATIFIED_SPLIT",
    "holdout_with_add_back": "HOLDOUT_WITH_ADD_BACK",
    "train_test_with_drop": "TRAIN_TEST_WITH_DROP",
    "model_global_mean": "MODEL_GLOBAL_MEAN",
    "model_item_effects": "MOVIE_EFFECTS",
    "model_item_user_effects": "MODEL_ITEM_USER_EFFECTS",
    "model_regularized_effects": "MODEL_REGULARIZED_EFFECTS",
    "model_year_effects": "MODEL_YEAR_EFFECTS",
    "model_genre_effects": "MODEL_GENRE_EFFECTS",
    "fit_full_model": "FIT_FULL_MODEL",
    "item_effect_histogram": "ITEM_EFFECT_HISTOGRAM",
    "item_effect_summary": "ITEM_EFFECT_SUMMARY",
    "year_deviation": "YEAR_DEVIATION",
    "genre_profile": "GENRE_PROFILE",
    "top_genres": "TOP_GENRES",
    "bottom_genres": "BOTTOM_GENRES",
    "top_movies_by_effect": "TOP_MOVIES_BY_EFFECT",
    "model_leaderboard": "MODEL_LEADERBOARD",
    "validate_full_model": "VALIDATE_FULL_MODEL",
    "validate_item_user_model": "VALIDATE_ITEM_USER_MODEL",
    "scan_ratings": "SCAN_RATINGS",
    "scan_movies": "SCAN_MOVIES",
    "predict_ratings": "PREDICT_RATINGS",
    "score_new_ratings": "SCORE_NEW_RATINGS",
    "tune_item_user_penalty": "TUNE_ITEM_USER_PENALTY",
    "penalty_curve_by_activity": "PENALTY_CURVE_BY_ACTIVITY",
    "tune_genre_penalty": "TUNE_GENRE_PENALTY",
    "tune_genre_penalty_as_written": "TUNE_GENRE_PENALTY_AS_WRITTEN",
    "tune_year_penalty": "TUNE_YEAR_PENALTY",
    "tune_item_user_penalties_separately": "TUNE_ITEM_USER_PENALTIES_SEPARATELY",
    "score_movies_for_user": "SCORE_MOVIES_FOR_USER",
    "unseen_movies_for_user": "UNSEEN_MOVIES_FOR_USER",
    "recommend_for_user": "RECOMMEND_FOR_USER",
    "recommend_for_user_as_written": "RECOMMEND_FOR_USER_AS_WRITTEN",
    "recommend_all_users": "RECOMMEND_ALL_USERS",
    "recommend_all_users_full_model": "RECOMMEND_ALL_USERS_FULL_MODEL",
    "recommend_by_user_taste": "RECOMMEND_BY_USER_TASTE",
    "backtest_by_year": "BACKTEST_BY_YEAR",
    "serve_rec_requests": "SERVE_REC_REQUESTS",
    "recommend_for_new_users": "RECOMMEND_FOR_NEW_USERS",
    "recommendation_hit_rate": "RECOMMENDATION_HIT_RATE",
    "ingest_rating_lines": "INGEST_RATING_LINES",
    "ingest_movie_lines": "INGEST_MOVIE_LINES",
    "rating_quality_report": "RATING_QUALITY_REPORT",
    "resolve_repeat_ratings": "RESOLVE_REPEAT_RATINGS",
    "orphan_ratings": "ORPHAN_RATINGS",
    "catalog_duplicate_ids": "CATALOG_DUPLICATE_IDS",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    frame = getattr(jobs, name)(spark, sf_small)
    assert oracle.compare(frame, getattr(reference_sql, CASES[name]), sf_small) == []


@pytest.mark.parametrize("name", ["build_rated", "holdout_with_add_back", "train_test_with_drop",
                                  "model_genre_effects", "model_leaderboard", "genre_profile",
                                  "recommend_all_users", "ingest_rating_lines", "ingest_movie_lines",
                                  "rating_quality_report", "resolve_repeat_ratings", "scan_ratings",
                                  "scan_movies", "predict_ratings", "catalog_duplicate_ids",
                                  "recommend_by_user_taste", "backtest_by_year"])
def test_odd_tables(spark, sf_odd, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    frame = getattr(jobs, name)(spark, sf_odd)
    assert oracle.compare(frame, getattr(reference_sql, CASES[name]), sf_odd) == []
