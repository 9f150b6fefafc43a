"""The study's report holds the same figures as the jobs for its single parts."""

from collections import defaultdict

from pytest import approx

from cinebias.plans import jobs
from cinebias.plans.study import rating_study_report


def test_report_agrees_with_its_parts(spark, sf_small):
    found = defaultdict(list)
    for r in rating_study_report(spark, sf_small).collect():
        found[r.section].append((r.item, r.value, r.text))
    sizes = {item: value for item, value, _ in found["data"]}
    assert sizes["dev rows"] + sizes["validation rows"] == sizes["usable rows"] <= sizes["rated rows"]
    assert 0 < sizes["test rows"] < sizes["train rows"] < sizes["dev rows"]
    board = {str(r.model_no): (r.rmse, r.method) for r in jobs.model_leaderboard(spark, sf_small).collect()}
    assert {item: (approx(value), text) for item, value, text in found["leaderboard"]} == board
    assert found["validation"] == [("full model rmse", approx(jobs.validate_full_model(spark, sf_small).first().rmse), None)]
    assert [len(found[s]) for s in ("top genres", "bottom genres", "recommendations", "movie effects")] == [5, 5, 5, 2]
    best, worst = ([value for _, value, _ in sorted(found[s])] for s in ("top genres", "bottom genres"))
    assert min(best) >= max(worst)
