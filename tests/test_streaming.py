"""Streaming jobs reach the batch result, also across a restart."""

import datetime
import os
import tempfile

from cinebias.operators import ingest, monitor
from cinebias.operators.effects import fit
from cinebias.store import Store
from cinebias.streaming import jobs

RECEIVED = datetime.datetime(2019, 1, 2)
EPOCH = int((RECEIVED - datetime.datetime(1970, 1, 1)).total_seconds())


def made_up_lines():
    # Made-up deliveries with re-delivered, late and malformed lines.
    lines = []
    for i in range(1, 41):
        text = f"{920000 + i % 7}::{i % 5 + 1}::{(i % 9 + 1) / 2}::{EPOCH - (400 * 86400 if i % 6 == 0 else i)}"
        if i % 11 == 0:
            text = "broken"
        lines.append(("d.dat", i, text, RECEIVED + datetime.timedelta(minutes=i)))
    lines.append(("e.dat", 1, lines[2][2], RECEIVED + datetime.timedelta(hours=5)))
    return lines


def land(spark, landing, rows, start, stop):
    schema = "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP"
    for k in range(start, stop):
        chunk = rows[k * 10:(k + 1) * 10]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(landing)


def test_stream_ingest_with_restart(spark, sf_small):
    rows = made_up_lines()
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = Store(spark, sf_small, f"{root}/stream")
    landing = f"{root}/landing"
    land(spark, landing, rows, 0, 2)
    jobs.stream_ingest_rating_lines(store, landing)
    land(spark, landing, rows, 2, 5)
    streamed = {(r["source_file"], r["line_no"]): (r["status"], r["user_id"])
                for r in jobs.stream_ingest_rating_lines(store, landing).collect()}
    batch_store = Store(spark, sf_small, f"{root}/batch")
    frame = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")
    batch = {(r["source_file"], r["line_no"]): (r["status"], r["user_id"])
             for r in ingest.ingest_rating_lines(batch_store, frame).collect()}
    assert streamed == batch
    assert store.ratings().count() == batch_store.ratings().count()


def test_stream_daily_counts_with_restart(spark, sf_small):
    rows = made_up_lines()
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = Store(spark, sf_small, f"{root}/stream")
    landing = f"{root}/landing"
    land(spark, landing, rows, 0, 3)
    jobs.stream_daily_rating_counts(store, landing)
    land(spark, landing, rows, 3, 5)
    streamed = {r["day"]: (r["n_ratings"], r["mean_rating"])
                for r in jobs.stream_daily_rating_counts(store, landing).collect()}
    batch_store = Store(spark, sf_small, f"{root}/batch")
    frame = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")
    loaded = [r for r in ingest.ingest_rating_lines(batch_store, frame).collect() if r["status"] == "loaded"]
    expected = {}
    for r in loaded:
        day = datetime.datetime.fromtimestamp(r["ts"], datetime.UTC).date()
        n, s = expected.get(day, (0, 0.0))
        expected[day] = (n + 1, s + r["rating"])
    assert {d: (n, s / n) for d, (n, s) in expected.items()} == streamed
    # New ratings are kept in the epochs' folders, not in state that grows with the stream.
    assert not os.path.exists(f"{root}/stream/checkpoints/daily_rating_counts/state")


def test_stream_model_error_with_restart(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = Store(spark, sf_small, f"{root}/stream")
    user = store.ratings().where("user_id IS NOT NULL").first()["user_id"]
    # Made-up deliveries of a known user and of others that the model lacks, over three days.
    rows = [("d.dat", i, f"{user if i % 3 else 920000 + i}::{i % 5 + 1}::{(i % 9 + 1) / 2}::{EPOCH}" if i % 11 else "broken",
             RECEIVED + datetime.timedelta(hours=2 * i)) for i in range(1, 31)]
    model = fit(store.ratings(), [("movie", 4.9), ("user", 4.9)], materialize=store.scratch)
    landing = f"{root}/landing"
    land(spark, landing, rows, 0, 2)
    jobs.stream_model_rmse(store, landing, model)
    land(spark, landing, rows, 2, 3)
    streamed = {r["day"]: r for r in jobs.stream_model_rmse(store, landing, model).collect()}
    frame = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")
    batch = {r["day"]: r for r in monitor.daily_error(model.transform(ingest.valid_lines(frame))).collect()}
    assert streamed.keys() == batch.keys() and batch[None]["n_scored"] > 0
    for day, row in batch.items():
        assert (streamed[day]["n_lines"], streamed[day]["n_scored"]) == (row["n_lines"], row["n_scored"])
        assert abs((streamed[day]["rmse"] or 0) - (row["rmse"] or 0)) < 1e-9
    # Each epoch's sums have a folder of their own: no state is shuffled or kept.
    assert not os.path.exists(f"{root}/stream/checkpoints/epoch_error_sums/state")
    assert len([name for name in os.listdir(store.path("epoch_error_sums")) if name.startswith("epoch-")]) == 3


def test_stream_movie_stats(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = Store(spark, sf_small, f"{root}/stream")
    landing = f"{root}/landing"
    ratings = store.source("ratings")
    for part in ratings.randomSplit([1.0, 1.0, 1.0], seed=3):
        part.coalesce(1).write.mode("append").parquet(landing)
    got = {r["movie_id"]: (r["n"], r["rating_sum"]) for r in jobs.stream_movie_rating_stats(store, landing).collect()}
    expected = {r["movie_id"]: (r["n"], r["s"]) for r in ratings.where("rating IS NOT NULL").groupBy("movie_id")
                .agg({"rating": "sum", "*": "count"}).withColumnRenamed("count(1)", "n")
                .withColumnRenamed("sum(rating)", "s").collect()}
    assert got.keys() == expected.keys()
    for k, (n, s) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - s) < 1e-9
