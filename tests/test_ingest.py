"""Ingest judges lines, appends new ratings once, and is safe to rerun or resume."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from cinebias.operators import ingest
from cinebias.store import Store

RECEIVED = datetime.datetime(2019, 1, 2)
EPOCH = int((RECEIVED - datetime.datetime(1970, 1, 1)).total_seconds())


@pytest.fixture()
def store(spark, sf_small):
    return Store(spark, sf_small, tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))


def lines(spark, items):
    return spark.createDataFrame([("f.dat", i, line, RECEIVED + datetime.timedelta(seconds=i))
                                  for i, line in enumerate(items, 1)],
                                 "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")


def test_statuses_and_append(spark, store):
    existing = store.ratings().where(F.col("rating").isNotNull() & F.col("ts").isNotNull()).first()
    # Made-up delivery: a new rating, its re-delivery, an existing rating and bad lines.
    batch = lines(spark, [f"900001::5::4.5::{EPOCH - 10}", f"900001::5::4.5::{EPOCH - 10}",
                          f"{existing['user_id']}::{existing['movie_id']}::{existing['rating']}::{existing['ts']}",
                          f"900002::5::6::{EPOCH}", f"900002::5::3::{EPOCH + 8 * 86400}", "0::5::3::1",
                          f"900003::5::3::{EPOCH + 86400}"])
    before = store.ratings().count()
    got = {r["line_no"]: r for r in ingest.ingest_rating_lines(store, batch).collect()}
    assert [got[i]["status"] for i in range(1, 8)] == ["loaded", "repeat",
                                                        "loaded" if existing["rating"] * 2 % 1 else "repeat",
                                                        "invalid", "invalid", "invalid", "loaded"]
    assert all(got[i]["reason"] for i in (4, 5, 6)) and got[1]["reason"] is None
    assert got[4]["user_id"] is None
    loaded = sum(1 for r in got.values() if r["status"] == "loaded")
    assert store.ratings().count() == before + loaded
    again = {r["line_no"]: r["status"] for r in ingest.ingest_rating_lines(store, batch).collect()}
    assert again == {i: got[i]["status"] for i in got}
    assert store.ratings().count() == before + loaded


def test_resume_after_stop(spark, store):
    batch = lines(spark, [f"910001::5::4.0::{EPOCH}", f"910002::6::2.5::{EPOCH}"])
    before = store.ratings().count()
    statuses = ingest.line_statuses(batch, store.ratings())
    store.write("ingest/delivery-x", statuses)
    out = ingest.ingest_rating_lines(store, batch, batch_id="delivery-x").collect()
    assert [r["status"] for r in out] == ["loaded", "loaded"]
    assert store.ratings().count() == before + 2
    ingest.ingest_rating_lines(store, batch, batch_id="delivery-x")
    assert store.ratings().count() == before + 2


def test_catalog_upsert(spark, store):
    # Made-up dump: an update, a new movie twice (the later line wins) and an id-less line.
    first = store.movies().orderBy("movie_id").first()
    dump = spark.createDataFrame([(1, f"{first['movie_id']}::New Title (2001)::Drama"),
                                  (2, "990001::Fresh (2010)::Comedy"), (3, "990001::Fresher (2011)::Comedy"),
                                  (4, "abc::Nothing::Drama")], "line_no BIGINT, line STRING")
    out = {r["movie_id"]: r for r in ingest.ingest_movie_lines(store, dump).collect()}
    assert out[first["movie_id"]]["change"] == "updated"
    assert out[990001]["title"] == "Fresher (2011)" and out[990001]["change"] == "inserted"
    assert store.movies().where("movie_id = 990001").count() == 1
    rerun = {r["movie_id"]: r["change"] for r in ingest.ingest_movie_lines(store, dump).collect()}
    assert rerun == {m: r["change"] for m, r in out.items()}
    assert store.movies().count() == len(out)
