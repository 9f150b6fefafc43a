"""Releases read from files (all made up): zipped and unpacked ones, odd names and damage."""

import os
import zipfile

import pytest

from cinebias.operators.releases import stored_ratings
from cinebias.plans import jobs

RATINGS = "".join(f"{u}::{m}::{m % 9 / 2 + 0.5}::{u * m}\r\n" for u in range(1, 40) for m in range(1, 30)).encode() + b"7\t1\t4\t5\n\n1::x::3::4\n7\t1\t4\t5"
MOVIES = "".join(f"{m}::First title of {m} (1990)::Drama\n" for m in range(1, 20)).encode() + b"x::No id::Drama\n1::caf\xe9 \xc3\xa9 (1999)::Comedy::More\n2:: Last (12345) (2001) ::\r\n"
MEMBERS = {"README.txt": b"readme", "deep/er/ratings.dat": RATINGS, "deep/movies.dat": MOVIES}


def store(folder, name, members, zipped):
    if zipped:
        with zipfile.ZipFile(folder / name, "w", zipfile.ZIP_DEFLATED) as archive:
            for member, data in members.items():
                archive.writestr(member, data)
        return
    for member, data in members.items():
        path = folder / name / member
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(data)


@pytest.fixture
def small_blocks(spark):
    """Splits text files into many blocks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_zipped_and_unpacked_releases_are_equal(spark, tmp_path, small_blocks):
    folder = tmp_path / "all releases"
    os.makedirs(folder)
    store(folder, "1 + 1%20.zip", MEMBERS, True)
    store(folder, "1 + 1%20", MEMBERS, False)
    store(folder, "no catalog", {"ratings.dat": b"1::2::3::4\n"}, False)
    store(folder, "no ratings", {"movies.dat": MOVIES, "inner.zip": b"x"}, False)
    store(folder, "empty.ZIP", {}, True)
    (folder / "notes.txt").write_text("not a release")
    whole = (folder / "1 + 1%20.zip").read_bytes()
    (folder / "cut.zip").write_bytes(whole[:len(whole) // 2])
    damaged = bytearray(whole)
    at = whole.index(b"ratings.dat") + 2000
    damaged[at:at + 20] = bytes(20)
    (folder / "damaged.zip").write_bytes(damaged)

    rows = jobs.load_releases_from_storage(spark, str(folder)).collect()
    of = {name: sorted((tuple(r)[1:] for r in rows if r["release"] == name), key=str) for name in {r["release"] for r in rows}}
    assert of.keys() == {"1 + 1%20.zip", "1 + 1%20", "no catalog"}
    assert of["1 + 1%20.zip"] == of["1 + 1%20"] and len(of["1 + 1%20"]) == 39 * 29 + 2
    assert of["no catalog"] == [(1, 2, 3.0, 4, None, None, None)]
    titles = {r[1]: r[4:] for r in of["1 + 1%20"]}
    assert titles[1] == ("caf� é (1999)", "Comedy::More", "1999") and titles[2] == (" Last (12345) (2001) ", "", "2001")
    assert titles[3] == ("First title of 3 (1990)", "Drama", "1990") and titles[25] == (None, None, None)

    _, quarantine, missing = stored_ratings(spark, str(folder))
    assert {r["release"] for r in missing.collect()} == {"no ratings", "empty.ZIP", "cut.zip", "damaged.zip"}
    bad = sorted((r["release"], r["line"]) for r in quarantine.collect())
    assert [line for name, line in bad if name == "1 + 1%20"] == [line for name, line in bad if name == "1 + 1%20.zip"] == ["", "1::x::3::4", "x::No id::Drama"]


def test_only_zip_files(spark, tmp_path):
    store(tmp_path, "a.zip", MEMBERS, True)
    assert jobs.load_releases_from_storage(spark, f"file://{tmp_path}/").count() == 39 * 29 + 2
