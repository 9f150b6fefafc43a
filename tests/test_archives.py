"""Zipped releases: member lines, parsing and per-release splits (archives made up)."""

import io
import zipfile

import pytest

from cinebias.operators import releases
from cinebias.sources.archives import scan_member


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    ratings = "".join(f"{u}::{m}::{(u + m) % 10 / 2 + 0.5}::{1000 + u * m}\n"
                      for u in range(1, 13) for m in range(1, 8))
    first = zip_bytes({"rel-1/README.txt": "readme", "rel-1/ratings.dat": ratings + "bad line\r\n",
                       "rel-1/movies.dat": "1::One (1999)::Drama\r\n2::Two::Comedy::Extra\nx::No id::Drama\n1::Uno (2001)::Drama\n"})
    second = zip_bytes({"rel-2/ratings.dat": "1::1::4.0::5\n\n1::2::3.0::6"})
    third = zip_bytes({"rel-3/README.txt": "no ratings here"})
    return spark.createDataFrame([(1, "a/rel-1.zip", first), (2, "a/rel-2.zip", second),
                                  (3, "a/rel-3.zip", third)], "archive_id BIGINT, path STRING, content BINARY")


def test_member_lines(archives):
    rows = scan_member(archives, "ratings.dat").collect()
    second = [(r["line_no"], r["line"]) for r in rows if r["archive_id"] == 2]
    assert sorted(second) == [(1, "1::1::4.0::5"), (2, ""), (3, "1::2::3.0::6")]
    first = [r for r in rows if r["archive_id"] == 1]
    assert len(first) == 85 and max(first, key=lambda r: r["line_no"])["line"] == "bad line"
    missing = [r for r in rows if not r["found"]]
    assert [r["archive_id"] for r in missing] == [3]


def test_release_ratings_and_split(archives):
    rows, quarantine = releases.release_ratings(archives)
    got = rows.collect()
    assert len(got) == 84 + 2
    one = {r["movie_id"]: (r["title"], r["genres"], r["year"]) for r in got if r["archive_id"] == 1}
    assert one[1] == ("Uno (2001)", "Drama", "2001")
    assert one[2] == ("Two", "Comedy::Extra", None)
    assert one[3] == (None, None, None)
    bad = quarantine.collect()
    assert {r["archive_id"] for r in bad} == {1, 2}
    assert [(r["line_no"], r["line"]) for r in bad if "without an id" in r["reason"]] == [(3, "x::No id::Drama")]
    split = releases.release_holdout(rows.drop("year")).collect()
    assert len(split) == len(got)
    for archive_id in (1, 2):
        dev = [r for r in split if r["archive_id"] == archive_id and r["split"] == "dev"]
        val = [r for r in split if r["archive_id"] == archive_id and r["split"] == "validation"]
        assert {r["user_id"] for r in val} <= {r["user_id"] for r in dev}
        assert {r["movie_id"] for r in val} <= {r["movie_id"] for r in dev}
    assert any(r["split"] == "validation" for r in split if r["archive_id"] == 1)
