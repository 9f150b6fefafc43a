"""Parsing of delivered rating and catalog lines, including malformed ones (all made up)."""

import contextlib
import datetime
import io

from pyspark.sql import functions as F

from cinebias.functions.text import extract_year, parse_long, strip_cr, utc_day
from cinebias.operators.ingest import valid_lines
from cinebias.sources.lines import scan_movie_lines, scan_rating_lines

RECEIVED = datetime.datetime(2019, 1, 2)


def parse_ratings(spark, lines):
    frame = spark.createDataFrame([("f.dat", i, line, RECEIVED) for i, line in enumerate(lines, 1)],
                                  "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")
    return [tuple(r)[3:] for r in scan_rating_lines(frame).orderBy("line_no").collect()]


def test_rating_lines(spark):
    got = parse_ratings(spark, ["1::2::3.5::100", "1\t2\t3::100\r", "", " 7 :: 8 ::4::9 ",
                                "u1::2::3::4", "1::2::four::4", "1::2::3,5::4", "1::2::NaN::4",
                                "1::2::3::4::5", "1::2::-1::1546000000000", "1::2::3"])
    assert got == [
        (4, 1, 2, 3.5, 100), (4, 1, 2, 3.0, 100), (1, None, None, None, None), (4, 7, 8, 4.0, 9),
        (4, None, 2, 3.0, 4), (4, 1, 2, None, 4), (4, 1, 2, None, 4), (4, 1, 2, None, 4),
        (5, 1, 2, 3.0, 4), (4, 1, 2, -1.0, 1546000000000), (3, 1, 2, 3.0, None)]


def test_a_line_is_split_once(spark):
    """The rules for valid lines mention each field several times."""
    frame = spark.createDataFrame([("f.dat", 1, "1::2::3::4", RECEIVED)], "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        valid_lines(frame).explain()
    assert out.getvalue().count("split(") == 1


def test_catalog_lines(spark):
    lines = ['6::"Quoted" Film (1990)::Drama', "7::Extra (1991)::A::B", "8::Short (1992)",
             "x::Bad Id (1993)::Drama", " 9::Spaced (1994)::Drama\r", "no separators"]
    frame = spark.createDataFrame(list(enumerate(lines, 1)), "line_no BIGINT, line STRING")
    got = [tuple(r)[1:] for r in scan_movie_lines(frame).orderBy("line_no").collect()]
    assert got == [(6, '"Quoted" Film (1990)', "Drama"), (7, "Extra (1991)", "A::B"),
                   (8, "Short (1992)", ""), (None, "Bad Id (1993)", "Drama"),
                   (9, "Spaced (1994)", "Drama"), (None, "", "")]


def test_year_rule(spark):
    titles = ["Gamma (1984) (1956)", "X (Part 12345) (1990)", "2001: Beta (1968)", "Delta",
              " Old (0999) ", "Five (12345)", None]
    frame = spark.createDataFrame([(t,) for t in titles], "title STRING")
    got = [r[0] for r in frame.select(extract_year(frame["title"])).collect()]
    assert got == ["1984", "1990", "1968", None, "0999", None, None]


def test_one_carriage_return_and_utc_days(spark):
    frame = spark.createDataFrame([("12\r\r", 1546300799)], "line STRING, ts LONG")
    row = frame.select(strip_cr(F.col("line")).alias("line"), parse_long(strip_cr(F.col("line"))).alias("n"), utc_day(F.col("ts")).cast("string").alias("day")).first()
    assert (row.line, row.n, row.day) == ("12\r", None, "2018-12-31")
