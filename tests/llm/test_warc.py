import gzip
import hashlib
import random
import time

from pyspark.sql import functions as F

from cinebias.llm.warc import Record, read_archives, salvage, write_archives


def record(i, body):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_salvage_recovers_all_undamaged_records():
    """The damage is made up for the test: bytes overwritten, cut out or put in."""
    rng = random.Random(2)
    bodies = [b"WARC/1.1\r\n trap " * (i % 3) + bytes(rng.randrange(256) for _ in range(200)) for i in range(12)]
    for pack in (bytes, gzip.compress):
        parts = [pack(record(i, b)) for i, b in enumerate(bodies)]
        assert [r.headers["warc-record-id"] for r in salvage(b"".join(parts))] == [f"<{i}>" for i in range(12)]
        for _ in range(40):
            hit, broken = rng.randrange(12), list(parts)
            at = rng.randrange(20, len(parts[hit]) - 20)
            broken[hit] = parts[hit][:at] + rng.choice([b"", b"\x00" * 9, b"junk" * 5]) + parts[hit][at + 7:]
            data = b"".join(broken)
            found = list(salvage(data))
            whole = {r.headers.get("warc-record-id") for r in found if isinstance(r, Record)}
            assert whole >= {f"<{i}>" for i in range(12) if i != hit}
            edges = [(r.start, r.end) if isinstance(r, Record) else r[:2] for r in found]
            assert edges[0][0] == 0 and edges[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(edges, edges[1:]))
    assert list(salvage(b"")) == [] and [g[:2] for g in salvage(b"no archive")] == [(0, 10)]


def test_round_trip(spark, tmp_path):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/", big, 1), (5, None, big, 1), (3, "http://c/\n", big, 1), (2, "u", "small", 1), (4, "u", "small", 1), (6, "u", None, 1), (7, "u", "", 1), (8, "u", "x" * 2_000_000, 1), (None, "u", big, 1)]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, size INT")
    write_archives(pages, f"{tmp_path}/a", pages_per_file=2)
    back = read_archives(spark, f"{tmp_path}/a").withColumn("text", F.col("payload").cast("string")).collect()
    assert all(r.gap is None for r in back)
    got = {r.record_id: (r.record_type, r.refers_to, r.text, r.payload_bytes, r.payload_digest) for r in back}
    expected = {}
    for page, _, html, _ in rows:
        data = (html or "").encode()
        old = page in (1, 3)
        expected[f"<urn:page:{'' if page is None else page}>"] = ("revisit" if old else "response", "<urn:page:5>" if old else None, None if old else html or "", len(data), hashlib.sha1(data).hexdigest())
    assert got == expected
    write_archives(pages.limit(0), f"{tmp_path}/b")
    assert read_archives(spark, f"{tmp_path}/b").count() == 0


def test_archive_compressed_in_one_piece():
    """The lost bytes are made up for the test."""
    record = lambda text: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)
    data = gzip.compress(record(b"one") + b"lost" + record(b"two")) + gzip.compress(record(b"three"))
    found = list(salvage(data))
    assert [x.block if isinstance(x, Record) else x[2] for x in found] == [b"one", "no version line", b"two", b"three"]
    assert found[0].start == 0 and found[0].end == found[2].end == found[3].start and found[3].end == len(data)


def test_large_pages_get_files_with_fewer_pages(spark, tmp_path):
    pages = spark.createDataFrame([(i, "https://a.example", str(i) * (5000 if i % 2 else 5)) for i in range(1, 41)], "page_id LONG, url STRING, html STRING").coalesce(1)
    write_archives(pages, f"{tmp_path}/w", pages_per_file=20, file_bytes=40_000)
    assert read_archives(spark, f"{tmp_path}/w").where("gap is null").count() == 40
    assert max(f.stat().st_size for f in (tmp_path / "w").glob("part-*")) < 60_000


def test_reading_packed_members_takes_time_in_proportion():
    """Made-up members, each with one record; the largest archives hold very many."""
    record = gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2000\r\n\r\n" + random.Random(1).randbytes(2000) + b"\r\n\r\n")
    started = time.process_time()
    assert sum(isinstance(x, Record) for x in salvage(record * 2000)) == 2000
    few = time.process_time() - started
    assert sum(isinstance(x, Record) for x in salvage(record * 16000)) == 16000
    assert time.process_time() - started - few < 8 * 3 * few
