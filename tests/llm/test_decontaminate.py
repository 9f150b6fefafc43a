import random

import numpy as np

from cinebias.llm.decontaminate import Items, band_edits, contaminated, decontaminate, fold


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def changed(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + 1] = rng.choice(["", "x", out[at] + "y"])
    return "".join(out)


def test_finds_exactly_what_full_alignment_finds():
    rng = random.Random(3)
    letters = "abcdefgh"
    items = [(i, "".join(rng.choices(letters, k=rng.randrange(12, 160)))) for i in range(12)] + [(99, "a" * 60)]
    index = Items(items, 0.1)
    allowed = dict(zip(index.ids, index.edits.tolist()))
    texts = ["", "a" * 300]
    for _ in range(60):
        noise = lambda: "".join(rng.choices(letters, k=rng.randrange(80)))
        item = rng.choice(items)[1]
        texts.append(noise() + changed(rng, item, rng.randrange(len(item) // 6 + 1)) + noise())
    for text, found in zip(texts, index.find(texts)):
        expected = {i: e for i, t in items if (e := fewest_edits(t, text)) <= allowed[i]}
        assert {i: e for i, e, _ in found} == expected


def test_band_holds_the_alignment():
    item, text = fold("abcdefgh ijkl")[0], fold("xx-Abcd efzgh ijkl yy")[0]
    assert band_edits(item, text, 0, 5) == 1
    assert band_edits(item, text, 40, 5) == len(item)
    assert isinstance(band_edits(item, np.empty(0, np.uint16), 0, 3), int)


def test_tables(spark):
    item = "The quick brown fox jumps over the lazy dog, again and again, until it is tired."
    docs = spark.createDataFrame([(1, f"intro {item.upper()} end", 1), (2, "nothing here", 1), (3, None, 1), (4, "", 1), (5, "x" * 50000 + item.replace("lazy", "hazy"), 1),
                                  (None, item, 1)], "doc_id LONG, text STRING, item_id INT")
    benchmark = spark.createDataFrame([(7, item, "a"), (7, item, "b"), (8, None, "c"), (None, "nothing here", "d"), (9, "", "e")], "item_id LONG, text STRING, doc_id STRING")
    found = {(r.doc_id, r.item_id, r.edits) for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 7, 0), (5, 7, 1), (None, 7, 0)}
    kept = decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4}
    assert decontaminate(docs, benchmark.limit(0)).count() == 6
    assert contaminated(docs.limit(0), benchmark).count() == 0


def test_letters_of_every_script_count():
    item = "".join(chr(0x10400 + i % 37) for i in range(40))  # capitals beyond the 16-bit code points
    assert [i for i, _, _ in Items([(5, item)], 0.1).find([f"before {item.lower()} after"])[0]] == [5]


def test_large_benchmarks_are_searched_slice_by_slice(spark):
    rng = random.Random(8)
    items = [(i, "".join(rng.choices("abcdefghijkl", k=50))) for i in range(9)]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    docs = spark.createDataFrame([(i, f"some words {t} and more") for i, t in items[:6]] + [(100, items[0][1] + " " + items[7][1]), (101, "clean")], "doc_id LONG, text STRING")
    expected = {(i, i) for i in range(6)} | {(100, 0), (100, 7)}
    for slice_chars in (100, 450, 10000):
        found = [(r.doc_id, r.item_id) for r in contaminated(docs, benchmark, slice_chars=slice_chars).collect()]
        assert len(found) == 8 and set(found) == expected
        assert [r.doc_id for r in decontaminate(docs, benchmark, slice_chars=slice_chars).collect()] == [101]
