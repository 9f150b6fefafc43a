from cinebias.llm.line_dedup import drop_repeated_lines, line_report

SCHEMA = "doc_id LONG, text STRING, row STRING, n_lines LONG, key LONG"
LINE = "A line that Many share"


def brute(rows, min_chars=10, min_docs=2):
    fold = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(fold(line)) >= min_chars:
                holders.setdefault(fold(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders.get(fold(x), ())) < min_docs or min(holders[fold(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


ROWS = [(3, f"{LINE}\nown words of three\n{LINE} \n"), (1, f"x\n\t{LINE.upper()}\r\nshort\n\n"), (2, LINE), (2, LINE),
        (4, None), (5, ""), (6, "short\nÉté à la plage\n"), (7, "été à la plage\nshort"), (None, LINE), (8, "Été à la plage"),
        (9, "\n".join(["a long text's line", LINE] * 5000)), (10, "a long text's line"), (11, "Ünïcödé ab"), (12, "Ünïcödé ab")]


def test_matches_brute_force(spark):
    docs = spark.createDataFrame([(d, t, "r", 7, 8) for d, t in ROWS], SCHEMA)
    for min_docs in (2, 3):
        got = [tuple(r) for r in line_report(docs, min_docs=min_docs).select("doc_id", "n_lines", "n_dropped", "text").collect()]
        assert sorted(got, key=str) == sorted(brute(ROWS, min_docs=min_docs), key=str)


def test_keeps_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, LINE, "r", 7, 8), (2, f"{LINE}\nb", None, None, 9)], SCHEMA)
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, LINE, "r", 7, 8), (2, "b", None, None, 9)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
