"""Remove lines that other documents already hold.

Every text is exploded into lines. A line's key is the line without white
space at its ends and with A-Z lower-cased; only a digest of it is shuffled. A
key found in enough documents keeps its lines in the document with the smallest
id and loses them everywhere else. The remaining lines are joined again in
their old order. Holders are counted before the shuffle, so a line that a third
of all documents share costs one row per task.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinebias.llm.scratch import written

WHITE_SPACE = " \t\n\x0b\x0c\r"


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """The text without the lines at the dropped positions."""
    def cut(value, positions):
        if positions is None:
            return value
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([cut(*row) for row in zip(text, dropped)], dtype=object)


def _cleaned(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``row`` (the input row), ``text`` (what is left), ``n_lines`` and ``n_dropped``."""
    text = F.coalesce("text", F.lit(""))
    mark = F.xxhash64(text)  # tells rows with one id but different texts apart
    line_key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    lines = written(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", mark.alias("mark"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .select("doc_id", "mark", "pos", line_key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "mark", "pos", F.unhex(F.md5("key")).alias("key")), "lines")
    if min_docs == 2:
        holders = (lines.groupBy("key").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                   .where("keeper < last"))
    else:
        holders = (lines.select("key", "doc_id").distinct().groupBy("key")
                   .agg(F.min("doc_id").alias("keeper"), F.count("doc_id").alias("n")).where(F.col("n") >= min_docs))
    # Written first, so that the join shuffles both sides itself and can split a line that very many documents hold.
    drops = (lines.join(written(holders.select("key", "keeper"), "holders"), "key").where("doc_id > keeper")
             .groupBy("doc_id", "mark").agg(F.collect_set("pos").alias("dropped"))
             .select(F.col("doc_id").alias("id"), F.col("mark").alias("of"), "dropped"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text.alias("text"), mark.alias("mark"))
    return (rows.join(drops, (F.col("own_id") == F.col("id")) & (F.col("mark") == F.col("of")), "left")
            .select("row", _without("text", "dropped").alias("text"),
                    (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; all other columns stay as they are.

    Needs ``doc_id`` and ``text``. Lines whose key has under ``min_chars`` code
    points always stay. A null text counts as one empty line and becomes an
    empty text. Rows without a doc_id keep their text and don't count as
    holders. Repeated rows are each returned. Further columns may have any name.
    """
    out = _cleaned(docs, min_chars, min_docs)
    return out.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def line_report(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Per document: doc_id, n_lines before and n_dropped, and the kept text.

    The cases are those of :func:`drop_repeated_lines`.
    """
    return _cleaned(docs, min_chars, min_docs).select("row.doc_id", "n_lines", "n_dropped", "text")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    report = line_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return report.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
