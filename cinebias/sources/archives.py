"""Reading members of zipped releases stored as binary rows.

Each archive row holds one zip file's bytes.  Opening a zip is per-row
Python work, so it runs in ``mapInPandas`` on the executors, one archive at a
time; everything after the text lines (parsing, joins, splits) is ordinary
Spark.  Members are decompressed as they are read, and their lines are handed
over in batches.  No archive's rows depend on another archive.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The functions below run on executors; ship them with the task so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_LINES = 50_000
# What a damaged, encrypted or oddly compressed zip raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError, ValueError)


def member_batches(content: bytes, member: str) -> Iterator[list[str]]:
    """Text lines of the first zip entry whose last path component is ``member``, in batches.

    The text is decoded as UTF-8 and split at each newline; one trailing
    carriage return is removed per line and the empty piece after a final
    newline is not a line.  Raises FileNotFoundError when no entry matches.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        name = next((n for n in archive.namelist() if n.rsplit("/", 1)[-1] == member), None)
        if name is None:
            raise FileNotFoundError(member)
        with io.TextIOWrapper(archive.open(name), "utf-8", "replace", newline="\n") as text:
            while lines := list(islice(text, BATCH_LINES)):
                yield [line.removesuffix("\n").removesuffix("\r") for line in lines]


def _member_frames(batches: Iterator[pd.DataFrame], member: str, key: str, skip: tuple) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for own, path, content in zip(batch[key], batch["path"], batch["content"]):
            read = 0
            try:
                for lines in member_batches(content, member):
                    yield pd.DataFrame({key: own, "path": path, "line_no": range(read + 1, read + len(lines) + 1),
                                        "line": lines, "found": True})
                    read += len(lines)
            except (FileNotFoundError, *skip):
                yield pd.DataFrame({key: [own], "path": [path], "line_no": [None], "line": [None], "found": [False]})


def scan_member(archives: DataFrame, member: str = "ratings.dat", key: str = "archive_id", skip_damaged: bool = False) -> DataFrame:
    """(key, path, line_no, line, found) for one member of every archive.

    An archive without the member gives one row with ``found`` false and
    NULL line, so callers can report it; its line rows are absent.  With
    ``skip_damaged``, an archive that can't be read to the end gets such a row
    too, after the lines that could be read; otherwise it is an error.
    """
    source = archives.select(key, "path", "content")
    schema = f"`{key}` {source.schema[key].dataType.simpleString()}, path STRING, line_no BIGINT, line STRING, found BOOLEAN"
    skip = UNREADABLE if skip_damaged else ()
    return source.mapInPandas(lambda it: _member_frames(it, member, key, skip), schema)
