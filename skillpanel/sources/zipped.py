"""Reading the vendor's zipped, Latin-1, tab-separated monthly files.

Spark's text sources cannot read zip archives, and an archive cannot be
split, so the archive *paths* are distributed: each task opens its archives
through Arrow's file systems (local, HDFS or object stores), streams the
member file in chunks, and yields the lines as text columns with vendor
headers renamed. Typing and missing-token handling stay in the DataFrame
conform steps, exactly as for any other line source.
"""

from __future__ import annotations

import csv
import io
import warnings
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_ROWS = 200_000

# What reading an archive raises when it is cut off, damaged or not a table.
BROKEN = (
    zipfile.BadZipFile, zlib.error, EOFError,
    pd.errors.ParserError, pd.errors.ParserWarning, pd.errors.EmptyDataError,
)


def _open(uri: str):
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _read_archive(uri: str, rename: dict[str, str], columns: list[str], rows_per_file: int | None):
    with _open(uri) as raw, zipfile.ZipFile(raw) as archive:
        yield from member_lines(archive, rename, columns, rows_per_file)


def member_lines(
    archive: zipfile.ZipFile, rename: dict[str, str], columns: list[str], rows_per_file: int | None = None
) -> Iterator[pd.DataFrame]:
    """The lines of an archive's file as text, in chunks; columns it lacks are null.

    Raises an error named in ``BROKEN`` when the archive has no file, or the file no
    header, a line with more fields than the header or a quote that never closes.
    """
    member = next((n for n in archive.namelist() if not n.endswith("/")), None)
    if member is None:
        raise zipfile.BadZipFile("no file in the archive")
    with archive.open(member) as handle, warnings.catch_warnings():
        # Without an index column, pandas only warns of surplus fields.
        warnings.simplefilter("error", pd.errors.ParserWarning)
        text = io.TextIOWrapper(handle, encoding="latin-1", newline="")
        chunks = pd.read_csv(
            text,
            sep="\t",
            dtype=str,
            keep_default_na=False,
            na_filter=False,
            quoting=csv.QUOTE_MINIMAL,
            index_col=False,
            chunksize=CHUNK_ROWS,
            nrows=rows_per_file,
        )
        for chunk in chunks:
            yield chunk.rename(columns=rename).reindex(columns=columns).astype(object)


def read_zipped_lines(
    archives: DataFrame,
    root: str,
    rename: dict[str, str],
    rows_per_file: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Lines of the given archives as text columns plus ``archive``.

    ``archives`` has a relative ``archive`` path per row (for example the
    chosen archives of a dataset). Columns are the renamed vendor headers;
    with ``rows_per_file`` only the first lines of each file are read.
    """
    columns = list(dict.fromkeys(rename.values()))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "archive"]])
    base = root.rstrip("/")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rel in batch["archive"]:
                for chunk in _read_archive(f"{base}/{rel}", rename, columns, rows_per_file):
                    chunk = chunk.copy()
                    chunk["archive"] = rel
                    yield chunk

    paths = archives.select("archive").distinct()
    n = tasks or archives.sparkSession.sparkContext.defaultParallelism
    # One archive per task as far as possible: archives cannot be split.
    return paths.repartition(n, F.col("archive")).mapInPandas(read, schema)
