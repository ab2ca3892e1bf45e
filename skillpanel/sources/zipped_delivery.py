"""Landing postings and skills straight from the vendor's zip archives.

Archives come as rows (path, content), as Spark's binary-file source gives them.
Each archive lands in a folder of its own below its year and month. A run lands
only archives whose content has not landed yet and replaces their folders, so
runs can be repeated, or stopped and started again, without repeating rows.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpanel.sources.catalog import POSTINGS_DATASET, SKILLS_DATASET, catalog_archives
from skillpanel.sources.postings import POSTING_SCHEMA, VENDOR_POSTING_COLUMNS, conform_posting_lines
from skillpanel.sources.skills import SKILL_SCHEMA, VENDOR_SKILL_COLUMNS, conform_skill_lines
from skillpanel.sources.zipped import BROKEN, member_lines

# One row of each landed archive is no line of it: it tells which content landed
# and, in problem, why an archive gave no lines ('' for a sound one).
ARCHIVE_FIELDS = "archive string, version string, problem string"


def unpack_archives(archives: DataFrame, vendor: dict[str, str]) -> DataFrame:
    """The lines of archives (archive, t, m, version, content) as text columns.

    ``vendor`` gives our name for each of the vendor's; headers may use either.
    An archive is read through once before its lines are given, so one that is
    damaged anywhere gives no lines, and the others land all the same.
    """
    columns = list(vendor.values())
    fields = [f.split()[0] for f in ARCHIVE_FIELDS.split(", ")]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                known = {"archive": row.archive, "t": row.t, "m": row.m}
                try:
                    with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
                        for _ in member_lines(archive, vendor, columns):
                            pass
                        for lines in member_lines(archive, vendor, columns):
                            yield lines.assign(**known, version=None, problem=None).astype(object)
                    problem = ""
                except BROKEN as error:
                    problem = str(error) or type(error).__name__
                yield pd.DataFrame([known | {"version": row.version, "problem": problem}], columns=[*columns, "t", "m", *fields], dtype=object)

    schema = ", ".join([*[f"{c} string" for c in columns], "t int", "m int", ARCHIVE_FIELDS])
    return archives.mapInPandas(unpack, schema)


def _landed(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    stored = T.StructType([*schema.fields, *T.StructType.fromDDL(ARCHIVE_FIELDS).fields])
    try:
        return spark.read.schema(stored).parquet(folder)
    except AnalysisException:  # nothing has landed yet
        return spark.createDataFrame([], stored)


def land_archives(spark: SparkSession, archives: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Land new archives below ``folder``; return all landed postings and skills."""
    listed = catalog_archives(archives.select("path")).where("t IS NOT NULL")
    known = archives.select("path", "content", F.sha2("content", 256).alias("version"))
    parts = [
        (POSTINGS_DATASET, "postings", POSTING_SCHEMA, VENDOR_POSTING_COLUMNS, conform_posting_lines),
        (SKILLS_DATASET, "skills", SKILL_SCHEMA, VENDOR_SKILL_COLUMNS, conform_skill_lines),
    ]
    out = []
    for dataset, name, schema, vendor, conform in parts:
        path = f"{folder}/{name}"
        done = _landed(spark, path, schema).where("problem IS NOT NULL").select(F.col("archive").alias("path"), "version")
        new = known.join(F.broadcast(listed.where(F.col("dataset") == dataset)), "path").join(done, ["path", "version"], "left_anti")
        lines = unpack_archives(new.select(F.col("path").alias("archive"), "t", "m", "version", "content"), vendor)
        rows = conform(lines, keep=("archive", "version", "problem"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("t", "m", "archive").parquet(path)
        out.append(_landed(spark, path, schema).where("problem IS NULL").select(*schema.fieldNames()))
    return out[0], out[1]


def unreadable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Landed archives that didn't unpack: archive, problem."""
    both = [_landed(spark, f"{folder}/{name}", schema) for name, schema in (("postings", POSTING_SCHEMA), ("skills", SKILL_SCHEMA))]
    return both[0].select("archive", "problem").union(both[1].select("archive", "problem")).where("problem != ''")
