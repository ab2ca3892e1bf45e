"""Panel tables on disk: tab-separated text with a header, one folder per panel.

Each panel folder is partitioned by year (``year=YYYY``), so one year can be
replaced without touching the others; the files hold the year (t) as well. Values are written exactly: no
trimming, quotes doubled, empty text quoted so it stays distinct from null. Files are compressed with gzip:
keys repeat in every row, and by employer the plain text of the panels is several times as large as the delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpanel.operators.panels import BREADTH, COUNT_PANELS, PANEL_NAMES, WEIGHT_PANELS
from skillpanel.spec import PanelSpec

TSV_WRITE = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
# Readers take a file with line breaks in its values as a whole anyway, so nothing is lost by compressing it.
PANEL_WRITE = {**TSV_WRITE, "compression": "gzip"}
# Quoted empty fields ("") are read as this Unicode noncharacter, which never
# occurs in interchanged text, and then mapped back to empty text, so an
# empty value and a null (an unquoted empty field) stay distinct.
EMPTY_MARKER = "\ufdd0"
TSV_READ = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

COMMIT_FOLDER = "_committed_years"
COMMIT_SCHEMA = "t int, signature string"
YEAR_FOLDER = "year"


def panel_schema(
    name: str,
    spec: PanelSpec,
    dim_types: dict[str, str],
    wage_mean_std: Sequence[str] = (),
    wage_mean_only: Sequence[str] = (),
) -> T.StructType:
    """Declared schema of a panel table, in written column order."""
    fields = []
    if name != "year_summary":
        fields += [T.StructField(d, T.DataType.fromDDL(dim_types[d])) for d in spec.dims]
    fields += [T.StructField(k, T.IntegerType()) for k in spec.time_keys]
    if name in COUNT_PANELS:
        fields += [T.StructField(COUNT_PANELS[name], T.StringType()), T.StructField("n", T.LongType())]
    elif name in WEIGHT_PANELS:
        fields += [T.StructField(WEIGHT_PANELS[name], T.StringType()), T.StructField("weight", T.DoubleType())]
    else:
        fields.append(T.StructField("n_rows", T.LongType()))
        for x in BREADTH:
            fields += [T.StructField(f"{x}_{s}", T.DoubleType()) for s in ("mean", "std", "median")]
        for x in wage_mean_std:
            fields += [T.StructField(f"{x}_mean", T.DoubleType()), T.StructField(f"{x}_std", T.DoubleType())]
        for x in wage_mean_only:
            fields.append(T.StructField(f"{x}_mean", T.DoubleType()))
    return T.StructType(fields)


def write_panel(table: DataFrame, path: str, schema: T.StructType, year: int | None = None) -> None:
    """Write one panel, partitioned by year.

    With ``year``, only that year's folder is replaced, also if ``table`` has no
    rows; otherwise the whole panel folder is.
    """
    ordered = table.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if year is not None:
        ordered.write.mode("overwrite").options(**PANEL_WRITE).csv(f"{path}/{YEAR_FOLDER}={year}")
        return
    # Each task writes its rows into the folders of their years, without moving them
    # between tasks first: that would cost as much as the aggregate before it.
    whole = ordered.withColumn(YEAR_FOLDER, F.col("t")).write.mode("overwrite")
    whole.option("partitionOverwriteMode", "static").options(**PANEL_WRITE).partitionBy(YEAR_FOLDER).csv(path)


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Map the empty-field marker of string columns back to empty text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(EMPTY_MARKER), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated tables written by this module, with a declared schema."""
    return restore_empty_text(spark.read.options(**TSV_READ).schema(schema).csv(path))


def read_panel(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one panel back with its declared schema. Filters on t skip other years' folders."""
    stored = read_tsv(spark, path, T.StructType([*schema.fields, T.StructField(YEAR_FOLDER, T.IntegerType())]))
    return stored.select(*[F.col(YEAR_FOLDER if f.name == "t" else f.name).alias(f.name) for f in schema.fields])


def panel_folder(root: str, spec: PanelSpec) -> str:
    return f"{root.rstrip('/')}/{spec.folder}"


def write_panels(
    tables: dict[str, DataFrame],
    root: str,
    spec: PanelSpec,
    schemas: dict[str, T.StructType],
    year: int | None = None,
) -> str:
    """Write the eight panels below ``root/<dims>_<grain>``; returns that folder.

    The eight writes are independent jobs over the same fact, submitted
    together so they share the executors instead of queueing one by one.
    """
    folder = panel_folder(root, spec)
    with ThreadPoolExecutor(max_workers=len(PANEL_NAMES)) as pool:
        futures = [
            pool.submit(write_panel, tables[name], f"{folder}/{spec.prefix}{name}", schemas[name], year)
            for name in PANEL_NAMES
        ]
        for f in futures:
            f.result()
    return folder


def read_panels(
    spark: SparkSession, folder: str, schemas: dict[str, T.StructType], prefix: str = ""
) -> dict[str, DataFrame]:
    """Read the eight panels of a panel folder back with declared schemas."""
    return {name: read_panel(spark, f"{folder}/{prefix}{name}", schemas[name]) for name in PANEL_NAMES}


def mark_year(spark: SparkSession, folder: str, year: int, signature: str | None) -> None:
    """Record the inputs that a year's panels are written from; None while they are being written."""
    marker = spark.createDataFrame([(year, signature)], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{COMMIT_FOLDER}/year={year}")


def committed_years(spark: SparkSession, folder: str) -> dict[int, str]:
    """Years whose panels were completely written, with the signature of their inputs."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder}/{COMMIT_FOLDER}").where("signature IS NOT NULL").collect()
    except AnalysisException:  # nothing was committed yet
        return {}
    return {r.t: r.signature for r in rows}
