"""Posting lines: conform the vendor's columns and land them by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpanel.functions import null_if_missing, null_if_sentinel, whole_number
from skillpanel.sources.catalog import POSTINGS_DATASET, archives_of
from skillpanel.sources.landing import land_by_period, read_landed

# Vendor header names of a postings file and the names used here.
VENDOR_POSTING_COLUMNS = {
    "BGTJobId": "job_id",
    "SOC": "soc",
    "SOCName": "soc_name",
    "Employer": "employer",
    "Sector": "sector",
    "SectorName": "sector_name",
    "NAICS3": "naics3",
    "NAICS4": "naics4",
    "NAICS5": "naics5",
    "NAICS6": "naics6",
    "City": "city",
    "State": "state",
    "County": "county",
    "FIPSState": "fips_state",
    "FIPSCounty": "fips_county",
    "FIPS": "fips",
    "Lat": "lat",
    "Lon": "lon",
    "MSA": "msa",
    "MSAName": "msa_name",
    "BestFitMSA": "best_fit_msa",
    "BestFitMSAName": "best_fit_msa_name",
    "BestFitMSAType": "best_fit_msa_type",
    "MinSalary": "min_salary",
    "MaxSalary": "max_salary",
    "MinHrlySalary": "min_hourly",
    "MaxHrlySalary": "max_hourly",
}

TEXT_COLUMNS = (
    "soc",
    "soc_name",
    "firm",
    "sector",
    "sector_name",
    "city",
    "state",
    "county",
    "fips_state",
    "fips_county",
    "fips",
    "msa",
    "msa_name",
)
NAICS_COLUMNS = ("naics3", "naics4", "naics5", "naics6")
NUMBER_COLUMNS = ("lat", "lon", "min_salary", "max_salary", "min_hourly", "max_hourly")

POSTING_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("m", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in ("soc", "soc_name", "firm", "sector", "sector_name")],
        *[T.StructField(c, T.IntegerType()) for c in NAICS_COLUMNS],
        *[T.StructField(c, T.StringType()) for c in ("city", "state", "county", "fips_state", "fips_county", "fips")],
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("msa", T.StringType()),
        T.StructField("msa_name", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ("min_salary", "max_salary", "min_hourly", "max_hourly")],
    ]
)
POSTING_COLUMNS = tuple(f.name for f in POSTING_SCHEMA.fields)


def _number(lines: DataFrame, name: str, to: str) -> F.Column:
    """A numeric column with missing tokens and the -999 sentinel as null.

    Works for text input (files read as strings) and for typed input.
    """
    dtype = lines.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return null_if_sentinel(null_if_missing(F.col(name)).try_cast(to))
    return null_if_sentinel(F.col(name).cast(to))


def conform_posting_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed posting rows from raw posting lines that already carry t and m.

    Missing tokens become null on the raw value; the employer column is
    called ``firm``; NAICS codes become integers when the text is a whole
    number; -999 numbers become null. Text keeps its exact spelling. Columns
    named in ``keep`` come first, unchanged.
    """
    cols = {
        "job_id": _number(lines, "job_id", "bigint"),
        "t": F.col("t").cast("int"),
        "m": F.col("m").cast("int"),
    }
    for c in TEXT_COLUMNS:
        source = "employer" if c == "firm" else c
        cols[c] = null_if_missing(F.col(source).cast("string"))
    for c in NAICS_COLUMNS:
        cols[c] = whole_number(null_if_missing(F.col(c).cast("string")))
    for c in NUMBER_COLUMNS:
        cols[c] = _number(lines, c, "double")
    return lines.select(*keep, *[cols[c].alias(c) for c in POSTING_COLUMNS])


def conform_postings(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Posting rows of the chosen postings archives, stamped with their period.

    Lines of archives that were not chosen are dropped. ``chosen`` has one
    row per dataset and month, so it is broadcast.
    """
    periods = F.broadcast(archives_of(chosen, POSTINGS_DATASET))
    return conform_posting_lines(lines.join(periods, "archive"))


def land_postings(
    spark: SparkSession,
    lines: DataFrame,
    chosen: DataFrame,
    path: str,
    only_missing: bool = False,
) -> DataFrame:
    """Write conformed postings as Parquet partitioned by t and m; read them back.

    A run replaces exactly the periods it reads. With ``only_missing``, periods
    already landed are skipped, so a rerun after a stop completes the rest.
    """
    land_by_period(spark, lambda c: conform_postings(lines, c), chosen, POSTINGS_DATASET, path, only_missing)
    return read_landed_postings(spark, path)


def read_landed_postings(spark: SparkSession, path: str) -> DataFrame:
    return read_landed(spark, path, POSTING_SCHEMA)
