"""The occupational employment and wage survey (OES) table.

The survey has one row per occupation and year (about a thousand per year),
so it stays small whatever the size of the posting data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpanel.functions import whole_number

# Survey years whose layouts are known: 2010-2011 flag detailed occupations
# with an empty GROUP column, 2012-2018 with OCC_GROUP = 'detailed'.
SURVEY_YEARS = tuple(range(2010, 2019))
SUPPRESSED = ("*", "#")

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("occ_code", T.StringType()),
        T.StructField("occ_title", T.StringType()),
        T.StructField("tot_emp", T.LongType()),
        T.StructField("h_mean", T.DoubleType()),
        T.StructField("a_mean", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("year_tot_emp", T.LongType()),
        T.StructField("emp_share", T.DoubleType()),
    ]
)


class UnknownSurveyYear(ValueError):
    """A survey row of a year whose layout is unknown."""


def survey_year(year: int | str) -> int:
    """A survey year from two or four digits ('15' and 2015 both give 2015)."""
    y = int(year)
    return y + 2000 if y < 100 else y


def check_survey_years(raw: DataFrame) -> None:
    """Raise naming any year outside the known survey layouts.

    At most a handful of distinct years exist, so they are safe to collect.
    """
    bad = raw.where(~F.col("year").isin(*SURVEY_YEARS)).select("year").distinct().collect()
    if bad:
        years = ", ".join(str(r.year) for r in sorted(bad, key=lambda r: (r.year is None, r.year)))
        raise UnknownSurveyYear(f"survey layout unknown for year(s): {years}")


def oes_detail_rows(raw: DataFrame, check_years: bool = True) -> DataFrame:
    """Keep rows of detailed occupations under either survey layout."""
    if check_years:
        check_survey_years(raw)
    year = F.col("year")
    return raw.where(
        (year.isin(2010, 2011) & F.col("grp").isNull())
        | (year.between(2012, 2018) & (F.col("occ_group") == "detailed"))
    )


def oes_drop_suppressed(rows: DataFrame) -> DataFrame:
    """Null cells that are exactly '*' or '#', then drop rows missing a mean wage."""
    cols = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(*SUPPRESSED), c)
        cols.append(c.alias(f.name))
    return rows.select(*cols).where(F.col("h_mean").isNotNull() & F.col("a_mean").isNotNull())


def employment_shares(rows: DataFrame) -> DataFrame:
    """Add year_tot_emp and emp_share = tot_emp / year_tot_emp.

    The window per year covers about a thousand occupations.
    """
    per_year = Window.partitionBy("year")
    return rows.withColumn("year_tot_emp", F.sum("tot_emp").over(per_year).cast("long")).withColumn(
        "emp_share", F.try_divide(F.col("tot_emp").cast("double"), F.col("year_tot_emp").cast("double"))
    )


def prepare_oes(raw: DataFrame, check_years: bool = True) -> DataFrame:
    """The survey table used by wage joins: detailed occupations with both
    mean wages, typed, with each occupation's share of the year's employment."""
    kept = oes_drop_suppressed(oes_detail_rows(raw, check_years))
    typed = kept.select(
        "occ_code",
        "occ_title",
        whole_number(F.col("tot_emp"), "bigint").alias("tot_emp"),
        F.col("h_mean").try_cast("double").alias("h_mean"),
        F.col("a_mean").try_cast("double").alias("a_mean"),
        F.col("year").cast("int").alias("year"),
    )
    return employment_shares(typed).select(*[f.name for f in PREPARED_SCHEMA.fields])


def stack_survey_years(frames: dict[int, DataFrame]) -> DataFrame:
    """Stack per-year raw survey frames, stamping each with its year."""
    out = None
    for year, frame in sorted(frames.items()):
        stamped = frame.withColumn("year", F.lit(survey_year(year)))
        out = stamped if out is None else out.unionByName(stamped, allowMissingColumns=True)
    if out is None:
        raise ValueError("no survey years given")
    return out


def oes_coverage(prepared: DataFrame) -> DataFrame:
    """Per survey year: total employment and occupations with an employment figure."""
    return prepared.groupBy("year").agg(
        F.sum("tot_emp").cast("long").alias("tot_emp_sum"),
        F.count("tot_emp").alias("occupations"),
    )
