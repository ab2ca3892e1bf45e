"""Vacancies over time and across employers: how long they stay open, who offers them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.functions import normalize_employer

# Calendar months that may be missing within a spell: single months lack a postings file.
MISSING_MONTHS = 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def vacancy_spells(postings: DataFrame, missing: int = MISSING_MONTHS) -> DataFrame:
    """Runs of months in which a posting is listed, with at most ``missing`` months left out at a time.

    Months are counted from year 0. A posting has few of them, so they travel and are
    cut into spells as one array; repeated lines drop out before the shuffle.
    """
    listed = postings.where("job_id IS NOT NULL").select("job_id", (F.col("t") * 12 + F.col("m") - 1).alias("month"))
    months = listed.groupBy("job_id").agg(F.sort_array(F.collect_set("month")).alias("months"))
    far, last = missing + 1, F.size("months") - 1
    starts = F.filter("months", lambda x, i: (i == 0) | (x - F.get("months", i - 1) > far))
    ends = F.filter("months", lambda x, i: (i == last) | (F.get("months", i + 1) - x > far))
    spells = months.select("job_id", F.inline(F.arrays_zip(starts.alias("start"), ends.alias("end"))))
    latest = listed.select(F.max("month")).scalar()
    return spells.select(
        "job_id",
        _first_day(F.col("start")).alias("first_month"),
        _first_day(F.col("end")).alias("last_month"),
        (F.col("end") - F.col("start") + 1).alias("months"),
        (F.col("end") == latest).alias("still_open"),
    )


def labor_market_concentration(postings: DataFrame) -> DataFrame:
    """Employers, postings and Herfindahl index of each occupation, metropolitan area and year.

    An employer's size is its number of different postings. Names count without legal forms.
    """
    market = ["soc6", "msa", "t"]
    named = postings.where("job_id IS NOT NULL AND firm IS NOT NULL AND msa IS NOT NULL")
    named = named.select(*market, "job_id", normalize_employer(F.col("firm")).alias("firm_norm"))
    sizes = named.groupBy(*market, "firm_norm").agg(F.count_distinct("job_id").alias("size"))
    return sizes.groupBy(*market).agg(
        F.count(F.lit(1)).alias("employers"),
        F.sum("size").alias("postings"),
        (F.sum(F.col("size").cast("double") * F.col("size")) / F.sum("size") / F.sum("size")).alias("hhi"),
    )
