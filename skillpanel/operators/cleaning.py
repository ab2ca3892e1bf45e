"""Posting cleaning steps: occupation and industry hierarchies and filters.

Each step is a narrow DataFrame transformation (filter and projection), so a
chain of them runs in one stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Major occupation group removed by default: military occupations.
MILITARY_SOC2 = ("55",)


def soc_hierarchy(postings: DataFrame) -> DataFrame:
    """Drop postings without occupation; derive soc6, soc4 and soc2 as text.

    soc6 is the code without hyphens, soc4 and soc2 its prefixes (leading
    zeros kept). A missing occupation title becomes the text 'nan' so that
    its groups survive.
    """
    soc6 = F.translate(F.col("soc"), "-", "")
    return (
        postings.where(F.col("soc").isNotNull())
        .withColumn("soc_name", F.coalesce(F.col("soc_name"), F.lit("nan")))
        .withColumn("soc6", soc6)
        .withColumn("soc4", F.substring(soc6, 1, 4))
        .withColumn("soc2", F.substring(soc6, 1, 2))
    )


def exclude_soc(postings: DataFrame, codes: Iterable[str] = MILITARY_SOC2) -> DataFrame:
    """Remove postings of the given major occupation groups (soc2)."""
    codes = [str(c) for c in codes]
    if not codes:
        return postings
    return postings.where(~F.col("soc2").isin(codes))


def require_firm(postings: DataFrame) -> DataFrame:
    """Keep postings that name an employer; the name itself is not touched."""
    return postings.where(F.col("firm").isNotNull())


def require_fips(postings: DataFrame) -> DataFrame:
    """Keep postings located in a county."""
    return postings.where(F.col("fips").isNotNull())


def naics_hierarchy(postings: DataFrame) -> DataFrame:
    """Drop postings without a three-digit industry; derive the sector naics2.

    naics2 is the first two digits of naics3; sector ranges such as 31-33
    are not merged.
    """
    return postings.where(F.col("naics3").isNotNull()).withColumn(
        "naics2", F.substring(F.col("naics3").cast("string"), 1, 2).cast("int")
    )


def exclude_naics(postings: DataFrame, codes: Iterable[int] = ()) -> DataFrame:
    """Remove postings of the given two-digit sectors; none by default."""
    codes = [int(c) for c in codes]
    if not codes:
        return postings
    return postings.where(~F.col("naics2").isin(codes))


def occupation_type(soc: F.Column) -> F.Column:
    """Top manager, professional, middle manager or other, by first match.

    Codes starting with 11 are top managers; major groups 13-31 are
    professionals; groups 33-54 with a '-10' line are middle managers.
    """
    head = F.substring(soc, 1, 2)
    group = F.when(head.rlike("^[0-9]{2}$"), head.cast("int"))
    return (
        F.when(soc.startswith("11"), F.lit("is_top_manager"))
        .when(group.between(13, 31), F.lit("is_professional"))
        .when(group.between(33, 54) & soc.contains("-10"), F.lit("is_middle_manager"))
        .otherwise(F.lit("other"))
    )


def classify_occupation(postings: DataFrame) -> DataFrame:
    """Drop postings without occupation and label each with ``occ_type``."""
    return postings.where(F.col("soc").isNotNull()).withColumn("occ_type", occupation_type(F.col("soc")))
