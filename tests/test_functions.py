"""Column expressions: missing tokens, codes, control characters, employer names."""

import pytest
from pyspark.sql import functions as F

from skillpanel.functions import lower_all, normalize_employer, null_if_missing, strip_control_chars, whole_number


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize("token", ["", "-999", "-999.0", "na", "NA", "#N/A", "NULL", "nan", "NaN", "n/a", "<NA>"])
def test_missing_tokens_become_null(spark, token):
    assert one(spark, null_if_missing, token) is None


@pytest.mark.parametrize("value", ["Na", " na", "na ", "None", "0", "N.A."])
def test_other_text_is_kept(spark, value):
    assert one(spark, null_if_missing, value) == value


@pytest.mark.parametrize("text,expected", [("561", 561), ("561.0", 561), ("561.5", None), ("x", None), (None, None)])
def test_whole_number(spark, text, expected):
    assert one(spark, whole_number, text) == expected


def test_strip_control_chars_keeps_next_line(spark):
    # U+000B is removed; U+0085 (next line, common in Latin-1 text) stays.
    assert one(spark, strip_control_chars, "a\x0bb\x85c\t\r\n\x0c") == "ab\x85c"


@pytest.mark.parametrize(
    "name,expected",
    [
        ("Acme, Inc.", "acme"),
        ("ACME L.L.C.", "acme"),
        ("Cisco.com", "cisco.com"),
        ("Day Spa", "day spa"),
        ("Co Op Ltd", "co op"),
        ("  Quipex   Motors LP ", "quipex motors"),
        ("Inc", "inc"),
        ("Rossi S.p.A.", "rossi"),
        ("Smith\tP.C.", "smith"),
        ("", ""),
    ],
)
def test_normalize_employer(spark, name, expected):
    assert one(spark, normalize_employer, name) == expected


def test_lower_all(spark):
    df = spark.createDataFrame([(["SQL", "Élan"],)], "v array<string>")
    assert df.select(lower_all("v").alias("r")).collect()[0].r == ["sql", "élan"]
