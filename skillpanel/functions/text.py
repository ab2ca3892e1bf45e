"""Text and code cleaning expressions.

Every function takes and returns a ``Column``; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in the vendor's postings, skills and prediction
# files, compared as exact text: the pandas default missing markers plus the
# vendor's own -999 and na.
MISSING_TOKENS = (
    "",
    "-999",
    "-999.0",
    "na",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Numeric sentinel the vendor writes for a missing number.
MISSING_NUMBER = -999

# Legal forms dropped from employer names (compared with periods removed):
# limited partnerships, limited liability forms, companies, corporations,
# incorporated, chartered.
LEGAL_FORMS = (
    "lp",
    "llp",
    "lllp",
    "llc",
    "lc",
    "ltd",
    "co",
    "corp",
    "inc",
    "incorporated",
    "pllc",
    "chtd",
    "rllp",
    "rlllp",
)
# Legal forms dropped only when written exactly like this (professional
# corporation, Italian joint-stock company).
LEGAL_FORMS_EXACT = ("p.c.", "s.p.a.")

# Control characters removed from skill names: tab, line feed, vertical tab,
# form feed, carriage return. U+0085 is deliberately kept.
CONTROL_CHARS = "\t\n\x0b\x0c\r"

# Separators between the words of an employer name: commas and ASCII
# whitespace (space, tab, line feed, vertical tab, form feed, carriage return).
_NAME_SEPARATORS = r"[, \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """Null when the text is one of the missing tokens (or already null)."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def null_if_sentinel(c: Column | str) -> Column:
    """Null when a number equals the vendor's -999 sentinel."""
    c = _col(c)
    return F.when(c != F.lit(MISSING_NUMBER), c)


def whole_number(c: Column | str, to: str = "int") -> Column:
    """Text read as a number, kept only when it is whole ('561.0' gives 561)."""
    d = _col(c).try_cast("double")
    return F.when((d % 1) == 0, d.try_cast(to))


def strip_control_chars(c: Column | str) -> Column:
    """Delete tab, newline, carriage return, form feed and vertical tab.

    Nothing else changes: no trimming, no case change, no space inserted.
    """
    return F.translate(_col(c), CONTROL_CHARS, "")


def normalize_employer(c: Column | str) -> Column:
    """Employer name without legal forms, for grouping spellings of one firm.

    Lower-cases the name, splits it on commas and whitespace, and drops every
    word after the first that is a legal form ('Acme, Inc.' and 'ACME L.L.C.'
    both give 'acme'). The first word always stays.
    """
    words = F.filter(F.split(F.lower(_col(c)), _NAME_SEPARATORS), lambda w: w != "")
    kept = F.filter(
        words,
        lambda w, i: (i == 0)
        | ~(
            F.regexp_replace(w, r"\.", "").isin(*LEGAL_FORMS)
            | w.isin(*LEGAL_FORMS_EXACT)
        ),
    )
    return F.array_join(kept, " ")


def lower_all(c: Column | str) -> Column:
    """Lower-case every string of an array column."""
    return F.transform(_col(c), F.lower)
