"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from skillpanel.functions.text import (
    LEGAL_FORMS,
    MISSING_TOKENS,
    lower_all,
    normalize_employer,
    null_if_missing,
    null_if_sentinel,
    strip_control_chars,
    whole_number,
)

__all__ = [
    "LEGAL_FORMS",
    "MISSING_TOKENS",
    "lower_all",
    "normalize_employer",
    "null_if_missing",
    "null_if_sentinel",
    "strip_control_chars",
    "whole_number",
]
