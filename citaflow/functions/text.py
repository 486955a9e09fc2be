"""Text expressions: phone spellings, names, white space and match forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_COUNTRY_CODE = "57"

# White space as a Python str.strip() sees it (Unicode White_Space plus the
# ASCII information separators).
_PY_SPACE = r"[\s\x1c-\x1f]"
# White space as JavaScript's String.prototype.trim() sees it.
_JS_SPACE = r"[\t\n\x0b\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def normalize_phone(raw: Column, country: str = DEFAULT_COUNTRY_CODE) -> Column:
    """'+' and the digits when the text holds a '+' anywhere, else '+<country>'
    and the digits; NULL for an empty text.  Digits are Unicode decimal
    digits, kept as written."""
    digits = F.regexp_replace(raw, r"(?U)[^\p{Nd}]", "")
    return (F.when(raw == "", F.lit(None).cast("string"))
            .when(raw.contains("+"), F.concat(F.lit("+"), digits))
            .otherwise(F.concat(F.lit("+" + country), digits)))


def phone_is_valid(phone: Column) -> Column:
    """8 to 15 characters including the '+'."""
    return F.coalesce(F.char_length(phone).between(8, 15), F.lit(False))


def intake_phone(raw: Column, country: str = DEFAULT_COUNTRY_CODE) -> Column:
    """Chat-intake rule: a phone starting with '+' is kept, anything else
    becomes '+<country>' and its ASCII digits."""
    return F.when(raw.startswith("+"), raw).otherwise(
        F.concat(F.lit("+" + country), F.regexp_replace(raw, r"[^0-9]", "")))


def py_strip(text: Column) -> Column:
    """Strip surrounding white space the way Python's str.strip() does."""
    return F.regexp_replace(text, rf"(?U)^{_PY_SPACE}+|{_PY_SPACE}+$", "")


def js_trim(text: Column) -> Column:
    """Trim surrounding white space the way JavaScript's trim() does."""
    return F.regexp_replace(text, rf"^{_JS_SPACE}+|{_JS_SPACE}+$", "")


def split_first_space(text: Column) -> tuple[Column, Column]:
    """(before the first ' ', after it or '')."""
    parts = F.split(text, " ", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Canonical decomposition without combining marks, batch by batch."""
    return texts.map(_fold, na_action="ignore")


def match_form(text: Column) -> Column:
    """Trimmed, inner white-space runs as one space, accents removed,
    lower-cased: the form under which spellings of a name compare equal."""
    squeezed = F.regexp_replace(py_strip(text), r"(?U)\s+", " ")
    return F.lower(strip_accents(squeezed))
