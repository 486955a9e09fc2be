"""Expressions over JSON request payloads held as VARIANT values.

A payload keeps the difference between an absent key (SQL NULL from
``try_variant_get``) and an explicit JSON null (a variant null), which the
booking rules treat differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Closes a text while it is parsed; no request holds it.
_END = "\u241c end of text \u241c"


def whole_json(text: Column) -> Column:
    """A JSON text as a variant; NULL when it is broken or other text follows
    the value, which a plain parse would pass over."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    only = F.try_variant_get(pair, "$[1]", "string") == _END
    return F.when(only, F.try_variant_get(pair, "$[0]", "variant"))


def vtype(v: Column) -> Column:
    """Variant type name: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(..),
    DOUBLE, BOOLEAN, or VOID for a JSON null."""
    return F.schema_of_variant(v)


def field(payload: Column, key: str) -> Column:
    """Member ``key`` of an object payload as a variant; NULL when absent."""
    return F.try_variant_get(payload, f"$.{key}", "variant")


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def as_text(v: Column) -> Column:
    """A string member as is; other scalars as their JSON text; NULL for
    absent or null members."""
    return F.when(is_json_null(v), F.lit(None).cast("string")).when(
        is_string(v), F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def field_text(payload: Column, key: str) -> Column:
    return as_text(field(payload, key))


def falsy(v: Column) -> Column:
    """JavaScript falsiness of a member: absent, null, '', false or 0."""
    return (v.isNull() | is_json_null(v)
            | (is_string(v) & (F.try_variant_get(v, "$", "string") == ""))
            | (F.coalesce(vtype(v) == "BOOLEAN", F.lit(False))
               & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(True)))
            | (is_number(v) & (F.try_variant_get(v, "$", "double") == 0)))


_DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def birth_date_state(raw: Column) -> tuple[Column, Column]:
    """(date, state): 'missing' for NULL or '', 'ok' for a real year-month-day
    date with a four-digit year and one- or two-digit month and day,
    'invalid' otherwise."""
    parsed = F.when(raw.rlike(_DATE_RE), F.try_to_date(raw, "yyyy-M-d"))
    state = (F.when(raw.isNull() | (raw == ""), "missing")
             .when(parsed.isNotNull(), "ok").otherwise("invalid"))
    return F.when(state == "ok", parsed), state


_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def appointment_ts_state(date_text: Column, time_text: Column) -> tuple[Column, Column]:
    """(timestamp, state) from separate date and time texts.

    ':00' is added to a time with exactly one colon; the joined
    ``date T time`` must be yyyy-MM-dd, 'T', an hour 0-23 of one or two
    digits and two-digit minutes and seconds, on a real calendar date.
    """
    colons = F.char_length(time_text) - F.char_length(F.regexp_replace(time_text, ":", ""))
    full_time = F.when(colons == 1, F.concat(time_text, F.lit(":00"))).otherwise(time_text)
    text = F.concat(date_text, F.lit("T"), full_time)
    parsed = F.when(text.rlike(_TS_RE) & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull(),
                    F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'H:mm:ss")).cast("timestamp_ntz"))
    state = (F.when(date_text.isNull() | (date_text == "") | time_text.isNull() | (time_text == ""),
                    "missing")
             .when(parsed.isNotNull(), "ok").otherwise("invalid"))
    return F.when(state == "ok", parsed), state


# Self-evaluation texts that mean "no answers" (compared case-sensitively).
NO_ANSWER_TEXTS = ["", "No", "null", "None"]

def _absent(v: Column) -> Column:
    return v.isNull() | is_json_null(v)


ANSWERS_TYPE = "array<struct<question_id:bigint,response_text:string>>"


def with_evaluations(df: DataFrame, value: str, prefix: str = "") -> DataFrame:
    """Add ``answers``, ``answer_count`` and ``eval_code`` from the
    self_evaluation variant column ``value``.

    No answers for absent, null, false, an empty list or one of
    NO_ANSWER_TEXTS.  A list is taken as is and an object wrapped as one
    element; a string holding a JSON list is that list, one holding a JSON
    object is rejected with 22023; any other string or scalar is one answer
    to question 1.  question_id defaults to 1 when absent or null, and one that
    is no number rejects with 22P02; an element without response_text rejects
    with 23502.  Each step is its own projection so
    shared sub-expressions are computed once.
    """
    v = F.col(value)
    step1 = df.withColumns({
        "_ev_t": vtype(v),
        "_ev_s": F.when(is_string(v), F.try_variant_get(v, "$", "string")),
    })
    t, s = F.col("_ev_t"), F.col("_ev_s")
    step2 = step1.withColumn("_ev_parsed", F.when(s.startswith("[") | s.startswith("{"), whole_json(s)))
    parsed = F.col("_ev_parsed")
    none = (v.isNull() | is_json_null(v) | s.isin(NO_ANSWER_TEXTS)
            | (F.coalesce(t == "BOOLEAN", F.lit(False)) & (F.to_json(v) == "false")))
    object_text = F.coalesce(s.startswith("{") & parsed.isNotNull(), F.lit(False))
    as_list = (F.when(t.startswith("ARRAY"), v)
               .when(t.startswith("OBJECT"), F.parse_json(F.concat(F.lit("["), F.to_json(v), F.lit("]"))))
               .when(F.coalesce(s.startswith("[") & vtype(parsed).startswith("ARRAY"), F.lit(False)),
                     parsed))
    step3 = step2.withColumns({"_ev_none": none, "_ev_object": object_text,
                               "_ev_list": F.try_variant_get(as_list, "$", "array<variant>")})
    listed = F.transform("_ev_list", lambda e: F.struct(
        F.when(_absent(F.try_variant_get(e, "$.question_id", "variant")), F.lit(1).cast("bigint"))
        .otherwise(F.try_variant_get(e, "$.question_id", "bigint")).alias("question_id"),
        as_text(F.try_variant_get(e, "$.response_text", "variant")).alias("response_text")))
    scalar_text = (F.when(s.isNotNull(), s)
                   .when(F.to_json(v) == "true", F.lit("True"))
                   .otherwise(F.to_json(v)))
    single = F.array(F.struct(F.lit(1).cast("bigint").alias("question_id"),
                              scalar_text.alias("response_text")))
    answers = (F.when(F.col("_ev_none"), F.array().cast(ANSWERS_TYPE))
               .when(F.col("_ev_object"), F.lit(None).cast(ANSWERS_TYPE))
               .when(F.col("_ev_list").isNotNull(), listed).otherwise(single))
    step4 = step3.withColumn("_ev_answers", answers)
    bad = F.coalesce(F.exists("_ev_answers", lambda a: a["response_text"].isNull()), F.lit(False))
    unread = F.coalesce(F.exists("_ev_answers", lambda a: a["question_id"].isNull()), F.lit(False))
    step5 = step4.withColumn("_ev_code", F.when(F.col("_ev_object"), "22023").when(unread, "22P02")
                             .when(bad, "23502"))
    final = F.when(F.col("_ev_code").isNull(), F.col("_ev_answers"))
    step6 = step5.withColumns({
        f"{prefix}answers": final,
        f"{prefix}eval_code": F.col("_ev_code"),
    }).withColumn(f"{prefix}answer_count",
                  F.coalesce(F.size(f"{prefix}answers"), F.lit(0)).cast("int"))
    return step6.drop("_ev_t", "_ev_s", "_ev_parsed", "_ev_none", "_ev_object", "_ev_list",
                      "_ev_answers", "_ev_code")
