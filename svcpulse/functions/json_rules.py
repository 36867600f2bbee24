"""Column expressions that read one JSON request body and apply the ingest field rules.

A body is parsed once into a VARIANT, as the first element of an array whose second is a random
marker. Only a body that is one value leaves exactly these two, so trailing text is rejected even
where it closes the array itself; ``try_parse_json`` returns null for malformed JSON and for
repeated keys.

The work is staged so that every costly expression runs once per row: :func:`with_fields`
projects each field's VARIANT, then its JSON type, text form and double form as plain
columns, and the rules (:func:`string_rule` and the others) only combine those columns.
Each rule is a :class:`Rule`: helper columns, the stored value (null when invalid) and an
error text (null when valid), each projected in its own stage. All rules are built-in expressions and stay inside codegen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date with an optional time ('T' or a space, hh:mm[:ss[.fraction]]) and an optional
# offset ('Z', +hh:mm, +hhmm). Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second,
# 7 fraction, 8 offset.
ISO_TIMESTAMP = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
                 r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.]([0-9]+))?)?"
                 r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")
# A decimal number written as text, optionally signed, with an optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer written as text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Unix times above this magnitude are milliseconds rather than seconds.
EPOCH_MILLIS_ABOVE = 2e10
# Boolean words accepted for `resolved`, compared ignoring case.
TRUE_WORDS = ["true", "yes", "on", "t", "y", "1"]
FALSE_WORDS = ["false", "no", "off", "f", "n", "0"]
INT32_MAX = 2147483647
# Largest Unix time (in milliseconds) that can still name a representable instant.
EPOCH_LIMIT = 3e14
# Microseconds from 1970-01-01 to 0001-01-01 and to 9999-12-31 23:59:59.999999.
MIN_MICROS = -62135596800000000
MAX_MICROS = 253402300799999999

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


@dataclass
class Rule:
    """One field rule, evaluated in successive projections.

    ``pre`` is a list of stages of helper columns (named ``_f_<field>_<suffix>``), each
    stage reading the ones before; ``value`` is the stored value (null when invalid) and
    may read them, and ``error`` builds the reason (null when valid) from the value column.
    Separate stages keep an expression that later ones read many times (a regex split)
    from being inlined and evaluated once per use.
    """
    pre: list
    value: Column
    error: Callable[[Column], Column]


@dataclass
class FieldCols:
    """Per-row columns of one JSON field, projected once by :func:`with_fields`."""
    name: str
    kind: Column      # missing, null, string, number, boolean or other
    text: Column      # the value as text (strings verbatim, numbers in their JSON form)
    number: Column    # the value as a double (numbers and numeric text), else null
    integral: Column  # true iff the JSON value is an integer (not a decimal or double)


def with_single_json(df: DataFrame, body: str, out: str = "_json") -> DataFrame:
    """Add ``out``, the body's single top-level JSON value, or null.

    Null for a null or empty body, malformed JSON, repeated keys and trailing text. The wrapped
    parse is its own projection, so reading its elements does not parse the body again.
    """
    marker = uuid.uuid4().hex
    wrapped = df.withColumn("_wrapped", F.try_parse_json(
        F.concat(F.lit("["), F.col(body), F.lit(f',"{marker}"]'))))
    second = F.try_variant_get(F.col("_wrapped"), "$[1]", "string")
    single = F.when(second == marker, F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))
    return wrapped.withColumn(out, single).drop("_wrapped")


def is_object(value: Column, body: Column) -> Column:
    """True iff the parsed value is a JSON object and the body text ends with its brace."""
    closes = F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT<") & closes, F.lit(False))


def with_fields(df: DataFrame, json_col: str, names: list[str],
                keep: list[str] | None = None, raw: tuple[str, ...] = ()) -> tuple[DataFrame, dict]:
    """Project each named top-level field of ``json_col`` into typed helper columns.

    Returns the frame and a :class:`FieldCols` per name. Helper columns start with
    ``_f_``. Each stage carries only ``keep`` (default: every column but ``json_col``) and
    the helpers later stages read, so wide VARIANT values are not copied from stage to
    stage. Fields named in ``raw`` also keep their VARIANT (``_f_<name>_v``) and type
    (``_f_<name>_t``).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != json_col]
    df = df.select(*keep, *[F.try_variant_get(F.col(json_col), f"$.{n}", "variant")
                            .alias(f"_f_{n}_v") for n in names])
    stage = []
    for n in names:
        v = F.col(f"_f_{n}_v")
        stage += [v, F.schema_of_variant(v).alias(f"_f_{n}_t"),
                  F.try_variant_get(v, "$", "string").alias(f"_f_{n}_s")]
    df = df.select(*keep, *stage)
    stage = []
    for n in names:
        v, t, s = F.col(f"_f_{n}_v"), F.col(f"_f_{n}_t"), F.col(f"_f_{n}_s")
        kind = (F.when(v.isNull(), "missing")
                .when(t == "VOID", "null")
                .when(t == "STRING", "string")
                .when(t == "BOOLEAN", "boolean")
                .when(t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                      "number")
                .otherwise("other"))
        number = (F.when(t == "STRING", F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double")))
                  .when(t != "BOOLEAN", F.try_variant_get(v, "$", "double")))
        stage += [kind.alias(f"_f_{n}_k"), s, number.alias(f"_f_{n}_d"),
                  F.coalesce(t.isin(*_INTEGER_TYPES), F.lit(False)).alias(f"_f_{n}_i")]
        if n in raw:
            stage += [v, t]
    df = df.select(*keep, *stage)
    cols = {n: FieldCols(n, F.col(f"_f_{n}_k"), F.col(f"_f_{n}_s"), F.col(f"_f_{n}_d"),
                         F.col(f"_f_{n}_i")) for n in names}
    return df, cols


def drop_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_f_")])


def _presence_error(f: FieldCols) -> Column:
    return (F.when(f.kind == "missing", F.lit(f"{f.name}: missing"))
            .when(f.kind == "null", F.lit(f"{f.name}: null")))


def _pre(f: FieldCols, suffix: str) -> Column:
    return F.col(f"_f_{f.name}_{suffix}")


def string_rule(f: FieldCols, max_len: int) -> Rule:
    """A JSON string of at most ``max_len`` characters; any content, empty allowed."""
    value = F.when((f.kind == "string") & (F.length(f.text) <= max_len), f.text)
    return Rule([], value, lambda v: F.when(v.isNull(), F.coalesce(
        _presence_error(f),
        F.when(f.kind != "string", F.lit(f"{f.name}: not a string")),
        F.lit(f"{f.name}: longer than {max_len} characters"))))


def percent_rule(f: FieldCols) -> Rule:
    """A finite number or numeric text within [0, 100] before rounding.

    The value is the raw double; :func:`percent_value` gives the stored ``decimal(5,2)``.
    """
    d = f.number
    value = F.when(f.kind.isin("number", "string") & d.between(0.0, 100.0) & ~F.isnan(d), d)
    return Rule([], value, lambda v: F.when(v.isNull(), F.coalesce(
        _presence_error(f),
        F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")),
               F.lit(f"{f.name}: not a finite number")),
        F.lit(f"{f.name}: outside [0, 100]"))))


def percent_value(raw: Column) -> Column:
    """The stored ``decimal(5,2)``: the double's shortest decimal form rounded half away
    from zero to two places (``cast(double as decimal)`` goes through that form)."""
    return raw.cast("decimal(5,2)")


def int32_rule(f: FieldCols) -> Rule:
    """A JSON integer, whole-valued number or integer text within [0, 2147483647].

    JSON integers are taken exactly; other numbers are read as doubles and must be whole.
    """
    d = f.number
    whole = (F.when((f.kind == "number") & f.integral, f.text.try_cast("decimal(38,0)"))
             .when(f.kind == "number",
                   F.when(~F.isnan(d) & (F.abs(d) < 1e30) & (d == F.floor(d)),
                          d.try_cast("decimal(38,0)")))
             .when((f.kind == "string") & f.text.rlike(INTEGER_TEXT),
                   f.text.try_cast("decimal(38,0)")))
    w = _pre(f, "whole")
    value = F.when(w.between(0, INT32_MAX), w.try_cast("int"))
    return Rule([{"whole": whole}], value, lambda v: F.when(v.isNull(), F.coalesce(
        _presence_error(f),
        F.when(w.isNull(), F.lit(f"{f.name}: not an integer")),
        F.lit(f"{f.name}: outside [0, {INT32_MAX}]"))))


def bool_rule(f: FieldCols) -> Rule:
    """A JSON boolean, the number 0 or 1, or a boolean word (ignoring case)."""
    low = F.lower(f.text)
    value = (F.when(f.kind == "boolean", f.text == "true")
             .when((f.kind == "number") & f.number.isin(0.0, 1.0), f.number == 1.0)
             .when((f.kind == "string") & low.isin(*TRUE_WORDS), F.lit(True))
             .when((f.kind == "string") & low.isin(*FALSE_WORDS), F.lit(False)))
    return Rule([], value, lambda v: F.when(v.isNull(), F.coalesce(
        _presence_error(f), F.lit(f"{f.name}: not a boolean"))))


def epoch_micros(seconds: Column) -> Column:
    """Unix time (seconds, or milliseconds above 2e10) as microseconds, null if out of range.

    Magnitudes beyond any representable time are rejected before multiplying, so a huge
    number never overflows the decimal arithmetic.
    """
    representable = F.abs(seconds) <= F.lit(EPOCH_LIMIT)
    scale = F.when(F.abs(seconds) > EPOCH_MILLIS_ABOVE, F.lit(1000)).otherwise(F.lit(1000000))
    micros = F.when(representable, F.try_multiply(seconds, scale))
    return F.when((micros >= MIN_MICROS) & (micros <= MAX_MICROS), micros.cast("long"))


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_parts(text: Column) -> Column:
    """The eight ISO-8601 groups of ``text`` as an array, or null when it does not match.

    One regex pass rewrites the text as its groups joined by '|' (unmatched groups are
    empty), and a split gives the parts.
    """
    return F.when(text.rlike(ISO_TIMESTAMP), F.split(
        F.regexp_replace(text, ISO_TIMESTAMP, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|", -1))


def iso_fields(g: Column) -> dict[str, Column]:
    """Typed parts of :func:`iso_parts`: date, time, offset minutes and a validity flag."""
    def part(i: int) -> Column:
        return F.element_at(g, i)

    has_time = part(4) != ""
    hour = F.when(has_time, part(4)).otherwise("0").try_cast("int")
    minute = F.when(has_time, part(5)).otherwise("0").try_cast("int")
    second = F.when(part(6) != "", part(6)).otherwise("0").try_cast("int")
    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    off = F.regexp_replace(part(8), ":", "")
    off_h = F.substring(off, 2, 2).try_cast("int")
    off_m = F.substring(off, 4, 2).try_cast("int")
    naive = (off == "") | (off == "Z")
    return {
        "year": part(1).try_cast("int"), "month": part(2).try_cast("int"),
        "day": part(3).try_cast("int"),
        "hour": hour, "minute": minute,
        "second": F.concat(second.cast("string"), F.lit("."), frac).try_cast("decimal(8,6)"),
        "offset": F.when(naive, F.lit(0)).otherwise(
            F.when(F.substring(off, 1, 1) == "-", -1).otherwise(1) * (off_h * 60 + off_m)),
        "valid": ((hour < 24) & (minute < 60) & (second < 60)
                  & (naive | ((off_h < 24) & (off_m < 60)))),
    }


def iso_timestamp(p: dict[str, Column]) -> Column:
    """UTC ``timestamp_ntz`` from the columns of :func:`iso_fields`; offsets are converted.

    Null where the UTC time leaves the years 1 to 9999, which not every reader can hold.
    """
    local = F.call_function("try_make_timestamp_ntz", p["year"], p["month"], p["day"],
                            p["hour"], p["minute"], p["second"])
    utc = F.when(p["valid"], F.timestamp_add("MINUTE", -p["offset"], local))
    return F.when(F.year(utc).between(1, 9999), utc)


def iso_to_timestamp(g: Column) -> Column:
    """UTC ``timestamp_ntz`` from :func:`iso_parts` in one expression (for small inputs)."""
    return iso_timestamp(iso_fields(g))


def timestamp_rule(f: FieldCols) -> Rule:
    """ISO-8601 text, or Unix time as a JSON number or numeric text, as UTC ``timestamp_ntz``."""
    seconds = (F.when(f.kind == "number", f.text.try_cast("decimal(38,6)"))
               .when((f.kind == "string") & f.text.rlike(NUMERIC_TEXT),
                     f.text.try_cast("decimal(38,6)")))
    first = {"seconds": seconds, "iso": iso_parts(F.when(f.kind == "string", f.text))}
    parts = iso_fields(_pre(f, "iso"))
    second = {"epoch": epoch_micros(_pre(f, "seconds")),
              **{f"iso_{k}": c for k, c in parts.items()}}
    e = _pre(f, "epoch")
    iso = iso_timestamp({k: _pre(f, f"iso_{k}") for k in parts})
    value = F.when(e.isNotNull(), micros_to_timestamp(e)).otherwise(iso)
    return Rule([first, second], value, lambda v: F.when(v.isNull(), F.coalesce(
        _presence_error(f), F.lit(f"{f.name}: not a valid timestamp"))))


def errors_array(*errors: Column) -> Column:
    """The non-null reasons, in rule order; empty iff every rule passed."""
    return F.array_compact(F.array(*errors))
