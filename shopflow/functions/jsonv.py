"""JSON helpers built on Spark's VARIANT type.

A record is parsed once, JVM-side, into a VARIANT; every field is then read from
the binary value with its JSON type intact, so validity rules ("ts is a JSON whole
number", "common is an object") are checked without a second parse or Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_MARK = "end of line"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def with_parsed(df: DataFrame, line_col: str = "line", name: str = "v") -> DataFrame:
    """Add ``name``: the VARIANT of the line when it is exactly one JSON object, else NULL.

    The parser stops after the first complete value, so the line is wrapped in an
    array before an end mark: trailing text (a second object, a stray brace or bracket)
    then breaks the parse, hides the mark or moves it.  Byte-order marks and blank lines fail too.

    Both the parse and the unwrapped record come out of generators over one-element
    arrays, so they are computed once per row: filters and field reads on the
    record cannot be pushed beneath a generator and re-run the parse, and every
    field read works on the materialized record instead of re-extracting it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(f',"{END_MARK}"]')))
    out = df.select("*", F.explode(F.array(wrapped)).alias("_wrapped"))
    single = (F.try_variant_get(F.col("_wrapped"), "$[1]", "string") == END_MARK) \
        & F.try_variant_get(F.col("_wrapped"), "$[2]", "variant").isNull()
    record = F.when(single & is_object_at(F.col("_wrapped"), "$[0]"),
                    F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))
    return out.select(*df.columns, F.explode(F.array(record)).alias(name))


def json_type(value: Column) -> Column:
    """Type name of a scalar VARIANT value: STRING, BIGINT, DECIMAL(p,s), VOID..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True for a JSON object; a cast to a struct looks up one key, it does not walk the object."""
    return is_object_at(value, "$")


def is_object_at(value: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object, without copying it out."""
    return F.try_variant_get(value, path, "struct<_probe:string>").isNotNull()


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_integer(value: Column) -> Column:
    return F.coalesce(json_type(value).isin(INTEGER_TYPES), F.lit(False))


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as VARIANT (NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str) -> Column:
    """Field as text exactly as sent: strings unquoted, other values as JSON text, JSON null as NULL."""
    return F.try_variant_get(v, path, "string")


def whole_number(v: Column, path: str) -> Column:
    """Field as BIGINT when it is a JSON integer, else NULL."""
    value = field(v, path)
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def whole_number_or_text(v: Column, path: str) -> Column:
    """Field as BIGINT when it is a JSON integer or text holding one, else NULL."""
    value = field(v, path)
    as_text = F.try_variant_get(value, "$", "string")
    return (F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))
             .when(is_string(value) & as_text.rlike(r"^\s*[+-]?\d+\s*$"),
                   F.trim(as_text).try_cast("bigint")))


# Everything up to the next number outside quotes, then that number.
BARE_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def sent_texts(line: Column, name: str) -> Column:
    """Members of the line's object ``name`` as a map of their exact text: 88.50 stays 88.50, as a VARIANT would not keep it.

    Numbers inside nested arrays and objects come out quoted; take those members from the VARIANT.
    """
    return F.from_json(F.regexp_replace(line, BARE_NUMBER, '$1"$2"'), f"{name} map<string,string>")[name]


def decimal(v: Column, path: str, precision: int = 16, scale: int = 2) -> Column:
    """Field as DECIMAL; JSON numbers are exact in VARIANT, so no float rounding creeps in."""
    return F.try_variant_get(v, path, f"decimal({precision},{scale})")
