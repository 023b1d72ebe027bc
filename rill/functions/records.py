"""Parsing and rendering of sensor readings.

A reading is ``(id string, ts bigint epoch ms, vc int level)``.  Raw readings
arrive as comma-separated text or JSON; outbound they are rendered as compact
JSON or as the ``WaterSensor(id=..., ts=..., vc=...)`` text form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rill.functions.text import comma_fields

# A signed ASCII integer with no white space: what a numeric field must look like.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(expr: str | Column) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def strict_integer(text: Column, type_name: str) -> Column:
    """The field as ``type_name`` when it is an optional sign and ASCII digits
    within range; null otherwise (out of range included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_reading_text(line: str | Column) -> Column:
    """Parse ``id,ts,vc`` text into ``struct<ok, id, ts, vc>``.

    A line is good when its second field is a 64-bit integer and its third a
    32-bit integer, both written as an optional sign and ASCII digits.  Extra
    fields are ignored and the first field is taken as it is.  For bad lines
    ``ok`` is false and the three values are null.
    """
    fields = comma_fields(line)
    ts = strict_integer(F.get(fields, 1), "bigint")
    vc = strict_integer(F.get(fields, 2), "int")
    ok = F.coalesce(ts.isNotNull() & vc.isNotNull(), F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.get(fields, 0)).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
    )


def reading_json(id_: str | Column = "id", ts: str | Column = "ts", vc: str | Column = "vc") -> Column:
    """Compact JSON ``{"id":...,"ts":...,"vc":...}``; a null field is left out."""
    return F.to_json(F.struct(_col(id_).alias("id"), _col(ts).alias("ts"), _col(vc).alias("vc")))


def reading_text(id_: str | Column = "id", ts: str | Column = "ts", vc: str | Column = "vc") -> Column:
    """``WaterSensor(id=..., ts=..., vc=...)`` with a null level written as null."""
    return F.concat(
        F.lit("WaterSensor(id="), F.coalesce(_col(id_), F.lit("null")),
        F.lit(", ts="), F.coalesce(_col(ts).cast("string"), F.lit("null")),
        F.lit(", vc="), F.coalesce(_col(vc).cast("string"), F.lit("null")),
        F.lit(")"),
    )


def json_integer(variant: Column, path: str, type_name: str) -> Column:
    """A field of a parsed JSON value when it is a JSON integer that fits the
    type; null for strings, fractions, other types and missing fields."""
    field = F.try_variant_get(variant, path, "variant")
    kind = F.schema_of_variant(field)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(variant, path, type_name))


def json_string(variant: Column, path: str) -> Column:
    """A field of a parsed JSON value when it is a JSON string; else null."""
    field = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(field) == F.lit("STRING"),
                  F.try_variant_get(variant, path, "string"))


def is_json_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
