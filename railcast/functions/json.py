"""JSON document expressions built on Spark's VARIANT type.

A body is parsed once with ``try_parse_json`` into a binary variant; each
leaf is then read by path without re-parsing the text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed_once(condition: Column, text: Column) -> Column:
    # Catalyst pushes filters below projections by inlining the projected
    # expressions, so every predicate on a leaf would parse the whole body
    # again (and filter code does not share subexpressions).  Guarding the
    # parse with the partition id, which the optimizer treats as
    # non-deterministic, keeps the parsed document a column computed once
    # per row; filters on its leaves then run above it.
    #
    # The parser stops at the end of the first value, so text that is not one
    # value must be found out.  A number that depends on all of the text follows
    # it in a list: the text can neither end the list early nor hold that number.
    seal = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))

    def sealed(pair: Column) -> Column:
        whole = F.try_variant_get(pair, "$[1]", "bigint") == seal
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    # The list is an argument here, so that it is parsed once.
    document = F.get(F.transform(F.array(listed), sealed), F.lit(0))
    return F.when(condition & (F.spark_partition_id() >= 0), document)


def parse_json_object(body) -> Column:
    """The body as a variant when it is valid JSON whose top level is an
    object; NULL for empty, cut-off, HTML or non-object bodies."""
    b = _col(body)
    return _parsed_once(b.rlike(r"^\s*\{"), b)


def parse_json_array(body) -> Column:
    """The body as a variant when it is valid JSON whose top level is an array."""
    b = _col(body)
    return _parsed_once(b.rlike(r"^\s*\["), b)


def json_path(keys: str | Sequence[str]) -> str:
    """Variant path for object keys, e.g. ``Body.Earthquake`` →
    ``$['Body']['Earthquake']``.  A string is split on dots."""
    parts = keys.split(".") if isinstance(keys, str) else list(keys)
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in parts)


def at(v, keys: str | Sequence[str]) -> Column:
    """The variant below ``keys``; NULL when the path is absent."""
    return F.try_variant_get(_col(v), json_path(keys), "variant")


def kind(v) -> Column:
    """Type name of a variant value: OBJECT<…>, ARRAY<…>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null), …"""
    return F.schema_of_variant(_col(v))


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _sql_path(keys) -> str | None:
    """The path as SQL text when every key is a plain identifier."""
    parts = keys.split(".") if isinstance(keys, str) else list(keys)
    if all(_IDENTIFIER.match(k) for k in parts):
        return "$." + ".".join(parts)
    return None


def _sql_ready(v, keys) -> str | None:
    # Expressions over a named column with plain keys are built as one SQL
    # expression: a single call into the JVM instead of one per operator,
    # which matters when a select extracts dozens of leaves.
    if isinstance(v, str) and _IDENTIFIER.match(v):
        return _sql_path(keys)
    return None


def _text_unless(v, keys, excluded: tuple[str, ...]) -> Column:
    # The text form of a value is its string, its JSON number or boolean, or
    # the JSON text of an object or array (NULL for JSON null).  Only text
    # that starts like an object or array needs the type check, so the
    # common case (a scalar leaf) reads the value once.
    path = _sql_ready(v, keys)
    if path is not None:
        text = f"try_variant_get({v}, '{path}', 'string')"
        kind_sql = f"schema_of_variant(try_variant_get({v}, '{path}', 'variant'))"
        shape = " OR ".join(f"startswith({kind_sql}, '{name}')" for name in excluded)
        return F.expr(
            f"CASE WHEN NOT (startswith({text}, '{{') OR startswith({text}, '[')) THEN {text}"
            f" WHEN NOT ({shape}) THEN {text} END"
        )
    text = F.try_variant_get(_col(v), json_path(keys), "string")
    bracketed = text.startswith("{") | text.startswith("[")
    k = kind(at(v, keys))
    shape = F.lit(False)
    for name in excluded:
        shape = shape | k.startswith(name)
    return F.when(~bracketed, text).when(~shape, text)


def leaf_text(v, keys) -> Column:
    """Scalar leaf as text: strings unchanged, numbers and booleans as JSON
    text; NULL when absent, JSON null, an object or an array."""
    return _text_unless(v, keys, ("OBJECT", "ARRAY"))


def leaf_or_array_text(v, keys) -> Column:
    """Like :func:`leaf_text`, but an array leaf is kept whole as JSON text."""
    return _text_unless(v, keys, ("OBJECT",))


def number_or_nan(v, keys) -> Column:
    """A numeric leaf as double; the string ``NaN`` as NaN; anything else
    (other strings, booleans, null, objects, arrays, absent) as NULL."""
    path = _sql_ready(v, keys)
    if path is not None:
        sub = f"try_variant_get({v}, '{path}', 'variant')"
        k = f"schema_of_variant({sub})"
        return F.expr(
            f"CASE WHEN {k} RLIKE '{_NUMERIC_KIND}' THEN try_variant_get({sub}, '$', 'double')"
            f" WHEN {k} = 'STRING' AND try_variant_get({sub}, '$', 'string') = 'NaN'"
            f" THEN CAST('NaN' AS DOUBLE) END"
        )
    sub = at(v, keys)
    k = kind(sub)
    return (
        F.when(k.rlike(_NUMERIC_KIND), F.try_variant_get(sub, "$", "double"))
        .when(
            (k == "STRING") & (F.try_variant_get(sub, "$", "string") == F.lit("NaN")),
            F.lit(float("nan")),
        )
    )


def is_number(v, keys) -> Column:
    return F.coalesce(kind(at(v, keys)).rlike(_NUMERIC_KIND), F.lit(False))


def is_object(v, keys) -> Column:
    return F.coalesce(kind(at(v, keys)).startswith("OBJECT"), F.lit(False))


def is_array(v, keys) -> Column:
    return F.coalesce(kind(at(v, keys)).startswith("ARRAY"), F.lit(False))
