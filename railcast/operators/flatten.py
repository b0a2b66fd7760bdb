"""Flatten JSON documents into leaf path/value rows.

Report documents vary in shape: the same path is an object in some reports
and an array or a scalar in others, and nesting depth is not fixed.  Each
document is walked once on the executors (Arrow batches through
``mapInPandas``); the walk emits one row per path with its kind, so the
same pass feeds both the flattened values and the schema discovery.
Everything downstream (counting, pivoting to columns) is Spark SQL.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Kinds of path emitted by the walk.
SCALAR, ARRAY, OBJECT = "scalar", "array", "object"


class _Number(str):
    """A JSON number kept as its source text."""


def _plain(value):
    if isinstance(value, _Number):
        return json.loads(value)
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return value


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, _Number):
        return str.__str__(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value if value.isascii() else value.encode("utf-8", "replace").decode()
    return json.dumps(_plain(value), ensure_ascii=False, separators=(",", ":"))


def values_by_keys(document: dict, above: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], str, str | None]]:
    """Yield ``(keys, kind, value)`` for every path of a parsed object."""
    for key, value in document.items():
        keys = (*above, key)
        if isinstance(value, dict):
            yield keys, OBJECT, None
            yield from values_by_keys(value, keys)
        elif isinstance(value, list):
            yield keys, ARRAY, _text(value)
        else:
            yield keys, SCALAR, _text(value)


def walk(document: dict) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(path, kind, value)`` for every path of a parsed object."""
    for keys, kind, value in values_by_keys(document):
        yield ".".join(keys), kind, value


def _marked(key: str) -> str:
    plain = "abcdefghijklmnopqrstuvwxyz0123456789_-"
    marked = [c if c in plain else f"^{c}" if c.lower() in plain else "".join(f"%{b:02x}" for b in c.encode()) for c in key]
    return "".join(marked) or "%"


def column_name(keys: Sequence[str], known: Collection[str] = ()) -> str:
    """A column name for a list of object keys, from which the list can be read.

    A path in ``known`` is its own name.  All others begin with ``~``; in them a
    capital follows a ``^``, and any character but letters, digits, ``_`` and
    ``-`` is written as the hexadecimal bytes of its UTF-8 form.  So names stay
    apart also where column names ignore case.
    """
    path = ".".join(keys)
    return path if path in known and path.split(".") == list(keys) else "~" + ".".join(map(_marked, keys))


def column_keys(name: str) -> list[str]:
    """The list of object keys that :func:`column_name` turned into ``name``."""
    if not name.startswith("~"):
        return name.split(".")
    return ["" if key == "%" else unquote(key.replace("^", "")) for key in name[1:].split(".")]


def parse_document(text: str):
    """Parse JSON keeping numbers as their source text; None if invalid."""
    try:
        return json.loads(text, parse_float=_Number, parse_int=_Number)
    except (ValueError, TypeError, RecursionError):
        return None


def _flatten_batches(batches: Iterator[pd.DataFrame], with_objects: bool = True) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, paths, kinds, values = [], [], [], []
        for key, body in zip(batch["row_key"], batch["body"]):
            doc = parse_document(body) if isinstance(body, str) else None
            if not isinstance(doc, dict):
                continue
            for path, kind, value in walk(doc):
                if kind == OBJECT and not with_objects:
                    continue
                keys.append(key)
                paths.append(path)
                kinds.append(kind)
                values.append(value)
        if not keys:  # a frame without rows has no types that fit
            continue
        yield pd.DataFrame(
            {"row_key": keys, "path": paths, "kind": kinds, "value": values},
            columns=["row_key", "path", "kind", "value"],
        ).astype({"row_key": "int64"})


def document_paths(df: DataFrame, key: str, body: str = "body", with_objects: bool = True) -> DataFrame:
    """Every path of every object document in ``body``: ``(key, path, kind,
    value)``, kind being scalar, array or object (value NULL for objects;
    object paths are left out unless ``with_objects``).  Rows whose body is
    not a JSON object give nothing."""
    src = df.select(F.col(key).cast("bigint").alias("row_key"), F.col(body).alias("body"))

    def flatten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _flatten_batches(batches, with_objects)

    out = src.mapInPandas(flatten, LEAF_SCHEMA)
    return out.withColumnRenamed("row_key", key)


def document_values(df: DataFrame, body: str = "body", known: Collection[str] = ()) -> DataFrame:
    """Each row of ``df`` with ``leaves`` in place of ``body``: the values of its
    document that are neither objects nor null, as text by column name.  A body
    that is not a JSON object has none."""
    known = frozenset(known)

    def leaves(text: str | None) -> list[tuple[str, str]]:
        document = parse_document(text) if text else None
        found = values_by_keys(document) if isinstance(document, dict) else ()
        return [(column_name(keys, known), value) for keys, kind, value in found if value is not None]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(body)
            made = pa.array(map(leaves, batch.column(at).to_pylist()), pa.map_(pa.string(), pa.string()))
            yield batch.set_column(at, "leaves", made)

    fields = [T.StructField("leaves", T.MapType(T.StringType(), T.StringType())) if f.name == body else f for f in df.schema]
    return df.mapInArrow(rows, T.StructType(fields))


# Executors may not have this package installed; ship this module's
# functions by value with the tasks that call them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
