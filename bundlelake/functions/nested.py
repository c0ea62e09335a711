"""Whole-document helpers: empty-to-NULL cleaning, dotted flattening and
readable text for coded or nested FHIR values.

The first two are generated Spark expressions: one walks a DataFrame schema,
the other the object paths found in the data. Paths and readable text may lie
at any depth, which column expressions can't follow, so Python finds them in
batches of rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from bundlelake.functions.fhir import varr, vget, vstr, vvar


# -- empty objects and lists to NULL -----------------------------------------

def _clean(c: Column, t: DataType) -> Column:
    if isinstance(t, StructType):
        fields = [_clean(c[f.name], f.dataType).alias(f.name) for f in t.fields]
        if not fields:
            return F.lit(None).cast(t)
        cond = None
        for f in t.fields:
            is_null = c[f.name].isNull() if not isinstance(
                f.dataType, (StructType, ArrayType, MapType)) else _clean(
                c[f.name], f.dataType).isNull()
            cond = is_null if cond is None else (cond & is_null)
        return F.when(c.isNull() | cond, F.lit(None).cast(t)).otherwise(F.struct(*fields))
    if isinstance(t, ArrayType):
        inner = F.transform(c, lambda x: _clean(x, t.elementType)) if isinstance(
            t.elementType, (StructType, ArrayType, MapType)) else c
        return F.when(F.size(c) > 0, inner)
    if isinstance(t, MapType):
        return F.when(F.size(c) > 0, c)
    return c


def clean_nested(df: DataFrame) -> DataFrame:
    """Every empty list, empty map and all-NULL struct, at any depth, to NULL.

    A typed struct cannot tell ``{}`` from an object whose fields are all
    NULL; both become NULL here.
    """
    return df.select(*[_clean(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                       for f in df.schema.fields])


# -- dotted flattening ---------------------------------------------------------

def _as_object(v: Column) -> Column:
    return vget(v, "$", "map<string,variant>")


def leaf_paths(value, path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """Key paths of the values of a parsed JSON object that aren't objects."""
    if isinstance(value, dict):
        for key, x in value.items():
            yield from leaf_paths(x, (*path, key))
    elif path:
        yield path


def object_paths(df: DataFrame, v: str = "v") -> list[tuple[str, ...]]:
    """Distinct key paths of leaf values (non-objects) under ``v``, sorted.

    All depths are found in one pass. Each batch of rows gives each of its
    paths once, and only the distinct paths (schema-sized) reach the driver.
    """
    def batch_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {path for text in batch["text"].dropna() for path in leaf_paths(json.loads(text))}
            yield pd.DataFrame({"path": [list(path) for path in found]}, dtype=object)

    paths = df.select(F.to_json(v).alias("text")).mapInPandas(batch_paths, "path array<string>").distinct()
    return sorted(tuple(r.path) for r in paths.collect())


def _json_path(parts: tuple[str, ...]) -> str:
    return "$" + "".join("[\"" + p.replace("\\", "\\\\").replace("\"", "\\\"") + "\"]"
                         for p in parts)


def normalize(df: DataFrame, v: str = "v", keep: tuple[str, ...] = (),
              sep: str = ".") -> DataFrame:
    """One column per object path of ``v`` named ``a.b.c``; lists kept whole.

    Scalars come out as text; lists (and values whose shape varies between
    rows) as JSON text.
    """
    cols = []
    for parts in object_paths(df, v):
        x = vvar(F.col(v), _json_path(parts))
        text = F.when(vget(x, "$", "array<variant>").isNotNull(), F.to_json(x)) \
            .otherwise(vstr(x, "$"))
        cols.append(text.alias(sep.join(parts)))
    return df.select(*keep, *cols)


# -- readable text -------------------------------------------------------------

# Where readable text stands in a FHIR value, most telling first.
TEXT_PATHS = ["text", "display", "valueString", "valueCoding.display", "valueCoding.code",
              "valueCodeableConcept.text", "valueCodeableConcept.coding.0.display",
              "valueCodeableConcept.coding.0.code", "coding.0.display", "coding.0.code"]


def _at(value, path: str):
    for step in path.split("."):
        if isinstance(value, dict):
            value = value.get(step)
        else:
            value = value[0] if isinstance(value, list) and value and step == "0" else None
    return value


def readable_text(value) -> str | None:
    """The first readable text in a parsed JSON value, at any depth; None if there is none."""
    if isinstance(value, str):
        return value if value.strip() else None
    if isinstance(value, list):
        return next((text for text in map(readable_text, value) if text), None)
    if not isinstance(value, dict):
        return None if value is None else json.dumps(value)
    for path in TEXT_PATHS:
        found = _at(value, path)
        if isinstance(found, str) and found.strip():
            return found
    nested = value.get("extension")
    categories = [e for e in nested if _at(e, "url") == "ombCategory"] if isinstance(nested, list) else []
    return readable_text(categories[:1]) or readable_text(nested) or readable_text(value.get("category"))


def human_readable(x: Column) -> Column:
    """Readable text for a FHIR value (VARIANT), first hit wins:

    a string itself; for a list, the first element with readable text; then
    ``text``, ``display``, ``valueString``, ``valueCoding`` display or code,
    ``valueCodeableConcept``, the first coding's display or code, an
    ``ombCategory`` sub-extension, nested ``extension`` and ``category``.
    """
    @F.pandas_udf("string")
    def text(values: pd.Series) -> pd.Series:
        # numbers keep the digits they are written with
        return values.map(lambda t: None if t is None else readable_text(json.loads(t, parse_float=str, parse_int=str)))

    return text(F.to_json(x))


def field_values(rows: DataFrame, v: str = "v", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per top-level field of each document: (keep..., field, value)."""
    return rows.select(*keep, F.explode(_as_object(F.col(v))).alias("field", "value"))
