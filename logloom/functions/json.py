"""Lookups in JSON payloads, parsed once into Spark variants.

Payloads come as JSON text.  They are parsed with ``try_parse_json`` (NULL on
malformed text) and every lookup below is a variant path expression, so all of
the work stays in the JVM inside whole-stage code generation.

Paths are written in dotted form with zero-based indexes, for example
``request.query.parts[0].text``.  Log entries spell keys in camelCase, but one
sink lower-cases every key, so most lookups try both spellings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, VariantType

_END = "#end"
_STEP = re.compile(r"([^.\[\]]+)|\[(\d+)\]")


def parse(text: Column | str) -> Column:
    """JSON text to a variant; NULL when the text is NULL or not one whole JSON value.

    The parser stops after the first value and ignores what follows.  So the
    text is parsed as the first element of an array whose second and last one
    is a mark, which is only found there if nothing follows the value.
    """
    text = F.col(text) if isinstance(text, str) else text
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.transform(F.array(marked), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))
    return whole[0]


def with_parsed(df: DataFrame, text_col: str = "json_payload", out: str = "payload") -> DataFrame:
    """Add ``out``, the variant parsed from ``text_col``, parsed once per row.

    The variant comes out of a one-element ``explode`` rather than a plain
    projection.  Catalyst rewrites a filter on a projected column by inlining
    the column's expression, so every reference to the payload in a pushed
    filter would parse the text again (a routing filter referenced it a dozen
    times).  A filter cannot be pushed below the Generate node that produces
    its input, so the text is parsed exactly once, inside the same code
    generation stage as the scan.
    """
    if out in df.columns:
        return df
    return df.select("*", F.explode(F.array(to_variant(df, text_col))).alias(out))


def to_variant(df: DataFrame, col: str) -> Column:
    """Column ``col`` of ``df`` as a variant, whatever form the payload arrived in.

    JSON text is parsed (NULL when malformed); a struct or map, as table
    sinks store payloads, is converted field by field; a variant is kept.
    """
    kind = df.schema[col].dataType
    if isinstance(kind, (StructType, MapType)):
        return F.to_variant_object(F.col(col))
    if isinstance(kind, VariantType):
        return F.col(col)
    return parse(col)


def variant_path(path: str) -> str:
    """Dotted path to a variant path: ``a.b[0].c`` becomes ``$.a.b[0].c``.

    Keys other than plain identifiers are quoted, as ``$["gen_ai.model"]``.
    """
    out = ["$"]
    for key, index in _STEP.findall(path):
        if index:
            out.append(f"[{index}]")
        elif re.fullmatch(r"[A-Za-z_@][A-Za-z0-9_@]*", key):
            out.append(f".{key}")
        else:
            out.append('["' + key.replace('"', '\\"') + '"]')
    return "".join(out)


def key_path(key: str) -> str:
    """Variant path of one top-level key that may itself contain dots."""
    return '$["' + key.replace('"', '\\"') + '"]'


def lower_path(path: str) -> str:
    """The all-lower-case spelling of a dotted path."""
    return path.lower()


def spellings(path: str) -> list[str]:
    """The camelCase spelling as written, then the all-lower-case one."""
    low = lower_path(path)
    return [path] if low == path else [path, low]


# Lookups accept the variant either as a column name or as a Column.  With a
# name, each lookup is written as one SQL expression and handed to Spark in a
# single call, which keeps building wide projections cheap; a Column (for
# example a lambda variable inside ``transform``) is combined with Column
# functions, which compute the same values.

Var = Column | str

_SCALAR_SQL = ("CASE WHEN substr({g}, 1, 1) IN ('{{', '[') AND (startswith({k}, 'OBJECT') OR startswith({k}, 'ARRAY')) "
               "THEN CAST(NULL AS STRING) ELSE {g} END")


def _lit(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text_sql(v: str, path: str) -> str:
    vp = _lit(variant_path(path))
    g = f"try_variant_get({_ref(v)}, {vp}, 'string')"
    k = f"schema_of_variant(variant_get({_ref(v)}, {vp}, 'variant'))"
    return _SCALAR_SQL.format(g=g, k=k)


def _id_sql(text_sql: str, segment: str) -> str:
    return f"nullif(regexp_extract({text_sql}, {_lit('/' + segment + '/([^/]*)')}, 1), '')"


def _coalesce_sql(parts: list[str]) -> str:
    return parts[0] if len(parts) == 1 else "coalesce(" + ", ".join(parts) + ")"


def node(v: Var, path: str) -> Column:
    """Sub-document at a dotted path, as a variant; NULL when absent."""
    if isinstance(v, str):
        return F.expr(f"variant_get({_ref(v)}, {_lit(variant_path(path))}, 'variant')")
    return F.variant_get(v, variant_path(path), "variant")


def scalar_text(x: Column) -> Column:
    """A variant as text when it is a string, number or boolean, else NULL.

    A string cast of an object or array gives its JSON text, so containers are
    detected and mapped to NULL.  The type test only runs on values whose text
    starts like a container, which keeps the common case cheap.  JSON null
    becomes NULL.
    """
    txt = F.try_variant_get(x, "$", "string")
    kind = F.schema_of_variant(x)
    container = txt.substr(1, 1).isin("{", "[") & (kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(container, F.lit(None).cast("string")).otherwise(txt)


def text_at(v: Var, path: str) -> Column:
    """Scalar text at exactly one spelling of a path.

    The text is read straight from the path, without first copying the
    sub-document out as a variant of its own; only a value whose text starts
    like a container has its type checked.
    """
    if isinstance(v, str):
        return F.expr(_text_sql(v, path))
    vp = variant_path(path)
    txt = F.try_variant_get(v, vp, "string")
    kind = F.schema_of_variant(F.variant_get(v, vp, "variant"))
    container = txt.substr(1, 1).isin("{", "[") & (kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(container, F.lit(None).cast("string")).otherwise(txt)


def text(v: Var, path: str) -> Column:
    """Scalar text at a path in either key spelling (camelCase first)."""
    return first_text(v, [path])


def first_text(v: Var, paths: Sequence[str], exact: bool = False) -> Column:
    """First non-NULL scalar among paths; an empty string counts as a value."""
    spelled = [q for p in paths for q in ([p] if exact else spellings(p))]
    if isinstance(v, str):
        return F.expr(_coalesce_sql([_text_sql(v, q) for q in spelled]))
    return F.coalesce(*[text_at(v, q) for q in spelled])


def json_text(v: Var, path: str) -> Column:
    """Sub-document at a path serialised as JSON text; NULL when absent."""
    if isinstance(v, str):
        return F.expr(_coalesce_sql([f"to_json(variant_get({_ref(v)}, {_lit(variant_path(q))}, 'variant'))"
                                     for q in spellings(path)]))
    return F.coalesce(*[F.to_json(node(v, p)) for p in spellings(path)])


def array_at(v: Var, path: str) -> Column:
    """Array at a path, as ``array<variant>``; NULL when absent or not an array."""
    if isinstance(v, str):
        return F.expr(_coalesce_sql([f"try_variant_get({_ref(v)}, {_lit(variant_path(q))}, 'array<variant>')"
                                     for q in spellings(path)]))
    return F.coalesce(*[F.try_variant_get(v, variant_path(p), "array<variant>") for p in spellings(path)])


def resource_id(path_text: Column, segment: str) -> Column:
    """Text after the first ``/segment/`` up to the next ``/``; NULL if none or empty.

    ``regexp_extract`` gives an empty string on a miss, hence ``nullif``.
    """
    return F.nullif(F.regexp_extract(path_text, f"/{re.escape(segment)}/([^/]*)", 1), F.lit(""))


def first_resource_id(v: Var, paths: Iterable[str], segment: str, exact: bool = False) -> Column:
    """First non-NULL id over candidate paths.

    The id is taken from each candidate before falling back, so a path that
    exists but lacks the segment falls through to the next candidate.
    """
    spelled = [q for p in paths for q in ([p] if exact else spellings(p))]
    if isinstance(v, str):
        return F.expr(_coalesce_sql([_id_sql(_text_sql(v, q), re.escape(segment)) for q in spelled]))
    return F.coalesce(*[resource_id(text_at(v, q), segment) for q in spelled])


def last_component(path_text: Column) -> Column:
    """Text after the last ``/``; NULL when empty, as for a trailing slash."""
    return F.nullif(F.substring_index(path_text, "/", -1), F.lit(""))


def joined_part_texts(v: Var, parts_path: str = "request.query.parts") -> Column:
    """Non-NULL ``text`` values of an array of parts, in order, joined by newlines.

    NULL when the array is absent or holds no text; a bare ``array_join`` over
    an empty array would give an empty string instead.
    """
    texts = F.array_compact(F.transform(array_at(v, parts_path), lambda x: scalar_text(F.variant_get(x, "$.text", "variant"))))
    return F.when(F.size(texts) > 0, F.array_join(texts, "\n"))


def integer_value(x: Column) -> Column:
    """A variant as a long when it is a JSON integer or a string of digits.

    An optional sign is allowed in strings.  Fractions, other text, JSON null,
    objects and absent values give NULL; out-of-range values give NULL.  A
    direct variant cast would turn ``1.5`` and ``true`` into 1, so the value
    goes through its type and text instead.
    """
    kind = F.schema_of_variant(x)
    txt = F.try_variant_get(x, "$", "string")
    ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | ((kind == "STRING") & txt.rlike(r"^[+-]?[0-9]+$"))
    return F.when(ok, txt.try_cast("bigint"))


def first_integer(v: Var, path: str) -> Column:
    """``integer_value`` at a path in either key spelling (camelCase first)."""
    return F.coalesce(*[integer_value(node(v, p)) for p in spellings(path)])
