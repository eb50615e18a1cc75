"""Reading loosely shaped JSON held in VARIANT columns.

Listing payloads come from command-line tools whose output shape varies per
resource type. They are parsed once into a VARIANT (``try_parse_json``) and
fields are taken with ``variant_get`` paths, so every rule below stays a native
expression inside whole-stage code generation.

Most values are strings, which are told by their type and taken as they are.
Any other value is written as compact JSON text, whose first character gives its
kind: ``{`` object, ``[`` array, ``t``/``f`` boolean, ``n`` null, and anything
else a number. Writing JSON text costs far more than reading a type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` mentions it.

    A column expression is otherwise evaluated again at every mention inside a condition or a lambda.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def guarded(json: Column | str) -> tuple[Column, Column]:
    """JSON text as member ``value`` of an object, and what its last member ``end`` must be.

    Parsers ignore what follows a first value. Text with anything after its value closes
    the object early or breaks it, and then ``end``, a hash of the text, is missing.
    """
    mark = F.xxhash64(_c(json)).cast("string")
    return F.concat(F.lit('{"value":'), _c(json), F.lit(',"end":"'), mark, F.lit('"}')), mark


def strict_json(json: Column | str) -> Column:
    """JSON text as a VARIANT; NULL unless the whole text is one value."""
    whole, mark = guarded(json)
    return once(
        F.try_parse_json(whole),
        lambda parsed: F.when(F.try_variant_get(parsed, "$.end", "string") == mark, F.try_variant_get(parsed, "$.value", "variant")),
    )


def is_string(v: Column | str) -> Column:
    """Whether a variant value is a string; NULL for SQL NULL."""
    return F.schema_of_variant(_c(v)) == "STRING"


def is_item(v: Column | str) -> Column:
    """Whether a variant value is an object, an array or a string, not a number, boolean or null."""
    return F.substring(F.schema_of_variant(_c(v)), 1, 3).isin("OBJ", "ARR", "STR")


def field(v: Column | str, path: str | None) -> Column:
    """The value at ``path`` (``$.a.b`` or ``$.a['x.y']``) as a variant; NULL when absent."""
    if path is None:
        return F.lit(None).cast("variant")
    return F.variant_get(_c(v), path, "variant")


def _read(v: Column | str, of_string: Callable[[Column], Column], of_other: Callable[[Column, Column], Column]) -> Column:
    """``of_string(text)`` for a string, else ``of_other(value, its JSON text)``; each argument computed once.

    A column given by name is there already, so Spark compiles the common case, a string, without a lambda.
    """

    def use(value: Column) -> Column:
        other = once(F.to_json(value), lambda json: of_other(value, json))
        return F.when(is_string(value), of_string(F.variant_get(value, "$", "string"))).otherwise(other)

    return use(F.col(v)) if isinstance(v, str) else once(v, use)


def _present(v: Column, json: Column) -> Column:
    k = F.substring(json, 1, 1)
    return F.coalesce(
        F.when(k.isin("n", "f"), F.lit(False))
        .when(k == "t", F.lit(True))
        .when(k.isin("{", "["), ~json.isin("{}", "[]"))
        .otherwise(F.try_variant_get(v, "$", "double") != 0),
        F.lit(False),
    )


def _text(json: Column) -> Column:
    k = F.substring(json, 1, 1)
    return (
        F.when(k == "t", F.lit("True"))
        .when(k == "f", F.lit("False"))
        .when(k == "n", F.lit(None).cast("string"))
        .otherwise(json)
    )


def text(v: Column | str) -> Column:
    """A value as display text: strings as they are, true as 'True', other values as JSON; null → NULL."""
    return _read(v, lambda string: string, lambda _, json: _text(json))


def present_text(v: Column | str, default: str | None) -> Column:
    """:func:`text` of a value, or ``default`` if it is absent, null, false, 0, '', [] or {}."""
    return _read(
        v,
        lambda string: F.coalesce(F.nullif(string, F.lit("")), F.lit(default)),
        lambda value, json: F.when(_present(value, json), _text(json)).otherwise(F.lit(default)),
    )


def text_map(v: Column | str) -> Column:
    """A JSON object as ``map<string,string>`` of its members' text; NULL when not an object."""
    m = F.try_variant_get(_c(v), "$", "map<string,variant>")
    return F.transform_values(m, lambda _, x: text(x))


def last_wins_map(pairs: Column) -> Column:
    """``map_from_entries`` over ``array<struct<key,value>>`` where a repeated key keeps its last value."""

    def last(all_pairs: Column) -> Column:
        return F.filter(
            all_pairs,
            lambda e, i: ~F.exists(F.slice(all_pairs, i + 2, F.size(all_pairs)), lambda later: later["key"] == e["key"]),
        )

    return F.map_from_entries(once(pairs, last))
