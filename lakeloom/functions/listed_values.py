"""Values of listed items, read from listing payloads in Arrow batches.

Spark partitions the listings; each task parses a payload once and takes the few
named members that a report needs, which costs far less than taking them one by
one out of a VARIANT. All later rules (defaults, prices, ids) are column expressions.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with the function so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES = "item_index int, id string, location string, status string, details string, tag_group string, tags map<string,string>"
#: An item's id, location, status and details as text, None where missing, and its tags.
Values = tuple[str | None, str | None, str | None, str | None, dict[str, str | None]]


def _number(digits: str) -> float | int:
    value = float(digits)
    return int(value) if value.is_integer() and "e" not in digits.lower() else value


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def listed(payload: str, decode: Callable[[str], tuple[Any, int]]) -> list:
    """The elements of a listing of any shape; none if it is empty, failed or not JSON.

    ``decode`` gives the value that a text begins with and where it ends.
    """
    payload = payload.strip(" \t\r\n")
    try:
        doc, end = decode(payload)
    except (ValueError, RecursionError):
        return []
    if end != len(payload):
        return []
    if isinstance(doc, dict):
        arrays = (doc[k] for k in ("datasets", "items") if isinstance(doc.get(k), list))
        return next(arrays, [] if "error" in doc else [doc])
    return doc if isinstance(doc, list) else [doc]


def as_text(value: Any) -> str | None:
    """Strings as they are, booleans as 'True' and 'False', other values as compact JSON; null gives None."""
    if type(value) is not str:
        if value is None:
            return None
        value = str(value) if isinstance(value, bool) else json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))
    return value if value.isascii() else value.encode("utf-8", "replace").decode("utf-8")


def member(value: Any, path: tuple[str, ...] | None) -> Any:
    if path is None:
        return None
    for name in path:
        if type(value) is not dict:
            return None
        value = value.get(name)
    return value


def steps(path: str | None) -> tuple[str, ...] | None:
    """``$.a['x.y']`` as the member names ``('a', 'x.y')``."""
    return path and tuple(a or b for a, b in re.findall(r"\.(\w+)|\['([^']+)'\]", path))


def texts(column: pa.Array) -> list[str | None]:
    """A column of text as Python strings, several times as fast as ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def tag_group(tags: dict[str, str | None]) -> str | None:
    """The canonical text of a tag set, as ``inventory.tag_text`` writes it; None if there are no tags."""
    return ", ".join([f"{k}={v or ''}" for k, v in sorted(tags.items())]) if tags else None


def label_tags(item: Any, paths: list[tuple[str, ...]]) -> dict[str, str | None]:
    """The first object with members among ``paths``."""
    for path in paths:
        labels = member(item, path)
        if labels and type(labels) is dict:
            return {as_text(k): as_text(labels[k]) for k in sorted(labels)}
    return {}


def pair_tags(item: Any) -> dict[str, str]:
    """Listed key and value pairs; pairs without a key are dropped and later ones win."""
    tags: dict[str, str] = {}
    pairs = item.get("Tags", item.get("TagList")) if isinstance(item, dict) else None
    for pair in pairs if isinstance(pairs, list) else ():
        if isinstance(pair, dict) and (key := pair.get("Key", pair.get("key"))):
            key, value = as_text(key), as_text(pair.get("Value", pair.get("value")))
            tags.pop(key, None)
            tags[key] = value or ""
    return tags


def labelled(fields: dict[str, tuple], label_paths: tuple[str, ...]) -> Callable[[str, Any], Values]:
    """Reads items with an object of labels; ``fields`` has each type's id, location, status and details paths."""
    paths = {rtype: [steps(p) for p in of_type] for rtype, of_type in fields.items()}
    labels = [steps(p) for p in label_paths]
    unknown = [None] * 4

    def read(rtype: str, item: Any) -> Values:
        own, location, status, details = [as_text(v) if (v := member(item, path)) else None for path in paths.get(rtype, unknown)]
        return own, location, status, details, label_tags(item, labels)

    return read


def paired(fields: dict[str, tuple]) -> Callable[[str, Any], Values]:
    """Reads items with listed tag pairs; ``fields`` has each type's id, status and details paths.

    A bare string is its own id, and so is any item of a type without an id path.
    """
    paths = {rtype: [steps(p) for p in of_type] for rtype, of_type in fields.items()}
    unknown = [None] * 3

    def read(rtype: str, item: Any) -> Values:
        own, status, details = paths.get(rtype, unknown)
        is_id = isinstance(item, str) or (own is None and rtype in paths)
        values = (item if is_id else member(item, own), None, member(item, status), member(item, details))
        return *[as_text(v) if v or v is item else None for v in values], pair_tags(item)

    return read


def item_reader(read: Callable[[str, Any], Values]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: one row per listed item, with ``read(resource_type, item)`` and the listing's columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = json.JSONDecoder(parse_float=_number, parse_constant=_no_constant).raw_decode
        for batch in batches:
            # Flat lists of text, which Arrow takes over faster than a tuple or dictionary per row.
            listing, index, ids, locations, statuses, details, groups, keys, values, ends = [], [], [], [], [], [], [], [], [], [0]
            for i, (rtype, payload) in enumerate(zip(texts(batch["resource_type"]), texts(batch["payload"]), strict=True)):
                for position, item in enumerate(listed(payload or "", decode)):
                    if isinstance(item, (dict, list, str)):
                        own, location, status, detail, tags = read(rtype, item)
                        listing.append(i)
                        index.append(position)
                        ids.append(own)
                        locations.append(location)
                        statuses.append(status)
                        details.append(detail)
                        groups.append(tag_group(tags))
                        keys.extend(tags)
                        values.extend(tags.values())
                        ends.append(len(keys))
            columns = [pa.array(column, pa.string()) for column in (ids, locations, statuses, details, groups, keys, values)]
            tags_of = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), *columns[5:])
            kept = batch.drop_columns(["payload"]).take(pa.array(listing, pa.int32()))
            names = ["item_index", "id", "location", "status", "details", "tag_group", "tags"]
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(index, pa.int32()), *columns[:5], tags_of], names=[*kept.schema.names, *names])

    return run
