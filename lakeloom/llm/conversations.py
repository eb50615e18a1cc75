"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then user and assistant turns in
alternation. The cheapest way there keeps, re-labels, deletes or inserts turns. It is a
shortest path through (turn, role before), and a path's weight is one big integer: its
high digits hold the cost, and one low digit per edit spells out the edits from the left,
with zeros where a shorter path has ended. The smallest integer is thus the cheapest
repair and, among equally cheap ones, the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cost of every edit: insert, keep, re-label, delete; and of a turn that stays although it is cut off.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF_COST = 3

#: Digit of every edit, in alphabetical order, and bits of a digit.
_DIGITS, _BITS = {e: i for i, e in enumerate(sorted(COSTS), 1)}, 3
_LETTERS = {i: e for e, i in _DIGITS.items()}
#: What the last role may be followed by; "" is the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\x0c\r"

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""

_REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " messages array<struct<role:string,text:string>>"
)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every turn (role, text): blank, seen before, or without a closing mark."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(_BLANKS)
        out.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return out


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and edits of the best repair of turns with these role initials and faults."""
    width = 3 * len(initials) + 2  # each turn can take two insertions before it, and so can the end

    def edit(path: tuple[int, int], kind: str, more: int = 0) -> tuple[int, int]:
        weight, edits = path
        return weight + (COSTS[kind] + more << _BITS * width) + (_DIGITS[kind] << _BITS * (width - 1 - edits)), edits + 1

    def with_insertions(best: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        for role in "ua":
            inserted = [edit(p, "I") for last, p in best.items() if role in _NEXT[last]]
            best = best | {role: min([*inserted, *([best[role]] if role in best else [])])} if inserted else best
        return best

    best = {"": (0, 0)}  # weight and number of edits by the role before
    for initial, fault in zip(initials, found):
        after: dict[str, list[tuple[int, int]]] = {}
        more = CUT_OFF_COST if fault == TRUNCATED else 0
        for last, path in with_insertions(best).items():
            after.setdefault(last, []).append(edit(path, "D"))
            if fault in (BLANK, DUPLICATE):
                continue
            for role in _NEXT[last]:
                if role == initial:
                    after.setdefault(role, []).append(edit(path, "K", more))
                elif role in _ROLES:
                    after.setdefault(role, []).append(edit(path, "R", more))
        best = {role: min(paths) for role, paths in after.items()}
    weight, edits = min(p for last, p in with_insertions(best).items() if last in ("", "a"))
    letters = (_LETTERS[weight >> _BITS * (width - 1 - i) & (1 << _BITS) - 1] for i in range(edits))
    return weight >> _BITS * width, "".join(letters)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    rest, out, last = iter(turns), [], ""
    for kind in audit:
        role, text = ("", "") if kind == "I" else next(rest)
        if kind == "D":
            continue
        last = role[:1] if kind == "K" else "a" if last == "u" else "u"
        out.append((role if kind == "K" else _ROLES[last], text))
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults and best repair of one conversation, from its ordered (turn, role, text)."""
    numbers = {t for t, _, _ in turns if t is not None}
    said = [(role, text) for _, role, text in turns]
    found, initials = faults(said), [role[:1] for role, _ in said]
    cost, audit = cheapest_edits(initials, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: found.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "messages": [{"role": role, "text": text} for role, text in apply_edits(said, audit)],
    }


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conv_id, turn, role, text, times) come sorted; a conversation may span batches."""
    text = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(text)]
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "messages"]
    schema = pa.schema(list(zip(names, kinds)))
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    out, size = [], 0
    for conv_id, turns in groupby(rows, itemgetter(0)):
        out.append({"conv_id": conv_id, **repair([t[1:4] for t in turns for _ in range(t[4])])})
        size += sum(len(m["text"]) for m in out[-1]["messages"])
        if len(out) == 5000 or size > 8_000_000:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out, size = [], 0
    yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with its best repair.

    Turns are taken in order of ``turn`` (NULL first), then role and text. An optional
    column ``times`` says how often a row counts; conversations whose rows all count 0
    times stay, without turns. NULL roles and texts are a single blank. Rows without a
    ``conv_id`` are one conversation.

    Returns the missing turn numbers (``gaps``), the turns by their first fault, the
    neighbours whose roles don't follow each other (``illegal``), the ``cost`` and edits
    (``audit``: D delete, I insert, K keep, R re-label) and the repaired ``messages``. A
    conversation is one training example, so a task holds one whole at a time.
    """
    times = F.col("times") if "times" in turns.columns else F.lit(1)
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), text("role"), text("text"), times.cast("int").alias("times"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, _REPAIRED)


def damage_conversations(turns: DataFrame) -> DataFrame:
    """``turns`` with known faults for trying repairs: by a hash of conversation and turn, 5 of 20 rows suffer one each.

    A row is dropped (it counts 0 times), emptied, loses its closing marks, comes twice or
    gets the role ``user``. NULL turns, roles and texts count as a single blank.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    fault = F.crc32(F.concat(blank("conv_id"), F.lit(":"), blank("turn"))) % 20
    return turns.select(
        "conv_id",
        "turn",
        F.when(fault == 4, "user").otherwise(blank("role")).alias("role"),
        F.when(fault == 1, "").when(fault == 2, F.regexp_replace(blank("text"), "[.!?]", "")).otherwise(blank("text")).alias("text"),
        F.when(fault == 0, 0).when(fault == 3, 2).otherwise(1).alias("times"),
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text for every conversation, after known damage."""
    repaired = repair_conversations(damage_conversations(spark.read.parquet(f"{folder}/conversations.parquet")))
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("messages")
