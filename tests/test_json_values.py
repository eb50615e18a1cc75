"""Values taken from loosely shaped JSON are computed once per row."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeloom.functions.json_values import last_wins_map, present_text, strict_json


def _parses(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_values_are_parsed_once(spark):
    texts = spark.createDataFrame([('"a"',), ("0",), ("[1]",), ("null",), ("1 2",), (None,)], "j string")
    got = texts.select(present_text(strict_json("j"), "-").alias("t"))
    assert [r.t for r in got.collect()] == ["a", "-", "[1]", "-", "-", "-"]
    assert _parses(got) == 1


def test_pairs_are_computed_once_and_the_last_wins(spark):
    text = spark.createDataFrame([('[["a", "1"], ["b", "2"], ["a", "3"]]',)], "j string")
    pairs = F.transform(F.variant_get(F.parse_json("j"), "$", "array<array<string>>"), lambda p: F.struct(p[0].alias("key"), p[1].alias("value")))
    got = text.select(last_wins_map(pairs).alias("m"))
    assert got.first().m == {"a": "3", "b": "2"}
    assert _parses(got) == 1
