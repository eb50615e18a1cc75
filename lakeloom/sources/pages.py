"""Landed API pages: parsing, paging checks, key drift and bronze landing.

A page row holds one API response body. A *run* is every page with one
``(feed, batch_id)``; its records are the page arrays concatenated in
``page_offset`` order. Pages are parsed on the executors with ``from_json``
into arrays of string maps, so every record value arrives as text: strings
as they are, numbers and booleans in their JSON spelling, nested values as
JSON text, and null as NULL.

Every function here takes landed pages or :func:`parsed_pages`. A job that needs
pages more than once writes the parsed ones first (:func:`parse_once`), so that
bodies are parsed once; what concerns whole runs is then read from small columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from lakeloom.functions.json_values import guarded
from lakeloom.session import materialize

RECORDS = ArrayType(MapType(StringType(), StringType()))

# A character that Unicode keeps out of texts; it marks numbers that are read as strings.
NUMBER_MARK = "\ufdd0"
# From the end of the last match over anything but numbers, strings as a whole, to the next number value.
NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)


def numbers_as_strings(json: Column) -> Column:
    """JSON text with every number value as a marked string; a parser would respell 1.50 as 1.5."""
    return F.regexp_replace(json, NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')


def number_spelling(value: Column) -> Column:
    """A parsed value without the marks of :func:`numbers_as_strings`, also inside nested JSON text."""
    return (
        F.when(F.startswith(value, F.lit(NUMBER_MARK)), F.substring(value, 2, 2**31 - 1))
        .when(F.contains(value, F.lit(NUMBER_MARK)), F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*)"', "$1"))
        .otherwise(value)
    )


@dataclass(frozen=True)
class PageFeed:
    """How a feed's pages are shaped and which record keys land as bronze columns."""

    source: str
    page_size: int
    enveloped: bool
    columns: Sequence[str] = field(default_factory=tuple)

    def records(self, body):
        """Column: the page's records as ``array<map<string,string>>`` (NULL when unreadable).

        A body with anything after its value is unreadable.
        """
        page = RECORDS
        if self.enveloped:
            page = StructType([StructField("result", StructType([StructField("records", RECORDS)]))])
        text, mark = guarded(body)
        whole = F.from_json(text, StructType([StructField("value", page), StructField("end", StringType())]), {"allowSingleQuotes": "false"})
        value = F.when(whole.getField("end") == mark, whole.getField("value"))
        return value.getField("result").getField("records") if self.enveloped else value


RUN = ["feed", "batch_id"]
TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def parsed_pages(pages: DataFrame, feed: PageFeed) -> DataFrame:
    """Pages with ``records`` (array of maps) in place of the body; pages parsed before stay as they are.

    ``readable`` tells whether the body could be read, ``n`` is the number of records and
    ``first_keys`` holds the keys of the first one. Other columns are kept.
    """
    if "records" in pages.columns:
        return pages
    marked = pages.withColumn("body", numbers_as_strings(F.col("body")))
    parsed = marked.withColumn("records", feed.records(F.col("body"))).drop("body")
    return parsed.select(
        *[c for c in parsed.columns if c != "records"],
        F.col("records").isNotNull().alias("readable"),
        F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("n"),
        F.map_keys(F.get("records", F.lit(0))).alias("first_keys"),
        F.transform("records", lambda r: F.transform_values(r, lambda _, v: number_spelling(v))).alias("records"),
    )


def parse_once(pages: DataFrame, feed: PageFeed) -> DataFrame:
    """:func:`parsed_pages`, written to the shared folder unless they were parsed before."""
    return pages if "records" in pages.columns else materialize(parsed_pages(pages, feed), feed.source.replace("_", "-"))


def sequence_check(pages: DataFrame, feed: PageFeed) -> DataFrame:
    """One row per run: pages, records and whether the paging is complete.

    Complete means offsets 0, size, 2×size… in order without gaps or repeats,
    every page but the last holding exactly ``size`` records and the last fewer.
    Only page metadata (offset and record count) reaches the window.
    """
    meta = parsed_pages(pages, feed).select(
        *RUN, "page_offset", "n", "readable"
    )
    w = Window.partitionBy(*RUN).orderBy("page_offset")
    size = feed.page_size
    ranked = meta.select(
        "*",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*RUN)).alias("pages"),
    )
    ok_page = (
        F.col("readable")
        & (F.col("page_offset") == (F.col("rn") - 1) * size)
        & F.when(F.col("rn") < F.col("pages"), F.col("n") == size).otherwise(F.col("n") < size)
    )
    return ranked.groupBy(*RUN).agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum("n").cast("bigint").alias("records"),
        F.min(ok_page).alias("complete"),
    ).select(F.lit(feed.source).alias("source"), *RUN, "pages", "records", "complete")


def require_complete(pages: DataFrame, feed: PageFeed, allow_empty: bool = True) -> int:
    """Number of records; fails when a run's paging is incomplete or, unless ``allow_empty``, a run has no record."""
    bad = ~F.col("complete") if allow_empty else ~F.col("complete") | (F.col("records") == 0)
    found = sequence_check(pages, feed).agg(
        F.count_if(bad).alias("runs"), F.min(F.when(bad, F.struct(*RUN))).alias("first"), F.sum("records").alias("records")
    ).first()
    if found["runs"]:
        what = "incomplete" if allow_empty else "incomplete or empty"
        raise ValueError(f"{what} page sequence in {found['runs']} {feed.source} runs, the first {tuple(found['first'])}")
    return found["records"] or 0


def run_starts(parsed: DataFrame) -> DataFrame:
    """Per run the text of its earliest fetch and ``run_keys``, the keys of its first record.

    One small row per run, from page columns that leave the records out. Joined back to
    the pages, it lets a run's records stay spread over all tasks.
    """
    return parsed.groupBy(*RUN).agg(
        F.date_format(F.min("fetched_at"), TS_TEXT).alias("_ingestion_timestamp"),
        F.coalesce(
            F.min_by("first_keys", F.when(F.col("n") > 0, F.col("page_offset"))), F.array().cast("array<string>")
        ).alias("run_keys"),
    )


def run_records(pages: DataFrame, feed: PageFeed, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record: run, ``page_offset``, ``pos``, ``record`` map, run ingestion time text and ``run_keys``."""
    parsed = parsed_pages(pages, feed)
    return parsed.join(run_starts(parsed), RUN).select(
        *RUN, *keep, "page_offset", "_ingestion_timestamp", "run_keys", F.posexplode("records").alias("pos", "record")
    )


def _keys(record: Column) -> Column:
    return F.coalesce(F.map_keys(record), F.array().cast("array<string>"))


def _upper(keys: Column) -> Column:
    return F.transform(keys, lambda k: F.upper(k))


def key_drift(pages: DataFrame, feed: PageFeed) -> DataFrame:
    """Record keys missing from some records or absent from the run's first record.

    Keys compare exactly; a key present with a null value is present.
    """
    recs = run_records(pages, feed).select(*RUN, "run_keys", _keys(F.col("record")).alias("keys"))
    drift = recs.select(
        *RUN,
        F.explode(
            F.concat(
                F.transform(F.array_except("run_keys", "keys"), lambda k: F.struct(k.alias("k"), F.lit("missing").alias("kind"))),
                F.transform(F.array_except("keys", "run_keys"), lambda k: F.struct(k.alias("k"), F.lit("extra").alias("kind"))),
            )
        ).alias("d"),
    )
    return drift.groupBy(*RUN, F.col("d.k").alias("record_key"), F.col("d.kind").alias("kind")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    ).select(F.lit(feed.source).alias("source"), *RUN, "record_key", "kind", "records")


def pages_with_new_keys(pages: DataFrame, feed: PageFeed) -> DataFrame:
    """Parsed pages holding a record key, whatever its case, that their run's first record lacks."""
    parsed = parsed_pages(pages, feed)
    new = F.exists("records", lambda r: F.size(F.array_except(_upper(_keys(r)), _upper(F.col("run_keys")))) > 0)
    return parsed.join(run_starts(parsed).drop("_ingestion_timestamp"), RUN).where(new).select(parsed.columns)


def land_records(pages: DataFrame, feed: PageFeed, keep: Sequence[str] = ()) -> DataFrame:
    """Every record of every run as bronze text columns plus batch lineage.

    ``keep`` names page columns to keep as well, such as the ``feed``, so that rows
    of two feeds that share a batch id stay apart.

    Record keys match the feed's columns case-insensitively; a missing key
    gives NULL. A record carrying a key that its run's first record lacks
    fails the job (checked inside the projection, on the executors).
    """
    recs = run_records(pages, feed, [c for c in keep if c not in RUN]).withColumn(
        "rec", F.transform_keys(F.coalesce("record", F.create_map().cast("map<string,string>")), lambda k, v: F.upper(k))
    )
    extra = F.array_except(F.map_keys("rec"), _upper(F.col("run_keys")))
    guard = F.when(
        F.size(extra) > 0,
        F.raise_error(F.concat(F.lit(f"{feed.source}: record key absent from its run's first record: "), F.array_join(extra, ","))),
    )
    cols = [F.try_element_at("rec", F.lit(c.upper())).alias(c) for c in feed.columns]
    return recs.select(
        *cols,
        F.coalesce(guard.cast("string"), F.col("_ingestion_timestamp")).alias("_ingestion_timestamp"),
        F.col("batch_id").alias("_batch_id"),
        *keep,
    )
