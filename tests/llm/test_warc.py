import base64
import hashlib
import os
from collections import defaultdict

import zstandard

from lakeloom.llm import warc

#: Made up for the test.
HTML = [None, "", "<p>a</p>", "<p>b</p>\r\n\r\nContent-Length: 5\r\n\r\n", "<p>a</p>", "é" * 3000, "", "x" * 3_000_000, "é" * 3000]


def pages(spark):
    rows = [(i, f"http://h/{i}\r\nx: y" if i % 3 else None, h, "clash") for i, h in enumerate(HTML)]
    return spark.createDataFrame(rows + [(2, None, "<p>a</p>", None), (None, "u", "lone", None)], "page_id long, url string, html string, digest string")


def test_round_trip(spark, tmp_path):
    pages(spark).write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((tuple(r) for r in warc.archived_pages(spark, str(tmp_path)).collect()), key=repr)
    first = defaultdict(lambda: 99)
    rows = [(i, (h or "").encode()) for i, h in enumerate(HTML)] + [(2, b"<p>a</p>"), (None, b"lone")]
    for i, data in rows:
        first[data] = min(first[data], 99 if i is None else i)
    want = []
    for i, data in rows:
        revisit = i is not None and first[data] != i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "revisit" if revisit else "response", first[data] if revisit else None))
    assert got == sorted(want, key=repr)


def test_bundles_are_plain_zstandard_with_a_seek_table(spark, tmp_path):
    records = warc.mark_revisits(pages(spark)).coalesce(1)
    index = warc.write_bundles(records, f"file://{tmp_path}/b")
    (name,) = os.listdir(f"{tmp_path}/b")
    data = open(f"{tmp_path}/b/{name}", "rb").read()
    frames = warc.read_seek_table(data)
    assert len(frames) == index.select("frame").distinct().count() > 1
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert len(whole) == sum(n for _, n in frames) and whole.count(b"WARC/1.1\r\n") == len(HTML) + 2
    texts = {r.record_id: r.payload.decode() for r in warc.read_records(index, f"file://{tmp_path}/b").where("record_type = 'response'").collect()}
    assert texts["urn:page:7"] == HTML[7] and texts["urn:page:3"] == HTML[3]


def test_empty(spark, tmp_path):
    pages(spark).limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0
