"""Round trips through WARC files, and files of other writers."""

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sitewatch.llm import web_archive as W

SCHEMA = "page_id long, url string, html string, record_type string"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def round_trip(spark, folder, rows, **options):
    W.write_archive(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{folder}/archive", **options)
    return W.read_archive(spark, f"{folder}/archive").collect()


@pytest.mark.parametrize("segment_bytes", [40, 1 << 15])
def test_round_trip(spark, scratch_dir, segment_bytes):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = ["<p>é日本𝒳</p>" * 20, "", None, "same", "same", "same", "\r\n\r\n0\r\n\r\n", inner * 2, "x" * 90_000, "\0\x1a"]
    rows = [(i, f"http://a.example/{i}?q=é", t, "mine") for i, t in enumerate(texts)]
    rows += [(50, None, "no address", None), (51, "http://a.example/\r\nWARC-Type: x", "odd address", None)]
    got = {int(r.page_id): r for r in round_trip(spark, scratch_dir, rows, segment_bytes=segment_bytes)}
    assert got.keys() == {r[0] for r in rows}
    first = {}
    for i, url, text, _ in rows:
        text = text or ""
        original = first.setdefault(text, i)
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), digest(text))
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", str(original)))
        assert r.payload == (text.encode() if original == i else None)
    assert got[3].url == "http://a.example/3?q=é" and got[50].url is None


def test_repeated_rows_and_rows_without_an_id(spark, scratch_dir):
    long = "long text " * 50
    rows = [(1, "u", long, None)] * 2 + [(2, "u", long, None), (None, "u", long, None), (None, "u", "alone", None),
                                         (3, "u", "short", None), (4, "u", "short", None)]
    got = round_trip(spark, scratch_dir, rows, segment_bytes=100, least_bytes=6)
    assert sorted((r.page_id or "", r.record_type, r.refers_to or "") for r in got) == [
        ("", "response", ""), ("", "revisit", "1"), ("1", "response", ""), ("1", "response", ""),
        ("2", "revisit", "1"), ("3", "response", ""), ("4", "response", "")]


def test_no_pages(spark, scratch_dir):
    assert round_trip(spark, scratch_dir, []) == []


def record(content, stated=None, **fields):
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return (f"WARC/1.0\r\n{head}Content-Length: {len(content) if stated is None else stated}\r\n\r\n".encode()
            + content + b"\r\n\r\n")


def test_files_of_other_writers(spark, scratch_dir):
    """Made-up records: several chunks, segments out of order, missing and cut ones."""
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    whole = head + b"4;x=1\r\nWiki\r\n5\r\npedia\r\n0\r\nTrailer: x\r\n\r\n"
    part = lambda k, a, b, of, total=None: record(
        whole[a:b], WARC_Type="continuation" if k > 1 else "response", WARC_Segment_Number=k, WARC_Target_URI=f"http://{of}",
        **({"WARC_Record_ID": f"<{of}>"} if k == 1 else {"WARC_Record_ID": f"<{of}{k}>", "WARC_Segment_Origin_ID": f"<{of}>"}),
        **({"WARC_Segment_Total_Length": total} if total else {}))
    n = len(whole)
    data = b"".join([
        record(b"software: x", WARC_Type="warcinfo", WARC_Record_ID="<i>"),
        part(3, 60, n, "a", n), part(1, 0, 30, "a"), part(1, 0, 30, "b"), part(2, 30, 60, "a"), part(3, 60, n, "b", n),
        part(1, 0, 30, "c"), part(2, 30, n, "c", n + 1),
        record(b"HTTP/1.1 200 OK\r\n\r\nplain", warc_type="response", WARC_Record_ID="<d>", WARC_Target_URI="http://d"),
        record(head + b"zz\r\n", WARC_Type="response", WARC_Record_ID="<e>", WARC_Target_URI="http://e"),
        record(b"HTTP/1.1 200 OK\r\n\r\nx", WARC_Type="response", WARC_Record_ID="<g>", WARC_Target_URI="http://g",
               WARC_Payload_Digest="sha1:" + digest("y")),
        record(b"HTTP/1.1 200 OK\r\n\r\ncut", 999, WARC_Type="response", WARC_Record_ID="<f>", WARC_Target_URI="http://f")])
    with gzip.open(os.path.join(scratch_dir, "x.warc.gz"), "wb") as f:
        f.write(data)
    got = {r.url: r.payload for r in W.read_archive(spark, scratch_dir, version="1.0").collect()}
    assert got == {"http://a": b"Wikipedia", "http://b": None, "http://c": None, "http://d": b"plain",
                   "http://e": None, "http://f": None, "http://g": None}
    assert W.read_records(spark, scratch_dir, "1.0").where(F.col("record_type") == "warcinfo").count() == 1
