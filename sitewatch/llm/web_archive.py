"""Web pages as WARC files: writing archives and reading them back.

A page becomes one ``response`` record, an HTTP message in chunked transfer
coding.  Messages longer than a segment continue in ``continuation`` records.
A page whose payload an earlier page already has becomes a ``revisit`` record
that only names that page.

Reading splits the files at the version line that begins every record, so
large uncompressed archives are read by many tasks.  Continuation records are
grouped by the record they continue, ordered by segment number and checked
against the stated total length; then the chunked coding is removed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm.common import stored

# A segment is one row while reading and writing, so this also bounds rows.
SEGMENT_BYTES = 1 << 15
VERSION = "1.1"
END = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """A SHA-1 digest in hexadecimal digits as 32 letters and digits of base 32."""
    # Five hexadecimal digits are four of base 32.
    digits = F.concat(*[F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page.cast("string")), F.lit("")),
                    F.lit(":"), digest, F.lit(">"))


def _page_of(record_id: Column) -> Column:
    return F.url_decode(F.nullif(F.regexp_extract(record_id, "^<urn:page:([^:]*):", 1), F.lit("")))


def _chunked(text: Column) -> Column:
    """The text in chunked coding, cut wherever it holds a record's version line."""
    chunks = F.filter(F.split(text, r"(?<=WARC/)(?=1\.)"), lambda c: c != "")
    framed = F.transform(chunks, lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(END), c, F.lit(END)))
    return F.concat(F.array_join(framed, ""), F.lit("0" + END + END))


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines of all fields that are not null, and the empty line after them."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)) for name, value in fields]
    return F.concat(F.lit(f"WARC/{VERSION}{END}"), F.concat_ws("", *lines), F.lit(END))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  text_col: str = "html", segment_bytes: int = SEGMENT_BYTES, least_bytes: int = 0) -> None:
    """Write every row of ``pages`` as WARC records to gzip files under ``path``.

    Of the rows whose texts are equal and have at least ``least_bytes`` bytes,
    the one with the smallest id is a ``response``; all others revisit it.

    * A null text is an empty payload.  A null URL leaves out its field.
    * A row without an id is never one that others revisit.  A repeated row
      is written again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\r\n]", " ").alias("url"),
                        text.alias("text"), F.sha1(text.cast("binary")).alias("digest"))
    # Only repeated payloads, as ids and digests.  Stored, their table has a
    # known size: while it is small, no page crosses the network.
    shared = stored(rows.where(F.octet_length("text") >= least_bytes)
                    .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1 and first is not null").select("digest", "first"), "repeated-payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    head = F.concat(F.lit(HTTP_HEAD + "X-Crawler-Content-Length: "), F.octet_length("text").cast("string"), F.lit(END))
    message = F.when(revisit, F.concat(head, F.lit(END))).otherwise(
        F.concat(head, F.lit("Transfer-Encoding: chunked" + END + END), _chunked(F.col("text"))))
    rows = rows.select("id", "url", "digest", F.when(revisit, F.col("first")).alias("first"),
                       message.cast("binary").alias("message"))

    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("message") - 1, F.lit(0)), F.lit(segment_bytes))
    parts = rows.select("*", F.octet_length("message").alias("length"), F.size(starts).alias("segments"), F.posexplode(
        F.transform(starts, lambda at: F.substring("message", at + 1, F.lit(segment_bytes)))).alias("k", "block"))
    own, number, segmented = _record_id(F.col("id"), F.col("digest")), F.col("k") + 1, F.col("segments") > 1
    later = F.col("k") > 0
    kind = F.when(later, "continuation").when(F.col("first").isNull(), "response").otherwise("revisit")
    header = _fields(
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.when(later, F.concat(F.regexp_replace(own, ">$", ":"), number.cast("string"), F.lit(">")))
         .otherwise(own)),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(~later, F.concat(F.lit("sha1:"), base32(F.col("digest"))))),
        ("WARC-Refers-To", F.when(F.col("first").isNotNull(), _record_id(F.col("first"), F.col("digest")))),
        ("WARC-Profile", F.when(F.col("first").isNotNull(), REVISIT_PROFILE)),
        ("WARC-Segment-Number", F.when(segmented, number)),
        ("WARC-Segment-Origin-ID", F.when(later, own)),
        ("WARC-Segment-Total-Length", F.when(segmented & (number == F.col("segments")), F.col("length"))),
        ("Content-Type", F.when(~later, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")))
    (parts.select(F.concat(header, F.col("block").cast("string")).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """The records of WARC files, one row each, with their main fields.

    ``block`` is the record's content, null where the file holds fewer bytes
    than the record states: it was cut off, or its content has a version line.
    """
    value = F.col("value")
    # The text before the first record, and after the last version line.
    rows = (spark.read.option("lineSep", f"WARC/{version}{END}").text(path)
            .where(F.length(F.btrim(value, F.lit(" \r\n"))) > 0)
            .select(F.substring_index(value, END + END, 1).alias("head"), value.cast("binary").alias("all")))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))

    length = field("Content-Length").try_cast("int")
    block = F.substring("all", F.octet_length("head") + 5, length)
    return rows.select(
        field("WARC-Record-ID").alias("record_id"), field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"), field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        field("WARC-Segment-Number").try_cast("int").alias("segment"),
        field("WARC-Segment-Origin-ID").alias("origin_id"),
        field("WARC-Segment-Total-Length").try_cast("long").alias("total_length"),
        F.when(F.octet_length(block) == length, block).alias("block"))


def whole_records(records: DataFrame) -> DataFrame:
    """``records`` with every segmented record put together again.

    Only segments are shuffled, each record's on their own.  ``block`` is null
    where a segment is missing or the bytes differ from the stated total.
    A record that was written several times is returned as often.
    """
    plain = records.where("segment is null").drop("segment", "origin_id", "total_length")
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = (records.where("segment is not null")
              .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"), "url").agg(
        first("record_type"), first("refers_to"), first("payload_digest"), F.max("total_length").alias("total"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.count("*").alias("n")))
    text = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    last = F.element_at("parts", -1)["segment"]
    good = ((F.size("parts") == last) & F.forall("parts", lambda p: p["block"].isNotNull())
            & (F.octet_length(text) == F.col("total")))
    copies = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor(F.col("n") / F.size("parts")).cast("int")))
    joined = joined.withColumn("block", F.when(good, text)).withColumn("copy", F.explode(copies))
    return plain.unionByName(joined.select(*plain.columns))


def unchunk(body: bytes) -> bytes | None:
    """The content of a chunked body; None where its framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        at = end + 2 + size
        if size < 0 or body[at:at + 2] != b"\r\n":
            return None
        out.append(body[end + 2:at])
        at += 2


def _unchunk(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: None if b is None else unchunk(b))


def read_archive(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """Pages of the ``response`` and ``revisit`` records under ``path``.

    Returns ``page_id`` as text, ``url``, ``record_type``, ``refers_to`` (the
    page that a revisit repeats), ``payload_digest`` as recorded, ``payload``
    without HTTP header and transfer coding, and ``payload_bytes``.  A revisit
    has no payload of its own; its size is the recorded one.

    * ``payload`` is null for broken records, and where its SHA-1 digest
      differs from the recorded one.
    * ``page_id`` and ``refers_to`` are null for archives of other writers.
    """
    rows = whole_records(read_records(spark, path, version)).where("record_type in ('response', 'revisit')")
    message = F.col("block").cast("string")
    head = F.substring_index(message, END + END, 1)
    body = F.substring("block", F.octet_length(head) + 5, F.octet_length("block"))
    rows = rows.select("*", head.alias("head"), F.when(F.col("record_type") == "response", body).alias("body"))
    chunked = F.col("head").rlike(r"(?i)\ntransfer-encoding:[ \t]*chunked")
    rows = rows.withColumn("content", F.pandas_udf(_unchunk, "binary")(F.when(chunked, F.col("body"))))
    rows = rows.withColumn("content", F.when(chunked, F.col("content")).otherwise(F.col("body")))
    same = F.coalesce(F.col("payload_digest") == base32(F.sha1("content")), F.lit(True))
    size = F.regexp_extract("head", r"(?i)\nx-crawler-content-length:[ \t]*(\d+)", 1).try_cast("long")
    return rows.select(
        _page_of(F.col("record_id")).alias("page_id"), "url", "record_type",
        _page_of(F.col("refers_to")).alias("refers_to"), "payload_digest",
        F.when(same, F.col("content")).alias("payload"),
        F.when(F.col("record_type") == "revisit", size)
        .otherwise(F.when(same, F.octet_length("content"))).cast("long").alias("payload_bytes"))
