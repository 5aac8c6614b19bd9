"""Web archives: WARC records, each compressed by itself with a Zstandard dictionary made from such records."""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Readers of Zstandard skip these frames. The first holds the dictionary; the second is empty and ends each record.
DICTIONARY, BREAK = b"\x5d\x2a\x4d\x18", b"\x50\x2a\x4d\x18\0\0\0\0"
DICTIONARY_BYTES = 64 * 1024
#: The dictionary is trained on about so many records, the first bytes of each. It shortens files and changes no record.
SAMPLES, SAMPLE_BYTES = 512, 32 * 1024
#: Payloads with fewer bytes are written again each time.
LEAST_REVISIT = 0


def payload_digest(payload: bytes) -> str:
    """The SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record: a response, or a revisit of an equal payload, which only repeats the headers."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {urllib.parse.quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The headers of a record in small letters, with ``http`` (those of its response) and ``payload``."""
    head, _, block = data.partition(b"\r\n\r\n")
    read = lambda lines: {k.lower(): v for k, _, v in (x.partition(": ") for x in lines.decode().split("\r\n")[1:])}
    out = read(head)
    http, _, payload = block[: int(out["content-length"])].partition(b"\r\n\r\n")
    return out | {"http": read(http), "payload": payload}


def train(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for records like ``samples``. Where there are too few to train one, the samples' ends serve."""
    samples = [s for s in samples if BREAK not in s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def packed(by: zstandard.ZstdCompressor, data: bytes) -> bytes:
    """``data`` as one frame that doesn't hold the break. Where the data itself has it, a new block starts in its middle."""
    frame = by.compress(data)
    if BREAK not in frame:
        return frame
    parts, whole = data.split(BREAK), by.compressobj(size=len(data))
    parts = [BREAK[4:] * (i > 0) + part + BREAK[:4] * (i < len(parts) - 1) for i, part in enumerate(parts)]
    return b"".join(whole.compress(x) + whole.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for x in parts) + whole.flush()


def with_refers_to(pages: DataFrame, html: Column, least: int = LEAST_REVISIT) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: the largest page_id with an equal payload, null on that page
    itself, on smaller payloads and where no page of the group has an id."""
    payload = F.coalesce(html.cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    last = rows.groupBy("digest").agg(F.max("page_id").alias("last"))
    again = F.when((F.octet_length("payload") >= least) & ~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    return rows.join(last, "digest").select("page_id", "url", "payload", again.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, html_col: str = "html", least_revisit: int = LEAST_REVISIT,
                   date: str | None = None) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, html) to Zstandard WARC files in the folder ``path``.

    Every file starts with the dictionary in a skippable frame, then has a frame for each record, so any Zstandard tool
    that knows the dictionary reads it, and a reader can start at any record. Spark's text writer puts the files in
    place, on any storage that Spark reaches, and only those of tasks that ended well. Null html is an empty payload and
    a null url an empty address; rows that repeat an id are written each; an empty table gives files without records.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_refers_to(pages, F.col(html_col), least_revisit)
    one_in = -(-pages.count() // SAMPLES) or 1
    some = pages.select("page_id", "url", F.substring(html_col, 1, SAMPLE_BYTES).alias("html"))
    some = some.filter(F.pmod(F.xxhash64("page_id", "url"), F.lit(one_in)) == 0).dropDuplicates(["page_id", "url"]).collect()
    frame = train([record(r.page_id, r.url, (r.html or "").encode(), None, date) for r in some])

    def compressed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(frame) if frame else None)
        yield pd.DataFrame({"frame": [DICTIONARY + struct.pack("<I", len(frame)) + frame]})
        for part in parts:
            out = []
            for page_id, url, payload, refers_to in part.itertuples(index=False):
                whole = lambda x: None if pd.isna(x) else int(x)
                out.append(packed(by, record(whole(page_id), url, bytes(payload), whole(refers_to), date)))
            yield pd.DataFrame({"frame": out})

    frames = rows.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string")).mapInPandas(compressed, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", BREAK.decode("latin-1")).text(path)


def read_archives(spark, path: str) -> DataFrame:
    """A row for each record in the archives under ``path``: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (null for a revisit)."""
    frames = spark.read.option("lineSep", BREAK.decode("latin-1")).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY)
    # One for each call of write_archives that wrote to the folder.
    known = [bytes(r.frame)[8:] for r in frames.filter(is_dictionary).distinct().collect()]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by = {0: zstandard.ZstdDecompressor()} | {(d := zstandard.ZstdCompressionDict(x)).dict_id(): zstandard.ZstdDecompressor(d) for x in known if x}
        for part in parts:
            rows = []
            for data in part["frame"]:
                r = parse_record(by[zstandard.get_frame_parameters(data).dict_id].decompress(data))
                number = lambda x: int(x[10:-1]) if x and x != "<urn:page:>" else None
                rows.append((number(r["warc-record-id"]), r["warc-target-uri"], int(r["http"]["content-length"]),
                             r["warc-payload-digest"].removeprefix("sha1:"), r["warc-type"], number(r.get("warc-refers-to")),
                             r["payload"] if r["warc-type"] == "response" else None))
            yield pd.DataFrame(rows, columns=names, dtype=object)

    kinds = {"page_id": "long", "url": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string",
             "refers_to": "long", "payload": "binary"}
    names = list(kinds)
    return frames.filter(~is_dictionary).mapInPandas(read, ", ".join(f"{k} {v}" for k, v in kinds.items()))
