"""Web pages in WARC archives: writing them in segments, and putting them together again.

A page is the response to a request, stored with the headers of the transfer and its body in chunks. Pages whose payload is
stored already are revisits, which only point to it. A block longer than a segment goes on in continuation records. Reading
groups these by the record that they continue, in the order of their segment numbers, and checks the length of the whole.

Archives are gzip files that Spark's text source writes and reads: the end of a record is its line end. So a file streams
through one task whatever its size, and any store that Spark reaches will do.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import map_arrow
from paysentry.session import new_run_dir

END = "\r\n\r\n"
#: Where the text source cuts. No part of it repeats its start: with both line ends in it, the source misses one record in some
#: ten thousand, where the line ends of a block and of its record lie across the end of a buffer.
START = b"\r\nWARC/1."
#: Most bytes of a record's block; longer ones are continued in further records.
SEGMENT = 1 << 20
#: Most bytes of a chunk of the transfer.
CHUNK = 1 << 16
_BASE32_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = ("warc_type string, record_id string, origin string, segment int, total_length long, refers_to string, "
          "page_id long, url string, digest string, block binary")


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base32: 40 bits at a time go from hexadecimal to digits of 32, whose alphabet is then exchanged."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), _BASE32_DIGITS, _BASE32)


def transfer(payload: bytes) -> bytes:
    """A payload as the response to a request, in chunks."""
    out = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"]
    for start in range(0, len(payload), CHUNK):
        chunk = payload[start: start + CHUNK]
        out += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*out, b"0\r\n\r\n"])


def payload_of(block: bytes) -> bytes | None:
    """The payload of a response with its chunks joined; None where the framing is broken."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    fields = [line.lower().replace(b" ", b"") for line in head.split(b"\r\n")[1:]]
    if b"transfer-encoding:chunked" not in fields:
        return body
    out, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at: line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        at = line + 2 + size
        if body[at: at + 2] != b"\r\n":
            return None
        out.append(body[line + 2: at])
        at += 2
    return None


def _fields(kind: str, name: str, block: bytes, **fields) -> bytes:
    lines = [b"WARC/1.1", b"WARC-Type: " + kind.encode(), b"WARC-Record-ID: <urn:sha1:" + name.encode() + b">"]
    lines += [f"{k.replace('_', '-')}: {v}".encode() for k, v in fields.items() if v is not None]
    return b"\r\n".join([*lines, b"Content-Length: %d" % len(block), b"", block])


def _records(date: str):
    """Records of every page, without the two line ends behind each."""
    def run(batches):
        for batch in batches:
            out, size = [], 0
            for page in batch.to_pylist():
                url = page["url"] and " ".join(page["url"].split())
                about = {"WARC_Date": date, "WARC_Target_URI": url, "Page_ID": page["page_id"],
                         "WARC_Payload_Digest": f"sha1:{page['digest']}"}
                if page["refers_to"] is not None:
                    out.append(_fields("revisit", page["name"], b"", **about, WARC_Refers_To=f"<urn:sha1:{page['refers_to']}>",
                                       WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
                    continue
                block = transfer(page["payload"])
                last = max(0, len(block) - 1) // SEGMENT
                for i in range(last + 1):
                    part = block[i * SEGMENT: (i + 1) * SEGMENT]
                    if i == 0:
                        out.append(_fields("response", page["name"], part, **about, Content_Type="application/http;msgtype=response",
                                           WARC_Segment_Number=1 if last else None))
                    else:
                        out.append(_fields("continuation", f"{page['name']}-{i + 1}", part, WARC_Date=date,
                                           WARC_Segment_Origin_ID=f"<urn:sha1:{page['name']}>", WARC_Segment_Number=i + 1,
                                           WARC_Segment_Total_Length=len(block) if i == last else None))
                    size += len(part)
                    if size > 16 * SEGMENT:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
                        out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    return run


def write_archive(pages: DataFrame, path: str, least_revisit: int = 0, date: dt.datetime | None = None,
                  id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write every page as a WARC record into gzip files under ``path``, which must not exist.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the least id is a response and the others
    are revisits that refer to it; pages without an id come last. Smaller payloads are always stored. Text is stored in
    UTF-8; a null payload is empty, a null url or id is left out, and line ends in a url become spaces. Rows that are equal
    in id, url and payload are one record, stored as often. Other columns are ignored; no pages give an empty archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    same = F.sha2("payload", 256)
    name = F.sha1(F.to_json(F.struct("page_id", "url", same.alias("same"))))
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", name.alias("name"))
    repeated = (pages.where(F.length("payload") >= least_revisit).groupBy(same.alias("same"))
                .agg(F.min(order)["name"].alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = pages.withColumns({"name": name, "key": same}).join(repeated, F.col("key") == F.col("same"), "left")
    stored = F.col("first").isNull() | (F.col("first") == F.col("name"))
    marked = marked.select("page_id", "url", "name", sha1_base32(F.col("payload")).alias("digest"),
                           F.when(~stored, F.col("first")).alias("refers_to"), F.when(stored, F.col("payload")).alias("payload"))
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    (map_arrow(marked, _records(date), "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _whole_records(values):
    """Headers and block of every record, from the parts between record ends.

    A payload may hold the same characters as a record's end and start; the length in the headers tells, and the parts are
    joined again."""
    held = b""
    for value in values:
        if held:
            value = held + START + value
        head, found, block = value.partition(b"\r\n\r\n")
        fields = {}
        for line in head.split(b"\r\n")[1:]:
            key, _, text = line.partition(b":")
            fields[key.strip().lower().decode("latin-1")] = text.strip().decode("utf-8", "replace")
        length = int(fields.get("content-length", "0"))
        if found and len(block) >= length:
            held = b""
            yield fields, block[:length]
        else:
            held = value if found else b""


def _parsed(batches):
    def values():
        for batch in batches:
            yield from (v.as_py() for v in batch.column("value"))

    def made(rows):
        return pa.RecordBatch.from_pylist(rows, schema=kinds)

    kinds = pa.schema([("warc_type", pa.string()), ("record_id", pa.string()), ("origin", pa.string()), ("segment", pa.int32()),
                       ("total_length", pa.int64()), ("refers_to", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                       ("digest", pa.string()), ("block", pa.binary())])
    rows, size = [], 0
    for fields, block in _whole_records(values()):
        number = {k: int(fields[f]) if f in fields else None for k, f in
                  (("segment", "warc-segment-number"), ("total_length", "warc-segment-total-length"), ("page_id", "page-id"))}
        rows.append({"warc_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                     "origin": fields.get("warc-segment-origin-id"), "refers_to": fields.get("warc-refers-to"),
                     "url": fields.get("warc-target-uri"), "digest": fields.get("warc-payload-digest"), "block": block, **number})
        size += len(block)
        if size > 16 * SEGMENT or len(rows) >= 10_000:
            yield made(rows)
            rows, size = [], 0
    yield made(rows)


def read_records(spark, path: str) -> DataFrame:
    """Every record of the gzip archives under ``path`` as stored: type, ids, segment fields, address, digest and block.

    Files of other writers are read as well, one gzip member for each record or for all."""
    text = spark.read.option("lineSep", START.decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    return map_arrow(text, _parsed, RECORD)


def _joined(batches):
    """Blocks joined in the order of their segments, and the payload; null where a segment is missing or the length differs."""
    for batch in batches:
        payloads = []
        for kind, parts in zip(batch.column("warc_type").to_pylist(), batch.column("parts").to_pylist()):
            parts = list({p["segment"]: p for p in parts}.values())
            block = b"".join(p["block"] for p in parts)
            whole = parts[0]["segment"] is None or ([p["segment"] for p in parts] == list(range(1, len(parts) + 1))
                                                    and parts[-1]["total_length"] == len(block))
            payloads.append(payload_of(block) if whole and kind == "response" else None)
        kept = [c for c in batch.schema.names if c != "parts"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(payloads, pa.binary())],
                                         names=[*kept, "payload"])


def read_pages(records: DataFrame) -> DataFrame:
    """Responses and revisits with their segments put together: warc_type, record_id, refers_to, page_id, url, digest, payload.

    A revisit has no payload of its own. Neither has a response with a missing segment, a wrong total length or broken
    chunks. A record that is stored several times is returned as often. Other types of records are left out."""
    part = F.struct("segment", "total_length", "block")
    about = ["warc_type", "record_id", "refers_to", "page_id", "url", "digest"]
    pages = records.where(F.col("warc_type").isin("response", "revisit"))
    single = pages.where("segment is null").select(*about, F.array(part).alias("parts"))
    first = records.where("warc_type = 'response' and segment is not null")
    more = records.where("warc_type = 'continuation'")
    parted = (first.withColumn("origin", F.col("record_id")).unionByName(more).groupBy("origin").agg(
        *[F.max(F.when(F.col("warc_type") == "response", F.col(c))).alias(c) for c in about],
        F.count_if(F.col("warc_type") == "response").alias("copies"), F.array_sort(F.collect_list(part)).alias("parts"))
        .where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    kinds = "warc_type string, record_id string, refers_to string, page_id long, url string, digest string, payload binary"
    return map_arrow(single.unionByName(parted.select(*about, "parts")), _joined, kinds)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Write ``pages`` to archives, read them back, and tell how each page is stored: as a response or a revisit of which."""
    folder = new_run_dir(spark, "archives")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    pages = read_pages(read_records(spark, folder))
    pages = pages.select("warc_type", "record_id", "refers_to", "page_id", F.length("payload").cast("long").alias("bytes"),
                         sha1_base32(F.col("payload")).alias("sha1"))
    pages.write.parquet(f"{folder}-index")
    pages = spark.read.parquet(f"{folder}-index")
    named = pages.where("warc_type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    stored = pages.drop("refers_to").join(named, "record_id", "left_semi").groupBy(F.col("record_id").alias("first")).agg(
        *[F.first(c).alias(f"first_{c}") for c in ("page_id", "bytes", "sha1")])
    return pages.join(stored, F.col("refers_to") == F.col("first"), "left").select(
        "page_id", F.coalesce("bytes", "first_bytes").alias("payload_bytes"),
        F.coalesce("sha1", "first_sha1").alias("payload_digest"), F.col("warc_type").alias("record_type"),
        F.col("first_page_id").alias("refers_to"))
