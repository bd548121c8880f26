"""Write web pages as WARC archives and read such archives in parallel byte ranges.

Archives are ``.warc.gz`` files in which each record is a gzip member of its own. The reader cuts every
file into ranges; a task looks for the gzip magic number in its range, keeps a candidate only if it
inflates to a WARC header, and reads each record that starts in its range to the end, wherever that is.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 100
RANGE_BYTES = 8 << 20
READ_BYTES = 32 << 10

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, length bigint, records bigint"
RECORDS = (
    "page_id bigint, record_type string, url string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, payload binary"
)


#: Ranges beyond this number share tasks.
MOST_TASKS = 100_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path inside it; Hadoop's names for S3 are understood too."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path)))


def header_value(text: str) -> str:
    """White space and control characters, which would end a header line, as percent escapes."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One response or, if ``first`` names the page that holds the payload, one revisit record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:{f'page:{page_id}' if page_id is not None else uuid.uuid4().urn[4:]}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time of capture
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if url is not None:
        fields["WARC-Target-URI"] = header_value(url)
    if first is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{first}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive for each task into ``folder``; returns (path, length, records) of the files.

    Only files in the result count: an attempt that failed may have left another behind. Needs the
    columns page_id, url and html; null html is an empty payload. Of the pages with equal payloads of
    at least ``LEAST_SHARED_BYTES`` bytes the one with the smallest id holds it, and the others refer
    to that one. A page without an id always holds its own payload and is read back without an id.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    firsts = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    revisits = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    # short payloads are in no group, so they needn't meet those equal to them
    short = F.concat(F.lit("short "), F.xxhash64("page_id", "url").cast("string"))
    rows = rows.withColumn("group", F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.col("digest")).otherwise(short))
    rows = rows.join(firsts.withColumnRenamed("digest", "group"), "group", "left").select(
        "page_id", "url", "digest", revisits.alias("first"), "payload"
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b for b in batches if len(b))
        batch = next(batches, None)
        if batch is None:
            return
        store, root = open_store(folder)
        store.create_dir(root)
        name, length, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            while batch is not None:
                for row in batch.itertuples(index=False):
                    page_id, first = (None if pd.isna(v) else int(v) for v in (row.page_id, row.first))
                    member = gzip_member(warc_record(page_id, row.url, row.payload, row.digest, first))
                    out.write(member)
                    length, records = length + len(member), records + 1
                batch = next(batches, None)
        yield pd.DataFrame([(f"{folder}/{name}", length, records)], columns=["path", "length", "records"])

    return materialize(rows.mapInPandas(write, FILES), "archives")


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The inflated gzip members that start at ``start`` or later and before ``end`` and hold a WARC record.

    A candidate that doesn't inflate, isn't a record or is cut off by the end of the file is passed over.
    """
    file.seek(start)
    data = bytearray(file.read(end - start + len(MAGIC) - 1))
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        inflate, out, fed = zlib.decompressobj(31), [], at
        try:
            while not inflate.eof:
                if fed == len(data):
                    more = file.read(READ_BYTES)
                    if not more:
                        break
                    data += more
                chunk = data[fed : fed + READ_BYTES]
                fed += len(chunk)
                out.append(inflate.decompress(chunk))
                if len(out) == 1 and out[0] and not out[0].startswith(b"WARC/"[: len(out[0])]):
                    break
        except zlib.error:
            pass
        if inflate.eof and (record := b"".join(out)).startswith(b"WARC/"):
            yield record
            at = data.find(MAGIC, fed - len(inflate.unused_data))
        else:
            at = data.find(MAGIC, at + 1)


def page_number(value: str | None) -> int | None:
    return int(value[10:-1]) if value and value.startswith("<urn:page:") else None


def parse_headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(record: bytes) -> tuple | None:
    """The fields of a response or revisit record, in the order of ``RECORDS``; null for other kinds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = parse_headers(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    if kind == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size, digest = int(parse_headers(http)["content-length"]), fields["warc-payload-digest"].rpartition(":")[2]
        payload = None
    ids = page_number(fields.get("warc-record-id")), page_number(fields.get("warc-refers-to"))
    return ids[0], kind, fields.get("warc-target-uri"), size, digest, ids[1], payload


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every response and revisit record of the archives (path, length), read in ranges.

    Sizes and digests of responses are those of the payload as read; a revisit has those of the
    payload that it refers to, and no payload of its own.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.where("length > 0").select("path", "length", starts.alias("start"))
    # a count of its own, since the table of ranges is so small that adaptive execution would read it in one task
    count = ranges.count()
    ranges = ranges.repartition(min(max(count, 1), MOST_TASKS), F.col("path"), F.col("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path, length, start in batch.itertuples(index=False):
                store, inside = open_store(path)
                with store.open_input_file(inside) as file:
                    rows = []
                    for member in members(file, start, min(length, start + range_bytes)):
                        rows.append(parse_record(member))
                        if len(rows) == 1000:
                            yield typed_frame(rows, columns)
                            rows = []
                    yield typed_frame(rows, columns)

    return ranges.mapInPandas(read, RECORDS)


def typed_frame(rows: list[tuple | None], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame([r for r in rows if r is not None], columns=columns)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})
