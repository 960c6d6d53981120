"""WARC archives of web pages with a two-level index of their captures.

Archives are gzip members, one per record, so any record can be read by its byte range.
The index sorts captures by reversed host and path (``com,example)/a``) into compressed
blocks; a sparse directory holds each block's first key and byte range.  A lookup searches
the directory by bisection, reads one block and then the records' ranges.

Tasks write through ``pyarrow.fs`` to uniquely named files, and only files named in the
returned rows count, so a repeated task leaves no double records.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.common import BROADCAST_BYTES, broadcast_if_small, map_partitions, stored
from complaintlens.session import new_work_dir

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
CAPTURES_PER_BLOCK = 3000
CAPTURE = "key string, url string, page_id {id}, archive string, start bigint, size bigint"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query; the scheme, ``www.`` and fragment go."""
    text = url or ""
    try:
        parts = urlsplit(text if "//" in text else f"//{text}")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # not a URL: sorted by its text
        return f")/{text}"
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _record(page: dict, payload: bytes, digest: str) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {page['record_type']}",
        f"WARC-Record-ID: <urn:page:{json.dumps(page['page_id'])}>",
        f"WARC-Target-URI: {json.dumps(page['url'])[1:-1] if page['url'] is not None else ''}",
        f"WARC-Date: {page['date']}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
    ]
    if page["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{json.dumps(page['refers_to'])}>")
        payload = b""
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and content of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    content = rest[: int(fields["Content-Length"])]
    if rest[len(content) :] != b"\r\n\r\n":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, content


def with_record_types(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` with record_type and refers_to.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, those with the
    smallest page_id are responses and the others revisit it.  Pages without an id are
    never referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    long = pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
    groups = long.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first_id"))
    shared = stored(groups.where("n > 1 and first_id is not null").drop("n"), "shared-payloads")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return pages.join(broadcast_if_small(shared, 100), "digest", "left").select(
        "page_id", "url", "html", F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first_id")).alias("refers_to")
    )


@dataclass(frozen=True)
class Archive:
    """Where an archive's index is: the stored directory of its blocks."""

    directory: DataFrame
    id_type: str


def write_archive(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Writes a record per page to the session's shared folder and indexes it.

    Null html is an empty payload and a null url an empty one.  Repeated rows get a record each.
    """
    spark, id_type = pages.sparkSession, pages.schema["page_id"].dataType.simpleString()
    folder = new_work_dir(spark, "warc")

    def write(batches):
        system, top = _open(folder)
        system.create_dir(top)
        name = f"{uuid.uuid4().hex}.warc.gz"
        at = 0
        with system.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                rows = {k: [] for k in ("key", "url", "page_id", "archive", "start", "size")}
                for page in batch.to_pylist():
                    payload = (page["html"] or "").encode()
                    member = gzip.compress(_record(page | {"date": date}, payload, hashlib.sha256(payload).hexdigest()), 3, mtime=0)
                    out.write(member)
                    for k, v in zip(rows, (url_key(page["url"]), page["url"], page["page_id"], f"{folder}/{name}", at, len(member))):
                        rows[k].append(v)
                    at += len(member)
                yield rows

    captures = stored(map_partitions(with_record_types(pages), CAPTURE.format(id=id_type), write), "captures")
    return Archive(index_captures(captures), id_type)


def index_captures(captures: DataFrame) -> DataFrame:
    """Sorted, compressed blocks of captures, and their stored directory.

    Directory rows: first_key, last_key, block_file, start, size.  It has one row for up to
    ``CAPTURES_PER_BLOCK`` captures.
    """
    folder = new_work_dir(captures.sparkSession, "capture-index")

    def write(batches):
        system, top = _open(folder)
        system.create_dir(top)
        name, at, waiting = f"{uuid.uuid4().hex}.cdx.gz", 0, []
        with system.open_output_stream(f"{top}/{name}", compression=None) as out:

            def block(rows: list[dict]) -> tuple:
                nonlocal at
                member = gzip.compress("\n".join(map(json.dumps, rows)).encode(), 6, mtime=0)
                out.write(member)
                at += len(member)
                return rows[0]["key"], rows[-1]["key"], f"{folder}/{name}", at - len(member), len(member)

            fields = ("first_key", "last_key", "block_file", "start", "size")
            for batch in batches:
                waiting += batch.to_pylist()
                while len(waiting) >= CAPTURES_PER_BLOCK:
                    yield dict(zip(fields, zip(block(waiting[:CAPTURES_PER_BLOCK]))))
                    del waiting[:CAPTURES_PER_BLOCK]
            if waiting:
                yield dict(zip(fields, zip(block(waiting))))

    # The archive and place break ties, so one URL with very many captures spreads over ranges.
    order = ("key", "archive", "start")
    ranges = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(map_partitions(ranges, "first_key string, last_key string, block_file string, start bigint, size bigint", write), "block-directory")


def _range(path: str, start: int, size: int) -> bytes:
    system, name = _open(path)
    with system.open_input_file(name) as file:
        return file.read_at(size, start)


def read_blocks(archive: Archive, blocks: DataFrame | None = None) -> DataFrame:
    """The captures listed in ``blocks`` (all blocks of the directory by default)."""
    names = [c.split()[0] for c in CAPTURE.split(", ")]

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lines = gzip.decompress(_range(row["block_file"], row["start"], row["size"])).decode().split("\n")
                captures = [json.loads(line) for line in lines]
                yield {n: [c[n] for c in captures] for n in names}

    wanted = archive.directory if blocks is None else blocks
    return map_partitions(wanted.select("block_file", "start", "size"), CAPTURE.format(id=archive.id_type), read)


def read_records(captures: DataFrame, with_html: bool = False) -> DataFrame:
    """The records that captures point to, read by byte range.

    page_id, url, record_type, refers_to, payload_bytes, payload_digest and, if asked for,
    html (of responses; null for revisits).  A response's digest is computed from what was
    read and has to equal the one in its header.
    """
    id_type = captures.schema["page_id"].dataType.simpleString()
    schema = f"page_id {id_type}, url string, record_type string, refers_to {id_type}, payload_bytes bigint, payload_digest string, html string"
    names = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html")

    def read_file(path: str, rows: list[dict]) -> Iterator[tuple]:
        system, name = _open(path)
        with system.open_input_file(name) as file:
            for row in rows:
                fields, content = parse_record(gzip.decompress(file.read_at(row["size"], row["start"])))
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(content).hexdigest() != digest:
                    raise ValueError(f"wrong digest in {path} at {row['start']}")
                page = json.loads(fields["WARC-Record-ID"][len("<urn:page:") : -1])
                first = json.loads(fields["WARC-Refers-To"][len("<urn:page:") : -1]) if kind == "revisit" else None
                html = content.decode() if with_html and kind == "response" else None
                yield page, row["url"], kind, first, int(fields["WARC-Payload-Length"]), digest, html

    def read(batches):
        for batch in batches:
            files: dict[str, list[dict]] = {}
            for row in batch.to_pylist():
                files.setdefault(row["archive"], []).append(row)
            found = [record for path, rows in files.items() for record in read_file(path, rows)]
            yield dict(zip(names, zip(*found)))

    records = map_partitions(captures.repartition("archive", F.floor(F.col("start") / (8 << 20))).sortWithinPartitions("archive", "start"), schema, read)
    return records if with_html else records.drop("html")


def look_up(archive: Archive, urls: DataFrame) -> DataFrame:
    """Captures of the URLs in column ``url``; other columns, nulls and repeats are ignored.

    Each key is bisected in the directory and only blocks that can hold it are read.  A
    directory too large to send to every task is joined by sorting instead: all blocks are
    read and matched by key.
    """
    spark: SparkSession = urls.sparkSession
    to_key = F.udf(url_key, "string")
    keys = urls.where("url is not null").select(to_key("url").alias("key")).distinct()
    if archive.directory.count() * 300 > BROADCAST_BYTES:
        return read_blocks(archive).join(keys, "key", "left_semi")
    directory = sorted(map(tuple, archive.directory.select("last_key", "first_key", "block_file", "start", "size").toLocalIterator()))
    shared = spark.sparkContext.broadcast(directory)

    def search(batches):
        for batch in batches:
            found = set()
            for key in batch.column(0).to_pylist():
                at = bisect.bisect_left(shared.value, (key,))
                while at < len(shared.value) and shared.value[at][1] <= key:
                    found.add(shared.value[at][2:])
                    at += 1
            rows = list(zip(*found)) or [(), (), ()]
            yield dict(zip(("block_file", "start", "size"), rows))

    blocks = map_partitions(keys, "block_file string, start bigint, size bigint", search).distinct()
    return read_blocks(archive, blocks).join(keys, "key", "left_semi")
