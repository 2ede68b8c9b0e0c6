"""Web archives with a two-level index of their captures.

Pages are written as WARC records, each its own gzip member. The index sorts the captures by their
URL with the host reversed (``org,example,www)/path``), so a site's pages are neighbours. Its
entries lie in compressed blocks, and each index file ends with a sparse directory of its blocks'
first keys. A lookup searches the list of files, then the file's directory, and reads only the
blocks and records it needs.

Archives and indexes are written by tasks into the shared folder. A task that runs again writes
new files, and only the files that the returned tables name count.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import file_system, shared_folder, stored
from voltframe.sources.tables import read_table

#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
BLOCK_ENTRIES = 1000
#: Records at most this far apart are fetched by one read, up to READ_BYTES.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
CAPTURE = "key string, page_id bigint, path string, offset bigint, length bigint"
RECORD = ("page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
          "refers_to bigint, payload binary")


def url_key(url: str | None) -> str:
    """The URL in lower case without scheme, user, port and fragment, its host reversed."""
    text = quote((url or "").strip(), safe="/:?#[]@!$&'()*+,;=%~-._")
    try:
        parts = urlsplit(text)
        host = (parts.hostname or "").strip(".")
    except ValueError:
        return text.lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}){path}".lower()


def _record(page_id, url, html, first, date: str) -> bytes:
    """One record as a gzip member. A revisit has the headers of the response, but no payload."""
    payload = (html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe="/:?#[]@!$&'()*+,;=%~-._")}")
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one gzip member; the payload of a revisit is None."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?[0-9]+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), int(re.search(rb"Content-Length: ([0-9]+)", http)[1]),
            page("WARC-Refers-To"), None if revisit else payload)


def _batches(rows: Iterator[tuple], schema: str, size: int = 5_000, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length and payload."""
    names, kinds = zip(*(x.split(" ") for x in schema.split(", ")))
    types = [{"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k] for k in kinds]
    held, weight = [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=list(names))
    for row in rows:
        held.append(row)
        weight += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if len(held) >= size or weight >= most:
            yield pack()
            held, weight = [], 0
    if held:
        yield pack()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and return where each capture lies.

    Of the pages with equal payloads of at least ``REVISIT_BYTES``, the one with the largest id is
    stored and the others refer to it. A null html is an empty payload; a page without an id never
    stands for others.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    again = stored(sized.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1 and first is not null").select("digest", "first"), "repeated-payloads")
    first = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    typed = sized.join(again, "digest", "left").select("page_id", "url", "html", first.alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)

        def captures():
            file = None
            for page_id, url, html, first in _rows(batches):
                if file is None or at >= ARCHIVE_BYTES:
                    if file:
                        file.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = system.open_output_stream(f"{base}/{name}", compression=None)
                data = _record(page_id, url, html, first, date)
                file.write(data)
                yield url_key(url), page_id, f"{folder}/{name}", at, len(data)
                at += len(data)
            if file:
                file.close()

        return _batches(captures(), CAPTURE)

    return stored(typed.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures into index files and return ``first_key``, ``last_key`` and ``path`` of each."""
    schema = "first_key string, last_key string, path string"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name, file, directory, block, at = f"{uuid.uuid4().hex}.idx", None, [], [], 0

        def flush():
            nonlocal block, at
            data = zlib.compress(json.dumps(block).encode(), 4)
            file.write(data)
            directory.append((block[0][0], block[-1][0], at, len(data)))
            block, at = [], at + len(data)

        for row in _rows(batches):
            file = file or system.open_output_stream(f"{base}/{name}", compression=None)
            block.append(row)
            if len(block) == BLOCK_ENTRIES:
                flush()
        if file:
            if block:
                flush()
            data = zlib.compress(json.dumps(directory).encode())
            file.write(data + len(data).to_bytes(8, "little"))
            file.close()
            yield from _batches(iter([(directory[0][0], directory[-1][1], f"{folder}/{name}")]), schema)

    placed = captures.repartitionByRange("key", "page_id", "path", "offset").sortWithinPartitions("key", "page_id", "path", "offset")
    return stored(placed.mapInArrow(write, schema), "index-files")


def read_directory(path: str) -> list[tuple[str, str, int, int]]:
    """First key, last key, offset and length of each block of an index file."""
    system, place = file_system(path)
    with system.open_input_file(place) as file:
        end = file.size() - 8
        size = int.from_bytes(file.read_at(8, end), "little")
        return json.loads(zlib.decompress(file.read_at(size, end - size)))


def find_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the distinct ``url`` values, by binary search.

    The list of index files, one short row per task that wrote the index, goes to all tasks. The
    first step finds the blocks that can hold each key, and the second reads them. A URL with very many
    captures spans many blocks, which are then read by many tasks.
    """
    files = sorted(tuple(r) for r in index.select("first_key", "last_key", "path").collect())
    firsts, lasts = [f[0] for f in files], [f[1] for f in files]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks():
            held, directory = None, []
            for url, in _rows(batches):
                key = url_key(url)
                for _, _, path in files[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    if path != held:
                        held, directory = path, read_directory(path)
                        starts, ends = [d[0] for d in directory], [d[1] for d in directory]
                    for _, _, offset, length in directory[bisect_left(ends, key):bisect_right(starts, key)]:
                        yield key, path, offset, length
        return _batches(blocks(), "key string, path string, offset bigint, length bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def captures():
            held, entries, keys = None, [], []
            for key, path, offset, length in _rows(batches):
                if (path, offset) != held:
                    system, place = file_system(path)
                    with system.open_input_file(place) as file:
                        entries = json.loads(zlib.decompress(file.read_at(length, offset)))
                    held, keys = (path, offset), [e[0] for e in entries]
                yield from map(tuple, entries[bisect_left(keys, key):bisect_right(keys, key)])
        return _batches(captures(), CAPTURE)

    # Sorting by the reversed host lets neighbouring keys share a directory.
    host = F.reverse(F.split(F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1), r"\."))
    wanted = urls.select("url").distinct().withColumn("host", F.array_join(host, ",")).repartitionByRange("host", "url").sortWithinPartitions("host", "url")
    found = wanted.select("url").mapInArrow(search, "key string, path string, offset bigint, length bigint").distinct()
    return found.repartitionByRange("path", "offset", "key").sortWithinPartitions("path", "offset", "key").mapInArrow(read, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """The archive records of ``captures``, each file read forwards with few large reads."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fetch(path, run):
            system, place = file_system(path)
            start, end = run[0][0], run[-1][0] + run[-1][1]
            with system.open_input_file(place) as file:
                data = file.read_at(end - start, start)
            for offset, length in run:
                yield parse_record(data[offset - start:offset - start + length])

        def records():
            held, run = None, []
            for path, offset, length in _rows(batches):
                if run and (path != held or offset - run[-1][0] - run[-1][1] > GAP_BYTES or offset + length - run[0][0] > READ_BYTES):
                    yield from fetch(held, run)
                    run = []
                held = path
                run.append((offset, length))
            if run:
                yield from fetch(held, run)
        return _batches(records(), RECORD)

    # The places are small but what they point to is not, so they are not merged into few tasks.
    places = captures.select("path", "offset", "length")
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per page as found through the index and read back from the archives.

    ``record_type`` is response, or revisit for a payload stored with the page ``refers_to``.
    Repeated rows are archived each.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    index = write_index(write_archives(pages, shared_folder(spark, "archives")), shared_folder(spark, "archive-index"))
    return read_records(find_captures(index, pages.select("url"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
