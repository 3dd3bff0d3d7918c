"""WARC files whose records are compressed one by one with a shared dictionary.

An archive starts with a skippable Zstandard frame that holds a dictionary built
from the archive's own records. Every record is a frame of its own, so one
record can be read alone and still profits from what all records share. Of
pages with equal content one is stored; the others refer to it.
"""

from __future__ import annotations

import base64
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.llm.files import new_folder, open_folder
from padron.llm.textblocks import text_blocks
from padron.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
ARCHIVE_BYTES = 8 << 20
LEVEL = 3
PAGE_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length, without the payload."""
    urn = f"{PAGE_URN}{page_id}" if page_id is not None else uuid.uuid4().urn
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{urn}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else urn}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from all records; where they are too few to train one, their own last bytes serve."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8, steps=1)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(folder: str, records: list[bytes]) -> str:
    system, path = open_folder(folder)
    name = f"{uuid.uuid4().hex}.warc.zst"
    dictionary = build_dictionary(records)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    with system.open_output_stream(f"{path}/{name}") as sink:
        content = dictionary.as_bytes()
        sink.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for one in records:
            sink.write(compressor.compress(one))
    return name


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    content = source.read(size)
    raw = content[:4] != b"\x37\xa4\x30\xec"       # a trained dictionary starts with its own magic number
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT if raw else zstandard.DICT_TYPE_FULLDICT)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True))
    while stream.readline():                       # the version line
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def write_pages(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages (page_id, url, html) below `folder` and return the names of the archives.

    Among pages of equal content of at least `min_revisit_bytes` the one with the largest page_id is
    stored and the others refer to it. Null html is an empty page; a page without url gets one made
    of its id. A page without id is stored itself, under a random record id, and rows that repeat an id
    repeat its record id.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    # Only ids and digests meet by content, however many pages share it; the pages are dealt out by id.
    large = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = large.distinct().join(repeated, "digest").where("page_id < keeper")
    rows = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "keeper")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size, names = [], 0, []
        for block in text_blocks(batches, "html"):
            columns = [block.rows.column(k).to_pylist() for k in (0, 1, 3, 4)]
            for row, (page_id, url, digest, keeper) in enumerate(zip(*columns)):
                bare = base64.b32encode(bytes.fromhex(digest)).decode()
                records.append(record(page_id, url, block.text(row), bare, keeper, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    names.append(write_archive(folder, records))
                    records, size = [], 0
        if records:
            names.append(write_archive(folder, records))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["name"])

    return rows.mapInArrow(run, "name string").checkpoint()


def read_pages(archives: DataFrame, folder: str) -> DataFrame:
    """What the archives hold: one row per record; page_id is null where the page had none."""
    def number(value: str) -> int | None:
        urn = value.strip("<>")
        return int(urn.removeprefix(PAGE_URN)) if urn.startswith(PAGE_URN) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            with system.open_input_stream(f"{path}/{name}") as source:
                for headers, block in read_archive(source):
                    http = block.partition(b"\r\n\r\n")[0]
                    refers_to = headers.get("WARC-Refers-To")
                    rows.append((number(headers["WARC-Record-ID"]), int(http.rpartition(b"Content-Length: ")[2]),
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                                 refers_to and number(refers_to)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             [field.split()[0] for field in RECORDS.split(", ")])

    return archives.repartition(max(1, archives.count())).mapInArrow(run, RECORDS)      # an archive for each task


def archived_pages(spark: SparkSession, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    target = new_folder(spark, "archives")
    return read_pages(write_pages(read_table(spark, folder, "pages"), target, date), target)
