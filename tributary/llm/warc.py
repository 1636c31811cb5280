"""Web archives whose records are compressed one by one with a dictionary of their own."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import checkpointed, small_enough

#: Magic number of the skippable frame that carries an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records of an archive that are held while its dictionary is built, and how much of them it is built from.
ARCHIVE_BYTES, SAMPLE_BYTES = 32 << 20, 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESULT = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _record(page_id: str | None, url: str | None, html: str | None, refers_to: str | None, date: str) -> bytes:
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
        payload = b""
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """A dictionary in a leading skippable frame, then a frame for each record."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [r[:DICTIONARY_BYTES] for r in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few records to train on: their text itself serves
        dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES])
    content = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compressor.compress, records)])


def records(content: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, read as a stream."""
    magic, length = struct.unpack("<II", content.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(content.read(length))
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(content, read_across_frames=True)
    lines = io.BufferedReader(stream, 1 << 16)
    while lines.readline():
        head = {}
        while line := lines.readline().strip():
            key, _, value = line.decode().partition(": ")
            head[key] = value
        yield head, lines.read(int(head["Content-Length"]))
        lines.read(4)


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write a record for each row of ``pages`` and return the paths of the archives (``path``).

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with
    the smallest identifier is stored whole and the others refer to it; rows that
    repeat that identifier are stored whole too.  A null page is stored as an empty
    payload; pages without an identifier refer to others but are never referred to.

    ``folder`` must be one that all executors share.  Each task names its files
    anew, and only files of tasks that ended well are returned, so a repeated
    task does no harm.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("digest")
    )
    stored = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
    repeated = small_enough(checkpointed(stored.where("n > 1").drop("n")))
    refers_to = F.when((F.octet_length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    rows = rows.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", refers_to.cast("string").alias("refers_to")
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def written(held: list[bytes]) -> pd.DataFrame:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(archive(held))
            return pd.DataFrame({"path": [f"{folder}/{name}"]})

        held, size = [], 0
        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                held.append(_record(row.page_id, row.url, row.html, row.refers_to, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield written(held)
                    held, size = [], 0
        if held:
            yield written(held)

    return checkpointed(rows.mapInPandas(write, "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in ``path``: identifiers, size and digest of the full payload, and its type.

    The digest of a stored payload is computed from what is read; a record that
    does not match its own header raises an error.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for frame in frames for p in frame["path"]):
            store, name = fs.FileSystem.from_uri(path)
            found = []
            with store.open_input_stream(name, compression=None) as content:
                for head, block in records(content):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = head["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{path}: {head['WARC-Record-ID']} is damaged")
                    page_id, refers_to = (head.get(k, "")[10:-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    found.append((page_id, int(http.rpartition(b": ")[2]), digest, kind, refers_to))
            yield pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.repartition("path").mapInPandas(read, RESULT)
