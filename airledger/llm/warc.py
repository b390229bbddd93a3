"""Write web pages to WARC files and read WARC files in byte-range splits.

Each record is a separate gzip member, so a reader can start at any record. No index is needed: a task scans its
range for the gzip magic bytes, starts at the first candidate that decodes to WARC records, and reads every record
that starts inside the range, even if it ends outside it.

Tasks open files through PyArrow, so the files can be on a shared mount or any filesystem that PyArrow supports.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.errors import ValidationError
from airledger.operators.combining import KeySet, join_by_size
from airledger.sources import files

# Constants from the gzip, deflate and WARC specs: the magic bytes of a deflated gzip member, the maximum size of a
# stored (uncompressed) deflate block, and the revisit profile for identical payloads.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_STORED_BLOCK_BYTES = 65535
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13
_BUFFER_BYTES = 2**22

# WARC headers that are also exposed as top-level columns.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _encode_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    return zlib.compress(
        _encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_page_member(page: Mapping, output_dir: str, warc_date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    warc_headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(output_dir, page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original_id is None:
        return _build_gzip_member(warc_headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(output_dir, original_id, digest),
    }
    return _build_gzip_member(warc_headers | revisit_headers, http_headers)


def _write_partition(
    batches: Iterable[pa.RecordBatch], output_dir: str, warc_date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file, then rename it, so a retried task overwrites its earlier output."""
    pages = (
        page
        for batch in batches
        for offset in range(0, len(batch), 64)
        for page in batch[offset : offset + 64].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    (fs, root), file_name = (
        _resolve_filesystem(output_dir),
        f"part-{TaskContext.get().partitionId():06}.warc.gz",
    )
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    page_count = 0
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(output_dir, file_name),
        "WARC-Date": warc_date,
    }
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        file.write(
            _build_gzip_member(
                {**warcinfo_headers, "Content-Type": "application/warc-fields"},
                b"software: airledger\r\n",
            )
        )
        for page_count, page in enumerate(chain([first_page], pages), start=1):
            file.write(_build_page_member(page, output_dir, warc_date))
    fs.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"pages": [page_count]})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the number of pages written.

    ``output_dir`` must not already contain archives. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest ID is written as a response and the rest as revisits, which store only
    the payload's length and digest. Rows tied on the lowest ID are all responses, and a row with a null ID can
    only be a revisit of a row with a non-null ID. IDs are written to the ``Page-ID`` header.
    Null HTML is written as empty, a null URL is omitted, and spaces and control characters in URLs are percent-encoded.
    """
    spark = pages.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    if files.glob_paths(spark, f"{files.escape_glob(output_dir)}/*.warc.gz"):
        raise ValidationError(f"{output_dir} already holds archives")
    files.make_dirs(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    hashed_pages = pages.selectExpr(
        "cast(page_id AS long)",
        "make_valid_utf8(url) AS url",
        "cast(coalesce(html, '') AS binary) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    originals = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = originals.agg(
        F.min("page_id").alias("first"), count("*").alias("copies")
    ).where("copies > 1")
    records = join_by_size(hashed_pages, originals, ["digest"], "left")
    records = records.selectExpr(
        "page_id", "url", "payload", "nullif(first, page_id) AS original"
    )
    page_counts = records.mapInArrow(
        lambda batches: _write_partition(batches, output_dir, warc_date), "pages long"
    )
    return page_counts.agg(F.sum("pages")).collect()[0][0] or 0


class _Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the headers after the first line, lowercasing names and unfolding lines. Duplicates keep the last value."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_record_at(file: BinaryIO, offset: int) -> _Record | None:
    """Read the record at ``offset``. Return None unless a valid gzip member with exactly one record starts there."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not b"WARC/".startswith(content[:5]):
            return None
    header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        return None
    return _Record(
        headers, body[: int(length)], file.tell() - len(decompressor.unused_data)
    )


def _is_record_boundary(file: BinaryIO, offset: int, size: int) -> bool:
    """Return whether contiguous records run from ``offset`` to EOF or for longer than one stored deflate block.

    One valid record is not enough, because a nested archive can appear verbatim inside a gzip member. Deflate
    inserts a header between stored blocks, so nested records cannot be contiguous for longer than one block.
    """
    lookahead_end = min(size, offset + _STORED_BLOCK_BYTES + 1)
    while offset < lookahead_end:
        if (record := _read_record_at(file, offset)) is None:
            return False
        offset = record.end
    return True


def _candidates(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _read_records_in_range(
    path: str, start: int, end: int, size: int
) -> Iterator[dict]:
    """Yield records that start in a byte range. Also validate their end boundary, which the next range relies on."""
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
        boundaries = (
            offset
            for offset in _candidates(file, start, end)
            if _is_record_boundary(file, offset, size)
        )
        if (offset := next(boundaries, None) if start else 0) is None:
            return
        while offset < end and (record := _read_record_at(file, offset)):
            headers, http_headers, payload = record.headers, b"", record.block
            if headers.get("content-type", "").startswith("application/http"):
                http_headers, _, payload = payload.partition(_BLANK_LINE)
            values = (
                path,
                offset,
                *map(headers.get, _HEADER_COLUMNS.values()),
                headers,
                _parse_headers(http_headers),
                payload,
            )
            yield dict(zip(_RECORD_SCHEMA.names, values, strict=True))
            offset = record.end
        if not _is_record_boundary(file, offset, size):
            raise ValueError(f"{path} is damaged at or shortly after byte {offset}")


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_records_in_range(**byte_range):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 2**25
) -> DataFrame:
    """Read each record in the ``*.warc.gz`` files under ``input_dir`` exactly once, regardless of ``split_bytes``.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``headers`` and
    ``http_headers`` (keyed by lowercase name) and ``payload`` (the raw HTTP body, or the whole block if not HTTP).
    A corrupt or truncated file fails the read rather than silently dropping records.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    archives = (
        reader.load(files.escape_glob(input_dir))
        .where("length > 0")
        .selectExpr("path", "length AS size")
    )
    ranges = archives.selectExpr(
        "*", f"explode(sequence(0, size - 1, {split_bytes})) AS start"
    )
    ranges = ranges.withColumn("end", least(col("start") + split_bytes, "size"))
    partitioned_ranges = ranges.repartitionByRange(
        max(1, ranges.count()), "path", "start"
    )
    return partitioned_ranges.mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Replace ``columns`` in each revisit with the referenced record's values, or nulls if that record is missing.

    ``records`` is scanned three times, so persist it first. A broadcast or salted join handles skew from
    frequently revisited payloads.
    """
    is_revisit = col("record_type") == "revisit"
    referenced_ids = KeySet(
        records.where(is_revisit).selectExpr("refers_to AS record_id").distinct()
    )
    originals = referenced_ids.keep(records.where(~is_revisit)).dropDuplicates(
        ["record_id"]
    )
    originals = originals.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    nested_df = records.select(
        "refers_to", is_revisit.alias("is_revisit"), struct("*").alias("row")
    )
    row = col("row")
    for name in columns:
        row = row.withField(
            name,
            when(col("is_revisit"), col("original")[name]).otherwise(col("row")[name]),
        )
    return (
        join_by_size(nested_df, originals, ["refers_to"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )
