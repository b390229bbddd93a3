import gzip
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from airledger.errors import ValidationError
from airledger.llm import queries, warc
from airledger.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, words
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

PAGES = [
    *((page_id, "http://a.example/", html) for page_id, html in EDGE_CASE_ROWS),
    *((page_id, None, "é" * 50) for page_id in (3, 2, 2, None)),
    *((page_id, "http://b.example/", "y" * 99) for page_id in (5, 6)),
    # Synthetic page that mimics WARC headers, record separators and gzip magic bytes.
    (
        7,
        "http://c.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08",
    ),
]


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).withColumn("digest", lit("mine"))


def make_gzip_member(payload, level=6):
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def read_payloads(spark, archive_dir, split_bytes):
    return [
        bytes(row.payload)
        for row in sorted(
            warc.read_archives(spark, str(archive_dir), split_bytes).collect()
        )
    ]


def assert_report_matches_sql(spark, data_dir):
    view_sql = f"CREATE OR REPLACE VIEW pages AS FROM '{data_dir}/pages.parquet'"
    expected = duckdb.sql(f"{view_sql}; {queries.ARCHIVED_PAGES_SQL}")
    assert_same_rows(
        collect_sorted_rows(queries.archived_pages(spark, str(data_dir))),
        expected.fetchall(),
    )


def test_report_matches_sql_on_sample_data(spark):
    assert_report_matches_sql(spark, get_sample_data_dir("sf0.001"))


@pytest.mark.parametrize("rows, broadcast", [(PAGES, True), (PAGES, False), ([], True)])
def test_report_matches_sql_on_edge_cases(spark, tmp_path, request, rows, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    pq.write_table(
        pa.table(make_pages_df(spark, rows).toArrow()), tmp_path / "pages.parquet"
    )
    assert_report_matches_sql(spark, tmp_path)


def test_pages_round_trip_and_archives_are_valid_gzip(spark, tmp_path):
    archive_dir = tmp_path / "a b%20"
    rows = [(n, f"http://x.example/{n}", words(n, 9 * n)) for n in range(60)] + PAGES[
        -1:
    ]
    assert warc.write_archives(
        make_pages_df(spark, rows).repartition(2), str(archive_dir)
    ) == len(rows)
    records_df = warc.read_archives(spark, str(archive_dir), 4001).filter(
        "record_type = 'response'"
    )
    assert_same_rows(
        collect_sorted_rows(
            records_df.selectExpr(
                "cast(headers['page-id'] AS long)", "url", "cast(payload AS string)"
            )
        ),
        [
            *rows[:-1],
            (7, "http://c.example/a%20b%0D%0AWARC-Type:%20revisit", rows[-1][2]),
        ],
    )
    assert [
        gzip.decompress(path.read_bytes())[:10] for path in archive_dir.iterdir()
    ] == [b"WARC/1.1\r\n"] * 2
    with pytest.raises(ValidationError):
        warc.write_archives(make_pages_df(spark, rows), str(archive_dir))


def test_revisit_records_omit_payload_and_resolve_from_response(spark, tmp_path):
    warc.write_archives(
        make_pages_df(
            spark, [(n, "http://a.example/", words(1, 50)) for n in range(3)]
        ),
        str(tmp_path),
    )
    records_df = warc.read_archives(spark, str(tmp_path)).filter("url IS NOT NULL")
    assert collect_sorted_rows(records_df.select("payload")) == [
        (b"",),
        (b"",),
        (words(1, 50).encode(),),
    ]
    assert (
        collect_sorted_rows(warc.resolve_revisits(records_df).select("payload"))
        == [(words(1, 50).encode(),)] * 3
    )
    assert (
        collect_sorted_rows(
            warc.resolve_revisits(records_df.filter("record_type = 'revisit'")).select(
                "payload"
            )
        )
        == [(None,)] * 2
    )


def test_records_are_read_exactly_once_for_any_split_offset(tmp_path):
    payloads = [b"", b"\x1f\x8b\x08" * 9, make_gzip_member(b"guest"), b"last"]
    path = tmp_path / "a.warc.gz"
    size = path.write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    for offset in range(1, size):
        splits = (
            warc._read_records_in_range(str(path), start, end, size)
            for start, end in ((0, offset), (offset, size))
        )
        assert [record["payload"] for split in splits for record in split] == payloads


def test_nested_archive_is_read_as_single_record(spark, tmp_path):
    nested_archive = b"".join(
        make_gzip_member(random.Random(seed).randbytes(900)) for seed in range(200)
    )
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"first")
        + make_gzip_member(nested_archive, level=0)
        + make_gzip_member(b"last")
    )
    (tmp_path / "empty.warc.gz").touch()
    assert read_payloads(spark, tmp_path, 20_000) == [b"first", nested_archive, b"last"]
    assert (
        warc.read_archives(spark, str(tmp_path)).first().headers["note"]
        == "folded line"
    )


@pytest.mark.parametrize("damaged_at", [0, 30_010, 70_000, -3])
def test_read_raises_on_corrupt_archive(spark, tmp_path, damaged_at):
    # Corrupt the archive by inverting one byte.
    content = bytearray(
        b"".join(
            make_gzip_member(random.Random(seed).randbytes(900)) for seed in range(100)
        )
    )
    content[damaged_at] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_payloads(spark, tmp_path, 30_000)
