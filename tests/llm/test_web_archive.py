"""Tests for WARC round trips and deliberately corrupted files. All pages are synthetic."""

import gzip
import io
import random
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.support import (
    PAGES_SCHEMA,
    create_duckdb_with_tables,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, collect_tuples
from tillroll.llm import warc
from tillroll.llm.queries import archived_pages, equivalent_sql
from tillroll.llm.web_archive import list_archives, read_archives, write_archives

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\0\r\n\r\n"
LARGE_PAYLOAD = random.Random(1).randbytes(3_000_000).hex()


def test_sample_round_trips_with_correct_digests(spark, data_dir, sample):
    records = archived_pages(spark, data_dir)
    pages = sample("pages")
    assert_matches_sql(
        records.drop("payload_digest"),
        create_duckdb_with_tables(pages=pages),
        equivalent_sql("revisits"),
    )
    expected_digests = {
        page_id: b32encode(sha1(html.encode()).digest()).decode()
        for page_id, html in collect_tuples(pages, "page_id", "html")
    }
    assert (
        dict(collect_tuples(records, "page_id", "payload_digest")) == expected_digests
    )


def test_edge_case_pages_round_trip(spread, tmp_path):
    rows = [
        (-5, None, None),
        (0, "", ""),
        (1, "http://a.example/é x\r\nWARC-Type: y", WARC_LIKE_PAYLOAD),
        (2, "u", LARGE_PAYLOAD),
    ]
    rows += [
        (None, "u", "no id"),
        (2, "u", LARGE_PAYLOAD),
        (1, "u", "\n"),
        *((page_id, "u", WARC_LIKE_PAYLOAD) for page_id in range(10, 40)),
    ]
    pages = with_conflicting_columns(create_df(spread, PAGES_SCHEMA, rows))
    records = read_archives(
        write_archives(pages, str(tmp_path / "with space"), max_file_bytes=900)
    )
    payload_size = len(WARC_LIKE_PAYLOAD.encode())
    assert sorted(
        collect_tuples(
            records,
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload",
        )
    ) == [
        (-5, "about:blank", "response", None, 0, b""),
        (0, "about:blank", "revisit", -5, 0, b""),
        (
            1,
            "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20y",
            "response",
            None,
            payload_size,
            WARC_LIKE_PAYLOAD.encode(),
        ),
        (2, "u", "response", None, len(LARGE_PAYLOAD), LARGE_PAYLOAD.encode()),
        *((page_id, "u", "revisit", 1, payload_size, b"") for page_id in range(10, 40)),
    ]
    for path, offset in collect_tuples(records, "path", "offset"):
        assert gzip.decompress(
            Path(path.removeprefix("file:")).read_bytes()[offset:]
        ).startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_not_deduplicated_and_orphan_files_are_ignored(
    spark, tmp_path
):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")],
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    (tmp_path / "of-a-lost-task.warc.gz").write_bytes(warc.encode_record({}, b""))
    records = read_archives(list_archives(spark, str(tmp_path)))
    assert sorted(collect_tuples(records, "page_id", "refers_to")) == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        collect_tuples(
            read_archives(
                write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
            )
        )
        == []
    )


VALID_RECORD = warc.encode_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": warc.compute_digest(b"payload")},
    b"payload",
)


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new, 1))


@pytest.mark.parametrize("read_bytes", [1, 7, 2**16])
@pytest.mark.parametrize(
    "member, status",
    [
        (VALID_RECORD, "ok"),
        (
            make_modified_record(
                warc.compute_digest(b"payload").encode(),
                b"SHA-256:" + sha256(b"payload").hexdigest().encode(),
            ),
            "ok",
        ),
        (make_modified_record(b"Content-Length: 7", b"content-length:\r\n 7"), "ok"),
        (make_modified_record(b"payload", b"pAyload"), "bad_digest"),
        (
            make_modified_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "bad_digest",
        ),
        (make_modified_record(b"Length: 7", b"Length: 6"), "bad_length"),
        (make_modified_record(b"Length: 7", b"Length: 99999999999999"), "bad_length"),
        (make_modified_record(b"Length: 7", b"Length: -7"), "bad_length"),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "bad_length"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
        (VALID_RECORD[:-8] + bytes(4) + VALID_RECORD[-4:], "bad_gzip"),
        (b"stray bytes \x1f\x8b\x08\xff and more", "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corruption_and_resumes_at_next_record(
    member, status, read_bytes
):
    records = warc.read_records(
        io.BytesIO(VALID_RECORD + member + VALID_RECORD), read_bytes
    )
    assert [record[:2] for record in records] == [
        (0, "ok"),
        (len(VALID_RECORD), status),
        (len(VALID_RECORD + member), "ok"),
    ]


def test_reader_reports_truncation_at_any_offset():
    for size in range(1, len(VALID_RECORD)):
        assert [
            record.status
            for record in warc.read_records(
                io.BytesIO(VALID_RECORD + VALID_RECORD[:size])
            )
        ] == ["ok", "truncated"]


def test_reader_yields_records_lazily():
    stream = io.BytesIO(VALID_RECORD * 10_000)
    assert (
        next(warc.read_records(stream, read_bytes=512)).block == b"payload"
        and stream.tell() == 512
    )


def test_corrupt_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a b.warc.gz").write_bytes(
        VALID_RECORD + make_modified_record(b"payload", b"pAyload")
    )
    files = list_archives(spark, str(tmp_path))
    assert collect_tuples(read_archives(files, strict=False), "status", "page_id") == [
        ("ok", None),
        ("bad_digest", None),
    ]
    with pytest.raises(PythonException, match="bad_digest"):
        read_archives(files).collect()
