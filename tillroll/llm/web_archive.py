"""Write pages to WARC files and read them back, with the file I/O running on the executors."""

from collections.abc import Iterable
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, unhex

from tillroll.llm import warc
from tillroll.llm.batches import ddl_to_arrow_schema, to_record_batch, split_batches
from tillroll.llm.files import open_store
from tillroll.llm.tables import sanitise_utf8, deduplicate_by_key, text_or_empty
from tillroll.sources.location import Location
from tillroll.sources.scratch import materialize, stored_result

_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**22
_MANIFEST_SCHEMA = "path string, n_records long"
_RECORD_SCHEMA = """path string, offset long, status string, record_type string, record_id string, url string, page_id long,
    refers_to long, payload_digest string, payload_bytes long, payload binary"""


@stored_result
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to `folder`, and return each output file's `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records that refer to it. A manifest is also written for `list_archives`;
    the write fails if the folder already has one. Files from failed tasks are not in the manifest, so task retries
    do not introduce duplicates.

    A null `html` becomes an empty payload. A null or empty `url` is written as "about:blank", and whitespace and
    non-ASCII characters are percent-encoded. Rows with a null id are dropped, and the rest are deduplicated by id
    (see `deduplicate_by_key`). Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = deduplicate_by_key(
        pages.select(col("page_id").cast("long"), sanitise_utf8("url"), payload),
        "page_id",
        "payload",
    )
    target = Location(pages.sparkSession, folder)
    target.make_folder()
    uri = target.uri
    manifest_schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches):
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in split_batches(batches, "payload", _BATCH_BYTES)
        )
        members = (_encode_page(date=date, **row) for row in rows)
        for first_member in members:
            yield to_record_batch(
                [_write_file(uri, chain([first_member], members), max_file_bytes)],
                manifest_schema,
            )

    pages_with_refs = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    )
    pages_with_refs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{uri}/manifest"
    )
    return list_archives(pages.sparkSession, uri)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's `path` from the manifest in `folder`, falling back to a recursive `*.warc.gz` listing."""
    manifest = Location(spark, folder) / "manifest"
    if manifest.exists():
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest.uri)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_archives(files: DataFrame, strict: bool = True) -> DataFrame:
    """Read the WARC files in the `path` column into one row per record. Each file is streamed by a single task.

    Returns the record's `path`, `offset` and `status` (see `warc.Record`), its `record_type`, `record_id` and `url`,
    its `payload`, and the `payload_digest` and `payload_bytes` of the full payload, which revisit records omit.
    `page_id` and `refers_to` are populated for records written by `write_archives`. A corrupt record fails the job
    unless `strict` is False, in which case the error is reported in `status`.
    """
    schema = ddl_to_arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            store, path = open_store(uri)
            with store.open_input_file(path) as file:
                for record in warc.read_records(file):
                    if strict and record.status != warc.OK:
                        raise ValueError(
                            f"{uri} is damaged at byte {record.offset}: {record.status}"
                        )
                    rows.append((uri, *_record_to_row(record)))
                    buffered_bytes += len(record.block) + 1024
                    if buffered_bytes > _BATCH_BYTES:
                        yield to_record_batch(rows, schema)
                        rows, buffered_bytes = [], 0
        yield to_record_batch(rows, schema)

    paths = files.select("path").dropna()
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map the `page_id` of each duplicate payload to its canonical page (`refers_to`). Only digests are shuffled."""
    eligible = pages.filter(length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    canonical = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("copies")
    )
    duplicates = digests.join(
        materialize(canonical.filter(col("copies") > 1)), "digest"
    )
    return materialize(
        duplicates.filter(col("page_id") != col("refers_to")).select(
            "page_id", "refers_to"
        )
    )


def _encode_page(
    page_id: int, url: str, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": warc.compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to is None:
        return warc.encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{refers_to}>",
    }
    return warc.encode_record(headers | revisit_headers, http_header)


def _write_file(
    folder: str, members: Iterable[bytes], max_bytes: int
) -> tuple[str, int]:
    """Write gzip members to a temporary file until it reaches `max_bytes`, and rename it once it is complete."""
    (store, path), name, n_records = open_store(folder), uuid4().hex, 0
    with store.open_output_stream(
        f"{path}/_{name}.open", compression=None, buffer_size=2**20
    ) as file:
        for member in members:
            file.write(member)
            n_records += 1
            if file.tell() >= max_bytes:
                break
    store.move(f"{path}/_{name}.open", f"{path}/{name}.warc.gz")
    return f"{folder}/{name}.warc.gz", n_records


def _record_to_row(record: warc.Record) -> tuple:
    headers, (http_headers, payload) = record.headers, record.http_parts()
    record_type = headers.get("warc-type")
    record_id = headers.get("warc-record-id")
    return (
        record.offset,
        record.status,
        record_type,
        record_id,
        headers.get("warc-target-uri"),
        _parse_page_id(record_id),
        _parse_page_id(headers.get("warc-refers-to")),
        headers.get("warc-payload-digest"),
        (
            _parse_int(http_headers.get("content-length", ""))
            if record_type == "revisit"
            else len(payload)
        ),
        payload,
    )


def _parse_page_id(record_id: str | None) -> int | None:
    return _parse_int((record_id or "").partition(f"<{_PAGE_URN}")[2].removesuffix(">"))


def _parse_int(text: str) -> int | None:
    is_int64 = (
        len(text) <= 20
        and text.removeprefix("-").isdecimal()
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None
