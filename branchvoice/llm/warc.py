"""Read and write WARC archives, deduplicating repeated payloads with revisit records.

Only headers are shuffled by payload digest, and they are pre-aggregated, so large or frequent
payloads do not cause skew.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from branchvoice.llm import raw_files, warc_format
from branchvoice.llm.batches import Batches
from branchvoice.llm.documents import materialize_and_free_shuffle
from branchvoice.llm.warc_format import CorruptArchiveError, escape_header_uri
from branchvoice.operators.joins import salted_join
from branchvoice.session import materialize
from branchvoice.sources import files

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_GZIP_LEVEL = 4
_BATCH_BYTES = 2**23
_DATE_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "capture_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_CONTENT_COLUMNS = ["http_head", "payload"]


def _capture_sort_key() -> Column:
    return struct(
        isnull("capture_id").alias("nameless"), "capture_id", "date", "record_id"
    )


def _with_record_metadata(captures: DataFrame) -> DataFrame:
    """Fill in defaults and add the payload digest and a deterministic record ID."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            (col(name) if name in captures.columns else lit(None))
            .cast(data_type)
            .alias(name)
        )

    date = column_or_null("date", "string")
    normalized = captures.select(
        col("capture_id").cast("long"),
        col("url").cast("string"),
        when(date.rlike(_DATE_PATTERN), date).otherwise(UNKNOWN_DATE).alias("date"),
        column_or_null("http_head", "binary"),
        coalesce(col("payload").cast("binary"), lit(b"")).alias("payload"),
    )
    with_digest = normalized.withColumn("digest", sha2("payload", 256))
    fields_json = to_json(struct("capture_id", "url", "date", "http_head", "digest"))
    return with_digest.withColumn("record_id", substring(sha2(fields_json, 256), 1, 32))


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write captures as `.warc.gz` files into a new folder, and return their `path` and `length`.

    Each capture has `capture_id`, `url` and `payload`, and optionally a WARC-formatted `date` and
    its `http_head`. Among identical payloads of at least `min_revisit_bytes`, the capture with the
    smallest ID (nulls last, ties broken by earliest date) is written as a response and the rest as
    revisits. All WARC headers are regenerated, and the records are deterministic.

    A null payload is treated as empty, a null URL becomes about:blank, and a missing or malformed
    date becomes `UNKNOWN_DATE`. Identical rows are deduplicated. Other columns are ignored, and
    empty input produces no archives. `_SUCCESS` marks the folder as complete.
    """
    spark = captures.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    with_metadata = _with_record_metadata(captures)
    dedup_candidates = with_metadata.where(octet_length("payload") >= min_revisit_bytes)
    headers = materialize_and_free_shuffle(dedup_candidates.drop(*_CONTENT_COLUMNS))
    original = min_by(struct("record_id", "url", "date"), _capture_sort_key()).alias(
        "original"
    )
    originals = headers.groupBy("digest").agg(original, count("*").alias("captures"))
    revisits = materialize_and_free_shuffle(
        salted_join(headers, originals.where("captures > 1"), ["digest"], "inner")
        .where("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )
    records = with_metadata.dropDuplicates(["record_id"]).join(
        revisits, "record_id", "left"
    )
    write_partition = partial(
        _write_partition,
        folder=files.qualify_path(spark, folder),
        most_bytes=archive_bytes,
    )
    sorted_records = records.sortWithinPartitions("record_id")
    written_files = materialize(
        sorted_records.mapInArrow(write_partition, "path string, length long")
    )
    files.create_text_atomically(spark, f"{folder}/_SUCCESS", "")
    return written_files


def _format_urn(record_id: str) -> str:
    return f"<urn:uuid:{uuid.UUID(record_id, version=5)}>"


def _serialize_record(capture: dict) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    http_head = capture["http_head"] or (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    block = http_head if original else http_head + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(capture["record_id"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": escape_header_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Capture-ID": capture["capture_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(original["record_id"]),
            "WARC-Refers-To-Target-URI": escape_header_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    return warc_format.build_gzipped_record(headers, block, _GZIP_LEVEL)


def _write_partition(
    batches: Batches, folder: str, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a temp file, then rename it by first record ID so retries are idempotent."""
    fs, output_dir = raw_files.resolve_filesystem(folder)
    captures = (row for batch in batches for row in batch.to_pylist())
    for first_capture in captures:
        filename = f"{first_capture['record_id']}.warc.gz"
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        fs.create_dir(output_dir)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            bytes_written = 0
            for capture in chain([first_capture], captures):
                bytes_written += archive.write(_serialize_record(capture))
                if bytes_written >= most_bytes:
                    break
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "length": [bytes_written]}
        )


def read_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """Read response and revisit records from the plain or gzipped WARC files listed in `path`.

    Returns path, record_type, record_id, capture_id, url, date, the `declared_digest` from the
    header and, for responses, the SHA-256 `payload_digest` and `payload_bytes` of the actual payload.
    `with_content` adds http_head and payload. Each file is streamed by one task; a corrupt file
    raises an error that includes its path. Null paths are skipped, and duplicate paths are read once.
    """
    paths = materialize(archives.select("path").where("path IS NOT NULL").distinct())
    fields = [
        field
        for field in _RECORD_SCHEMA
        if with_content or field.name not in _CONTENT_COLUMNS
    ]
    schema = pa.schema(fields)
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return partitioned_paths.mapInArrow(
        partial(_read_partition, schema=schema), from_arrow_schema(schema)
    )


def _read_partition(batches: Batches, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for headers, block in _read_file_records(path):
            if headers.get("warc-type") in ("response", "revisit"):
                buffered_rows.append(_record_to_row(headers, block) | {"path": path})
                buffered_bytes += len(block) + sum(map(len, headers.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _read_file_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    fs, fs_path = raw_files.resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 2**20
    ) as file:
        is_gzipped = file.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from warc_format.read_records(
                gzip.GzipFile(fileobj=file) if is_gzipped else file
            )
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head, payload = warc_format.split_http(block) if is_http else (None, block)
    row = {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "capture_id": int(headers["capture-id"]) if "capture-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "declared_digest": headers.get("warc-payload-digest", "").lower() or None,
        "http_head": http_head,
    }
    if row["record_type"] == "response":
        digest = hashlib.sha256(payload).hexdigest()
        row |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    return row


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload columns of each revisit from `read_archives` using its original response.

    The original is the first response, across all archives, with the same declared digest. Its
    capture and record IDs are added as `refers_to` and `refers_to_record`. Both are null for
    responses and for unmatched revisits, whose payload columns also stay null. The resolved records
    can be passed back to `write_archives` as captures to be deduplicated again.
    """
    records = materialize_and_free_shuffle(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    revisit_digests = revisits.select("declared_digest").distinct()
    reference_cols = [
        col("capture_id").alias("refers_to"),
        col("record_id").alias("refers_to_record"),
    ]
    originals = (
        responses.groupBy("declared_digest")
        .agg(
            min_by(struct(*payload_cols, *reference_cols), _capture_sort_key()).alias(
                "original"
            )
        )
        .join(revisit_digests, "declared_digest")
        .select("declared_digest", "original.*")
    )
    resolved = salted_join(revisits, originals, ["declared_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
