import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from branchvoice.llm.raw_files import list_files
from branchvoice.llm.warc import read_archives, resolve_revisits, write_archives
from tests.helpers import assert_rows, rows_of
from tests.llm.helpers import with_clashing_columns

PAGE = "<p>é</p>" * 20
# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n" * 3
)


def make_captures(spark, rows):
    return spark.createDataFrame(rows, "capture_id long, url string, payload string")


def make_legacy_record(
    record_type: str, record_number: int, block: bytes, digest: str = ""
) -> bytes:
    """Build a synthetic WARC/1.0 record with a folded (multiline) header."""
    headers = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_number}>\r\n"
        f"WARC-Date: 2020-01-0{record_number}T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.com/{record_number}\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def read_warc_contents(folder: Path) -> dict[str, bytes]:
    return {
        path.name: gzip.decompress(path.read_bytes())
        for path in folder.glob("*.warc.gz")
    }


def test_edge_case_captures_round_trip(spark, as_if_huge, tmp_path):
    cases = [
        *((n, PAGE, 10 if n > 10 else None) for n in range(10, 70)),
        (None, PAGE, 10),
        (1, None, None),
        (2, "", None),
        (3, "x" * 99, None),
        (4, "x" * 99, None),
        (6, "é" * 50, 5),
        (5, "é" * 50, None),
        (7, WARC_LIKE_PAYLOAD, None),
        (7, "long " * 2_000_000, None),
        (8, WARC_LIKE_PAYLOAD, 7),
    ]
    urls = [
        None,
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.com/ü",
    ]
    rows = [(case[0], urls[i % 3], case[1]) for i, case in enumerate(cases)]
    captures_df = with_clashing_columns(make_captures(spark, rows + rows[:2]))
    archives_df = write_archives(captures_df, str(tmp_path / "out"), archive_bytes=3000)
    assert archives_df.count() > 4
    records_df = resolve_revisits(read_archives(archives_df))

    def build_expected_row(capture_id, text, refers_to):
        payload = (text or "").encode()
        record_type = "response" if refers_to is None else "revisit"
        digest = hashlib.sha256(payload).hexdigest()
        return capture_id, record_type, refers_to, payload, len(payload), digest

    columns = [
        "capture_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ]
    assert_rows(
        records_df.select(columns), [build_expected_row(*case) for case in cases]
    )
    assert (
        b"".join(read_warc_contents(tmp_path / "out").values()).count(PAGE.encode())
        == 1
    )


def test_revisit_references_response_and_output_is_deterministic(spark, tmp_path):
    captures_df = make_captures(
        spark, [(2, "http://example.com/b", PAGE), (1, "http://example.com/a", PAGE)]
    )
    for name in "first", "second":
        write_archives(captures_df, str(tmp_path / name))
    assert read_warc_contents(tmp_path / "first") == read_warc_contents(
        tmp_path / "second"
    )
    text = b"".join(read_warc_contents(tmp_path / "first").values()).decode()
    response_id = re.search(
        r"WARC-Type: response\r\nWARC-Record-ID: (<urn:uuid:.{36}>)", text
    )[1]
    assert f"WARC-Refers-To: {response_id}\r\n" in text
    assert "WARC-Refers-To-Target-URI: http://example.com/a\r\n" in text
    with pytest.raises(FileExistsError):
        write_archives(captures_df, str(tmp_path / "first"))


def test_resolves_and_deduplicates_external_archives(spark, tmp_path):
    http_head = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
    body = PAGE.encode()
    (tmp_path / "in").mkdir()
    uncompressed_records = make_legacy_record("warcinfo", 1, b"") + make_legacy_record(
        "response", 2, http_head + body, "sha1:AA"
    )
    (tmp_path / "in/a.warc").write_bytes(
        uncompressed_records + make_legacy_record("response", 3, http_head + body)
    )
    revisits = [
        make_legacy_record("revisit", n, http_head, digest)
        for n, digest in [(4, "sha1:AA"), (5, "sha1:B"), (6, "")]
    ]
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, revisits)))

    resolved_df = resolve_revisits(
        read_archives(list_files(spark, str(tmp_path / "in")))
    )
    revisits_df = resolved_df.filter("record_type = 'revisit'").select(
        "record_id", "refers_to_record", "payload"
    )
    unresolved_rows = [("<urn:x:5>", None, None), ("<urn:x:6>", None, None)]
    assert_rows(revisits_df, [("<urn:x:4>", "<urn:x:2>", body), *unresolved_rows])

    rewritten_df = write_archives(
        resolved_df.filter("payload IS NOT NULL"), str(tmp_path / "out")
    )
    assert rows_of(read_archives(rewritten_df), "date", "record_type", "http_head") == [
        (f"2020-01-0{n}T00:00:00Z", "response" if n == 2 else "revisit", http_head)
        for n in (2, 3, 4)
    ]


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(
        make_legacy_record("response", 1, b"x" * 100)[:-50]
    )
    with pytest.raises(
        PythonException, match="short.warc: The last record is cut short"
    ):
        read_archives(list_files(spark, str(tmp_path))).collect()


def test_empty_table(spark, tmp_path):
    archives_df = write_archives(make_captures(spark, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(archives_df)).isEmpty()
