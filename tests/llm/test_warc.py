"""Test that WARC archives preserve every page, deduplicate payloads and are readable with standard gzip."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest

from hourbook.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    restore_payloads,
    write_archives,
)
from hourbook.llm.warc_format import decode_records, encode_record
from tests.llm.made_up import table
from tests.support import lines

PAGE_SCHEMA = "page_id long, url string, html string, payload int, archive int"

# Synthetic pages, including a URL and a payload that attempt WARC header injection.
LONG_HTML = "".join(f"<p>{n} é</p>" for n in range(300_000))
ROWS = [
    (1, "http://a.test/1", "<p>same</p>"),
    (9, "http://a.test/9 é", "<p>same</p>"),
    (None, "http://a.test/none", "<p>same</p>"),
    (2, None, None),
    (3, "http://a.test/\r\nWARC-Type: revisit", ""),
    (4, "http://a.test/4", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://a.test/5", LONG_HTML),
    (6, "http://a.test/6", LONG_HTML),
    (7, "http://a.test/7", "twice"),
    (7, "http://a.test/7", "twice"),
]


@pytest.fixture(scope="module")
def captured(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with space")
    write_archives(
        table(spark, PAGE_SCHEMA, ROWS), archive_dir, date="2024-05-06T07:08:09Z"
    )
    return archive_dir


def reference_read_warc(archive_dir: Path) -> list[tuple[dict, bytes]]:
    records = []
    for file in archive_dir.glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def test_payload_round_trip(spark, captured):
    responses = (
        read_archives(spark, captured, with_payloads=True)
        .filter("record_type = 'response'")
        .collect()
    )
    assert Counter(
        (row.page_id, bytes(row.payload).decode()) for row in responses
    ) == Counter((page_id, html or "") for page_id, _, html in ROWS)


def test_duplicates_become_revisits_of_highest_page_id(spark, captured, tmp_path):
    deduplicate_archives(spark, captured, str(tmp_path))
    resolved = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert lines(resolved, "page_id", "record_type", "refers_to", "payload_bytes") == [
        "- | revisit | 9 | 11",
        "1 | revisit | 9 | 11",
        "2 | revisit | 3 | 0",
        "3 | response | - | 0",
        "4 | response | - | 35",
        f"5 | revisit | 6 | {len(LONG_HTML.encode())}",
        f"6 | response | - | {len(LONG_HTML.encode())}",
        "7 | response | - | 5",
        "7 | revisit | 7 | 5",
        "9 | response | - | 11",
    ]

    restored = restore_payloads(resolved).select("page_id", "payload").collect()
    assert Counter(
        (page_id, bytes(payload).decode()) for page_id, payload in restored
    ) == Counter((page_id, html or "") for page_id, _, html in ROWS)

    records = reference_read_warc(tmp_path)
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(records)
    for headers, block in records:
        assert (
            headers["WARC-Block-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        )
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert (
                original["WARC-Type"] == "response"
                and block.index(b"\r\n\r\n") == len(block) - 4
            )
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]


def test_payloads_below_min_size_are_skipped_and_can_be_deduplicated_later(
    spark, captured, tmp_path
):
    def get_revisit_page_ids(archive_dir: Path) -> list[str]:
        return lines(
            read_archives(spark, str(archive_dir)).filter("record_type = 'revisit'"),
            "page_id",
        )

    deduplicate_archives(spark, captured, str(tmp_path / "first"), min_payload_bytes=11)
    assert get_revisit_page_ids(tmp_path / "first") == ["-", "1", "5"]
    deduplicate_archives(spark, str(tmp_path / "first"), str(tmp_path / "second"))
    assert get_revisit_page_ids(tmp_path / "second") == ["-", "1", "2", "5", "7"]
    orphaned_revisits = resolve_revisits(
        read_archives(spark, str(tmp_path / "second")).filter("page_id = 5")
    )
    assert lines(orphaned_revisits, "record_type", "refers_to", "payload_bytes") == [
        "revisit | - | -"
    ]
    assert [row.payload for row in restore_payloads(orphaned_revisits).collect()] == [
        None
    ]


@pytest.mark.parametrize("source", ["crawls", "crawls/week-*"])
def test_preserves_all_pages_when_archive_names_collide_across_crawls(
    spark, tmp_path, source
):
    for week in (1, 2):
        pages = [
            (week, "http://a.test/home", "unchanged"),
            (10 + week, "http://a.test/news", f"week {week}"),
        ]
        write_archives(
            table(spark, PAGE_SCHEMA, pages).coalesce(1),
            str(tmp_path / f"crawls/week-{week}"),
        )
    deduplicate_archives(spark, str(tmp_path / source), str(tmp_path / "merged"))
    restored = restore_payloads(
        resolve_revisits(read_archives(spark, str(tmp_path / "merged")))
    )
    assert sorted(
        (row.page_id, row.refers_to, bytes(row.payload)) for row in restored.collect()
    ) == [
        (1, 2, b"unchanged"),
        (2, None, b"unchanged"),
        (11, None, b"week 1"),
        (12, None, b"week 2"),
    ]


def test_handles_empty_input_and_rejects_existing_output(spark, captured, tmp_path):
    write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path / "empty"))
    deduplicate_archives(spark, str(tmp_path / "empty"), str(tmp_path / "copy"))
    assert (
        restore_payloads(
            resolve_revisits(read_archives(spark, str(tmp_path / "copy")))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGE_SCHEMA, []), captured)


def test_rejects_corrupt_archives():
    member = encode_record({"WARC-Type": "resource"}, b"made up")
    with pytest.raises(ValueError, match="ends inside"):
        list(decode_records(io.BytesIO(member + member[:-3])))
    with pytest.raises(ValueError, match="exactly one"):
        list(decode_records(io.BytesIO(gzip.compress(gzip.decompress(member) * 2))))
