"""Write pages to WARC archives, deduplicate their payloads, and resolve the revisit records that replace duplicates.

Only headers are shuffled. Payloads stream from file to file within a task, one archive at a time, through any file
system that all executors can access with PyArrow: a mounted directory, HDFS, S3, GCS or Azure.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourbook.folders import get_hadoop_fs_and_path
from hourbook.llm.warc_format import (
    SUFFIX,
    Record,
    decode_records,
    encode_record,
    new_archive,
    open_archive,
    record_id,
    read_records_at,
    sha1_base32,
    encode_target_uri,
)
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise

RESPONSE, REVISIT = "response", "revisit"

_HEADER_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, page_id long, url string, "
    "date string, refers_to_record string, payload_digest string, payload_bytes long"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
# The profile URI that the WARC standard defines for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**23


def _utc_timestamp() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _create_empty_dir(spark: SparkSession, directory: str) -> str:
    """Create a directory and return its fully qualified URI for executors. Raise if it already contains files."""
    file_system, path = get_hadoop_fs_and_path(spark, directory)
    if file_system.exists(path) and file_system.listFiles(path, True).hasNext():
        raise FileExistsError(f"{directory} is not empty.")
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _encode_response(page: dict, warc_record_id: str, date: str) -> bytes:
    payload = page["payload"] or b""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    return encode_record(fields, header.encode() + payload)


def write_archives(pages: DataFrame, output_dir: str, date: str | None = None) -> None:
    """Write a response record for each row (`page_id`, `url`, `html`) to a new directory, one archive per partition.

    The payload is the full `html` in UTF-8, or empty if it is null. A null URL becomes `about:blank` and a null id is
    omitted. Duplicate rows each get a record, other columns are ignored, and empty input gives an empty directory.
    `date` is the capture timestamp as `YYYY-MM-DDThh:mm:ssZ` and defaults to the current time.
    """
    output_dir, date = (
        _create_empty_dir(pages.sparkSession, output_dir),
        date or _utc_timestamp(),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            archive = f"{output_dir}/part-{TaskContext.get().partitionId():06d}{SUFFIX}"
            with new_archive(archive, date) as stream:
                for index, page in enumerate(chain([first_row], rows)):
                    stream.write(
                        _encode_response(page, record_id(archive, index), date)
                    )
            yield pa.record_batch({"archive": [archive]})

    payloads = pages.select(
        "page_id", "url", col("html").cast("binary").alias("payload")
    )
    payloads.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()


def _record_to_row(archive: str, record: Record) -> dict:
    """Convert a record to a row. A response's digest and size are computed from its payload, not read from headers."""
    fields = record.fields
    payload = record.split_http()[1]
    is_response = fields.get("warc-type") == RESPONSE
    header_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return {
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": sha1_base32(payload) if is_response else header_digest,
        "payload_bytes": len(payload) if is_response else None,
        "payload": payload if is_response else None,
    }


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = False
) -> DataFrame:
    """Read `.warc.gz` files into one row per record, with its location, header fields and optionally its `payload`.

    Files are listed recursively under `input_dir`, which may be a glob pattern matching several crawls.
    """
    schema = StructType.fromDDL(
        _HEADER_SCHEMA + (", payload binary" if with_payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            with open_archive(archive) as stream:
                for record in decode_records(stream):
                    rows.append(_record_to_row(archive, record))
                    buffered_bytes += record.length + len(record.block)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Spark lists the files and partitions them by size. The content column is pruned, so it does not load them.
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("archive")).mapInArrow(
        read_partition, schema
    )


def _with_original(headers: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add `original`: the response with the same payload digest and the largest (`page_id`, `archive`, `offset`)."""
    original = struct(
        "page_id", "archive", "offset", "record_id", "url", "date", "payload_bytes"
    )
    responses = headers.where(
        (col("record_type") == RESPONSE) & (col("payload_bytes") >= min_payload_bytes)
    )
    originals = responses.groupBy("payload_digest").agg(
        F.max(original).alias("original")
    )
    return look_up(headers.drop("original"), originals, "payload_digest")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Join each revisit record from `read_archives` to the response that stores its payload.

    Returns the responses and revisits. A revisit gets the `payload_bytes` of that response, its page id as `refers_to`,
    and its location as `payload_archive` and `payload_offset`; all are null if the response is missing from the input.
    """
    captures = materialise(headers.where(col("record_type").isin(RESPONSE, REVISIT)))
    is_revisit = col("record_type") == REVISIT

    def resolve_column(name: str):
        return when(is_revisit, col("original")[name]).otherwise(col(name))

    resolved_columns = {
        "payload_bytes": resolve_column("payload_bytes"),
        "payload_archive": resolve_column("archive"),
        "payload_offset": resolve_column("offset"),
        "refers_to": when(is_revisit, col("original.page_id")),
    }
    return _with_original(captures).withColumns(resolved_columns).drop("original")


def _read_payloads(locations: list[dict]) -> Iterator[bytes | None]:
    for archive, archive_locations in groupby(locations, itemgetter("payload_archive")):
        offsets = [location["payload_offset"] for location in archive_locations]
        if archive is None:
            yield from [None] * len(offsets)
        else:
            yield from (
                record.split_http()[1] for record in read_records_at(archive, offsets)
            )


def restore_payloads(df: DataFrame) -> DataFrame:
    """Add or replace `payload` in the output of `resolve_revisits`, reading it from the archive that stores it.

    Each task fetches its own rows' payloads in file order, so payloads are not shuffled and heavily duplicated ones do
    not cause skew. A revisit whose response is missing gets null. All rows are preserved.
    """

    @arrow_udf("binary")
    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for locations in batches:
            payloads, buffered_bytes = [], 0
            for payload in _read_payloads(locations.to_pylist()):
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.array(payloads, pa.binary())
                    payloads, buffered_bytes = [], 0
                payloads.append(payload)
                buffered_bytes += len(payload or b"")
            yield pa.array(payloads, pa.binary())

    location_cols = ["payload_archive", "payload_offset"]
    return (
        df.drop("payload")
        .sortWithinPartitions(location_cols)
        .withColumn("payload", fetch(struct(location_cols)))
    )


def _encode_revisit(capture: Record, payload_digest: str, original: dict) -> bytes:
    """Encode a capture as a revisit record with no payload, preserving its id so that references to it stay valid."""
    fields = {
        "WARC-Type": REVISIT,
        **{
            name: capture.fields.get(name.lower())
            for name in (
                "WARC-Record-ID",
                "WARC-Date",
                "WARC-Target-URI",
                "WARC-Page-ID",
                "WARC-IP-Address",
            )
        },
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": capture.fields.get("content-type"),
    }
    return encode_record(fields, capture.split_http()[0])


def _copy_bytes(
    source: BinaryIO, target: BinaryIO, n_bytes: float = float("inf")
) -> None:
    while n_bytes and (chunk := source.read(min(n_bytes, _BATCH_BYTES))):
        target.write(chunk)
        n_bytes -= len(chunk)


def _output_archive_name(archive: str) -> str:
    """Prefix the archive's file name with a hash of its directory, since different crawls reuse the same names."""
    directory, _, name = archive.rpartition("/")
    return f"{sha1_base32(directory.encode())[:16].lower()}-{name}"


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> None:
    """Copy the archives of one or more crawls from `source` to the new directory `target`, deduplicating payloads.

    Among responses sharing a payload of at least `min_payload_bytes`, the one with the largest page id is kept (nulls
    sort lowest; ties go to the last record). The others become revisit records with new headers that refer to it, and
    existing revisits of that payload are updated to refer to it. All other records are copied without decompression,
    after a new `warcinfo` record. Work per task is bounded by one archive, regardless of how often a payload occurs. A
    source without archives gives an empty directory.
    """
    target, date = _create_empty_dir(spark, target), _utc_timestamp()
    headers = materialise(read_archives(spark, source))
    is_duplicate = (col("archive") != col("original.archive")) | (
        col("offset") != col("original.offset")
    )
    captures = headers.where(col("record_type").isin(RESPONSE, REVISIT))
    duplicates = _with_original(captures, min_payload_bytes).where(is_duplicate)
    # Add a placeholder row with a null offset for each archive, so that archives without duplicates are copied too.
    edits = duplicates.select(
        "archive", "offset", "length", "payload_digest", "original"
    ).unionByName(
        headers.where(col("offset") == 0).select("archive"), allowMissingColumns=True
    )

    def rewrite(edits: pa.Table) -> pa.Table:
        archive, position = edits["archive"][0].as_py(), 0
        with open_archive(archive) as reader, new_archive(
            f"{target}/{_output_archive_name(archive)}", date
        ) as writer:
            sorted_edits = edits.filter(edits["offset"].is_valid()).sort_by("offset")
            for edit in (
                edit
                for batch in sorted_edits.to_batches(1000)
                for edit in batch.to_pylist()
            ):
                _copy_bytes(reader, writer, edit["offset"] - position)
                (capture,) = decode_records(io.BytesIO(reader.read(edit["length"])))
                writer.write(
                    _encode_revisit(capture, edit["payload_digest"], edit["original"])
                )
                position = edit["offset"] + edit["length"]
            _copy_bytes(reader, writer)
        return pa.table({"archive": [archive]})

    # A few edit rows can mean heavy I/O, so set the partition count to the archive count to prevent AQE coalescing.
    n_archives = max(1, headers.where(col("offset") == 0).count())
    rewritten = (
        edits.repartition(n_archives, "archive")
        .groupBy("archive")
        .applyInArrow(rewrite, "archive string")
    )
    rewritten.write.format("noop").mode("append").save()
