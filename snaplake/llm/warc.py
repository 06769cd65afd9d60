"""Read and write web archives (WARC), including revisit and segmented records.

A large record is stored as a first segment plus continuation records, which may be in any file.
The reader groups segments by origin id, sorts them by segment number, verifies the total length,
and decodes the HTTP response's chunked transfer encoding. Only segments are shuffled; all other
records are decoded within their input partition.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snaplake.functions.columns import named
from snaplake.llm.frames import sieved, join_results
from snaplake.llm.warc_format import (
    END_OF_MEMBER,
    MalformedRecordError,
    Record,
    decode_http_response,
    serialize_record,
    compress_record,
    build_http_response,
    parse_int_field,
    payload_digest,
    iter_records,
    verify_digest,
)
from snaplake.operators.skew import explode_sequence, lookup_join
from snaplake.sources.files import set_file_extension, staged, staging

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 2**22
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_SERIALIZED_RECORD_SCHEMA = pa.schema({"record": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "fields": _HEADER_FIELDS_TYPE,
        "segments": pa.int32(),
        "status": pa.int32(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# For a segment, ``origin`` holds the origin record's id and ``payload`` holds the raw block.
_SEGMENTED_RECORD_SCHEMA = _RECORD_SCHEMA.append(pa.field("origin", pa.string()))
_FILE_EXTENSIONS = (".warc", ".gz")
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to ``.warc.gz`` files in the new directory ``path``.

    Each record is gzipped separately, as archive indexing and replay tools expect. The blocks in
    each file total at most ``file_bytes``. Duplicate payloads are detected by digest, and pages
    that are not revisits are written without a shuffle.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id (then URL) is written as a response and the rest as revisits of it. Blocks larger than
    ``segment_bytes`` are segmented. The id is stored in a ``Page-ID`` field, and unsafe characters
    in the id and URL are percent-encoded.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id is
    omitted. Duplicate rows produce identical records with the same record id. Pages are never
    truncated, other columns are ignored, and empty input produces an archive with no records.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = F.coalesce(named(html_col).cast("binary"), F.lit(b""))
    page = F.struct(named(id_col).alias("id"), named(url_col).alias("url"))
    rows = pages.select(page.alias("page"), payload.alias("payload"))
    content_hash = F.unhex(F.sha2("payload", 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        timestamp = f"{date:%Y-%m-%dT%H:%M:%SZ}"
        records = (
            (
                {"record": compress_record(record).removesuffix(END_OF_MEMBER)},
                len(record),
            )
            for row in _rows(batches)
            for record in _build_page_records(
                **row,
                date=timestamp,
                segment_bytes=segment_bytes,
                chunk_bytes=chunk_bytes,
            )
        )
        return _batch_rows(records, _SERIALIZED_RECORD_SCHEMA)

    with staging(pages.sparkSession) as stage:
        is_large = F.length("payload") >= min_revisit_bytes
        large_pages = stage(
            rows.where(is_large).select("page", content_hash.alias("content"))
        )
        hash_groups = large_pages.groupBy("content").agg(
            F.max("page").alias("original"), F.count("*").alias("n")
        )
        duplicates = lookup_join(
            large_pages, stage(hash_groups.where(F.col("n") > 1)), ["content"]
        )
        revisits = stage(
            duplicates.where(F.col("page") != F.col("original")).distinct()
        )

        # Include the page in the join key so that a common payload does not skew one task.
        revisit_candidates, non_revisits = sieved(rows, F.col("page"), revisits)
        with_originals = join_results(
            revisit_candidates,
            F.struct("page", content_hash.alias("content")),
            revisits.select(F.struct("page", "content").alias("key"), "original"),
            lambda result: {"original": result["original"]},
        )
        with_originals = with_originals.unionByName(
            non_revisits, allowMissingColumns=True
        )
        # The text writer emits string bytes verbatim, and its line separator completes each record.
        records = with_originals.mapInArrow(
            encode, from_arrow_schema(_SERIALIZED_RECORD_SCHEMA)
        )
        writer = records.select(F.col("record").cast("string")).write
        writer.option("maxRecordsPerFile", max(1, file_bytes // segment_bytes)).text(
            path, compression="none", lineSep=END_OF_MEMBER.decode()
        )
    set_file_extension(pages.sparkSession, path, ".warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    columns: Sequence[Column | str] = tuple(_RECORD_SCHEMA.names),
) -> DataFrame:
    """Read the ``.warc`` and ``.gz`` files under ``path``, returning one row per record.

    Segmented records are reassembled. ``fields`` holds all headers, keyed by lowercase name.
    ``payload`` is the decoded body for an HTTP response, null for a revisit, and the block for any
    other record. A record with missing or conflicting segments, a length or digest mismatch,
    malformed framing or a corrupt gzip member has an ``error`` and no payload; other records are
    unaffected. A record stored multiple times produces one row per copy; for segmented records,
    copies are counted by the first segment.

    Files of any size are streamed and decompressed once, and their contents are staged in shared
    storage. ``columns`` is the projection applied to each record before staging. Raises
    ``ValueError`` if a file has any other extension.
    """
    lines = _read_raw_lines(spark, path)
    parsed = lines.mapInArrow(
        _parse_records, from_arrow_schema(_SEGMENTED_RECORD_SCHEMA)
    )
    is_unsegmented = F.isnull("origin")
    block = F.col("payload").alias("block")
    segment = F.struct(F.map_entries("fields").alias("fields"), block, "error")
    parsed = staged(
        parsed.select(
            F.when(is_unsegmented, F.struct(*columns)).alias("record"),
            F.when(~is_unsegmented, segment).alias("part"),
            "origin",
            (F.col("fields")["warc-segment-number"].try_cast("long") == 1).alias(
                "is_first"
            ),
        )
    )
    # Deduplicate segments so a group is no larger than its record, however many copies are stored.
    by_origin = (
        parsed.where(~is_unsegmented)
        .groupBy("origin")
        .agg(
            F.array_sort(F.collect_set("part")).alias("parts"),
            F.count_if("is_first").alias("copies"),
        )
    )
    extra_copies = explode_sequence(by_origin, F.col("copies") - 1, "copy").drop("copy")
    reassembled = by_origin.union(extra_copies).mapInArrow(
        _reassemble_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    return (
        parsed.where(is_unsegmented)
        .select("record.*")
        .union(reassembled.select(*columns))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the response it refers to, adding it as the struct ``original``.

    ``original`` is null for other record types and when the response is missing. Prune unneeded
    columns first, since all columns are carried through the join; ``record_id``, ``record_type``
    and ``refers_to`` are required.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where(F.col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    revisits = records.where(is_revisit).drop("original")
    revisits = lookup_join(revisits, originals, ["refers_to"], "left").select(
        *map(named, revisits.columns), "original"
    )
    return revisits.unionByName(
        records.where(~is_revisit).drop("original"), allowMissingColumns=True
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for offset in range(0, len(batch), rows_per_slice):
            yield from batch.slice(offset, rows_per_slice).to_pylist()


def _batch_rows(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(row, size)`` pairs into record batches of a few megabytes."""
    buffer, buffered_bytes = [], 0
    for row, size in rows:
        buffer.append(row)
        buffered_bytes += size + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _make_record_id(*key_parts) -> str:
    """Return a deterministic id that survives task retries and needs no lookup from a revisit."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_records(
    page: dict,
    payload: bytes,
    original: dict | None,
    date: str,
    segment_bytes: int,
    chunk_bytes: int,
) -> Iterator[bytes]:
    digest = payload_digest(payload)
    record_id = _make_record_id(page, digest, date)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
    }
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, **common_fields}
    fields |= {
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["Page-ID"] = quote(str(page["id"]))
    head, body = build_http_response(payload, chunk_bytes)

    if original not in (None, page):
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        yield serialize_record(
            fields | {"WARC-Refers-To": _make_record_id(original, digest, date)}, head
        )
        return
    block = head + body
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    for number, offset in enumerate(range(0, len(block), segment_bytes), start=1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, number),
            }
            fields |= {**common_fields, "WARC-Segment-Origin-ID": record_id}
        fields["WARC-Segment-Number"] = str(number)
        if offset + segment_bytes >= len(block):
            fields["WARC-Segment-Total-Length"] = str(len(block))
        yield serialize_record(fields, block[offset : offset + segment_bytes])


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's raw bytes split on line feeds, in order and within a single task.

    The passthrough codec prevents Spark from decompressing or splitting the files.
    """
    input_files = spark.read.text(path).inputFiles()
    if unsupported_file := next(
        (name for name in input_files if not name.endswith(_FILE_EXTENSIONS)), None
    ):
        raise ValueError(f"Not a web archive by its name: {unsupported_file}")

    def read_lines(extension: str) -> DataFrame:
        # The codec's option name varies between Hadoop builds.
        options = {"io.compression.codecs": _PASSTHROUGH_CODEC}
        options[getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION] = extension
        lines = spark.read.options(**options).text(
            path, lineSep="\n", pathGlobFilter=f"*{extension}"
        )
        return lines.select(
            F.xxhash64("_metadata.file_path").alias("file"),
            "_metadata.file_size",
            F.lit(extension == ".gz").alias("compressed"),
            F.col("value").cast("binary").alias("line"),
        )

    uncompressed, compressed = map(read_lines, _FILE_EXTENSIONS)
    return uncompressed.union(compressed)


def _pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], bytes]]:
    """Rejoin lines into byte chunks, yielding ``((file_id, compressed), chunk)`` pairs."""
    current_file_id, remaining_bytes = None, 0
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            file_id, file_size, compressed = (
                column[start].as_py() for column in batch.columns[:3]
            )
            if file_id != current_file_id:
                current_file_id = file_id
                remaining_bytes = file_size
            chunk = b"\n".join([*batch["line"][start:end].to_pylist(), b""])[
                :remaining_bytes
            ]
            remaining_bytes -= len(chunk)
            yield (file_id, compressed), chunk


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_row(record: Record) -> tuple[dict, int]:
        fields, block, error = record
        origin = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
        if origin is None or "warc-segment-number" not in fields:
            return _decode_record(record, segments=1)
        return {
            "origin": origin,
            "fields": fields,
            "payload": block,
            "error": error,
        }, len(block)

    rows = (
        to_row(record)
        for (_, compressed), chunks in groupby(
            _pieces(batches), key=lambda item: item[0]
        )
        for record in iter_records((chunk for _, chunk in chunks), compressed)
    )
    return _batch_rows(rows, _SEGMENTED_RECORD_SCHEMA)


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record(segment: dict) -> Record:
        return Record(
            **segment
            | {"fields": {entry["key"]: entry["value"] for entry in segment["fields"]}}
        )

    groups = (
        (row["origin"], [*map(to_record, row["parts"])]) for row in _rows(batches)
    )
    return _batch_rows(
        (_decode_record(*_merge_segments(*group)) for group in groups), _RECORD_SCHEMA
    )


def _merge_segments(origin: str, segments: list[Record]) -> tuple[Record, int]:
    """Return the reassembled record and the count of distinct segment numbers."""
    by_number = {}
    errors = [segment.error for segment in segments if segment.error]
    for segment in segments:
        number = parse_int_field(segment.fields, "warc-segment-number") or 0
        if by_number.setdefault(number, segment).block != segment.block:
            errors.append(f"conflicting segments {number}")
    sorted_segments = [by_number[number] for number in sorted(by_number)]
    block = b"".join(segment.block for segment in sorted_segments)
    total_length = parse_int_field(
        sorted_segments[-1].fields, "warc-segment-total-length"
    )
    if sorted(by_number) != [*range(1, len(by_number) + 1)] or total_length is None:
        errors.append("segments missing")
    elif total_length != len(block):
        errors.append("total length differs")
    fields = by_number[1].fields if 1 in by_number else {"warc-record-id": origin}
    return Record(fields, block, min(errors, default=None)), len(sorted_segments)


def _decode_record(record: Record, segments: int) -> tuple[dict, int]:
    fields, payload, error = record
    record_type = fields.get("warc-type")
    status = None
    is_http = fields.get("content-type", "").startswith("application/http")
    try:
        if not error and is_http and record_type in ("response", "revisit") and payload:
            status, payload = decode_http_response(payload)
        if not error and record_type in ("response", "resource"):
            verify_digest(fields, payload)
    except MalformedRecordError as exc:
        error = str(exc)
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "refers_to": fields.get("warc-refers-to"),
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "segments": segments,
        "status": status,
        "payload": None if error or record_type == "revisit" else payload,
        "error": error,
    }
    return row, len(payload)
