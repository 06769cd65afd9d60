"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import gzip
import random
import re
import zlib
from pathlib import Path

import pytest

from snaplake.llm import queries, warc
from snaplake.llm.warc_format import (
    END_OF_MEMBER,
    serialize_record,
    compress_record,
    payload_digest,
    iter_records,
)
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import sort_rows, generate_text, settings, written_plans

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;note=x\r\nWiki\r\nA\r\n\r\n0\r\npedia\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"Wiki\r\n0\r\npedia"


def make_response_record(name: str, block: bytes, **fields) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return serialize_record(headers | fields, block) + b"\r\n\r\n"


def make_continuation_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    fields = {"WARC-Segment-Number": segment_number}
    if total_length is not None:
        fields["WARC-Segment-Total-Length"] = total_length
    if segment_number == 1:
        return make_response_record(origin_id, block, **fields)
    fields |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
    return serialize_record(fields, block) + b"\r\n\r\n"


def test_round_trip_preserves_pages(spark, root):
    large = "é😀" * 400
    nested = make_response_record("<inner>", CHUNKED_RESPONSE).decode() * 3
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "y" * 1000,
        "y" * 1000,
        large,
        large,
        large,
        nested,
    ]
    htmls += [generate_text(1, 40_000), *("z" * size for size in range(150, 270, 3))]
    rows = [(n, f"http://site.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (100, None, "a"),
        (None, "http://site.example/a b\r\nWARC-Type: x", "b"),
        rows[1],
        rows[4],
    ]
    pages_df = create_small_df(spark, rows, PAGE_SCHEMA).repartition(3)
    warc.write_archives(pages_df, f"{root}/out", segment_bytes=257, chunk_bytes=100)

    records = warc.resolve_revisits(warc.read_archives(spark, f"{root}/out")).collect()
    assert {(row.error, row.status) for row in records} == {(None, 200)}
    payloads = [
        (row.page_id, (row.original or row).payload.decode()) for row in records
    ]
    expected = [(None if n is None else str(n), html or "") for n, _, html in rows]
    assert sort_rows(payloads) == sort_rows(expected)
    revisits = {
        (row.page_id, row.original.page_id)
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == {("4", "5"), ("6", "8"), ("7", "8")}
    assert max(row.segments for row in records) > 1000
    assert {"about:blank", "http://site.example/a%20b%0D%0AWARC-Type:%20x"} < {
        row.url for row in records
    }
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in Path(root, "out").glob("part-*")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in file_contents
        if content
    )


def test_each_record_is_a_separate_gzip_member(spark, root):
    rows = [
        (n, f"http://site.example/{n}", generate_text(n, 40 * n)) for n in range(20)
    ]
    warc.write_archives(
        create_small_df(spark, rows, PAGE_SCHEMA), f"{root}/out", segment_bytes=2000
    )
    members = []
    for path in Path(root, "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(
                list(
                    iter_records([decompressor.decompress(remaining)], compressed=False)
                )
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) > len(rows) and {len(records) for records in members} == {1}
    assert sum(
        records[0].fields["warc-type"] == "response" for records in members
    ) == len(rows)


def test_large_record_ends_with_end_of_member_marker():
    record = serialize_record({"WARC-Type": "resource"}, b"x" * 2**24)
    assert compress_record(record).endswith(END_OF_MEMBER)
    parsed_records = iter_records([compress_record(record) * 2], compressed=True)
    assert [len(parsed.block) for parsed in parsed_records] == [2**24] * 2


def test_round_trip_preserves_duplicate_pages_of_any_size(spark, root):
    rows = [
        (n, "http://site.example/", generate_text(n, word_count))
        for n, word_count in enumerate((5, 500))
    ] * 500
    warc.write_archives(
        create_small_df(spark, rows, PAGE_SCHEMA), f"{root}/out", segment_bytes=1000
    )
    actual = warc.read_archives(spark, f"{root}/out", ["payload", "error"]).collect()
    assert sort_rows(actual) == sort_rows((html.encode(), None) for _, _, html in rows)


def test_write_shuffles_only_revisits_and_respects_file_size_limit(
    spark, root, monkeypatch
):
    rows = [(n, None, generate_text(n if n % 3 else 0, 200)) for n in range(90)]
    page_ids_by_split = []
    original_sieved = warc.sieved

    def record_split_page_ids(*args):
        splits = original_sieved(*args)
        page_ids_by_split.extend(
            {row.page.id for row in split_df.collect()} for split_df in splits
        )
        return splits

    monkeypatch.setattr(warc, "sieved", record_split_page_ids)
    with settings(spark, autoBroadcastJoinThreshold=-1), written_plans(spark) as plans:
        warc.write_archives(
            create_small_df(spark, rows, PAGE_SCHEMA), f"{root}/out", file_bytes=2**16
        )
    assert page_ids_by_split == [{*range(0, 87, 3)}, {*range(90)} - {*range(0, 87, 3)}]
    unshuffled_plan = re.split(
        r"\n +\+- (?=.*AS original)", plans[-1].partition("Union")[2]
    )[-1]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", unshuffled_plan) == [
        "_groupingexpression"
    ]
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in Path(root, "out").glob("part-*")
    ]
    assert max(content.count(b"WARC/1.1") for content in file_contents) == 4


def test_corrupt_byte_loses_at_most_one_record_for_any_chunk_size():
    blocks = [generate_text(n, 30).encode() for n in range(6)]
    members = [
        compress_record(serialize_record({"WARC-Record-ID": n}, block))
        for n, block in enumerate(blocks)
    ]
    archive, rng = b"".join(members), random.Random(0)
    member_index_by_offset = [n for n, member in enumerate(members) for _ in member]
    for offset, member_index in enumerate(member_index_by_offset):
        corrupted, chunk_size = bytearray(archive), rng.choice([1, 7, 10_000])
        corrupted[offset] ^= rng.randrange(1, 256)
        chunks = (
            bytes(corrupted[n : n + chunk_size])
            for n in range(0, len(corrupted), chunk_size)
        )
        actual = [
            None if record.error else record.block
            for record in iter_records(chunks, compressed=True)
        ]
        assert actual in (
            blocks,
            [*blocks[:member_index], None, *blocks[member_index + 1 :]],
        )


def test_large_files_are_streamed_without_splitting(spark, tmp_path):
    blocks = [random.Random(n).randbytes(150_000) for n in range(40)]
    uncompressed = b"".join(
        serialize_record({"WARC-Type": "resource"}, block) + b"\r\n\r\n"
        for block in blocks
    )
    (tmp_path / "a.warc").write_bytes(uncompressed)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(uncompressed) + bytes(100))
    with settings(spark, **{"files.maxPartitionBytes": 100_000}):
        records = warc.read_archives(spark, str(tmp_path), ["payload"]).collect()
    assert sorted(row.payload for row in records) == sorted(blocks * 2)

    chunks = iter(compress_record(serialize_record({}, block)) for block in blocks)
    assert next(iter_records(chunks, compressed=True)).block == blocks[0]
    assert len(list(chunks)) == len(blocks) - 1

    (tmp_path / "c.txt").write_bytes(uncompressed)
    with pytest.raises(ValueError, match="c.txt"):
        warc.read_archives(spark, str(tmp_path))


def test_round_trip_reports_corrupt_page(spark, root, monkeypatch):
    rows = [(n, None, generate_text(n, 100)) for n in range(20)]
    original_read = warc.read_archives
    create_small_df(spark, rows, PAGE_SCHEMA).coalesce(1).write.parquet(
        f"{root}/pages.parquet"
    )

    def corrupt_then_read(spark, folder, columns):
        archives = Path(folder.removeprefix("file:")).glob("*.gz")
        file = max(archives, key=lambda path: path.stat().st_size)
        content = file.read_bytes()
        file.write_bytes(content[:-6] + bytes([content[-6] ^ 1]) + content[-5:])
        file.with_name(f".{file.name}.crc").unlink()
        return original_read(spark, folder, columns)

    monkeypatch.setattr(warc, "read_archives", corrupt_then_read)
    actual = queries.warc_round_trip(spark, root).collect()
    assert {row.page_id: bool(row.error) for row in actual} == {
        n: n == 19 for n in range(20)
    }


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    a = CHUNKED_RESPONSE[:20]
    b = CHUNKED_RESPONSE[20:70]
    c = CHUNKED_RESPONSE[70:]
    total = len(CHUNKED_RESPONSE)
    first_file = [
        make_continuation_record("<good>", 3, c, total),
        make_continuation_record("<gap>", 1, a),
        make_continuation_record("<short>", 1, a),
    ]
    first_file += [
        make_continuation_record("<open>", 1, CHUNKED_RESPONSE),
        make_continuation_record("<clash>", 1, a),
        make_continuation_record("<good>", 2, b),
    ]
    second_file = [
        make_continuation_record("<good>", 2, b),
        make_continuation_record("<good>", 1, a),
        make_continuation_record("<gap>", 3, c, total),
    ]
    second_file += [
        make_continuation_record("<short>", 2, b, total),
        make_continuation_record("<headless>", 2, b, total),
    ]
    second_file += [
        make_continuation_record("<clash>", 2, b + c, total),
        make_continuation_record("<clash>", 2, c + b, total),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first_file))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, second_file)))
    actual = (
        warc.read_archives(spark, str(tmp_path))
        .select("record_id", "payload", "error")
        .collect()
    )
    assert sort_rows(actual) == [
        ("<clash>", None, "conflicting segments 2"),
        ("<gap>", None, "segments missing"),
        ("<good>", PAYLOAD, None),
        ("<headless>", None, "segments missing"),
        ("<open>", None, "segments missing"),
        ("<short>", None, "total length differs"),
    ]


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    records = [
        make_response_record("<chunks>", CHUNKED_RESPONSE[:-40]),
        make_response_record(
            "<digest>",
            CHUNKED_RESPONSE,
            **{"WARC-Payload-Digest": payload_digest(b"other")},
        ),
        b"stray line\r\nWARC/1.1\r\nWARC-Record-ID: <length>\r\nContent-Length: -1\r\n\r\n",
        make_response_record(
            "<sound>",
            CHUNKED_RESPONSE,
            **{"WARC-Payload-Digest": payload_digest(PAYLOAD)},
        ),
        make_response_record("<status>", b"<html>"),
        make_response_record("<tail>", CHUNKED_RESPONSE)[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_response_record("<zip>", generate_text(1, 9000).encode()))[
            :-99
        ]
    )
    rows_by_id = {
        row.record_id: row for row in warc.read_archives(spark, str(tmp_path)).collect()
    }
    valid_row = rows_by_id.pop("<sound>")
    assert (valid_row.status, valid_row.payload, valid_row.error) == (
        404,
        PAYLOAD,
        None,
    )
    assert sorted(rows_by_id) == [
        "<chunks>",
        "<digest>",
        "<length>",
        "<status>",
        "<tail>",
        "<zip>",
    ]
    assert all(row.error and row.payload is None for row in rows_by_id.values())
