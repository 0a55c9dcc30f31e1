"""Tests for WARC reading, writing and recovery. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import io
import json
import random
import zlib
from base64 import b32encode
from itertools import accumulate

import pytest

from codeweft.llm import queries, warc, warc_records
from codeweft.llm.warc import read_archives, resolve_revisits, write_archives
from codeweft.llm.warc_records import serialise_record, recover_records
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, collect_tuples

RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(rows, min_dedup_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        original_id = (
            max(ids, default=None) if len(payload) >= min_dedup_bytes else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def make_record(record_id, block, **fields):
    default_fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": "2025",
    }
    return serialise_record(default_fields | fields, block)


def salvage_spans(data):
    return list(recover_records(io.BytesIO(data), len(data)))


def test_query_round_trips_provided_pages(spark, provided_tables):
    rows = [
        tuple(row.values()) for row in corpus.read_input_rows(provided_tables, "pages")
    ]
    result = queries.archived_pages(spark, provided_tables.folder)
    assert_same_rows(result, [(*row, False) for row in expected_records(rows)])


@pytest.mark.parametrize(("compress", "from_bytes"), [(True, 0), (False, 5)])
def test_edge_case_pages_round_trip_exactly(spark, tmp_path, compress, from_bytes):
    nested_record = make_record(0, b"inner").decode()
    htmls = [
        None,
        "",
        "same text",
        "same text",
        "tiny",
        "tiny",
        nested_record,
        "é😀\0\r\n\r\n",
    ]
    htmls.append("x" * 2**24)
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        rows[2],
        rows[3],
        (None, None, "same text"),
        (None, "a\r\nWARC-Type: é", "own"),
    ]
    pages_df = corpus.with_clashing_columns(
        make_df(spark, rows, corpus.PAGES_SCHEMA).repartition(3)
    )
    output_dir = str(tmp_path / "web archives [1] 100%")
    write_archives(
        pages_df.withColumn("payload", pages_df.url), output_dir, from_bytes, compress
    )

    result = read_archives(spark, output_dir)
    assert result.gaps.isEmpty()
    resolved_df = resolve_revisits(result.records)
    assert_same_rows(
        resolved_df.select(*RESULT_COLUMNS), expected_records(rows, from_bytes)
    )
    responses_df = result.records.where("record_type = 'response'").select(
        "page_id", "payload"
    )
    assert set(collect_tuples(responses_df)) <= {
        (row[0], (row[2] or "").encode()) for row in rows
    }
    null_id_df = result.records.where("page_id IS NULL").select("url")
    assert_same_rows(
        null_id_df, [(warc.PLACEHOLDER_URL,), ("a%0D%0AWARC-Type:%20%C3%A9",)]
    )


def test_archives_are_size_limited_with_one_gzip_member_per_record(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, f"https://example.org/{n}", corpus.generate_text(rng, 200))
        for n in range(60)
    ]
    write_archives(
        make_df(spark, rows, corpus.PAGES_SCHEMA),
        str(tmp_path / "out"),
        archive_bytes=5000,
    )
    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 6 and max(file.stat().st_size for file in files) < 7000
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 60
    )
    assert {
        span.inner[0] for file in files for span in salvage_spans(file.read_bytes())
    } == {0}


def test_empty_input_returns_no_records(spark, tmp_path):
    assert queries.archived_pages(
        spark, corpus.write_data_folder(tmp_path, pages=[])
    ).isEmpty()


@pytest.mark.parametrize("is_streamed", [True, False])
def test_corrupt_record_is_quarantined_and_other_records_are_recovered(
    spark, tmp_path, monkeypatch, is_streamed
):
    rows = [(n, f"https://example.org/{n}", f"page {max(n, 1)}") for n in range(6)]
    write_archives(make_df(spark, rows, corpus.PAGES_SCHEMA), str(tmp_path / "sound"))
    data = bytearray(
        b"".join(file.read_bytes() for file in (tmp_path / "sound").glob("part-*"))
    )
    (corrupt_span,) = (
        span for span in salvage_spans(data) if span.fields["page-id"] == "1"
    )
    data[corrupt_span.start + 50] ^= 0xFF
    (tmp_path / "hurt").mkdir()
    (tmp_path / "hurt" / "all.warc.gz").write_bytes(data)
    if not is_streamed:
        monkeypatch.setattr(warc, "_open_file_system", lambda path: None)

    result = read_archives(
        spark, str(tmp_path / "hurt"), quarantine=str(tmp_path / "log")
    )
    log_files = (tmp_path / "log").glob("commit=*/part-*")
    (gap,) = (
        json.loads(line) for file in log_files for line in file.read_text().splitlines()
    )
    assert (gap["start"], gap["end"]) == corrupt_span[:2] and gap["archive"].endswith(
        "all.warc.gz"
    )
    resolved_df = resolve_revisits(result.records)
    assert resolved_df.where(f"is_salvaged != (start > {corrupt_span.start})").isEmpty()
    expected = [(0, None, None), *((n, 6, None) for n in range(2, 6))]
    assert_same_rows(
        resolved_df.select("page_id", "payload_bytes", "refers_to"), expected
    )


@pytest.mark.parametrize("packed_share", [0, 0.5, 1])
def test_random_corruption_preserves_intact_records_and_reports_gaps(packed_share):
    rng = random.Random(2)
    for _ in range(150):
        records, intact_blocks = [], {}
        for record_id in range(12):
            block = corpus.generate_text(rng, rng.choice([20, 1500])).encode()
            record = make_record(record_id, block)
            record = gzip.compress(record) if rng.random() < packed_share else record
            tail_offset = len(record) - rng.randint(12, 40)
            corrupt_variants = [
                record[: rng.randrange(1, len(record))],
                record[rng.randrange(1, len(record) - 8) :],
                record[:tail_offset]
                + bytes([record[tail_offset] ^ 0x55])
                + record[tail_offset + 1 :],
                record[:tail_offset] + rng.randbytes(9) + record[tail_offset:],
                b"\x1f\x8b\x08WARC/1.0\r\n" + rng.randbytes(5000),
            ]
            if rng.random() < 0.6:
                intact_blocks[record_id] = block
            records.append(
                record if record_id in intact_blocks else rng.choice(corrupt_variants)
            )
        offsets = [0, *accumulate(map(len, records))]
        spans = salvage_spans(b"".join(records))
        recovered = [(*span[:2], span.payload) for span in spans if not span.reason]
        assert recovered == [
            (*offsets[n : n + 2], block) for n, block in intact_blocks.items()
        ]
        assert [0, *(span.end for span in spans)] == [
            *(span.start for span in spans),
            offsets[-1],
        ]


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARK/1.1", "no_version_line"),
        (b"WARC-Date: 2025\r\n", b"", "bad_header"),
        (b"Length: 5", b"Length: -5", "bad_header"),
        (b"Length: 5", b"Length: 9", "bad_length"),
        (b"Length: 5", b"Length: 99999999999", "truncated"),
        (b"hello", b"jello", "bad_digest"),
    ],
)
def test_gap_reports_validation_failure_reason(old, new, reason):
    spans = salvage_spans(
        make_record(1, b"hello").replace(old, new) + make_record(2, b"next")
    )
    assert [(span.reason, span.payload) for span in spans] == [
        (reason, None),
        (None, b"next"),
    ]


@pytest.mark.parametrize("trusted_bytes", [5000, 1 << 24])
def test_records_sharing_a_gzip_member_are_recovered_individually(
    monkeypatch, trusted_bytes
):
    monkeypatch.setattr(warc_records, "_TRUSTED_BYTES", trusted_bytes)
    monkeypatch.setattr(warc_records, "_WINDOW_BYTES", 700)
    first = make_record(1, b"a" * 9000)
    last = make_record(2, b"b")
    spans = salvage_spans(gzip.compress(first + b"junk" + last) + make_record(3, b"c"))
    assert [span.payload for span in spans] == [b"a" * 9000, None, b"b", b"c"]
    assert spans[1].inner == (len(first), len(first) + 4)


@pytest.mark.parametrize(
    "following", [b"", gzip.compress(make_record(99, b"next"))], ids=len
)
def test_recovers_complete_records_from_truncated_gzip_member(monkeypatch, following):
    monkeypatch.setattr(warc_records, "_WINDOW_BYTES", 700)
    rng = random.Random(3)
    blocks = [corpus.generate_text(rng, 300).encode() for _ in range(40)]
    records = [make_record(*id_and_block) for id_and_block in enumerate(blocks)]
    compressed = gzip.compress(b"".join(records))
    for cutoff in rng.sample(range(len(compressed) // 10, len(compressed)), 40):
        decompressed_size = len(zlib.decompressobj(31).decompress(compressed[:cutoff]))
        num_complete = sum(
            end <= decompressed_size for end in accumulate(map(len, records))
        )
        gap, *recovered = salvage_spans(compressed[:cutoff] + following)
        assert gap.reason and {
            span[:2] for span in (gap, *recovered[:num_complete])
        } == {(0, cutoff)}
        assert [span.payload for span in recovered] == blocks[:num_complete] + [
            b"next"
        ] * bool(following)


def test_gzip_member_with_bad_checksum_yields_no_records():
    compressed = bytearray(gzip.compress(make_record(1, b"a") + make_record(2, b"b")))
    compressed[-6] ^= 1
    assert [span.reason for span in salvage_spans(compressed)] == ["bad_member"]


def test_parses_long_header_after_many_spurious_version_lines():
    spans = salvage_spans(
        b"WARC/1.0\r\n" * 50_000 + make_record(1, b"a", Note="x" * 100_000)
    )
    assert [(span.start, span.payload) for span in spans] == [
        (0, None),
        (500_000, b"a"),
    ]


def test_parses_records_from_third_party_writers():
    digest = hashlib.sha256(b"body").hexdigest().encode()
    record = (
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Date: 2025\r\nWARC-Record-ID:\r\n\t<urn:1>\r\n"
        b"WARC-Payload-Digest: SHA-256:%s\r\nContent-Type: application/http\r\n"
        b"Content-Length: 21\r\n\r\nHTTP/1.0 200 OK\n\nbody\r\n\r\n" % digest
    )
    valid_span, gap = salvage_spans(record + record.replace(b"body", b"bodx"))
    assert (valid_span.payload, valid_span.fields["warc-record-id"]) == (
        b"body",
        "<urn:1>",
    )
    assert gap.reason == "bad_digest"
