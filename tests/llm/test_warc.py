"""All pages and archives in these tests, including the corrupted ones, are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import EqualTo, In, IsNull, Not, StringContains

from closebook.llm.queries import page_archive
from closebook.llm.warc.pages import archive_pages, read_archived_pages
from closebook.llm.warc.records import encode_record, gzip_member, scan_records
from closebook.llm.warc.source import WarcReader, read_warc, write_warc
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(kind, payload, **headers):
    return encode_record({"WARC-Type": kind, **headers}, None, payload)


def scan_bytes(content, should_read_block=lambda headers: True):
    return list(
        scan_records(
            io.BufferedReader(io.BytesIO(content)), 0, len(content), should_read_block
        )
    )


def expected_pages(payloads):
    first_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items(), reverse=True)
        if len(payload) >= 100
    }
    for page_id, payload in payloads.items():
        original_id = first_id_by_payload.get(payload, page_id)
        record_type, refers_to = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), record_type, refers_to


@pytest.mark.parametrize("pack", [bytes, gzip.compress, gzip_member])
def test_plain_and_compressed_records_are_read_or_skipped(pack):
    payloads = [
        b"",
        b"WARC/1.1\r\n\r\n\x1f\x8b",
        generate_text(1, 30_000).encode(),
        b"\r\n",
        generate_text(2, 30_000).encode(),
    ]
    content = b"".join(
        pack(make_warc_record(f"kind{index % 2}", payload))
        for index, payload in enumerate(payloads)
    )
    assert [record.block for record in scan_bytes(content)] == payloads
    odd_only = scan_bytes(content, lambda headers: headers["warc-type"] == "kind1")
    assert [record.block for record in odd_only] == [
        None,
        payloads[1],
        None,
        payloads[3],
        None,
    ]
    for read_block in (True, False):
        with pytest.raises(ValueError, match="cut off"):
            scan_bytes(
                content[:-100], lambda headers, read_block=read_block: read_block
            )


def test_unfolds_headers_and_prevents_header_injection():
    (folded,) = scan_bytes(b"WARC/1.0\nwarc-type: a\n\tb\nContent-Length: 2\n\nhi\n\n")
    (injected,) = scan_bytes(make_warc_record("a\r\nContent-Length: 0", b"hi"))
    assert (folded.fields["warc-type"], folded.block) == ("a b", b"hi")
    assert (injected.fields["warc-type"], injected.block) == (
        "a%0D%0AContent-Length: 0",
        b"hi",
    )


def test_rejects_gzip_member_with_multiple_records():
    with pytest.raises(ValueError, match="more than one record"):
        scan_bytes(
            gzip.compress(make_warc_record("a", b"1") + make_warc_record("b", b"2"))
        )


def test_skipped_payload_is_not_decompressed(spark, tmp_path):
    corrupted = bytearray(
        gzip_member(make_warc_record("request", generate_text(1, 30_000).encode()))
    )
    corrupted[-3000:-1000] = bytes(2000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + gzip_member(make_warc_record("response", b"wanted"))
    )
    responses_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert [row.payload for row in responses_df.collect()] == [b"wanted"]
    headers_df = read_warc(spark, str(tmp_path / "a.warc.gz"), payloads=False)
    assert [row.payload for row in headers_df.collect()] == [None, None]
    with pytest.raises(Exception, match=r"a\.warc\.gz"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (Not(EqualTo(("target_uri",), "x:1")), ["b"]),
        (IsNull(("target_uri",)), ["c"]),
        (In(("content_length",), (1, 3)), ["a", "c"]),
        (Not(In(("record_type",), ("a", None))), []),
        (StringContains(("target_uri",), ":2"), ["b"]),
    ],
)
def test_header_filter_pushdown_follows_sql_semantics(tmp_path, condition, kinds):
    records = [
        make_warc_record(kind, b"." * size, **{"WARC-Target-URI": f"x:{size}"})
        for size, kind in enumerate("ab", 1)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*records, make_warc_record("c", b"...")])
    )
    reader = WarcReader(str(tmp_path), ["record_type"], 1000, True)
    payload_filter = IsNull(("payload",))
    assert reader.pushFilters([payload_filter, condition]) == [payload_filter]
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert [
        kind for batch in batches for kind in batch["record_type"].to_pylist()
    ] == kinds


def test_written_file_is_valid_warc_and_splittable(spark, output):
    rows = [
        (f"https://example.org/{seed}", generate_text(seed, 200).encode())
        for seed in range(100)
    ]
    write_warc(
        spark.createDataFrame(rows, "target_uri string, payload binary").coalesce(1),
        output,
        splitBytes=5000,
    )
    (warc_path,) = Path(output).glob("*.warc.gz")
    Path(output, ".left-by-a-lost-executor.warc.gz").write_bytes(
        warc_path.read_bytes()[:2000]
    )
    records_df = read_warc(spark, f"file://{output}", partitionBytes=20_000)
    assert (
        gzip.decompress(warc_path.read_bytes()).count(
            b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:"
        )
        == 100
    )
    assert records_df.rdd.getNumPartitions() > 3
    assert sorted(records_df.select("target_uri", "payload").collect()) == sorted(rows)


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("a", b"1")
        + make_warc_record("b", b"2")
        + make_warc_record("c", b"3")
    )
    records_df = read_warc(spark, str(tmp_path)).select("record_type")
    union_df = records_df.filter("record_type = 'a'").union(
        records_df.filter("record_type = 'b'")
    )
    assert sorted(union_df.collect()) == [("a",), ("b",)]
    assert records_df.count() == 3


def test_edge_case_pages_round_trip(spark, as_if_large, output):
    html_by_id = {
        1: None,
        2: "",
        3: "x" * 99,
        4: "x" * 99,
        6: "é" * 50,
        5: "é" * 50,
        7: LONG_TEXT,
        8: "\r\n\r\n\0😀\r\n",
    }
    html_by_id |= dict.fromkeys(range(-200, -100), generate_text(1, 50))
    rows = [
        (page_id, None if page_id == 1 else f"https://example.org/{page_id}\n", text)
        for page_id, text in html_by_id.items()
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[4], (None, "https://example.org/", "no id")], PAGES_SCHEMA
    )
    archive_pages(with_clashing_columns(pages_df), output)
    archived_pages = read_archived_pages(spark, output).collect()
    payloads = {page_id: (text or "").encode() for page_id, text in html_by_id.items()}
    assert sorted(page[:5] for page in archived_pages) == sorted(
        expected_pages(payloads)
    )
    assert all(
        page.payload == (None if page.refers_to else payloads[page.page_id])
        for page in archived_pages
    )
    assert {page.url for page in archived_pages if page.page_id in (1, 2)} == {
        "about:blank",
        "https://example.org/2%0A",
    }


def test_empty_input_produces_empty_archive(spark, output):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), output)
    assert collect_by_id(read_archived_pages(spark, output), "page_id") == {}


def test_sample_pages_round_trip(spark, sample_folder):
    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    expected = expected_pages(
        {page["page_id"]: page["html"].encode() for page in pages}
    )
    assert sorted(
        page[:5] for page in page_archive(spark, sample_folder).collect()
    ) == sorted(expected)
