import struct
from collections import Counter
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PythonException

from playmart.llm.queries import archived_pages
from playmart.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.support import generate_text, read_stored_rows, table
from tests.support import collect_multiset, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_records(pages: list[tuple]) -> Counter:
    records = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            (n for n, _, other_html in pages if other_html == html and n is not None),
            default=None,
        )
        is_revisit = len(payload) >= 100 and canonical_id != page_id
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        records[page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref] += 1
    return records


def test_edge_case_rows_round_trip(spark, tmp_path):
    # Synthetic pages; the first attempts WARC header and record injection.
    pages = [(1, "http://a.example/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n\0")]
    pages += [(2, None, None), (3, "", ""), (4, "u", "x" * 99), (5, "u", "x" * 99)]
    pages += [(6, "u", generate_text(0, 500_000))]
    pages += [
        (n, f"http://é.example/{n}", "é" * 50) for n in [30, 10, 10, 20, 20, None]
    ]
    pages += [(None, "u", "y" * 200)] * 2
    output_dir = str(tmp_path / "a 100% odd name")
    write_warc(table(spark, PAGE_SCHEMA, pages), output_dir)
    records = read_warc(spark, output_dir)
    assert collect_multiset(resolve_revisits(records)) == expected_records(pages)
    records_by_id = {row.page_id: row for row in records.collect()}
    assert records_by_id[1].url == "http://a.example/%0D%0AWARC-Type:%20x"
    assert all(
        records_by_id[n].payload == (html or "").encode() for n, _, html in pages[:6]
    )
    assert [records_by_id[n].url for n in (2, 3, 30)] == [
        None,
        "",
        "http://é.example/30",
    ]


def test_file_has_dictionary_frame_and_one_frame_per_record(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", generate_text(0, 300) + generate_text(n, 20))
        for n in range(200)
    ]
    write_warc(table(spark, PAGE_SCHEMA, pages).coalesce(1), str(tmp_path))
    [file] = tmp_path.glob("*.warc.zst")
    data = file.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))

    remaining, records = data[8 + size :], []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        last_frame = remaining
        remaining = decompressor.unused_data
    assert len(records) == 200
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert len(data) < sum(len(zstandard.compress(record)) for record in records) / 3

    file.write_bytes(data.removesuffix(last_frame))
    with pytest.raises(PythonException, match="199 of 200 records"):
        read_warc(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGE_SCHEMA), str(tmp_path))


def test_files_roll_over_and_orphan_files_are_ignored(spark, tmp_path):
    filler = generate_text(0, 20_000)
    pages = table(
        spark, PAGE_SCHEMA, [(n, "u", f"{n}{filler}") for n in range(50)]
    ).coalesce(1)
    manifest = collect_tuples(write_warc(pages, str(tmp_path), file_bytes=1), "file")
    assert len(manifest) > 1
    (tmp_path / "part-lost.warc.zst").write_bytes(
        (tmp_path / manifest[0][0]).read_bytes()
    )
    assert collect_multiset(
        read_warc(spark, str(tmp_path)), "page_id"
    ) == collect_multiset(pages, "page_id")


def test_empty_input_round_trip(spark, tmp_path):
    assert write_warc(table(spark, PAGE_SCHEMA), str(tmp_path)).count() == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0


def test_sample_round_trip(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    assert collect_multiset(archived_pages(spark, sample_dir)) == expected_records(
        pages
    )
