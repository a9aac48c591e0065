"""Pages written to archives and read back."""

import gzip
import hashlib

import pytest

from frontdesk.llm.tables import BYTES_AT_ONCE, in_chunks
from frontdesk.llm.warc import CHUNK_BYTES, read_archives, read_records, write_archives

LARGE = "<p>ü" * 5000


def _pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id bigint, url string, html string, digest string")


def test_round_trip_in_chunks(spark, tmp_path):
    rows = [(1, "http://a/", LARGE), (2, None, LARGE), (3, "http://b/\r\nX: y", LARGE), (4, "http://c/", "short"),
            (5, "http://d/", "short"), (6, "", None), (7, "http://e/", ""), (8, "http://f/", "WARC/1.1\r\n\r\n" * 200)]
    archives = write_archives(_pages(spark, rows), str(tmp_path / "archives"))
    chunks = {}
    for row in read_archives(archives, chunk_bytes=1000).orderBy("page_id", "chunk").collect():
        chunks.setdefault(row.page_id, []).append(row)
    assert set(chunks) == set(range(1, 9))
    for page_id, _, html in rows:
        payload, parts = (html or "").encode(), chunks[page_id]
        assert [part.chunk for part in parts] == list(range(len(parts)))
        assert [part.last_chunk for part in parts] == [False] * (len(parts) - 1) + [True]
        assert (parts[-1].bytes_so_far, parts[-1].digest_so_far) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id in (1, 2):
            assert (parts[0].record_type, parts[0].refers_to, len(parts)) == ("revisit", 3, 1)
        else:
            assert (parts[0].record_type, parts[0].refers_to) == ("response", None)
            assert b"".join(part.content for part in parts) == payload
            assert max(len(part.content) for part in parts) <= 1000


def test_empty_table(spark, tmp_path):
    assert read_archives(write_archives(_pages(spark, []), str(tmp_path / "none"))).count() == 0


def test_pages_without_id_keep_their_payloads(spark, tmp_path):
    rows = [(None, "http://a/", LARGE), (None, "http://b/", LARGE), (None, None, None), (7, "http://c/", LARGE)]
    chunks = read_archives(write_archives(_pages(spark, rows), str(tmp_path / "unnamed"))).collect()
    assert len({row.record_id for row in chunks}) == 4
    assert sorted((str(row.page_id), row.record_type, len(row.content)) for row in chunks) == [
        ("7", "response", 25000), ("None", "response", 0), ("None", "response", 25000), ("None", "response", 25000)]


def test_rows_are_sent_on_before_they_fill_the_memory():
    rows = [(number, b"x" * CHUNK_BYTES) for number in range(100)]
    chunks = list(in_chunks(iter(rows)))
    assert [row for chunk in chunks for row in chunk] == rows
    assert max(sum(len(content) for _, content in chunk) for chunk in chunks) <= BYTES_AT_ONCE
    assert [len(chunk) for chunk in in_chunks((number, None) for number in range(1100))] == [500, 500, 100]


def test_a_cut_archive_is_an_error(spark, tmp_path):
    path = write_archives(_pages(spark, [(1, "http://a/", LARGE)]), str(tmp_path / "cut")).first().path
    with gzip.open(path) as whole:
        (tmp_path / "part").write_bytes(whole.read()[:3000])
    with pytest.raises(EOFError), open(tmp_path / "part", "rb") as part:
        list(read_records(part))
