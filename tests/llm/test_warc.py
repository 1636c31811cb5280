import base64
import hashlib
from pathlib import Path

import pytest

from tributary.llm.warc import DICTIONARY_FRAME, read_archives, write_archives

#: Made-up pages: copies, empty and missing payloads, a repeated row, a missing identifier and a long page.
PAGES = [
    (5, "http://a.example/1", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (3, "http://a.example/3", None),
    (4, "http://a.example/4", ""),
    (6, "http://a.example/ü b\r\nX: y", "<p>été\r\n\r\nWARC/1.1</p>"),
    (7, "http://a.example/7", "long " * 50_000),
    (8, "http://a.example/8", "once"),
    (8, "http://a.example/8", "once"),
    (None, "http://a.example/9", "<p>same</p>"),
]


def expected(rows, least_bytes):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [i for i, _, h in rows if (h or "") == (html or "") and i is not None]
        refers = min(same) if len(payload) >= least_bytes and min(same) != page_id else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (
            None if page_id is None else str(page_id), len(payload), digest,
            "response" if refers is None else "revisit", None if refers is None else str(refers),
        )


@pytest.mark.parametrize("least_bytes", [0, 1, 12])
def test_archives_give_back_every_record(spark, tmp_path, least_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as stored")
    archives = write_archives(pages, str(tmp_path / "archives"), least_bytes)
    got = [tuple(r) for r in read_archives(archives).collect()]
    assert sorted(got, key=str) == sorted(expected(PAGES, least_bytes), key=str)
    for row in archives.collect():
        assert Path(row.path).read_bytes()[:4] == DICTIONARY_FRAME.to_bytes(4, "little")


def test_no_pages_make_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "archives"))).count() == 0
