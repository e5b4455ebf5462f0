import hashlib
import io
import zipfile

import pytest

from anemo.llm import zip_ranges
from anemo.llm.web_archives import archive_round_trip, read_archives, write_archives


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    out, seen = [], set()
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = page is not None and html in first and (page != first[html] or html in seen)
        if page is not None and first.get(html) == page:
            seen.add(html)
        out.append((str(page), len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None))
    return sorted(out, key=str)


def got(df):
    return sorted(((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()), key=str)


def test_odd_pages(spark):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    rows = [
        (5, "http://a/x y\r\nWARC-Type: z", page), (2, None, page), (2, None, page), (7, "", page), (1, "u", "short"), (3, "u", "short"),
        (8, "u", None), (9, "ü", ""), (None, None, page), (None, "u", None), (10, "u", "long " * 500_000),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    assert got(archive_round_trip(df)) == expected(rows)
    assert archive_round_trip(df.limit(0)).count() == 0


def test_stored_pages(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    assert got(archive_round_trip(df)) == expected([(r.page_id, r.url, r.html) for r in df.collect()])


def test_archives_open_with_other_tools(spark, tmp_path):
    df = spark.createDataFrame([(i, f"http://a/{i}", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    made = write_archives(df.coalesce(1), str(tmp_path)).checkpoint()
    (path, records), = made.collect()
    assert records == 20
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        assert [i.compress_type for i in archive.infolist()] == [0, 0]
    assert read_archives(made).count() == 20


@pytest.mark.parametrize("comment", [b"", b"a comment"])
def test_directory_matches_zipfile(comment):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for i in range(70_000 if not comment else 5):  # more members than fit without ZIP64
            archive.writestr(f"m{i}", b"x" * (i % 7))
        archive.writestr("é", b"packed " * 50, zipfile.ZIP_DEFLATED)
        archive.comment = comment
    with zipfile.ZipFile(data) as archive:
        wanted = {i.filename: (i.file_size, i.header_offset, i.compress_type == 0) for i in archive.infolist()}
    found = zip_ranges.members(data)
    assert {n: (m.size, m.header, m.stored) for n, m in found.items()} == wanted
    assert zip_ranges.read_member(data, found["m3"]) == b"xxx"
    with pytest.raises(ValueError, match="compressed"):
        zip_ranges.data_offset(data, found["é"])
    with pytest.raises(ValueError):
        zip_ranges.members(io.BytesIO(b"not a zip" * 9))
