import glob
import hashlib

import pytest

from roadlake.llm import warc


@pytest.fixture
def pages(spark):
    shared, small = "<p>é shared</p>" * 100, "<p>small</p>"
    rows = [(i, f"https://example.org/{i}", f"<p>{i}</p>" * (1 + i % 300)) for i in range(0, 600, 2)]
    rows += [(i, "https://example.org/s", shared) for i in (1, 3, 5, 599)] + [(i, None, small) for i in (7, 9)]
    rows += [(11, "bad\r\nurl é", None), (13, "x", ""), (599, "again", shared), (2, "other", shared)]
    return spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, shard int")


def expected(rows):
    last = {}
    for r in rows:
        last[r.html] = max(r.page_id, last.get(r.html, 0))
    for r in rows:
        data = (r.html or "").encode()
        target = last[r.html] if len(data) >= 1000 and r.page_id < last[r.html] else None
        kind = "response" if target is None else "revisit"
        yield r.page_id, len(data), hashlib.sha1(data).hexdigest(), kind, target, None if target else data


def test_round_trip_and_equal_files(spark, pages, scratch):
    contents = []
    for run, frame in enumerate((pages, pages.repartition(5))):
        folder = f"{scratch}/{run}"
        manifest = warc.write_archives(spark, frame, folder, range_bytes=200_000, file_bytes=10_000)
        assert manifest.select("shard").distinct().count() > 1
        found = warc.read_archives(manifest, folder).drop("url").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(pages.collect())))
        files = sorted(glob.glob(f"{folder}/*"))
        assert not [f for f in files if f.endswith(".tmp")]
        contents.append([(f.rpartition("/")[2], open(f, "rb").read()) for f in files if f.endswith(".gz")])
    assert contents[0] == contents[1]


def test_files_roll_by_compressed_size(spark, pages, scratch):
    manifest = warc.write_archives(spark, pages, scratch, file_bytes=10_000)
    files = manifest.orderBy("file").collect()
    assert len(files) > 3 and {f.shard for f in files} == {0}
    assert all(10_000 <= f.bytes < 12_000 for f in files[:-1]) and files[-1].bytes < 12_000
    assert sum(f.records for f in files) == pages.count()
    found = warc.read_archives(manifest, scratch).drop("url").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(pages.collect())))


def test_empty_table(spark, pages, scratch):
    manifest = warc.write_archives(spark, pages.limit(0), scratch)
    assert warc.read_archives(manifest, scratch).count() == 0
