import hashlib

from voltframe.llm import archive

PAGES = [(i, f"https://www.example.org/{i % 7}?q={i}", f"<p>{i}</p>" * 200) for i in range(40)]
PAGES += [(100, "http://a.example.com/x", "copy" * 300), (101, "http://a.example.com/x", "copy" * 300), (99, None, "copy" * 300),
          (102, "http://b.example.com/ é\n", "short"), (103, "http://b.example.com/", "short"), (104, "http://[bad", None), (105, "", ""),
          (None, "http://a.example.com/x", "copy" * 300), (0, PAGES[0][1], PAGES[0][2])]


def test_url_keys():
    assert archive.url_key("HTTPS://user@www.Example.org:8080/A?b=1#top") == "org,example,www)/a?b=1"
    assert archive.url_key(None) == archive.url_key("") == ")/"


def test_every_page_is_found_and_read_back(spark, table, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_ENTRIES", 4)
    root = table("pages", PAGES, "page_id bigint, url string, html string")
    rows = archive.archived_pages(spark, root).collect()
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest) for r in rows), key=str) == sorted(((i, len(h or ""), digest(h)) for i, _, h in PAGES), key=str)
    assert sorted(((r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"), key=str) == [(100, 101), (99, 101), (None, 101)]


def test_lookup_reads_what_was_written(spark, table):
    root = table("pages", PAGES, "page_id bigint, url string, html string")
    index = archive.write_index(archive.write_archives(spark.read.parquet(root + "/pages.parquet"), root + "/archives"), root + "/index")
    wanted = spark.createDataFrame([("http://a.example.com/x",), ("https://a.example.com/x#same",), ("http://nowhere.test/",), (PAGES[3][1],)], "url string")
    found = archive.read_records(archive.find_captures(index, wanted)).collect()
    assert sorted((r.page_id for r in found), key=str) == [100, 101, 3, None]
    assert {r.payload.decode() for r in found if r.record_type == "response"} == {PAGES[3][2], "copy" * 300}


def test_no_pages(spark, table):
    assert archive.archived_pages(spark, table("pages", [], "page_id bigint, url string, html string")).count() == 0
