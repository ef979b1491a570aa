"""Fetching and staging files on executors, with an injected transport."""

from embertide.sources.remote import fetch_urls, stage_remote_files


def fake_transport(url, timeout):
    # Made-up server answers for the test.
    if url.endswith("missing"):
        return 404, b""
    if url.endswith("boom"):
        raise ConnectionError("reset by peer")
    return 200, url.encode()


def test_fetch_reports_status_per_url(spark):
    urls = spark.createDataFrame([("http://h/a",), ("http://h/missing",), ("http://h/boom",), ("http://h/a",)], "url string")
    got = {r.url: (r.status, r.content, r.error) for r in fetch_urls(urls, transport=fake_transport).collect()}
    assert got["http://h/a"] == (200, bytearray(b"http://h/a"), None)
    assert got["http://h/missing"][0] == 404 and "404" in got["http://h/missing"][2]
    assert got["http://h/boom"][0] is None and "ConnectionError" in got["http://h/boom"][2]


def test_file_urls_round_trip(spark, scratch):
    path = f"{scratch}/source.bin"
    with open(path, "wb") as fh:
        fh.write(b"\x00\x01bytes")
    urls = spark.createDataFrame([(f"file://{path}",)], "url string")
    assert fetch_urls(urls).first().content == bytearray(b"\x00\x01bytes")


def test_stage_copies_into_shared_folder(spark, scratch):
    source = f"{scratch}/export.csv"
    with open(source, "w") as fh:
        fh.write("h\n1\n2\n")
    manifest = spark.createDataFrame(
        [(f"file://{source}", "export.csv"), ("http://h/missing", "gone.csv")], "url string, name string")
    got = {r.url: r for r in stage_remote_files(manifest, f"{scratch}/staged").collect()}
    ok = got[f"file://{source}"]
    assert ok.bytes == 6 and open(ok.path).read() == "h\n1\n2\n"
    assert got["http://h/missing"].path is None
    staged = stage_remote_files(manifest, f"{scratch}/staged2", transport=fake_transport).collect()
    assert {r.url: r.error for r in staged}["http://h/missing"].endswith("404")
