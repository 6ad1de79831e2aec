"""ARC archives, made up here, through the converter and back."""

import hashlib
import os

import pytest

from courtside.llm.web_archives import convert, read_archives


def arc(version, records):
    extra = "200 - - 0 - " if version == 2 else ""
    about = f"{version} 0 test\nfields\n".encode()
    out = f"filedesc://t 0.0.0.0 19970101000000 text/plain {extra}{len(about)}\n".encode() + about + b"\n"
    for url, date, content in records:
        out += f"{url} 192.0.2.7 {date} text/html {extra}{len(content)}\n".encode() + content + b"\n"
    return out


def http(body):
    return b"HTTP/1.0 200 OK\r\nServer: t\r\n\r\n" + body


def test_archives_round_trip(spark, scratch):
    same, empty = b"x" * 150 + b"\nhttp://not.a/ header\n", b""
    files = {
        "one.arc": arc(1, [("http://a/", "19970102030405", http(same)), ("http://b/ with space", "19970101000001", http(same)), ("dns:a", "19970102030405", b"a 1 IN A")]),
        "two.arc": arc(2, [("http://c/", "19980101000000", http(same)), ("http://d/", "19980101000000", http(b"tiny")), ("http://e/", "19980101000000", http(b"tiny")), ("http://f/", "19980101000000", http(empty))]),
        "none.arc": arc(1, []),
    }
    for name, data in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    paths = spark.createDataFrame([(os.path.join(scratch, n),) for n in files], "path string")
    out = os.path.join(scratch, "warc")
    os.mkdir(out)
    rows = {r.url: r for r in read_archives(convert(paths, out)).collect()}
    digest = hashlib.sha256(same).hexdigest()
    first = rows["http://b/ with space"]
    assert (first.record_type, first.date, first.payload_digest, first.refers_to) == ("response", "1997-01-01T00:00:01Z", digest, None)
    for url in ("http://a/", "http://c/"):
        assert (rows[url].record_type, rows[url].payload_bytes, rows[url].payload_digest, rows[url].refers_to) == ("revisit", len(same), digest, first.record_id)
    assert [rows[u].record_type for u in ("http://d/", "http://e/", "http://f/", "dns:a")] == ["response", "response", "response", "resource"]
    assert rows["http://f/"].payload_bytes == 0 and len(rows) == 7


def test_a_file_that_ends_early_is_an_error(spark, scratch):
    with open(os.path.join(scratch, "cut.arc"), "wb") as f:
        f.write(arc(1, [("http://a/", "19970102030405", http(b"y" * 500))])[:-100])
    with pytest.raises(Exception, match="ends early"):
        convert(spark.createDataFrame([(os.path.join(scratch, "cut.arc"),)], "path string"), scratch)
