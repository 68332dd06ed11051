"""URL rules, web archives and the top-k search."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import numpy as np
import pytest

from dabba.llm import archives, nearest, urls
from dabba.session import run_dir


def test_longest_rule_wins(spark):
    cases = {
        "http://a.example.com/en/x": ("example.com/en/", "block"), "HTTP://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
        "http://example.com/english": ("com/", "allow"), "http://x.net/es/?a=/fr/": ("net/es/", "block"),
        "http://x.net/es": (None, "allow"), "http://com/": ("com/", "allow"), "http://a.com": (None, "allow"),
        "http://notexample.com/en/": ("com/", "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate(cases)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert [(row.rule, row.verdict) for row in sorted(got)] == list(cases.values())
    assert sorted(got)[1][1:3] == ("www.example.com", "/en/") and sorted(got)[8][1:3] == ("", "")


@pytest.mark.parametrize("trie_rules", [500_000, 40])
def test_verdicts_equal_those_of_checking_every_rule(spark, monkeypatch, trie_rules):
    monkeypatch.setattr(urls, "TRIE_RULES", trie_rules)
    rng = np.random.default_rng(3)
    draw = lambda letters, low, high: "".join(rng.choice(list(letters), int(rng.integers(low, high))))
    rules = [(str(rng.choice(["allow", "block"])), draw("ab.", 1, 5).strip(".") or "a", "/" + draw("xy/", 0, 5)) for _ in range(100)]
    addresses = [(draw("ab.", 0, 7), "/" * int(rng.integers(0, 2)) + draw("xy/", 0, 7)) for _ in range(500)]
    addresses = [(host, path if path.startswith("/") else "") for host, path in addresses]

    def judged(host: str, path: str) -> tuple:
        fitting = [(len(h + p), -len(h), -i) for i, (_, h, p) in enumerate(rules)
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        if not fitting:
            return None, "other"
        verdict, h, p = rules[-max(fitting)[2]]
        return h + p, verdict

    rows = [(i, f"http://{host}{path}?q") for i, (host, path) in enumerate(addresses)]
    pages = spark.createDataFrame(rows + rows[:5], "page_id long, url string")
    got = urls.judge_urls(pages, rules, "other").collect()
    assert len(got) == 505 and sum(row.rule is not None for row in got) > 50
    assert all((row.rule, row.verdict) == judged(*addresses[row.page_id]) for row in got)
    assert urls.judge_urls(pages.limit(0), rules).collect() == []
    assert {(row.rule, row.verdict) for row in urls.judge_urls(pages, []).collect()} == {(None, "allow")}


# Made up for the test: two records in each version of the legacy format.
ARC_1 = (
    b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 70\n1 0 test\n"
    b"URL IP-address Archive-date Content-type Archive-length\n    \n"
)
ARC_2 = (
    b"filedesc://b.arc 0.0.0.0 20010203040506 text/plain 113\n2 0 test\nURL IP-address Archive-date Content-type "
    b"Result-code Checksum Location Offset Filename Archive-length\n"
)


def arc_file(block: bytes, extra: str, records: list[tuple[str, bytes]]) -> bytes:
    line, _, content = block.partition(b"\n")
    found = line.rpartition(b" ")[0] + f" {len(content)}\n".encode() + content
    for url, body in records:
        found += f"\n{url} 192.0.2.7 20010203040506 text/html{extra} {len(body)}\n".encode() + body
    return found


def test_archives_survive_the_conversion(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n"
    bodies = {"http://a/1": b"x" * 150, "http://a/2 b": b"x" * 150, "http://a/3": b"", "http://a/4": b"\xff\x00\r\n\r\nWARC/1.1\r\n",
              "http://a/5": b"short", "http://a/6": b"short"}
    records = [(url, page % len(body) + body) for url, body in bodies.items()]
    (tmp_path / "one.arc").write_bytes(arc_file(ARC_1, "", records[:3]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc_file(ARC_2, " 200 - - 0 b.arc", [*records[3:], ("dns:a", b"1.2.3.4")])))
    out = run_dir(spark, "warc-test")
    archives.convert_to_warc(archives.read_arc(spark, str(tmp_path)), out)
    got = {row.uri: row for row in archives.read_warc(spark, out).collect()}
    assert got.keys() == {*bodies, "dns:a"}
    for url, body in bodies.items():
        assert (got[url].payload_bytes, got[url].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert got[url].date == "2001-02-03T04:05:06Z"
    assert got["http://a/2 b"].record_type == "revisit" and got["http://a/2 b"].refers_to == got["http://a/1"].record_id
    assert {got[url].record_type for url in bodies if url != "http://a/2 b"} == {"response"}
    assert got["dns:a"].record_type == "resource"


def test_each_record_is_a_gzip_member(spark, tmp_path):
    large = b"HTTP/1.0 200 OK\r\n\r\n" + b"y" * (17 << 20)
    records = [("http://a/1", b"plain"), ("http://a/2", large), ("http://a/3", b"plain")]
    (tmp_path / "one.arc").write_bytes(arc_file(ARC_1, "", records))
    out = run_dir(spark, "warc-test")
    archives.convert_to_warc(archives.read_arc(spark, str(tmp_path)), out)
    members = []
    for row in spark.read.format("binaryFile").load(out).collect():
        rest = bytes(row.content)
        while rest:
            unpacker = zlib.decompressobj(31)
            members.append(unpacker.decompress(rest))
            assert unpacker.eof
            rest = unpacker.unused_data
    whole = [member for member in members if member]
    assert len(whole) == 3 and len(members) == 4
    assert all(member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n") for member in whole)
    assert sorted(row.payload_bytes for row in archives.read_warc(spark, out).collect()) == [5, 5, 17 << 20]
    empty = run_dir(spark, "warc-test")
    archives.convert_to_warc(archives.read_arc(spark, str(tmp_path)).limit(0), empty)
    assert archives.read_warc(spark, empty).collect() == []


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="declares"):
        list(archives.parse_arc(arc_file(ARC_1, "", [("http://a", b"abc")])[:-1]))


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]
    odd = [(500, None), (550, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [float("nan")] * 6), (650, [float("inf")] * 6)]
    table = nearest.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = nearest.top_k(table, table.where("vec_id % 50 = 0"), query_block=3).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    expected = []
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    few = table.where("vec_id < 3")
    assert len(nearest.top_k(few, few.where("vec_id = 0")).collect()) == 2
    assert nearest.top_k(few, few.limit(0)).collect() == []


def test_top_k_loses_no_row_among_thousands(spark):
    rng = np.random.default_rng(9)
    whole = rng.integers(-250, 250, (5000, 16))
    rows = [(i, vector.tolist()) for i, vector in enumerate(whole)] + [(3, whole[3].tolist())] * 2
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = sorted(map(tuple, nearest.top_k(table, table.where("vec_id % 50 = 0")).collect()))
    expected = []
    for query in range(0, 5000, 50):
        scores = [(-int(whole[query] @ whole[i]), i) for i, _ in rows if i != query]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], start=1)]
    assert got == expected
