"""Url rules and web archives, against brute force."""

import base64
import hashlib
import random
import re

import pytest

from shardline.llm import url_rules, web_archive

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "a.example.net/en/x"), ("allow", "b.org/"), ("block", "b.org/"), ("allow", "org/fr/")]


def verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = host.lower()
    fitting = []
    for kind, rule in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(rule), rule, kind))
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


@pytest.mark.parametrize("partitions", ["1", "17"])
def test_verdicts_equal_brute_force(spark, partitions):
    draw = random.Random(1)
    urls = [None, "no scheme", "http://", "http://net", "HTTP://A.Example.NET/en/xyz?q=://b", "http://x.b.org/\n", "a://exampleXnet/en/", "http://net./"]
    urls += [f"http://{draw.choice(['', 'a.', 'm.a.'])}{draw.choice(['example.net', 'b.org', 'c.org', 'netx', 'net'])}/{draw.choice(['', 'en/', 'en/x1', 'fr/', 'fr'])}" for _ in range(300)]
    rows = [(k % 290, url, "extra") for k, url in enumerate(urls)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), url_rules.rule_table(spark, RULES)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, map(tuple, found))) == sorted(str((key, *verdict(url, RULES))) for key, url, _ in rows)


def archived(rows):
    first = {}
    for key, _, html in rows:
        data = (html or "").encode()
        first[data] = min(key, first.get(data, key))
    out = set()
    for key, _, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.add((key, len(data), digest, *(("response", None) if first[data] == key else ("revisit", first[data]))))
    return out


def test_archives_read_back_as_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "CHUNK_BYTES", 1000)
    line = "WARC/1.1\r\n"
    bodies = ["x", None, "", "x", line, f"a{line}WARC-Type: response\r\n\r\n{line}", "é" * 2501, "é" * 2501, "\r\n\r\n", "ends\n", line * 300, "\0\r"]
    rows = [(k, f"http://a/{k}\r\nWARC-Type: x", html) for k, html in enumerate(bodies)] + [(50, None, "last")]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = web_archive.read_archive(spark, str(tmp_path / "archive"))
    assert {tuple(row) for row in found.collect()} == archived(rows)
    assert found.count() == len(rows)
    longest = web_archive.read_chunks(spark, str(tmp_path / "archive")).selectExpr("max(octet_length(data))").first()[0]
    assert longest <= 1000
