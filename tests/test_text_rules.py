"""Edge cases of the line grammar, request split, log time, URL template and extension."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hitpath.functions.logtime import epoch_utc, epoch_wall
from hitpath.functions.grammar import LINE_PATTERN
from hitpath.functions.urls import tail_extension, tail_has_extension, url_tail, url_template
from hitpath.operators.parsing import parse_access_log
from hitpath.operators.reports import url_extensions

BASE = '10.0.0.1 - - [22/Jan/2019:03:56:14 +0330] "GET /product/7 HTTP/1.1" 200 512 "-" "UA"'


def _parse(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return {r["i"]: r for r in parse_access_log(df).collect()}


def test_grammar_cases(spark):
    lines = [
        BASE,
        BASE + ' "-"',
        BASE + " 0.12",
        BASE.replace("10.0.0.1", "my-host"),
        BASE.replace("10.0.0.1", "2001:db8::1"),
        BASE.replace('"-" "UA"', '"" "UA"'),
        BASE.replace('"UA"', '""'),
        BASE.replace(' "-" "UA"', ""),
        BASE.replace("512", "-"),
        "corrupt line",
        "",
    ]
    got = _parse(spark, lines)
    assert got[0]["user_agent"] == "UA" and got[0]["time_local"] == "22/Jan/2019:03:56:14 +0330"
    assert got[1]["user_agent"] == 'UA" "-'
    assert 2 not in got and 3 not in got
    assert got[4]["ip"] == "2001:db8::1"
    assert 5 not in got
    assert got[6]["user_agent"] == ""
    assert 7 not in got
    assert got[8]["bytes"] == "-"
    assert 9 not in got and 10 not in got


@pytest.mark.parametrize(
    "request_text, parts",
    [
        ("GET /a HTTP/1.1", ("GET", "/a", "HTTP/1.1")),
        ("GET /a HTTP/1.1 ", ("GET", "/a", "HTTP/1.1")),
        ("GET /a b HTTP/1.1", ("", "", "")),
        ("GET /a", ("", "", "")),
        ("-", ("", "", "")),
        ("", ("", "", "")),
        ("GET  /a", ("GET", "", "/a")),
    ],
)
def test_request_split(spark, request_text, parts):
    line = BASE.replace("GET /product/7 HTTP/1.1", request_text)
    r = _parse(spark, [line])[0]
    assert (r["verb"], r["url"], r["protocol"]) == parts


def test_log_time(spark):
    cases = [
        ("22/Jan/2019:03:56:14 +0000", 1548129374, 1548129374),
        ("22/Jan/2019:03:56:14 +0330", 1548116774, 1548129374),
        ("22/Jan/2019:03:56:14 -0300", 1548140174, 1548129374),
        ("22/jan/2019:03:56:14 +0000", 1548129374, 1548129374),
        ("31/Feb/2019:03:56:14 +0000", None, None),
        ("00/Mar/2025:03:56:14 +0000", None, None),
        ("2/Mar/2025:03:56:14 +0000", None, None),
        ("22/Jan/2019:03:56:14", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select("t", epoch_utc(F.col("t")).alias("u"), epoch_wall(F.col("t")).alias("w")).collect()
    assert [(r["t"], r["u"], r["w"]) for r in got] == cases


TEMPLATES = [
    ("/product/123", "/product/id_num"),
    ("//product//7/", "/product/id_num"),
    ("/product/null/7", "/product/id_num"),
    ("/go?to=/product/9", "/product/id_num"),
    ("http://shop.example.com/product/5", "/product/id_num"),
    ("/m/product/12/34", "/m/product/id_num/id_num"),
    ("/Product/7", "/Product/id_num"),
    ("/product/123?x=1", "/product"),
    ("/product/abc123", "/product"),
    ("/product/red-shoe", "/product"),
    ("/product/a.html", "/product"),
    ("/product/%D8%A2", "/product"),
    ("/product/id_num", "/product"),
    ("/product/A.HTML", "/product/A.HTML"),
    ("/product/1.5", "/product/1.5"),
    ("/product/a|b", "/product/a|b"),
    ("/product/nullable", "/productable"),
    ("/product/nullset", "/productset"),
    ("/product?x=1", ""),
    ("/", ""),
    ("", ""),
    ("/produto/café", "/produto/café"),
    ("/商品/42", "/商品/id_num"),
    ("/a/b\nc/9", "/a/b\nc/id_num"),
]


def brute_template(url: str) -> str:
    import re

    out = []
    for piece in re.findall(r"/[^/]+", url):
        letters = re.search(r"[A-Za-z]", piece) and re.search(r"[0-9]", piece)
        if letters or re.search(r"\.[a-z]", piece) or re.search(r"[?\-_=+*&%$#@!]", piece):
            continue
        out.append("/id_num" if re.fullmatch(r"/[0-9]+", piece) else piece)
    return "".join(out).replace("/null", "")


def test_url_template_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in TEMPLATES], "url string")
    got = dict(df.select("url", url_template(F.col("url")).alias("t")).collect())
    for url, want in TEMPLATES:
        assert got[url] == want, url
        assert brute_template(url) == want, url


def test_url_template_matches_brute_force_on_real_urls(spark):
    from table_checks import tables
    from hitpath.plans.vocabulary import url_templates

    for scale in ("sf0.01", "odd"):
        rows = url_templates(spark, tables(scale)).collect()
        bad = [(r["url"], r["template"]) for r in rows if brute_template(r["url"]) != r["template"]]
        assert not bad, bad[:5]


@pytest.mark.parametrize(
    "url, ext",
    [
        ("/img/a.png", "png"),
        ("/img/a.PNG", "PNG"),
        ("/a.tar.gz", "gz"),
        ("/a.php?x=1&y=2", "php"),
        ("/a.js?v=1.2", "2"),
        ("/v1.0/users", "0/users"),
        ("/a.", ""),
        ("/a.php?q=" + "x" * 23, ".php"),
        ("/a.php?q=" + "x" * 30, None),
        ("/product/7", None),
    ],
)
def test_extension(spark, url, ext):
    df = spark.createDataFrame([(url,)], "url string").select(url_tail(F.col("url")).alias("t"))
    r = df.select(tail_has_extension(F.col("t")).alias("has"), tail_extension(F.col("t")).alias("e")).first()
    if ext is None:
        assert not r["has"]
    else:
        assert r["has"] and r["e"] == ext


def test_an_extension_filter_matches_the_line_pattern_three_times_at_most(spark, tmp_path, capsys):
    # Made-up log lines: an address with a line feed, and an agent with a control character.
    lines = [
        '10.0.0.1\n10.0.0.2 - - [01/Mar/2025:10:00:00 +0000] "GET /a.PNG HTTP/1.1" 200 1 "-" "x\x1fy"',
        '10.0.0.1 - - [01/Mar/2025:10:00:00 +0000] "GET /a.PNG" 200 1 "-" "x"',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    df.write.parquet(str(tmp_path / "lines"))
    records = parse_access_log(spark.read.parquet(str(tmp_path / "lines")))
    found = url_extensions(records.select("ip", "url", "user_agent"))
    assert [tuple(row) for row in found.collect()] == [("10.0.0.1\n10.0.0.2", "x\x1fy", "/a.PNG", "PNG")]
    capsys.readouterr()
    url_extensions(records.select("url")).explain()
    plan = capsys.readouterr().out
    assert plan.split("FileScan")[0].count(LINE_PATTERN) <= 3
