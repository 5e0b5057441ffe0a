"""Tests that token-indexed rule lookup gives the same verdicts as brute-force matching. All URLs are synthetic."""

import re
from fnmatch import fnmatchcase

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from staymart.llm import jobs
from staymart.llm.url_filter import RULES_SCHEMA, index_rules, classify_urls
from staymart.llm.url_rules import default_rules
from tests.llm.corpora import lower_ascii, table, write_tables
from tests.support.compare import assert_same_rows

URLS = [
    None,
    "",
    "example.org/es/1",
    "http://example.org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/5?x=/en/1#top",
    "http://example.org/ES/",
    "http://example.org/en/17",
    "http://badexample.org/es/",
    "http://example.org:8080/es/",
    "http://example.org.evil.net/es/",
    "http://a.com/de/\nsecond line",
    "http://a.net/?next=http://b.com/de/",
    "http://a.net/x.com/de/",
    "http://ÉCOLE.com/fr/é",
    "http://casino-win.example.com/fr/",
    "http://m.casino-win.example.net/en/",
    "http://adulthood.net/a+b(c/shop/cart/1",
    "file:///cgi-bin/run",
    "http://a.org/" + "long/" * 20_000,
]


def brute_force(url: str, rules: list[tuple], default: str = "allow") -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host, matches = lower_ascii(host), []
    for rule_host, rule_path, verdict, priority in rules:
        rule_host = lower_ascii(rule_host or "*")
        rule_path = rule_path or ""
        host_matches = fnmatchcase(host, rule_host) or fnmatchcase(
            host, f"*.{rule_host}"
        )
        if verdict and host_matches and fnmatchcase(path, f"{rule_path}*"):
            matches.append(
                (
                    priority or 0,
                    len(rule_host + rule_path),
                    verdict,
                    rule_host + rule_path,
                )
            )
    priority, _, verdict, rule = max(matches, default=(None, 0, default, None))
    return host, path, rule, priority, verdict


def test_job_matches_brute_force(spark, small_folder, tmp_path):
    urls = URLS + pq.read_table(small_folder / "pages.parquet")["url"].to_pylist()
    folder = write_tables(
        tmp_path, [], pages=table("page_id:int64 url:string", list(enumerate(urls)))
    )
    rules = default_rules(spark).collect()
    expected = []
    for page_id, url in enumerate(urls):
        host, path, rule, priority, verdict = brute_force(url, rules)
        expected.append(
            (
                page_id,
                host,
                path,
                rule if priority else None,
                verdict,
                None if priority else rule,
            )
        )
    assert_same_rows(jobs.url_verdicts(spark, folder), expected)
    assert [expected[page_id][3:] for page_id in (3, 5, 8, 15, 16)] == [
        (None, "allow", None),
        ("example.org/es/", "block", None),
        ("org/", "allow", None),
        ("com/fr/", "allow", None),
        (None, "block", "casino-*"),
    ]


def test_edge_case_rules_and_rows_without_broadcast_join(frame, no_broadcasts):
    rules = [
        ("Example.org", None, "allow", None),
        ("example.org", "/e*/", "allow", 0),
        ("example.org", "/*s/", "block", 0),
        ("example.org", "/*s/", "block", 0),
        (None, "/a+b(", "allow", 0),
        ("*ampl*", "*7", "block", 5),
        ("com", "/", None, 9),
    ]
    rows = [*enumerate(URLS), (7, URLS[7]), (7, URLS[5]), (None, URLS[5])]
    pages_df = frame("page_id bigint, url string", rows).select(
        "*", *[lit(0).alias(name) for name in ("URL", "host")]
    )
    expected = [(page_id, *brute_force(url, rules, "review")) for page_id, url in rows]
    assert_same_rows(
        classify_urls(pages_df, frame(RULES_SCHEMA, rules), default="review"), expected
    )


def test_rules_are_indexed_by_rarest_complete_token(frame):
    rules_df = frame(
        RULES_SCHEMA,
        [("example.org", "/en/1", "block", 0), ("*cas*", "/rare", "block", 0)],
    )
    tokens_df = frame("token string", [("example",)] * 3 + [("en",)] * 2 + [("org",)])
    index_df = index_rules(rules_df, tokens_df).select("rule", "token")
    assert_same_rows(index_df, [("example.org/en/1", "org"), ("*cas*/rare", "")])


def test_empty_pages_or_rules(spark, frame):
    assert (
        classify_urls(
            frame("page_id bigint, url string", []), default_rules(spark)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        frame("page_id bigint, url string", [(1, "a://b/c")]), frame(RULES_SCHEMA, [])
    )
    assert_same_rows(classified_df, [(1, "b", "/c", None, None, "allow")])


def test_job_loads_rules_from_file(spark, frame, tmp_path):
    # Synthetic hostnames.
    pages = [
        (1, "https://a.example.org/es/1"),
        (2, "https://b.test/x"),
        (3, "https://b.test/open/x"),
    ]
    rules = [("b.test", None, "block", 0), ("b.test", "/open/", "allow", 5)]
    frame("page_id bigint, url string", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    frame(RULES_SCHEMA, rules).write.parquet(str(tmp_path / "rules"))
    classified_df = jobs.url_verdicts(
        spark, str(tmp_path), rules_file=str(tmp_path / "rules")
    )
    expected = [
        (1, None, "allow", None),
        (2, None, "block", "b.test"),
        (3, "b.test/open/", "allow", None),
    ]
    assert_same_rows(classified_df.drop("host", "path"), expected)
