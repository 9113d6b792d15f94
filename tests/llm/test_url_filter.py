"""Judging addresses against a plain search through all rules; the addresses and rules are made up for the tests."""

import random
import re

import numpy as np

from reelhouse.llm.url_filter import build_cascade, judge_addresses, listed

RULES = "host string, path string, verdict string"


def judge(url, rules):
    found = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = host.encode().lower().decode()
    fits = [((len(h + p), len(h)), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(None, None, "allow"))
    return host, path, rule, verdict


def test_judges_like_a_search_through_all_rules(spark):
    r = random.Random(3)
    label = lambda: r.choice(["a", "b", "ab", "www", "x-y", "é"])
    host = lambda n: ".".join(label() for _ in range(n))
    path = lambda: r.choice(["", "/", "/en", "/en/", "/EN/a", "/en/a/b", "/a/"])
    rules = {(host(r.randint(1, 3)), path()): r.choice(["allow", "block"]) for _ in range(150)}
    urls = [f"http{r.choice(['', 's'])}://{host(r.randint(1, 4)).upper() if r.random() < 0.2 else host(r.randint(1, 4))}{path()}{r.choice(['', '?q=/a/', '#/en/', '/x'])}" for _ in range(800)]
    urls += [None, "", "no address", "://", "x://b", "http://a.b/en/\n/x", "http://b?x", "http://" + "a." * 3000 + "b/" + "y" * 50_000, urls[0], urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("page_id", "url", "'mine' AS Host", "7 AS keys", "8 AS best")
    listed_rules = spark.createDataFrame([(*k, v) for k, v in rules.items()] + [("a/b", "/", "block"), ("b", "en", "block")], RULES)
    for part in (10**6, 60):  # in one pass and in several
        rows = judge_addresses(pages, listed_rules, keys_per_part=part).collect()
        assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in rows} == {i: judge(u, rules) for i, u in enumerate(urls)}
        assert {(row["keys"], row.best) for row in rows} == {(7, 8)}


def test_empty_tables_and_rules_with_both_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    both = spark.createDataFrame([("B", "/", "allow"), ("b", "/", "block"), ("a.b", None, "allow")], RULES)
    assert judge_addresses(pages, none).first()[2:] == ("a.b", "/c", None, "allow")
    assert judge_addresses(pages, both.limit(2)).first()[2:] == ("a.b", "/c", "b/", "block")
    assert judge_addresses(pages, both).first()[2:] == ("a.b", "/c", "a.b", "allow")
    assert judge_addresses(pages.limit(0), both).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    r = np.random.default_rng(5)
    keys = r.integers(-(1 << 63), (1 << 63) - 1, (6000, 2))
    frame = spark.createDataFrame([tuple(map(int, k)) for k in keys], "a long, b long")
    wanted = spark.createDataFrame([tuple(map(int, k)) for k in keys[::3]], "a long, b long")
    cascade = build_cascade(wanted, frame)
    assert len(cascade) > 2
    assert (listed(cascade, keys[:, 0], keys[:, 1]) == (np.arange(6000) % 3 == 0)).all()
    assert sum(level.size for level in cascade) < 2000 * 40  # bits
