"""All URLs in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.support import make_df, collect_sorted_rows
from tonemill.llm import UrlRule, judge_urls
from tonemill.llm.queries import SITE_RULES
from tonemill.llm.url_filter import GlobAutomaton

PAGES_SCHEMA = "page_id long, url string"
GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "a*": "a[^/]*",
    "b**": "b.*",
    "\\*": r"\*",
}


def test_glob_automaton_matches_regex_across_bitset_word_boundaries():
    rng = random.Random(0)
    globs = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(3, 8)) for _ in range(150)
    ] + [["a"] * 200]
    patterns = [
        re.compile("".join(map(GLOB_TO_REGEX.get, glob)), re.DOTALL) for glob in globs
    ]
    texts = [
        "".join(rng.choices("aabb/é*😀\n", k=rng.randrange(9))) for _ in range(3_000)
    ] + ["a" * 200]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)),
            len(globs),
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(["".join(glob) for glob in globs]).first_match(texts).tolist()
        == expected
    )
    assert len(set(expected)) > 50 and GlobAutomaton(["a" * 200]).first_match(
        ["a" * 199, "a" * 200]
    ).tolist() == [1, 0]


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/fr/" + "x" * 20_000
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "http://É.example.org/a.net/es/?u=http://b",
            "É.example.org",
            "/a.net/es/",
            None,
            "allow",
        ),
        (f"://net{long_path}", "net", long_path, "net/fr/", "block"),
        ("example.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(i, case[0]) for i, case in enumerate(cases)]
    )
    verdicts_df = judge_urls(
        pages_df.withColumns({"host": lit(1), "verdict": lit(2)}), SITE_RULES
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases


def test_globs_defaults_and_empty_inputs(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "http://ads7.example.org/x/y.gif"), (None, "http://example.org/")],
    )
    rules = [UrlRule.glob("allow", "ads?.*/**.gif")]
    assert collect_sorted_rows(
        judge_urls(pages_df, rules, default="block"), "page_id", "verdict"
    ) == [(None, "block"), (1, "allow")]
    assert collect_sorted_rows(judge_urls(pages_df, []), "rule") == [(None,), (None,)]
    assert (
        collect_sorted_rows(judge_urls(make_df(spark, PAGES_SCHEMA, []), rules)) == []
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule.site("maybe", "example.org")


def test_blocks_non_canonical_forms_of_blocked_url(spark):
    obfuscated_urls = [
        "a.net:80/es/x",
        "a.net./es/x",
        "a.net/%65s/x",
        "me@net/es/",
        "a.net//x/../es/.",
    ]
    obfuscated_urls.append("a.net/../es/" + "x" * 10**6)
    urls = [
        f"http://{address}"
        for address in [*obfuscated_urls, "a.net/es", "a.net:80/es/..", "a.net"]
    ]
    verdicts_df = judge_urls(
        make_df(spark, "id long, url string", enumerate(urls)),
        [UrlRule.site("block", "net", "/es/")],
    )
    assert collect_sorted_rows(verdicts_df, "id", "rule", "verdict") == [
        (i, None, "block" if i < 6 else "allow") for i in range(9)
    ]
