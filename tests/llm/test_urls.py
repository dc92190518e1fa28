"""Tests for the wildcard automaton against a reference that matches each rule separately. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from tests.llm.support import ascii_lower
from tests.support import assert_rows_equal, collect_rows
from wharfline.llm.jobs import SITE_URL_RULES
from wharfline.llm.urls import (
    NON_CONTENT_RULES,
    UrlRule,
    WildcardAutomaton,
    apply_url_rules,
)


def matches_rule(rule, host, path, query):
    path_pattern = rule.path[:-1] if rule.path.endswith("$") else f"{rule.path}*"
    has_parameter = any(
        fnmatchcase(parameter, f"{rule.query}*") for parameter in query.split("&")
    )
    return (
        fnmatchcase(f".{host}", f"*.{rule.host}")
        and fnmatchcase(path, path_pattern)
        and has_parameter
    )


def reference_verdict(url, rules):
    host, path, query = re.match(r"x://([^/?#]*)([^?#]*)\??([^#]*)", url).groups()
    matching_rules = [
        rule for rule in rules if matches_rule(rule, ascii_lower(host), path, query)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: (rule.priority, len(rule.name)), default=None
    )
    return (
        url,
        ascii_lower(host),
        path,
        best_rule and best_rule.name,
        best_rule.verdict if best_rule else "allow",
    )


def test_random_glob_rules_match_reference(frame):
    rng = random.Random(0)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    glob_parts = [*"aabbé.**?", "[ab]", "[a-c]"]
    rules = [
        UrlRule(
            rng.choice(["allow", "block"]),
            random_string(glob_parts, 5),
            rng.choice(["", "/", "/", "/"])
            and "/" + random_string([*glob_parts, "/"], 5) + rng.choice(["", "$"]),
            rng.choice(["", random_string(glob_parts, 3)]),
            rng.choice([0, 0, 0, -1]),
        )
        for _ in range(300)
    ]
    urls = [
        f"x://{random_string('aAbbé..c', 6)}{random_string('///aabbé.?&#', 12)}"
        for _ in range(1500)
    ]
    expected = [reference_verdict(url, rules) for url in urls]
    assert (
        WildcardAutomaton(rules).words > 30 and len({row[3] for row in expected}) > 60
    )
    assert_rows_equal(apply_url_rules(frame("url string", zip(urls)), rules), expected)


def test_site_rules_handle_edge_case_urls(frame):
    long_path = "/" + "a" * 20_000 + ".exe"
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("http://NET/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        (
            "http://a.B.example.net/en/x?q#f",
            "a.b.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://internet/a.net/", "internet", "/a.net/", None, "allow"),
        ("http://É.org/fr/\n?u=http://a.net/", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("http://a.org/fr/setup.exe", "a.org", "/fr/setup.exe", "org/fr/", "allow"),
        (
            "http://a.org/notes.json?x=1&sessionid=2",
            "a.org",
            "/notes.json",
            "*?sessionid=",
            "block",
        ),
        (f"http://a.org{long_path}", "a.org", long_path, "*/*.exe$", "block"),
    ] * 2
    pages = frame("url string, Host int, rule int", [(case[0], 1, 2) for case in cases])
    assert_rows_equal(apply_url_rules(pages, SITE_URL_RULES + NON_CONTENT_RULES), cases)


def test_tie_breaking_empty_inputs_and_invalid_verdict(frame):
    pages = frame("url string", [("http://ab/",)])
    tied_rules = [UrlRule("block", "a?"), UrlRule("allow", "?b")]
    assert_rows_equal(apply_url_rules(pages, tied_rules).select("rule"), [("a?",)])
    assert_rows_equal(
        apply_url_rules(pages, [], default="block").select("rule", "verdict"),
        [(None, "block")],
    )
    assert collect_rows(apply_url_rules(frame("url string", []), tied_rules)) == []
    with pytest.raises(ValueError, match="a rule needs"):
        UrlRule("drop", "net")
