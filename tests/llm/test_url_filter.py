"""Test URL filtering with Bloom filter cascades against brute-force rule matching."""

import random
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyworks.llm.bloom import build_cascade, build_cascades
from tallyworks.llm.jobs import URL_RULES
from tallyworks.llm.url_filter import classify_urls
from tests.comparing import assert_rows
from tests.llm.samples import lower_ascii

URL_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"
# All URLs and rules in this module are synthetic test data.
URLS = [
    None,
    "",
    "example.org/es/no-scheme",
    "://",
    "http://example.org",
    "http://example.org?/es/",
    "HTTPS://WWW.Example.ORG/es/Page#top",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org/en/15?next=http://x.com/de/",
    "http://É.com/de/\nline",
    "http://a.bad.com/fr/",
    "http://a.bad.com/it/",
    "http://notbad.com/it/",
    "http://" + "a." * 20_000 + "example.org/en/1" + "x" * 100_000,
]


def compute_expected_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + (prefix or "")), len(domain), verdict, domain + (prefix or ""))
        for verdict, domain, prefix in rules
        if domain
        and f".{host}".endswith(f".{domain}")
        and path.startswith(prefix or "")
    ]
    fallback = (0, 0, "block" if f".{host}".endswith(".bad.com") else "allow", None)
    *_, verdict, rule = max(matching_rules, default=fallback)
    return host, path, rule, verdict


def test_verdicts_match_brute_force(cluttered, table, many_partitions):
    rng = random.Random(0)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [
        *URL_RULES,
        *(
            (rng.choice(["allow", "block"]), *generate_host_and_path(3))
            for _ in range(150)
        ),
        *[("block", None, "/"), ("block", "", None), ("block", "c.c.c.c", None)],
    ]
    urls = URLS + ["http://" + "".join(generate_host_and_path(4)) for _ in range(600)]
    rows = [*enumerate(urls), (None, URLS[6]), (6, URLS[6])]
    result_df = classify_urls(
        cluttered(rows, URL_SCHEMA),
        table(RULE_SCHEMA, rules),
        table("host string", ["Bad.com"]),
    )
    assert_rows(
        result_df,
        [(page_id, *compute_expected_verdict(url, rules)) for page_id, url in rows],
    )


def test_cascade_levels_eliminate_false_positives(spark):
    universe_df = spark.range(50_000, numPartitions=2)
    cascade = build_cascade(
        universe_df.filter("id % 10 = 3"), universe_df, first_error_rate=0.25
    )
    keys = np.arange(50_000)
    assert len(cascade.levels) > 2 and len(cascade.levels[0].find([keys])) > 10_000
    assert (cascade.contains([keys]) == (keys % 10 == 3)).all()
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(universe_df, universe_df, first_error_rate=0.25, max_bytes=100)


def test_oversized_cascade_is_sharded_with_exact_membership(spark):
    universe_df = spark.range(-2500, 2500, numPartitions=2)
    keys = np.arange(-2500, 2500)
    cascades = list(
        build_cascades(universe_df.filter("pmod(id, 5) = 3"), universe_df, 0.01, 1000)
    )
    assert len(cascades) == 2
    assert all(
        sum(level.words.nbytes for level in cascade.levels) <= 1000
        for cascade in cascades
    )
    assert (
        sum(cascade.contains([keys]) for cascade in cascades) == (keys % 5 == 3)
    ).all()


def test_longest_match_takes_precedence_across_shards(cluttered, table, monkeypatch):
    built_cascades = []

    def spy_build_cascades(*args):
        for cascade in build_cascades(*args):
            built_cascades.append(cascade)
            yield cascade

    monkeypatch.setattr("tallyworks.llm.url_filter.build_cascades", spy_build_cascades)
    rules = [(("allow", "block")[n % 2], "a.org", f"/{n}") for n in range(120)]
    rows = [
        *enumerate(URLS[:-4] + [f"http://b.a.org/{n}" for n in range(2000)]),
        (None, None),
    ]
    result_df = classify_urls(
        cluttered(rows, URL_SCHEMA), table(RULE_SCHEMA, rules), max_cascade_bytes=150
    )
    assert len(built_cascades) > 1
    assert_rows(
        result_df,
        [(page_id, *compute_expected_verdict(url, rules)) for page_id, url in rows],
    )


def test_empty_tables(cluttered, table):
    result_df = classify_urls(
        cluttered([(1, "http://a.org/")], URL_SCHEMA), table(RULE_SCHEMA)
    )
    assert_rows(result_df, [(1, "a.org", "/", None, "allow")])
    assert (
        classify_urls(
            cluttered([], URL_SCHEMA), table(RULE_SCHEMA, URL_RULES)
        ).collect()
        == []
    )


def test_rejects_unknown_verdict(cluttered, table):
    with pytest.raises(PySparkException, match="unusable rule"):
        classify_urls(
            cluttered([], URL_SCHEMA), table(RULE_SCHEMA, [("maybe", "org", "/")])
        )
