import hashlib
import random
from itertools import count

import pytest

from tests.llm.corpora import add_conflicting_columns
from tests.support import LARGE_DATA_CONF, create_df, sort_rows, rows
from tillhouse.llm import recipe
from tillhouse.llm.urls import RULE_SCHEMA, apply_url_rules
from tillhouse.session import settings


def pages(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/en" * 50_000
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/#y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?u=http://x/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        (f"ftp://{long_host}{long_path}", long_host, long_path, "net/", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = add_conflicting_columns(
        pages(spark, [row[0] for row in expected]),
        "host",
        "verdict",
        "host_stem",
        "ruling",
    )
    result_df = apply_url_rules(pages_df, recipe.create_url_rules_df(spark))
    assert rows(result_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        expected
    )
    assert set(rows(result_df, "host_stem", "ruling")) == {("host_stem", "ruling")}


@pytest.mark.parametrize("route", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_random_rules_match_brute_force(spark, route):
    rng = random.Random(3)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    def match_rule(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(120)]
    addresses = [generate_address() for _ in range(600)]
    with settings(spark, route):
        pages_df = pages(spark, [f"http://{host}{path}" for host, path in addresses])
        actual = rows(
            apply_url_rules(
                pages_df, create_df(spark, RULE_SCHEMA, rules), "block"
            ).drop("url")
        )
    assert actual == sort_rows(
        (*address, *match_rule(*address)) for address in addresses
    )


def test_hash_prefix_collision_is_not_a_match(spark):
    hosts_by_hash = {}
    for host in map("h{}".format, count()):
        if (
            other_host := hosts_by_hash.setdefault(
                hashlib.sha256(f"{host}#/".encode()).digest()[:4], host
            )
        ) != host:
            break
    result_df = apply_url_rules(
        pages(spark, [f"x://{host}/", f"x://{other_host}/"]),
        create_df(spark, RULE_SCHEMA, [(host, "/", "block")]),
    )
    assert dict(rows(result_df, "host", "verdict")) == {
        host: "block",
        other_host: "allow",
    }


def test_handles_edge_case_rules_and_empty_inputs(spark):
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [("NET", None, "block"), (None, "/", "allow"), ("a.net", "/", None)],
    )
    assert rows(
        apply_url_rules(pages(spark, ["x://a.net/"]), rules_df), "rule", "verdict"
    ) == [("net", "block")]
    assert rows(
        apply_url_rules(pages(spark, ["x://a.net/"]), rules_df.limit(0)),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert apply_url_rules(pages(spark, []), rules_df).isEmpty()
