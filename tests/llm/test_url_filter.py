import random
from collections import Counter

from liftscope.llm.url_filter import evaluate_url_rules, normalised_url
from tests.llm.texts import collect_row_counts
from tests.support import get_physical_plan, values

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"


def brute_force_match_rule(
    host: str, path: str, rules: list[tuple]
) -> tuple[str | None, str]:
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_nested_rules_and_skewed_urls_match_brute_force(table):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy", "/\U0010ffff"], k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)] + [
        ("a.ab", "/x/")
    ] * 1000
    pages_df = table(
        [
            (i, f"https://{host}{path}?q=/x#y")
            for i, (host, path) in enumerate(url_parts)
        ],
        PAGES,
    )
    result_df = evaluate_url_rules(pages_df, table(rules, RULES))
    assert collect_row_counts(result_df) == Counter(
        (i, *parts, *brute_force_match_rule(*parts, rules))
        for i, parts in enumerate(url_parts)
    )
    assert "Broadcast" not in get_physical_plan(result_df)


def test_edge_case_urls_and_rules(table):
    long_path = "/" + "p" * 200_000
    expected = [
        (None, None, "", "", None, "block"),
        (1, "example.com/en/", "", "", None, "block"),
        (
            2,
            "HTTP://WWW.ÉXAMPLE.Com/En?u=ftp://a.net/",
            "www.Éxample.com",
            "/En",
            "com/",
            "allow",
        ),
        (
            2,
            "HTTP://WWW.ÉXAMPLE.Com/En?u=ftp://a.net/",
            "www.Éxample.com",
            "/En",
            "com/",
            "allow",
        ),
        (3, "http://a.com#/", "a.com", "", None, "block"),
        (4, f"http://a.org{long_path}", "a.org", long_path, "org", "allow"),
    ]
    pages_df = table([row[:2] for row in expected], PAGES).selectExpr(
        "*", "1 AS host", "2 AS key", "3 AS serial"
    )
    rules = [
        ("COM", "/", "allow"),
        ("org", None, "allow"),
        (None, "/", "allow"),
        ("a.com", "", None),
    ]
    result_df = evaluate_url_rules(pages_df, table(rules, RULES), default="block")
    assert collect_row_counts(result_df) == Counter(
        (row[0], *row[2:]) for row in expected
    )
    assert not evaluate_url_rules(table([], PAGES), table([], RULES)).collect()


def test_obfuscated_urls_are_blocked_after_normalisation(table):
    # The username and password are dummy credentials.
    obfuscated_urls = [
        "https://example.com:443/en/",
        "https://jo:p@ss@EXAMPLE.com./en/?q",
        " http://%65xample.com/%65%6e/ ",
        "http://example.com//de/./../../en/x/%2E%2e",
        "http://example.com\\en\\.",
    ]
    pages_df = table(list(enumerate(obfuscated_urls)), PAGES)
    rules_df = table([("example.com", "/en/", "block")], RULES)
    result_df = evaluate_url_rules(
        pages_df.withColumn("url", normalised_url("url")), rules_df
    )
    assert collect_row_counts(result_df.drop("page_id")) == {
        ("example.com", "/en/", "example.com/en/", "block"): len(obfuscated_urls)
    }


def test_normalisation_does_not_merge_distinct_pages(table):
    expected = {
        "ftp://a.org#/x": "http://a.org/",
        "http://a.org/É+%2F%zz%/..a/%2565": "http://a.org/É+%2F%zz%/..a/%2565",
        "http://a.org\\@b.org/..": "http://a.org/",
        "http://[::1]:80/x": "http://[::1]/x",
        "http://a.org" + "/p" * 100_000: "http://a.org" + "/p" * 100_000,
        **dict.fromkeys([None, "", "a.org/x", "http://:80/"]),
    }
    pages_df = table(list(enumerate(expected)), PAGES).withColumn(
        "url", normalised_url("url")
    )
    assert values(pages_df, "url", by="page_id") == list(expected.values())
