import random
import re

from reelwise.cluster.scratch import Scratch
from reelwise.llm import queries, urls
from tests.llm.corpora import stored, table
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string"


def compute_reference_verdict(url, site_rules, pattern_rules):
    """Classify a URL by brute force, checking it against every rule."""
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )

    def matches_site(rule):
        domain, path_prefix = re.fullmatch("([^/]*)(.*)", rule).groups()
        return f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)

    def matches_pattern(rule):
        metachar_to_regex = {"*": ".*", "^": r"(?:\A|[^a-z0-9]|\Z)"}
        regex = "".join(
            metachar_to_regex.get(char) or re.escape(char)
            for char in rule.removesuffix("|")
        )
        return re.search(
            regex + r"\Z" * rule.endswith("|"), host + (path or "/"), re.I | re.S | re.A
        )

    longest_matches = [
        max(
            ((len(rule), verdict, rule) for verdict, rule in rules if matches(rule)),
            default=(0, None, None),
        )
        for rules, matches in (
            (site_rules, matches_site),
            (pattern_rules, matches_pattern),
        )
    ]
    return (
        host,
        path,
        longest_matches[0][2],
        longest_matches[0][1] or longest_matches[1][1] or "allow",
        longest_matches[1][2],
    )


def collect_url_verdicts(spark, page_urls, site_rules, pattern_rules):
    pages_df = table(spark, enumerate(page_urls), PAGES_SCHEMA)
    verdicts_df = urls.classify_urls(
        pages_df,
        urls.create_rule_table(spark, site_rules),
        urls.create_rule_table(spark, pattern_rules),
    )
    return [
        row[1:]
        for row in rows(
            verdicts_df, "page_id", "host", "path", "rule", "verdict", "pattern"
        )
    ]


def test_sample_pages_match_reference_without_python_udfs(spark, medium_data):
    verdicts_df = queries.url_verdicts(spark, medium_data)
    pattern_rules = [("block", rule) for rule in urls.UNWANTED_PATTERNS]
    pages = stored(medium_data, "pages")
    assert rows(verdicts_df) == sorted(
        (
            p["page_id"],
            *compute_reference_verdict(p["url"], queries.SITE_RULES, pattern_rules),
        )
        for p in pages
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        verdicts_df._jdf.queryExecution().optimizedPlan().toString(),
    )


def test_example_urls_get_expected_verdicts(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
            None,
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
            None,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow", None),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow", None),
        "http://casino.com/": ("casino.com", "/", "com/", "allow", "^casino^*/"),
        "http://casino.com?to=x://a.net/es/": (
            "casino.com",
            "",
            None,
            "block",
            "^casino^*/",
        ),
        "http://casinos.org/casino": ("casinos.org", "/casino", None, "allow", None),
        "net/es/": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    assert collect_url_verdicts(
        spark, cases, queries.SITE_RULES, [("block", "^casino^*/")]
    ) == list(cases.values())


def test_indexed_rule_lookup_matches_brute_force(spark, tiny_tasks):
    rng = random.Random(1)

    def random_string(fragments, max_fragments):
        return "".join(rng.choices(fragments.split(), k=rng.randint(1, max_fragments)))

    full_urls = [
        f"x://{random_string('a b ab . . - É', 6)}/{random_string('a B ab / . _ + ( $ ?', 5)}"
        for _ in range(600)
    ]
    page_urls = [url[: 4 + n % 14] for n, url in enumerate(full_urls)]
    verdicts = "allow", "block"
    site_rules = [
        (
            rng.choice(verdicts),
            random_string("a b ab .", 3) + random_string("/a /B / /+", 2)[: n % 5],
        )
        for n in range(60)
    ]
    pattern_fragments = "a B ab / . * ^ ^ _ + ( $"
    pattern_rules = [
        (rng.choice(verdicts), random_string(pattern_fragments, 5) + "|" * (n % 4 == 0))
        for n in range(150)
    ]
    assert collect_url_verdicts(spark, page_urls, site_rules, pattern_rules) == [
        compute_reference_verdict(url, site_rules, pattern_rules) for url in page_urls
    ]


def test_rules_are_indexed_by_rarest_token(spark):
    input_rows = [("a", ["com", "rare"]), ("b", ["com"]), ("c", [])]
    rules_df = spark.createDataFrame(input_rows, "rule string, tokens array<string>")
    tokens_df = table(spark, [("com",), ("com",), ("rare",)], "token string")
    with Scratch(spark) as scratch:
        assert rows(urls.index_by_rarest_token(rules_df, tokens_df, scratch)) == [
            ("a", "rare"),
            ("b", "com"),
            ("c", ""),
        ]


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = table(
        spark,
        [(None, "a://b/" + "c" * 100_000, "x", "y")] * 2,
        f"{PAGES_SCHEMA}, Host string, token string",
    )
    site_rules_df = urls.create_rule_table(
        spark, [("block", "b"), (None, "b/"), ("allow", None)]
    )
    verdicts_df = urls.classify_urls(
        pages_df, site_rules_df, urls.create_rule_table(spark, [])
    )
    assert (
        rows(verdicts_df, "page_id", "token", "host", "verdict")
        == [(None, "y", "b", "block")] * 2
    )
    assert collect_url_verdicts(spark, [], queries.SITE_RULES, []) == []
