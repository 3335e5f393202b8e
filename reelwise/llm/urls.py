"""Classify URLs against large rule sets using only built-in Spark functions.

Each rule is compiled to a regex and indexed by whichever of its literal tokens occurs in the fewest URLs. An equi-join
on a URL's tokens finds its candidate rules, so only those few regexes are evaluated against it.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.cluster.joins import id_salt, lookup_join
from reelwise.cluster.scratch import Scratch

# Hostname keywords for gambling, drug, adult, tracking and spam sites, and extensions of non-text files.
UNWANTED_PATTERNS = (
    "^casino^*/",
    "^bets^*/",
    "^poker^*/",
    "^pills^*/",
    "^viagra^*/",
    "^adult^*/",
    "^porn^*/",
    "^xxx^*/",
    "^ads^*/",
    "^adserver^*/",
    "^spam^*/",
    ".exe|",
    ".zip|",
    ".jpg|",
    ".png|",
    ".mp4|",
)

_OUTPUT_COLUMNS = ("host", "path", "rule", "pattern", "verdict")
# Salt the join key to avoid skew when many pages share a URL.
_URL_KEYS = ("host", "path", "salt")
_SEPARATOR = r"(?:\A|[^a-z0-9]|\z)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, rule)`` pairs. Prefer reading long lists from files."""
    pairs = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(pairs.cast("array<struct<verdict string, rule string>>"))
    )


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, pattern_rules: DataFrame
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching site ``rule`` and ``pattern``, and a ``verdict``.

    Both rule tables have a ``verdict`` (``allow`` or ``block``) and a ``rule``. A site rule such as ``example.com/en/``
    matches its host and all subdomains, by path prefix. A pattern matches case-insensitively anywhere in the host and
    path, with an empty path treated as ``/``: ``*`` matches any text, ``^`` the start, the end or a non-alphanumeric
    character, and a trailing ``|`` the end. The longest matching rule of each type is chosen, with ties going to
    ``block``. Site rules take precedence over patterns, and the default verdict is ``allow``.

    A null URL, or one without ``://``, has an empty host and path. Rules that are null, empty or lack a valid verdict
    are ignored. All rows are preserved, including duplicates. Existing columns with the output names are replaced.
    """
    url = F.col("url")
    salt = id_salt(pages.drop(*_OUTPUT_COLUMNS))
    parsed = pages.drop(*_OUTPUT_COLUMNS).select(
        F.struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        salt.alias("salt"),
    )
    with Scratch(pages.sparkSession) as scratch:
        distinct_urls = scratch.store(parsed.select(*_URL_KEYS).distinct())
        # Add the empty token to every URL, since it is the index key for rules with no literal token.
        url_tokens = F.array_union(
            F.split(_ascii_lower(F.concat("host", "path")), "[^a-z0-9]+"),
            F.array(F.lit("")),
        )
        tokens = distinct_urls.select("*", F.explode(url_tokens).alias("token"))
        rules = scratch.store(
            _compile_site_rules(site_rules).unionByName(
                _compile_pattern_rules(pattern_rules)
            )
        )
        candidates = lookup_join(
            tokens,
            scratch.store(index_by_rarest_token(rules, tokens, scratch)),
            "token",
        )
        target = F.expr("concat(host, IF(path = '' AND NOT is_site, '/', path))")
        matches = candidates.filter(F.rlike(target, F.col("expression")))
        priority = F.struct(F.length("rule").alias("length"), "verdict", "rule")
        best_matches = matches.groupBy(*_URL_KEYS).agg(
            F.max(F.when(F.col("is_site"), priority)).alias("site"),
            F.max(F.when(~F.col("is_site"), priority)).alias("other"),
        )
        verdict = "coalesce(site.verdict, other.verdict) AS verdict"
        best_matches = scratch.keep(
            best_matches.selectExpr(
                *_URL_KEYS, "site.rule", "other.rule AS pattern", verdict
            )
        )
    classified = lookup_join(
        parsed, best_matches, _URL_KEYS, "left", hot_keys=False
    ).fillna("allow", "verdict")
    return classified.select("row.*", *_OUTPUT_COLUMNS)


def index_by_rarest_token(
    rules: DataFrame, tokens: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per rule, with ``token`` set to the rule's least frequent token in the ``tokens`` DataFrame."""
    rule_tokens = (
        rules.select("*", F.explode_outer("tokens").alias("token"))
        .drop("tokens")
        .fillna("", "token")
    )
    token_counts = lookup_join(
        tokens.groupBy("token").count(),
        rule_tokens.select("token").distinct(),
        "token",
        hot_keys=False,
    )
    with_counts = lookup_join(
        rule_tokens, scratch.store(token_counts), "token", "left"
    ).fillna(0, "count")
    rarest = F.min_by("token", F.struct("count", -F.length("token"), "token"))
    return with_counts.groupBy(*rule_tokens.drop("token").columns).agg(
        rarest.alias("token")
    )


def _escape_regex(text: Column, exclude: str = "") -> Column:
    return F.regexp_replace(text, rf"([\p{{Punct}}&&[^_{exclude}]])", r"\\$1")


def _compile_rules(
    rules: DataFrame, is_site: bool, regex: Column, token_regex: str
) -> DataFrame:
    tokens = F.regexp_extract_all(_ascii_lower(F.col("rule")), F.lit(token_regex), 0)
    valid_rules = rules.filter("rule != '' AND verdict IN ('allow', 'block')")
    compiled_columns = {
        "is_site": F.lit(is_site),
        "expression": regex,
        "tokens": tokens,
    }
    return valid_rules.select("verdict", "rule").withColumns(compiled_columns)


def _compile_site_rules(rules: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(_ascii_lower(host)),
        F.lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    # The last token of a path may be only a prefix of a URL token; the last token of a bare host is always complete.
    return _compile_rules(rules, True, regex, r"[a-z0-9]++(?!\z)|\A[a-z0-9]++")


def _compile_pattern_rules(rules: DataFrame) -> DataFrame:
    regex = F.regexp_replace(_escape_regex(F.col("rule"), "*^"), r"\\\|\z", r"\\z")
    regex = F.replace(
        F.replace(regex, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit(_SEPARATOR)
    )
    # Don't index tokens next to a wildcard or an unanchored end, since they may match only part of a URL token.
    return _compile_rules(
        rules,
        False,
        F.concat(F.lit("(?is)"), regex),
        "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])",
    )
