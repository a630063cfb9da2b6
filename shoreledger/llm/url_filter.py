"""URL allowlists and blocklists, with each rule indexed by its rarest literal token.

A rule is a host and a path prefix, such as `example.org/es/`. It matches that host and all its subdomains.
`*` matches any sequence of characters, except `/` in the host. A rule without a path matches every path.

A token is a maximal run of ASCII letters and digits. A URL can match a rule only if it contains all the rule's literal
tokens, so it is enough to index the rule by the token found in the fewest URLs. Looking up a URL's tokens then returns
a few candidate rules regardless of list size, and only their regular expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.llm.documents import ascii_lower
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join, bloom_filter_join
from shoreledger.sources.workspace import staged

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"

# Skip tokens next to a wildcard or at the end of the path prefix: they may be part of a longer token in the URL.
_LITERAL_TOKEN = rf"(?<![A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])"

# Sentinel token added to every URL, used to index rules that have no literal token.
_ANY_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or missing `://`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if null or missing `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page as a `page` struct, with the `host` and `path` of its `url`, the matching `rule` and `verdict`.

    `rules` has the columns `rule` and `verdict`; rows with a null are ignored. The longest matching rule takes priority,
    with ties resolved in favour of `block`. If no rule matches, as for a null URL, `rule` is null and the verdict is
    `default`. Duplicate pages are preserved, and empty input yields no rows.
    """
    parsed_pages = _with_host_and_path(pages)
    classified = skew_join(
        parsed_pages, _find_best_matching_rules(parsed_pages, rules), ["host", "path"]
    )
    return classified.select(
        "page",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages that `classify_urls` allows. Almost all pages with the default verdict avoid the shuffle."""
    parsed_pages = _with_host_and_path(pages)
    non_default_urls = staged(
        _find_best_matching_rules(parsed_pages, rules)
        .filter(F.col("verdict") != default)
        .select("host", "path")
    )
    join_type = "left_anti" if default == ALLOW else "left_semi"
    return bloom_filter_join(
        parsed_pages, non_default_urls, ["host", "path"], join_type
    ).select("page.*")


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `verdict` and regex `pattern`, keyed by its least frequent `token` in `url_tokens`."""
    rule = F.col("rule")
    parsed_rules = rules.select("rule", "verdict").dropna().distinct()
    parsed_rules = parsed_rules.withColumns(
        {
            "host": ascii_lower(F.substring_index(rule, "/", 1)),
            "path": F.regexp_extract(rule, r"(?s)/.*", 0),
        }
    )
    literal_tokens = F.regexp_extract_all(
        F.expr("concat(host, nvl(nullif(path, ''), '/'))"), F.lit(_LITERAL_TOKEN), 0
    )
    rule_tokens = parsed_rules.select(
        "rule",
        "verdict",
        _build_rule_regex(F.col("host"), F.col("path")).alias("pattern"),
        F.explode_outer(literal_tokens).alias("token"),
    )
    rule_tokens = staged(rule_tokens.fillna(_ANY_TOKEN, ["token"]))
    matched_tokens = bloom_filter_join(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        ["token"],
        "left_semi",
    )
    rule_token_counts = skew_join(
        rule_tokens,
        aggregate_by(matched_tokens, ["token"], n_urls="count(*)"),
        ["token"],
    )
    return staged(
        aggregate_by(
            rule_token_counts,
            ["rule", "verdict", "pattern"],
            token="min_by(token, (nvl(n_urls, 0), token))",
        )
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.col("url")
    return pages.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )


def _find_best_matching_rules(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each distinct `host` and `path` that has a match."""
    distinct_urls = staged(parsed_pages.select("host", "path").distinct()).filter(
        "host <> ''"
    )
    host_and_path = F.concat("host", "path")
    distinct_tokens = F.array_distinct(
        F.regexp_extract_all(host_and_path, F.lit(_TOKEN), 0)
    )
    url_tokens = distinct_urls.select(
        "host",
        "path",
        F.explode(F.array_append(distinct_tokens, _ANY_TOKEN)).alias("token"),
    )

    candidates = bloom_filter_join(
        url_tokens, build_rule_index(rules, url_tokens), ["token"], "inner"
    )
    matches = candidates.filter(F.regexp_like(host_and_path, F.col("pattern")))
    priority_sql = f"struct(length(rule), verdict = '{BLOCK}', rule, verdict)"
    best_matches = aggregate_by(matches, ["host", "path"], best=f"max({priority_sql})")
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build a regex that matches a rule at the start of a URL's concatenated host and path."""
    subdomain_pattern = F.lit(r"(?s)^(?:[^/]*\.)?")
    host_pattern = F.replace(_escape_regex(host), F.lit("*"), F.lit("[^/]*"))
    # The earliest match of the literal after a wildcard is sufficient, so use an atomic group to avoid backtracking.
    path_pattern = F.regexp_replace(_escape_regex(path), r"\*([^*]*)", "(?>.*?$1)")
    return F.concat(subdomain_pattern, host_pattern, F.lit(r"(?=/|\z)"), path_pattern)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"[\\.+?^$|(){}\[\]]", r"\\$0")
