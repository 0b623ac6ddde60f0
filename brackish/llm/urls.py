"""URL filtering using explicit rules and empirical-Bayes host reputation."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from brackish.llm.rows import with_struct_fields
from brackish.operators.joins import null_safe_join
from brackish.sources.files import materialize
from brackish.sources.tables import create_lookup_table

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

# (level, parent) pairs in top-down order. Each level uses its parent's posterior as its prior.
_LEVELS = (("suffix", "web"), ("domain", "suffix"), ("host", "domain"))
# Prior strength in pages: minimum, maximum, and the default when there are too few siblings.
_WEAKEST = 2.0
_STRONGEST = 200.0
_DEFAULT_STRENGTH = 10.0


def split_url(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if the URL has no '://'."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [
        coalesce(host, lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
    ]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small lookup table of (`verdict`, `host`, `path`) rules for `classify_urls`."""
    return create_lookup_table(
        spark, rules, dict.fromkeys(["verdict", "host", "path"], "string")
    )


def host_reputation(
    outcomes: DataFrame,
    num_stddevs: float = 2.0,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior `bad_rate` and its lower `bound` for each `host`.

    The bound is the rate minus `num_stddevs` standard deviations, floored at zero. `outcomes` has
    one row per page, with a `host` and a boolean `bad` that is null if unlabelled.

    A host's rate has a beta prior centred on its registered domain's posterior, a domain's on its
    suffix's posterior, and a suffix's on the overall rate. Hosts with few or no labels therefore
    shrink towards their parent's rate, while hosts with many rely on their own data. Each level's
    prior strength is estimated from the overdispersion among siblings.
    """
    totals = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    hosts = outcomes.groupBy("host").agg(
        count("bad").alias("n"), count_if("bad").alias("k")
    )
    hosts = materialize(
        hosts.withColumns({**_domain_hierarchy(long_suffixes), "web": lit("")})
    )

    rates = (
        hosts.groupBy("web")
        .agg(*totals)
        .withColumn("bad_rate", expr("(k + 1) / (n + 2)"))
    )
    for level, parent in _LEVELS:
        priors = rates.selectExpr(
            parent, "n AS parent_n", "k AS parent_k", "bad_rate AS prior"
        )
        counts = materialize(
            null_safe_join(hosts.groupBy(level, parent).agg(*totals), priors, parent)
        )
        strength = estimate_prior_strength(counts)
        weight = col("n") + strength
        posterior = (col("k") + strength * col("prior")) / weight
        rates = counts.withColumns({"bad_rate": posterior, "weight": weight})

    stddev = expr("sqrt(bad_rate * (1 - bad_rate) / (weight + 1))")
    lower_bound = greatest(col("bad_rate") - num_stddevs * stddev, lit(0.0))
    return rates.select("host", "bad_rate", lower_bound.alias("bound"))


def estimate_prior_strength(counts: DataFrame) -> float:
    """Estimate the beta-binomial prior strength in pages by the method of moments over all siblings.

    Each row has `k` bad pages out of `n` labelled, and its parent's totals `parent_k` and `parent_n`.
    """
    labelled = counts.where("n > 0").selectExpr(
        "n", "k", "parent_k / parent_n AS p", "1 - n / parent_n AS others"
    )
    excess_variance, scale = labelled.selectExpr(
        "sum(pow(k - n * p, 2) / n - p * (1 - p) * others)",
        "sum(p * (1 - p) * others * (n - 1))",
    ).first()
    if not scale:
        return _DEFAULT_STRENGTH
    correlation = max(excess_variance / scale, 1 / (_STRONGEST + 1))
    return max(1 / correlation - 1, _WEAKEST)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_bad_rate: float = 0.3,
    url_column: str = "url",
    outcome_column: str = "bad",
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `verdict`, `bad_rate` and `bound` columns.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match sets the verdict, and block rules win ties. If no rule matches, a page is blocked
    when the lower `bound` from `host_reputation` exceeds `max_bad_rate`, so uncertain estimates
    favour allowing the host.

    Null and malformed URLs get an empty host, which is scored like any other. Duplicate rows are
    preserved and each counts as an observation. Empty input produces empty output. Reputation and
    candidate rules are computed per host and joined to the pages once.
    """
    url = col(url_column).cast("string")
    is_bad = col(outcome_column).cast("boolean")
    parsed = pages.select(
        struct("*").alias("row"), *split_url(url), is_bad.alias("bad")
    )
    hosts = host_reputation(parsed, long_suffixes=long_suffixes)
    hosts = materialize(hosts.join(_rules_by_host(hosts, rules), "host", "left"))

    best_match = get(
        F.filter("rules", lambda rule: col("path").startswith(rule.path)), 0
    )
    reputation_verdict = when(col("bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    verdict = coalesce(best_match.verdict, reputation_verdict).alias("verdict")
    result = struct(
        "host", "path", best_match.rule.alias("rule"), verdict, "bad_rate", "bound"
    )
    return with_struct_fields(
        null_safe_join(parsed.drop("bad"), hosts, "host"), result, "row.*"
    )


def _domain_hierarchy(long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive a host's registered `domain` and public `suffix`. An IP address is its own domain."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(?::\d*+)?\z", "")
    suffix, domain = (substring_index(hostname, ".", -depth) for depth in (1, 2))
    for depth in sorted({long_suffix.count(".") + 1 for long_suffix in long_suffixes}):
        candidate_suffix = substring_index(hostname, ".", -depth)
        is_known = candidate_suffix.isin(*long_suffixes)
        suffix = when(is_known, candidate_suffix).otherwise(suffix)
        domain = when(is_known, substring_index(hostname, ".", -depth - 1)).otherwise(
            domain
        )
    is_ip_address = hostname.rlike(r"(?:^|\.)\d++\z|]\z")
    return {
        "domain": when(is_ip_address, hostname).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
    }


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each `host` and its parent domains, sorted by precedence."""
    rules = rules.select("verdict", col("host").alias("ending"), "path").dropna()
    max_depth = rules.agg(F.max(size(split("ending", r"\.")))).first()[0] or 1
    suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    rule_name = concat("ending", "path")
    rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    return (
        hosts.select("host", explode(array_distinct(array(*suffixes))).alias("ending"))
        .join(rules, "ending")
        .groupBy("host")
        .agg(sort_array(collect_set(rule), asc=False).alias("rules"))
    )
