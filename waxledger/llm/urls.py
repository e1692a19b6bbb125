"""URL parsing and allow/block rule matching on hosts and paths."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.operators.joins import join_on

# A domain name has at most this many labels (RFC 1035).
_MAX_LABELS = 127


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching ``host`` and ``path`` and its ``verdict``, or nulls.

    A rule such as ``example.org/news/`` matches that host and its subdomains when the path starts
    with ``/news/``. Ties on length go to ``block`` over ``allow``, then to the lexicographically
    greater rule. Rules are looked up once per host by domain suffix, which scales to millions of
    rules.
    """
    parsed_rules = rules.filter(
        "rule IS NOT NULL AND verdict IN ('allow', 'block')"
    ).select(
        lower_ascii(F.substring_index("rule", "/", 1)).alias("domain"),
        F.struct(
            F.length("rule").alias("length"),
            "verdict",
            "rule",
            F.regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        ).alias("entry"),
    )
    n_labels = f"least(size(split(host, '[.]')), {_MAX_LABELS})"
    domain_suffixes = (
        f"transform(sequence(1, {n_labels}), n -> substring_index(host, '.', -n))"
    )
    host_domains = (
        urls.select("host")
        .distinct()
        .selectExpr("host", f"explode({domain_suffixes}) AS domain")
    )
    rules_by_host = (
        join_on(host_domains, parsed_rules, ["domain"])
        .groupBy("host")
        .agg(F.collect_set("entry").alias("entries"))
    )
    best_match = F.expr(
        "array_max(filter(entries, entry -> startswith(path, entry.path)))"
    )
    return (
        join_on(urls, rules_by_host, ["host"], "left")
        .withColumn("best", best_match)
        .select(*urls.columns, "best.rule", "best.verdict")
    )
