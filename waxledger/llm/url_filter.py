"""Classify URLs by allow/block rules, falling back to the host link graph when no rule matches.

Trust is personalised PageRank seeded from trusted hosts, since good sites rarely link to bad ones
(Gyongyi et al., "Combating web spam with TrustRank", 2004). Distrust is seeded from blocked hosts
and follows reversed links, since hosts that link to spam are likely spam (Krishnan and Raj, "Web
spam detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.corpus import null_to_empty, materialize_to_scratch
from waxledger.llm.urls import apply_rules, extract_host, lower_ascii, extract_path
from waxledger.operators.joins import join_on, union_by_name

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_WORDS = (
    "adult",
    "ads",
    "adserver",
    "bets",
    "betting",
    "casino",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_SITE_PREFIX_PATTERN = r"^(?:www|m|mobile|amp|blog)\.(?=.*\.)"
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, and the threshold for blocking a host.

    Scores are relative to a restart weight of 1 per seed, so they do not shrink as seeds are added.
    A non-seed host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    iterations: int = 20
    min_distrust: float = 0.05


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign each page the ``verdict`` of its longest matching ``rule``, or else of its host.

    ``rules`` has ``rule`` and ``verdict``, and ``seeds`` has ``host`` and ``verdict``; a verdict is
    ``allow`` or ``block``. Seeds default to the result of ``derive_seeds_from_rules``. Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A null or unparseable URL gets an empty host and path and is excluded from the graph. Null HTML
    has no links, and HTML is never truncated. Hosts with no score or tied scores are allowed.
    Duplicate rows and rows with a null id are classified normally, extra columns are ignored, and
    empty input produces empty output.
    """
    linked_hosts = F.regexp_extract_all(
        null_to_empty("html"), F.lit(_LINKED_HOST_PATTERN)
    )
    parsed_pages = materialize_to_scratch(
        pages.select(
            "page_id",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
            F.array_distinct(F.transform(linked_hosts, lower_ascii)).alias("linked"),
        )
    )
    rule_verdicts = materialize_to_scratch(
        apply_rules(parsed_pages.drop("linked"), rules)
    )
    host_verdicts = classify_hosts(
        build_host_edges(parsed_pages),
        derive_seeds_from_rules(rule_verdicts) if seeds is None else seeds,
        propagation,
    )
    joined = join_on(
        rule_verdicts,
        host_verdicts.withColumnRenamed("verdict", "by_links"),
        ["host"],
        "left",
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict"),
        "trust",
        "distrust",
    ).fillna(0.0, ["trust", "distrust"])


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build distinct (``src``, ``dst``) edges from each ``host`` to its ``linked`` hosts.

    A host with a prefix such as ``www.`` or ``m.`` also gets edges to and from its bare domain, so
    that the hosts of one site share their reputation.
    """
    links = pages.selectExpr("host AS src", "explode(linked) AS dst")
    aliases = pages.select(F.col("host").alias("src")).distinct()
    aliases = aliases.withColumn(
        "dst", F.regexp_replace("src", _SITE_PREFIX_PATTERN, "")
    )
    edges = union_by_name(
        [links, aliases, aliases.selectExpr("dst AS src", "src AS dst")]
    )
    return edges.filter("src != dst AND src != ''").distinct()


def derive_seeds_from_rules(
    rule_verdicts: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Return hosts with a blocked word in their name or a majority verdict across their pages."""
    blocked_words_array = F.lit(list(blocked_words)).cast("array<string>")
    verdict = (
        F.when(
            F.arrays_overlap(F.split("host", "[^a-z]+"), blocked_words_array), "block"
        )
        .when(F.expr("2 * count_if(verdict = 'block') > count(*)"), "block")
        .when(F.expr("2 * count_if(verdict = 'allow') > count(*)"), "allow")
    )
    return (
        rule_verdicts.groupBy("host")
        .agg(verdict.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )


def classify_hosts(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for every ``host`` reached from a seed.

    A seed keeps its own verdict, and ``block`` takes precedence if it has both.
    """
    seeds = materialize_to_scratch(
        seeds.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
        .groupBy("host")
        .agg(F.max("verdict").alias("side"))
    )
    edges_by_side = edges.selectExpr(
        "stack(2, 'allow', src, dst, 'block', dst, src) AS (side, host, to)"
    )
    scores = personalised_page_rank(edges_by_side, seeds, propagation)

    def aggregate_score(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("score")).otherwise(0.0))

    distrust_exceeds_trust = F.round(F.col("distrust") - F.col("trust"), 9) > 0
    should_block = distrust_exceeds_trust & (
        F.col("distrust") >= propagation.min_distrust
    )
    return (
        scores.groupBy("host")
        .agg(
            aggregate_score("allow").alias("trust"),
            aggregate_score("block").alias("distrust"),
        )
        .join(seeds, "host", "left")
        .withColumn(
            "verdict",
            F.coalesce("side", F.when(should_block, "block").otherwise("allow")),
        )
        .drop("side")
    )


def personalised_page_rank(
    edges: DataFrame, seeds: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Compute a ``score`` per ``side`` and ``host`` over directed (``host``, ``to``) edges.

    Each iteration splits ``damping`` times a host's score evenly across its outgoing edges and adds
    1 to each seed. Up to a constant factor, this is PageRank in which teleports and dangling nodes
    lead to the seeds.
    """
    node_key = ["side", "host"]
    edges = materialize_to_scratch(edges)
    weights = edges.groupBy(*node_key).agg(
        (propagation.damping / F.count("*")).alias("share")
    )
    weighted_edges = materialize_to_scratch(join_on(edges, weights, node_key))
    scores = restart_scores = seeds.select(*node_key, F.lit(1.0).alias("score"))
    for iteration in range(1, propagation.iterations + 1):
        contributions = join_on(weighted_edges, scores, node_key).selectExpr(
            "side", "to", "score * share"
        )
        scores = (
            restart_scores.union(contributions)
            .groupBy(*node_key)
            .agg(F.sum("score").alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize_to_scratch(scores)
    return scores
