"""URL filtering: apply static rules first, then fall back to host scores from the link graph.

Trust is a personalised PageRank seeded at trusted hosts. Distrust is seeded at blocked hosts and
propagates along reversed links, because a host controls only its outbound links. Everything uses
the DataFrame API, with links deduplicated to one row per host pair.

Distrust is split among the hosts that link to a blocked host, so a large link farm dilutes it.
Exposure also propagates backwards, but is averaged over each host's outbound links, regardless of
the target's in-degree. It never propagates into a seed, so linking to a trusted host adds none.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_SCORES = _TRUST, _DISTRUST, _EXPOSURE = "trust", "distrust", "exposure"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""<[aA](?=\s)[^<>]*?\s(?i:href\s*=\s*+["']?\s*(?:https?:)?)//([^/?#"'<>\s]+)"""
)


class Rule(NamedTuple):
    """A rule matching ``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class Propagation:
    """Score propagation settings. ``threshold`` applies to both distrust and exposure.

    Each seed starts with unit mass. A host retains ``1 - damping`` of its incoming mass and
    propagates the rest, until the residual can add at most ``tolerance`` to any score. The
    residual decays by ``damping`` or faster, so iterations grow logarithmically with seed count.
    """

    damping: float = 0.85
    threshold: float = 0.01
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Propagation ends only if 0 <= damping < 1 and tolerance > 0."
            )


def filter_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    propagation: Propagation = Propagation(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host scores for each page.

    The longest matching rule applies, with ties broken by rule order. Unmatched pages take their
    host's verdict from ``classify_hosts``. A null URL, or one without ``://``, has an empty host
    and path and is allowed. Null HTML has no links. Duplicate rows and null ids are preserved,
    and other columns are ignored.
    """
    hosts = materialize(
        classify_hosts(extract_host_links(pages), seeds, propagation), "hosts"
    )
    rule = longest_matching_rule(col("host"), col("path"), rules)
    return skew_safe_join(_parse_urls(pages), hosts, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], "verdict", lit(ALLOW)).alias("verdict"),
        *(coalesce(score, lit(0.0)).alias(score) for score in ("trust", "distrust")),
    )


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none match."""
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append(
            when(matches, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def build_seed_hosts(
    pages: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str]
) -> DataFrame:
    """Derive seeds (``host``, ``verdict``) for a crawl that has rules but no host lists.

    A host is blocked if a token in its name is a blocked word. Otherwise it is trusted if a rule
    allows any of its pages or, failing that, blocked if a rule blocks its root path.
    """
    host = col("host")
    is_allowed = longest_matching_rule(host, col("path"), rules)["verdict"] == ALLOW
    hosts = _parse_urls(pages).groupBy("host").agg(F.max(is_allowed).alias("vouched"))
    blocklist = lit(list(blocked_words)).cast("array<string>")
    verdict = (
        when(arrays_overlap(split(host, "[^a-z]+"), blocklist), BLOCK)
        .when(col("vouched"), ALLOW)
        .when(longest_matching_rule(host, lit("/"), rules)["verdict"] == BLOCK, BLOCK)
    )
    return hosts.select("host", verdict.alias("verdict")).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from anchors, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = pages.select(
        _host().alias("source"), explode_outer(targets).alias("target")
    )
    links = links.withColumn("target", _ascii_lower(col("target")))
    return links.filter("source != '' AND source != target").distinct()


def classify_hosts(
    links: DataFrame, seeds: DataFrame, propagation: Propagation = Propagation()
) -> DataFrame:
    """Return ``trust``, ``distrust``, ``exposure`` and ``verdict`` for each ``host`` reached.

    Seeds keep their verdict, and a seed with conflicting verdicts is blocked. Any other host is
    blocked if its distrust or exposure reaches the threshold and exceeds its trust. Mass at
    dangling hosts is not redistributed.
    """
    seeds = seeds.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    seeds = seeds.groupBy("host").agg(
        F.max(col("verdict") == BLOCK).alias("seed_blocked")
    )
    score_types = when(col("seed_blocked"), lit([_DISTRUST, _EXPOSURE]))
    score_types = explode(score_types.otherwise(lit([_TRUST]))).alias("score")
    frontiers = [
        materialize(seeds.select("*", score_types, lit(1.0).alias("mass")), "mass")
    ]
    links = materialize(links.select("source", "target").dropna().distinct(), "links")
    transitions = _build_transitions(links, frontiers[0])
    while _residual_bound(frontiers[-1]) > propagation.tolerance:
        propagated_mass = F.sum(col("mass") * col("share") * propagation.damping).alias(
            "mass"
        )
        next_frontier = skew_safe_join(transitions, frontiers[-1], ["host", "score"])
        next_frontier = next_frontier.groupBy(col("next").alias("host"), "score").agg(
            propagated_mass
        )
        frontiers.append(materialize(next_frontier, "mass"))

    def sum_retained_mass(score: str) -> Column:
        mass = when(col("score") == score, col("mass")).otherwise(0.0)
        return F.round(F.sum(mass) * (1 - propagation.damping), 12).alias(score)

    mass_by_host = union_by_name(*frontiers).groupBy("host")
    scores = mass_by_host.agg(
        *map(sum_retained_mass, _SCORES), F.max("seed_blocked").alias("seed_blocked")
    )
    risk_score = greatest(_DISTRUST, _EXPOSURE)
    is_suspicious = (risk_score >= propagation.threshold) & (risk_score > col(_TRUST))
    verdict = when(coalesce("seed_blocked", is_suspicious), BLOCK).otherwise(ALLOW)
    return scores.select("host", *_SCORES, verdict.alias("verdict"))


def _residual_bound(frontier: DataFrame) -> float:
    """Return an upper bound on how much the frontier's mass can still add to any host's score.

    Trust and distrust could all flow to one host, so they are bounded by their total mass.
    Exposure is averaged, so it is bounded by its maximum.
    """
    bound = when(col("score") == _EXPOSURE, F.max("mass")).otherwise(F.sum("mass"))
    return max(
        (mass for _, mass in frontier.groupBy("score").agg(bound).collect()),
        default=0.0,
    )


def _build_transitions(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Build the edges for each ``score``, weighted by the ``share`` of host mass they carry."""

    def normalize_by_degree(endpoint: str) -> DataFrame:
        return skew_safe_join(
            links,
            links.groupBy(endpoint).agg((1 / count("*")).alias("share")),
            [endpoint],
        )

    outgoing = normalize_by_degree("source")
    incoming = normalize_by_degree("target")
    non_seed_links = skew_safe_join(
        outgoing, seeds.selectExpr("host AS source"), ["source"], "left_anti"
    )
    columns = ("host", "next", "share", "score")
    transitions = union_by_name(
        outgoing.select("source", "target", "share", lit(_TRUST)).toDF(*columns),
        incoming.select("target", "source", "share", lit(_DISTRUST)).toDF(*columns),
        non_seed_links.select("target", "source", "share", lit(_EXPOSURE)).toDF(
            *columns
        ),
    )
    return materialize(transitions, "steps")


def _parse_urls(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
