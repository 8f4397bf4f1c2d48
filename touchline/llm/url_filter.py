"""URL filtering by allow/block rules, falling back to host reputation in the link graph.

Trust propagates from trusted hosts along links as personalised PageRank (Gyöngyi, Garcia-Molina and
Pedersen, 2004). Distrust propagates from blocked hosts along reversed links (Krishnan and Raj,
2006), so a host is penalized for linking to a blocked host, but not for being linked from one.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from touchline.operators.fixed_point import iterate_to_fixed_point
from touchline.operators.joins import lookup, checkpoint_for_lookup
from touchline.operators.lineage import checkpoint

DAMPING = 0.85
# Seeds start at 1 - DAMPING, so the blocking threshold is 1/15 of a seed's initial distrust.
MIN_DISTRUST = 0.01
# A host whose name contains one of these words becomes a blocked seed.
BLOCKED_WORDS = "ads adult bets casino pills poker porn spam viagra xxx".split()
_TOLERANCE = 1e-6
_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?U)(?:[:="']//|\w@)([\w-]++(?:\.[\w-]++)++(?::[0-9]++)?)"""


class UrlRule(NamedTuple):
    """An allow/block rule that matches a host and its subdomains, with ``path`` as path prefix."""

    verdict: str
    host: str
    path: str


def _ascii_lower(value: Column) -> Column:
    return translate(value, ascii_uppercase, ascii_lowercase)


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), _URL, group_index
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    Block rules take precedence over allow rules of the same length.
    """
    host, path = col("host"), col("path")
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
        )
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source`` to ``target`` host links from ``html``, excluding self-links.

    Spam tends to avoid anchor tags, so embedded resources and plain-text URLs or email addresses
    also count as links.
    """
    linked_hosts = regexp_extract_all(col("html").cast("string"), lit(_LINKED_HOST))
    targets = explode(array_distinct(transform(linked_hosts, _ascii_lower))).alias(
        "target"
    )
    links = pages.select(_ascii_lower(_extract_url_part(1)).alias("source"), targets)
    return links.where("source NOT IN ('', target)").distinct()


def select_seed_hosts(
    rule_results: DataFrame, links: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Return each seed ``host`` with a ``trusted`` flag, which is false for blocked seeds.

    A host is blocked if its name contains a blocked word or rules block most of its pages.
    Otherwise it is trusted if rules allow most of its pages.
    """
    linked_hosts = links.select(col("target").alias("host"), lit(0).alias("n_pages"))
    pages = rule_results.select("host", "verdict", lit(1).alias("n_pages"))
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words))
    )

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > F.sum("n_pages")

    trusted = when(has_blocked_word | has_majority("block"), False).when(
        has_majority("allow"), True
    )
    hosts = pages.unionByName(linked_hosts, allowMissingColumns=True).groupBy("host")
    return hosts.agg(trusted.alias("trusted")).dropna()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` in ``seeds`` or ``links``.

    Every seed contributes ``1 - damping``, so scores do not shrink as the graph grows. Each host
    distributes ``damping`` times its score evenly among its neighbours. Both scores are computed
    in the same fixed-point loop.
    """

    def make_node(host_col: str, trusted: Column) -> Column:
        return struct(col(host_col).alias("host"), trusted.alias("trusted"))

    def make_edge(src_col: str, dst_col: str, trusted: bool) -> Column:
        endpoints = make_node(src_col, lit(trusted)).alias("key"), make_node(
            dst_col, lit(trusted)
        ).alias("taker")
        return struct(*endpoints)

    base_scores = seeds.select(
        make_node("host", col("trusted")).alias("key")
    ).distinct()
    scores = base_scores = base_scores.withColumn("value", lit(1 - damping))
    if not links.isEmpty():
        edge_pair = array(
            make_edge("source", "target", True), make_edge("target", "source", False)
        )
        edges = links.select(inline(edge_pair))
        edge_weights = edges.groupBy("key").agg((damping / count("*")).alias("share"))
        edges = checkpoint(lookup(edges, edge_weights, ["key"]))
        dst_nodes = edges.select("taker", lit(0.0))
        base_scores = checkpoint(
            base_scores.union(dst_nodes)
            .groupBy("key")
            .agg(F.sum("value").alias("value"))
        )

        def step(current: DataFrame) -> DataFrame:
            contributions = lookup(edges, current, ["key"]).selectExpr(
                "taker", "share * value"
            )
            return (
                base_scores.union(contributions)
                .groupBy("key")
                .agg(F.sum("value").alias("value"))
            )

        scores = iterate_to_fixed_point(base_scores, step, _TOLERANCE)
    return scores.groupBy("key.host").agg(
        expr("sum(if(key.trusted, value, 0))").alias("trust"),
        expr("sum(if(key.trusted, 0, value))").alias("distrust"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A matching rule takes precedence. Otherwise a page is blocked if its host's distrust is at least
    ``min_distrust`` and exceeds its trust; ties are allowed. ``seeds`` has columns ``host`` and
    ``trusted``, and defaults to ``select_seed_hosts`` with ``BLOCKED_WORDS``. A null URL or one
    without ``://`` has an empty host and path and is allowed; null HTML has no links. Duplicate
    rows are each classified, but their links are deduplicated. Extra columns are ignored, and empty
    input returns an empty result.
    """
    rule_results = apply_rules(pages, rules)
    links = checkpoint(extract_host_links(pages))
    seeds = (
        select_seed_hosts(rule_results, links, BLOCKED_WORDS)
        if seeds is None
        else seeds
    )
    scored = lookup(
        rule_results,
        checkpoint_for_lookup(propagate_trust(links, seeds)),
        ["host"],
        "left",
    )
    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    is_distrusted = (distrust >= min_distrust) & (distrust > trust + _TOLERANCE)
    verdict = coalesce("verdict", when(is_distrusted, "block").otherwise("allow"))
    return scored.withColumns(
        {"verdict": verdict, "trust": trust, "distrust": distrust}
    )
