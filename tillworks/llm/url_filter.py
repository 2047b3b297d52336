"""URL filtering with allow/block rules, falling back to host scores from the link graph when no rule matches.

Trust is personalised PageRank seeded from trusted hosts (Gyöngyi et al., VLDB 2004). Distrust is seeded from blocked
hosts and runs on the reversed graph, so it reaches the hosts that link to them (Krishnan and Raj, AIRWeb 2006).
"""

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from tillworks.llm.frames import join_results
from tillworks.sources.scratch import materialize, materialize_steps

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Split adjacency lists into parts of about this size to avoid skew, even if one host has a third of all links.
_NEIGHBOURS_PER_PART = 1024

# Trust and distrust propagate in the same pass, each keyed by the verdict of its seeds.
_NODE_COLUMNS = ["verdict", "host"]


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A rule also matches
    subdomains of its host. Ties between rules of equal length go to the more specific host.
    """
    if set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW} or {BLOCK}.")
    parsed = pages.withColumns(
        {"host": _lower_ascii(_url_part(1)), "path": _url_part(2)}
    )
    rule = verdict = when(lit(False), "")
    for pattern in sorted(
        rules,
        key=lambda pattern: (len(pattern), pattern.partition("/")[0].count(".")),
        reverse=True,
    ):
        host, slash, path = pattern.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(slash + path)
        rule = rule.when(is_match, pattern)
        verdict = verdict.when(is_match, rules[pattern])
    return parsed.withColumns({"rule": rule, "verdict": verdict})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(source, target)`` host pairs from the links in ``html``, excluding same-host links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        _lower_ascii(_url_part(1)).alias("source"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _lower_ascii(col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def seeds_from_rules(labelled_pages: DataFrame) -> DataFrame:
    """Return ``(host, verdict)`` for hosts where more than half of the pages have the same rule-based verdict."""
    mostly_allowed, mostly_blocked = (
        2 * count_if(col("verdict") == verdict) > count("*")
        for verdict in (ALLOW, BLOCK)
    )
    return (
        labelled_pages.groupBy("host")
        .agg(when(mostly_allowed, ALLOW).when(mostly_blocked, BLOCK).alias("verdict"))
        .dropna()
    )


def _build_adjacency_lists(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each node's ``degree`` and number of ``parts``, and the ``neighbours`` per ``part``."""
    edges_expr = f"inline(array(('{ALLOW}', source AS a, target AS b), ('{BLOCK}', target AS a, source AS b)))"
    edges = materialize(links.selectExpr(edges_expr).toDF(*_NODE_COLUMNS, "neighbour"))
    edge_counts = edges.groupBy(_NODE_COLUMNS).agg(count("*").alias("degree"))
    degrees = materialize(
        edge_counts.withColumn("parts", ceil(col("degree") / _NEIGHBOURS_PER_PART))
    )
    salted_edges = edges.join(degrees, _NODE_COLUMNS).withColumn(
        "part", pmod(xxhash64("neighbour"), "parts")
    )
    # Repartition explicitly; otherwise all of a host's parts would stay in the same partition after the join.
    edges_by_part = salted_edges.repartition(*_NODE_COLUMNS, "part").groupBy(
        *_NODE_COLUMNS, "part"
    )
    return degrees, materialize(
        edges_by_part.agg(collect_list("neighbour").alias("neighbours"))
    )


def _propagate_step(
    deltas: DataFrame, degrees: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Compute each node's rank delta for the next iteration. Contributions are summed map-side before the shuffle."""
    contribution = (damping * col("gain") / col("degree")).alias("share")
    outgoing = deltas.join(degrees, _NODE_COLUMNS).select(
        *_NODE_COLUMNS, contribution, expr("explode(sequence(0, parts - 1)) AS part")
    )
    incoming = adjacency.join(outgoing, [*_NODE_COLUMNS, "part"]).selectExpr(
        "verdict", "explode(neighbours) AS host", "share"
    )
    return incoming.groupBy(_NODE_COLUMNS).agg(F.sum("share").alias("gain"))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> DataFrame:
    """Return ``(host, trust, distrust)`` for the seeds and every host reachable from them.

    Each seed starts with a mass of 1, so thresholds are independent of graph size. A host keeps ``1 - damping`` of its
    incoming mass and splits the rest among its neighbours; dangling nodes discard the rest. Convergence requires the
    delta summed over all hosts to fall below ``tolerance``, since many small deltas can later accumulate in one host.
    Iteration is capped at ``max_iterations``, leaving at most ``damping ** max_iterations`` of the mass unpropagated.
    """

    def run_pagerank() -> DataFrame:
        degrees, adjacency = _build_adjacency_lists(links)
        deltas = [
            materialize(
                seeds.select(
                    "verdict", "host", lit(1 - damping).alias("gain")
                ).distinct()
            )
        ]
        while (
            len(deltas) <= max_iterations
            and (deltas[-1].agg(F.sum("gain")).first()[0] or 0) >= tolerance
        ):
            deltas.append(
                materialize(_propagate_step(deltas[-1], degrees, adjacency, damping))
            )
        totals = (
            reduce(DataFrame.union, deltas)
            .groupBy("host")
            .pivot("verdict", [ALLOW, BLOCK])
            .sum("gain")
            .fillna(0.0)
        )
        # Round so that floating-point summation order cannot break a tie.
        return totals.select(
            "host",
            F.round(ALLOW, 12).alias("trust"),
            F.round(BLOCK, 12).alias("distrust"),
        )

    return materialize_steps(links.sparkSession, run_pagerank)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Add ``trust``, ``distrust`` and the ``apply_rules`` columns to rows with ``url`` and ``html``.

    If no rule matches, ``verdict`` is ``block`` when distrust is at least ``min_distrust`` and exceeds trust; ties are
    allowed. Seeds come from ``seeds_from_rules`` plus any extra ``(host, verdict)`` rows, such as a large blocklist.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null HTML has no links; other HTML
    is scanned in full. Every row is classified, including duplicates, but duplicate links count only once.
    """
    labelled_pages = apply_rules(pages, rules)
    rule_seeds = seeds_from_rules(labelled_pages)
    scores = propagate_trust(
        extract_host_links(pages),
        (
            rule_seeds
            if seeds is None
            else rule_seeds.union(seeds.select("host", "verdict"))
        ),
    )
    scored_pages = join_results(labelled_pages, col("host"), scores).fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    return scored_pages.withColumn(
        "verdict", coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    )
