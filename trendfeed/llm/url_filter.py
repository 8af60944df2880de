"""URL filter: explicit rules first, then a tree of path templates learnt per host.

A rule is a host with a path prefix, written like ``example.com/en/``, and holds for the
host and its subdomains. The longest fitting rule decides.

Pages that no rule decides are judged by their template: the host with the path's segments, where
variable ones are wildcards. The first ``DEPTH - 1`` segments are levels of a tree and the rest of
the path is one more. Segments that hold a digit are one branch from the start. On each level,
branches of a node join a wildcard if

- no page below them has a label, or
- they are labelled, as others are, and their share of blocked pages doesn't differ significantly
  from the node's.

A branch that joins a wildcard counts as at most one page there, so that one large blocked
section can't condemn the others, however many they are.

A template is rejected if its smoothed share of blocked pages, among those that have a label,
reaches ``PURITY``. Without labels that share is a half, so unknown templates stay.

Only counts per template go through the tree, never single pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendfeed.session import reliable_checkpoint

DEPTH = 4
PURITY = 0.8
SIGNIFICANT_Z = 1.96
# What stands for variable segments; no path holds a question mark, and no other segment is "0".
WILDCARD, NUMBERED = "?", "0"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question or number sign, A-Z folded."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question or number sign."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null. ``rules`` is a short,
    written list of (rule, 'allow' or 'block')."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def template_verdicts(counts: DataFrame) -> DataFrame:
    """Judge templates from ``host, template, labelled, blocked``: the path's segments as an
    array with their counts of labelled and blocked pages. Adds ``rejected``."""
    levels = [f"_s{i}" for i in range(DEPTH)]
    segments = [F.coalesce(F.get("template", F.lit(i)), F.lit("")) for i in range(DEPTH - 1)]
    rest = F.array_join(F.slice("template", DEPTH, F.greatest(F.size("template") - DEPTH + 1, F.lit(0))), "/")
    tree = counts.select(
        "host",
        "template",
        *[F.col(c).cast("double").alias(c) for c in ("labelled", "blocked")],
        *[s.alias(level) for s, level in zip([*segments, rest], levels, strict=True)],
    )
    for i, level in enumerate(levels):
        node = ["host", *levels[:i]]
        branches = tree.groupBy(*node, level).agg(F.sum("labelled").alias("_n"), F.sum("blocked").alias("_k"))
        nodes = branches.groupBy(*node).agg(
            F.count_if(F.col("_n") > 0).alias("_known"), F.sum("_n").alias("_node_n"), F.sum("_k").alias("_node_k")
        )
        share = F.try_divide("_node_k", "_node_n")
        spread = F.sqrt(F.try_divide(share * (1 - share), F.col("_n")))
        alike = F.abs(F.try_divide("_k", "_n") - share) <= SIGNIFICANT_Z * spread + 1e-9
        variable = (F.col("_n") == 0) | ((F.col("_known") > 1) & alike)
        merged = branches.join(nodes, node).select(
            *node,
            level,
            F.when(variable, F.lit(WILDCARD)).otherwise(F.col(level)).alias("_merged"),
            F.when(variable, F.greatest("_n", F.lit(1.0))).otherwise(1.0).alias("_weight"),
        )
        # Each level reads the last one several times, so it starts from a written table.
        tree = reliable_checkpoint(
            tree.join(merged, [*node, level])
            .withColumns({level: F.col("_merged"), "labelled": F.col("labelled") / F.col("_weight"), "blocked": F.col("blocked") / F.col("_weight")})
            .drop("_merged", "_weight")
        )
    judged = tree.groupBy("host", *levels).agg(
        ((F.sum("blocked") + 1) / (F.sum("labelled") + 2) >= PURITY - 1e-9).alias("rejected")
    )
    return tree.join(judged, ["host", *levels]).select("host", "template", "rejected")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Host, path, rule and verdict of every page.

    A null url, or one without ``://``, has an empty host and path, fits no rule and is
    judged like any other template. Repeated rows are each judged; an empty table gives no
    rows; other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    segments = F.split(F.regexp_replace(path, "^/", ""), "/")
    parsed = (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("_rule", fitting_rule(host, path, rules))
        .withColumn("template", F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit(NUMBERED)).otherwise(s)))
    )
    verdict = F.col("_rule.verdict")
    counts = parsed.groupBy("host", "template").agg(
        F.count(verdict).alias("labelled"), F.count(F.when(verdict == "block", 1)).alias("blocked")
    )
    learnt = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return parsed.join(template_verdicts(counts), ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(verdict, learnt).alias("verdict")
    )
