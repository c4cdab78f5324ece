"""URL filtering with manual rules and a learned tree of path templates, using only built-in Spark functions.

Each host has its own tree, built from labelled URLs one path segment at a time. Numbers and IDs in a segment
are replaced with placeholders. Branches that have low support, or whose bad-URL rate does not differ from their
parent's, collapse into the wildcard `*`; the rest merge with branches that have a statistically similar rate.
Merged branches share one subtree. A URL is blocked if its deepest matching template meets the purity threshold.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.constants import array_literal
from cardsieve.operators.relational import join_skewed, sums, union_all
from cardsieve.scratch import materialize

WILDCARD = "*"

# Matches hashes and UUIDs: eight or more hex digits and dashes, including at least one digit and one letter.
_ID_PATTERN = r"(?i)(?<![0-9a-z-])(?=[a-f-]*+\d)(?=[\d-]*+[a-f])[\da-f-]{8,}+(?![a-z])"

# Significant branches are first binned into this many bands by bad-URL rate, which bounds the cost of merging.
_BANDS = 10

_NODE_KEYS = ["host", "parent"]


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds and smoothing parameters for the template tree.

    A branch is significant if it has at least `min_support` labels and its bad-URL rate is more than `min_z`
    standard errors from its parent's. Purity is the bad-URL rate smoothed with `prior_urls` pseudo-observations
    at rate `prior_purity`. The segment at `max_depth` holds the remainder of the path.
    """

    min_support: int = 5
    min_z: float = 3.0
    prior_urls: float = 4.0
    prior_purity: float = 0.25
    min_purity: float = 0.8
    max_depth: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """Per-host trees of path templates, stored as one DataFrame per depth.

    `levels[0]` has one row per host. Deeper levels hold edges from a `parent` template to `template` via `segment`.
    Every row includes its template's `labelled` and `bad` URL counts and smoothed `purity`.
    """

    levels: Sequence[DataFrame]
    settings: TemplateSettings

    def templates(self) -> DataFrame:
        """Return all distinct templates with their counts, for review."""
        return union_all(
            level.select(self.levels[0].columns) for level in self.levels
        ).distinct()


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path between the host and `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct of `name` and `verdict`, or null. Block rules win ties.

    Every URL is checked against every rule, so this suits a manually curated list, not millions of domains.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict, rule.host),
        reverse=True,
    )
    entries = [
        {
            "suffix": f".{rule.host.lower()}",
            "path": rule.path,
            "name": rule.host + rule.path,
            "verdict": rule.verdict,
        }
        for rule in sorted_rules
    ]
    rule_array = array_literal(
        entries,
        "array<struct<suffix: string, path: string, name: string, verdict: string>>",
    )
    dotted_host = F.concat(F.lit("."), host)
    return F.get(
        F.filter(
            rule_array,
            lambda rule: dotted_host.endswith(rule["suffix"])
            & path.startswith(rule["path"]),
        ),
        0,
    )


def learn_templates(
    urls: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> TemplateTree:
    """Build the trees from `url` and `is_bad` columns. Null labels are ignored; duplicate rows each count."""
    labelled_urls = urls.where(F.col("is_bad").isNotNull())
    parsed = labelled_urls.select(
        extract_host("url").alias("host"),
        _split_path(extract_path("url"), settings),
        "is_bad",
    )
    counts = parsed.groupBy("host", "segments").agg(
        F.count("*").alias("labelled"), F.count_if("is_bad").alias("bad")
    )
    paths = materialize(counts.withColumn("template", F.lit("")), "url-paths")
    hosts = paths.groupBy("host", "template").agg(*sums("labelled", "bad"))
    levels = [
        materialize(hosts.withColumn("purity", _purity(settings)), "url-templates")
    ]
    while not (
        active_paths := _with_next_segment(paths, len(levels)).where(
            F.col("segment").isNotNull()
        )
    ).isEmpty():
        edges = materialize(_build_tree_level(active_paths, settings), "url-templates")
        paths = materialize(
            _follow_edges(active_paths, edges).select(paths.columns), "url-paths"
        )
        levels.append(edges)
    return TemplateTree(levels, settings)


def classify_urls(
    pages: DataFrame, tree: TemplateTree, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each row's `url`, adding or overwriting `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    A matching rule takes precedence over the tree. A host without labels has no template and is allowed by default.
    A null or malformed URL gets an empty host and path. Duplicate rows get the same verdict.
    """
    url_parts = (
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        _split_path(extract_path("url"), tree.settings),
    )
    parsed = pages.select(F.struct(pages["*"]).alias("page"), *url_parts)
    hosts, *levels = tree.levels
    matches = join_skewed(
        parsed.select("host", "segments").distinct(),
        hosts.drop("labelled", "bad"),
        "host",
    )
    for depth, edges in enumerate(levels, start=1):
        matches = _follow_edges(
            _with_next_segment(
                matches.withColumnRenamed("purity", "parent_purity"), depth
            ),
            edges,
        )
        template = F.coalesce("template", "parent")
        purity = F.coalesce("purity", "parent_purity")
        matches = matches.select(
            "host", "segments", template.alias("template"), purity.alias("purity")
        )

    classified = join_skewed(parsed, matches, ["host", "segments"], "left")
    classified = classified.withColumn(
        "match", match_rule(F.col("host"), F.col("path"), rules)
    )
    tree_verdict = F.when(
        F.col("purity") >= tree.settings.min_purity, "block"
    ).otherwise("allow")
    classified = classified.withColumns(
        {
            "rule": F.col("match.name"),
            "verdict": F.coalesce("match.verdict", tree_verdict),
        }
    )
    page = F.col("page")
    for name in ("host", "path", "rule", "verdict", "template", "purity"):
        page = page.withField(name, F.col(name))
    return classified.select(page.alias("page")).select("page.*")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _split_path(path: Column, settings: TemplateSettings) -> Column:
    escaped = F.replace(F.btrim(path, F.lit("/")), F.lit(WILDCARD), F.lit("%2A"))
    normalized = F.regexp_replace(
        F.regexp_replace(escaped, _ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    return F.split(normalized, "/", settings.max_depth).alias("segments")


def _with_next_segment(paths: DataFrame, depth: int) -> DataFrame:
    return paths.withColumnRenamed("template", "parent").withColumn(
        "segment", F.get("segments", depth - 1)
    )


def _follow_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `template` and `purity` from the edge matching each row's segment, falling back to the wildcard edge."""
    targets = edges.select(
        *_NODE_KEYS, "segment", F.struct("template", "purity").alias("target")
    )
    wildcards = targets.where(F.col("segment") == WILDCARD).select(
        *_NODE_KEYS, F.col("target").alias("fallback")
    )
    joined = paths.join(targets, [*_NODE_KEYS, "segment"], "left").join(
        wildcards, _NODE_KEYS, "left"
    )
    target = F.when(F.col("segment").isNotNull(), F.coalesce("target", "fallback"))
    return joined.select(
        *paths.columns,
        target["template"].alias("template"),
        target["purity"].alias("purity"),
    )


def _build_tree_level(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Build one tree level: an edge per significant segment, plus one wildcard edge per parent for the rest."""
    labelled, bad = F.col("labelled"), F.col("bad")
    branches = paths.groupBy(*_NODE_KEYS, "segment").agg(*sums("labelled", "bad"))
    parents = paths.groupBy(*_NODE_KEYS).agg(
        F.sum(labelled).alias("all_labelled"), F.sum(bad).alias("all_bad")
    )
    sibling_counts = F.col("all_labelled") - labelled, F.col("all_bad") - bad
    is_significant = (labelled >= settings.min_support) & _differs_significantly(
        *sibling_counts, settings
    )
    banded = join_skewed(branches, parents, _NODE_KEYS).withColumns(
        {
            "band": F.when(
                is_significant,
                F.least(F.floor(_BANDS * bad / labelled), F.lit(_BANDS - 1)),
            ).otherwise(-1),
            "segment": F.when(is_significant, F.col("segment")).otherwise(WILDCARD),
        }
    )
    edges = materialize(
        banded.groupBy(*_NODE_KEYS, "band", "segment").agg(*sums("labelled", "bad")),
        "url-branches",
    )
    return join_skewed(
        edges.drop("labelled", "bad"),
        _merge_bands(edges, settings),
        [*_NODE_KEYS, "band"],
    ).drop("band")


def _merge_bands(edges: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign a template to each parent's bands, merging adjacent bands unless their rates differ significantly."""
    bands = edges.groupBy(*_NODE_KEYS, "band").agg(
        F.min("segment").alias("first"),
        F.max("segment").alias("last"),
        *sums("labelled", "bad"),
    )
    band_window = Window.partitionBy(*_NODE_KEYS).orderBy("band")
    previous = {
        column: F.lag(column).over(band_window)
        for column in ("band", "labelled", "bad")
    }
    should_merge = (previous["band"] >= 0) & ~_differs_significantly(
        previous["labelled"], previous["bad"], settings
    )
    flagged = bands.withColumn("opens", ~F.coalesce(should_merge, F.lit(False)))
    grouped = flagged.withColumn("merged", F.count_if("opens").over(band_window))
    group_window = Window.partitionBy(*_NODE_KEYS, "merged")
    first = F.min("first").over(group_window)
    last = F.max("last").over(group_window)
    name = F.when(first == last, first).otherwise(
        F.format_string("{%s..%s}", first, last)
    )
    totals = [
        F.sum(column).over(group_window).alias(column) for column in ("labelled", "bad")
    ]
    templates = grouped.select(
        *_NODE_KEYS,
        "band",
        F.concat("parent", F.lit("/"), name).alias("template"),
        *totals,
    )
    return templates.withColumn("purity", _purity(settings))


def _differs_significantly(
    other_labelled: Column, other_bad: Column, settings: TemplateSettings
) -> Column:
    """Compare a row's bad-URL rate with another using a two-proportion z-test, rearranged to avoid division."""
    labelled = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    all_labelled = labelled + other_labelled
    all_bad = bad + other_bad
    diff = bad * other_labelled - other_bad * labelled
    return (
        diff * diff * all_labelled
        > settings.min_z**2
        * labelled
        * other_labelled
        * all_bad
        * (all_labelled - all_bad)
    )


def _purity(settings: TemplateSettings) -> Column:
    return (F.col("bad") + settings.prior_urls * settings.prior_purity) / (
        F.col("labelled") + settings.prior_urls
    )
