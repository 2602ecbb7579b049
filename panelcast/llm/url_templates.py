"""Filter URLs using explicit rules and a tree of path templates learned for each host.

A host's paths form a prefix tree of segments, which is built top-down with no depth limit:

1. Numbers and identifiers within a segment are replaced with wildcards, as are rare segments.
2. Sibling branches whose labels do not differ significantly are merged, with their subtrees.
3. Each leaf is a template. It is rejected if its purity (smoothed bad-label rate) is high enough.

Only built-in Spark functions are used. URLs are aggregated to counts before any shuffle, and the
tree is stored as rows, so it scales to hosts of any size. Each iteration extends every branch to
its next split, so the iteration count depends on the number of splits rather than on path length.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.scratch import materialize, summary

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Twelve or more hexadecimal digits and dashes, such as a hash or a UUID.
_IDENTIFIER = r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{12,}+(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for building the template tree and rejecting templates.

    Attributes:
        min_urls: Segments with fewer URLs merge into the wildcard, unless their labels differ
            significantly from their siblings'.
        min_labels: Segments with at least this many labels and no significant difference from
            their siblings also merge into the wildcard.
        z_score: Significance threshold for comparing a branch with its pooled siblings.
        bands: Number of bad-label rate buckets. Significantly different branches that fall in the
            same bucket are merged.
        prior_labels: Pseudo-count used to smooth purity towards the corpus-wide bad-label rate.
        reject_purity: Minimum purity at which a template is rejected.
    """

    min_urls: int = 5
    min_labels: int = 5
    z_score: float = 2.58
    bands: int = 4
    prior_labels: float = 4.0
    reject_purity: float = 0.8


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    ``is_bad`` is the label, and is null for unlabelled rows. The longest matching rule determines
    the verdict, with ties going to the first listed. If no rule matches, the verdict is ``block``
    when the template is rejected and ``allow`` otherwise.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated.
    A template without labels is never rejected. Duplicate rows are each counted. The added columns
    overwrite existing columns of the same name, and empty input produces an empty result.
    """
    urls = pages.select(
        F.struct("*").alias("row"),
        extract_host(pages[url_column]).alias("host"),
        extract_path(pages[url_column]).alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    ).withColumn("shape", _path_pattern("path"))
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(F.col("is_rejected"), "block").otherwise("allow")
    added_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], template_verdict),
        "template": F.col("template"),
        "purity": F.col("purity"),
    }
    passthrough_columns = {
        name: F.col("row")[name] for name in pages.drop(*added_columns).columns
    }
    return urls.join(
        _learn_templates(urls, settings), ["host", "shape"], "left"
    ).select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        )
    )


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching rule's ``name`` and ``verdict``, or null."""
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        cases.append(
            F.when(match, F.struct(name.alias("name"), verdict.alias("verdict")))
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def _path_pattern(path: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )


def _learn_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the template, purity and rejection flag for each host and path pattern (``shape``)."""
    patterns = materialize(
        urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        .withColumn("rest", F.regexp_extract_all("shape", F.lit("/([^/]*)")))
        .withColumns(
            {"template": F.lit(""), "shape_no": F.monotonically_increasing_id()}
        )
    )
    bad_count, label_count = patterns.agg(F.sum("bad"), F.sum("labelled")).first()
    is_complete = F.array_size("rest") == 0
    iterations = [patterns]
    while not (pending := iterations[-1].where(~is_complete)).isEmpty():
        iterations.append(materialize(_extend_templates(pending, settings)))
    patterns = reduce(DataFrame.unionByName, iterations).where(is_complete)

    prior_bad = settings.prior_labels * (
        bad_count / label_count if label_count else 0.0
    )
    purity = F.try_divide(
        F.sum("bad") + prior_bad, F.sum("labelled") + settings.prior_labels
    )
    is_rejected = (F.sum("bad") > 0) & (purity >= settings.reject_purity)
    templates = summary(
        patterns,
        ["host", "template"],
        purity.alias("purity"),
        is_rejected.alias("is_rejected"),
    )
    return materialize(
        patterns.select("host", "shape", "template").join(
            templates, ["host", "template"]
        )
    )


def _extend_templates(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Extend each template up to and including the first level where its path patterns diverge.

    The patterns share a single branch until that split, so those levels can be evaluated together.
    """
    prefix_key = F.unhex(F.md5(F.concat("host", "template"))).alias("twig")
    segments = F.posexplode("rest").alias("level", "segment")
    steps = patterns.select("*", prefix_key).select(
        "shape_no", "twig", *_COUNT_COLUMNS, segments
    )
    branches = materialize(_assign_branches(steps, settings))
    levels = branches.groupBy("twig", "level").agg(
        F.expr("min(branch) <> max(branch) AS forks")
    )
    first_splits = summary(
        levels, ["twig"], F.expr("min(level) FILTER (WHERE forks) AS fork")
    )
    resolved_branches = branches.join(first_splits, "twig").where(
        "fork IS NULL OR level <= fork"
    )
    ordered_branches = F.sort_array(F.collect_list(F.struct("level", "branch")))[
        "branch"
    ]
    steps_by_pattern = steps.join(
        resolved_branches, ["twig", "level", "segment"]
    ).groupBy("shape_no")
    remaining = F.slice("rest", F.array_size("grown") + 1, F.array_size("rest"))
    return (
        patterns.join(steps_by_pattern.agg(ordered_branches.alias("grown")), "shape_no")
        .withColumns(
            {"template": F.concat_ws("/", "template", "grown"), "rest": remaining}
        )
        .drop("grown")
    )


def _assign_branches(steps: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign each segment to a ``branch`` within its template prefix (``twig``) and level."""
    keys = ["twig", "level"]
    children = steps.groupBy(*keys, "segment").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    pooled = F.try_divide(F.sum("bad"), F.sum("labelled"))
    parents = summary(
        children, keys, pooled.alias("pooled"), F.sum("labelled").alias("all")
    )

    # Two-proportion z-test of each child's bad-label rate against that of its siblings.
    labelled = F.col("labelled")
    bad = F.col("bad")
    pooled = F.col("pooled")
    variance = (
        labelled * pooled * (1 - pooled) * (1 - F.try_divide(labelled, F.col("all")))
    )
    significant = (
        F.try_divide(F.abs(bad - labelled * pooled), F.sqrt(variance))
        > settings.z_score
    )
    band = F.least(
        F.floor(F.try_divide(bad * settings.bands, labelled)), F.lit(settings.bands - 1)
    )
    is_wildcard = (F.col("urls") < settings.min_urls) | (
        labelled >= settings.min_labels
    )
    group_key = (
        F.when(significant, band.cast("string"))
        .when(is_wildcard, "*")
        .otherwise(F.concat(F.lit("/"), "segment"))
    )
    children = children.join(parents, keys).select(
        *keys, "segment", group_key.alias("group")
    )

    min_segment = F.min("segment")
    separator = F.when(F.count("*") > 2, "|...|").otherwise("|")
    branch_name = (
        F.when(F.count("*") == 1, min_segment)
        .when(F.col("group") == "*", "*")
        .otherwise(
            F.format_string("{%s%s%s}", min_segment, separator, F.max("segment"))
        )
    )
    branch_names = summary(children, [*keys, "group"], branch_name.alias("branch"))
    return children.join(branch_names, [*keys, "group"]).select(
        *keys, "segment", "branch"
    )
