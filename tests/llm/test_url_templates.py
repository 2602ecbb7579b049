import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.llm.queries import url_verdicts
from panelcast.llm.recipe import URL_RULES
from panelcast.llm.url_templates import TemplateSettings, classify_urls
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import values

SCHEMA = "page_id long, url string, spam boolean"


def classify_url_rows(table, rows, *args):
    pages_df = table([(i, *row) for i, row in enumerate(rows)], SCHEMA)
    return classify_urls(pages_df, F.col("spam"), *args)


def compute_reference_templates(urls, settings, template="", level=0):
    """Recursively compute each path's template from the (segments, label) pairs in ``urls``."""
    templates = {segments: template for segments, _ in urls if len(segments) == level}
    children = defaultdict(list)
    groups = defaultdict(list)
    for segments, label in urls:
        if len(segments) > level:
            children[segments[level]].append((segments, label))
    labels = {
        name: [is_spam for _, is_spam in child_urls if is_spam is not None]
        for name, child_urls in children.items()
    }
    all_labels = sum(labels.values(), [])
    spam_rate = sum(all_labels) / max(len(all_labels), 1)
    for name, child_labels in sorted(labels.items()):
        other_count = len(all_labels) - len(child_labels)
        if child_labels and other_count and 0 < spam_rate < 1:
            rate_diff = (
                sum(child_labels) / len(child_labels)
                - (sum(all_labels) - sum(child_labels)) / other_count
            )
            if rate_diff**2 > settings.z_score**2 * spam_rate * (1 - spam_rate) * (
                1 / len(child_labels) + 1 / other_count
            ):
                groups[
                    min(
                        sum(child_labels) * settings.bands // len(child_labels),
                        settings.bands - 1,
                    )
                ].append(name)
                continue
        is_variable = (
            len(children[name]) < settings.min_urls
            or len(child_labels) >= settings.min_labels
        )
        groups["*" if is_variable else name].append(name)
    for group, names in groups.items():
        separator = "|...|" if len(names) > 2 else "|"
        merged_pattern = (
            "*" if group == "*" else f"{{{names[0]}{separator}{names[-1]}}}"
        )
        group_urls = [url for name in names for url in children[name]]
        segment_pattern = merged_pattern if len(names) > 1 else names[0]
        templates |= compute_reference_templates(
            group_urls, settings, f"{template}/{segment_pattern}", level + 1
        )
    return templates


def test_templates_match_recursive_reference(table):
    rng, urls = random.Random(0), []
    for _ in range(1500):
        segments = tuple(
            rng.choices("ghijklm", [60, 20, 9, 3, 1, 1, 1], k=rng.randint(0, 5))
        )
        spam_probability = (
            0.9 if "h" in segments[1:3] else 0.5 if segments[-1:] == ("i",) else 0.05
        )
        urls.append(
            (segments, rng.random() < spam_probability if rng.random() < 0.4 else None)
        )
    rows = [("/".join(["http://a.test", *segments]), label) for segments, label in urls]
    actual = values(classify_url_rows(table, rows), "path", "template")
    expected = compute_reference_templates(urls, TemplateSettings())
    assert {
        tuple(path.split("/")[1:]): template for path, template in actual
    } == expected


def test_section_verdict_is_independent_of_path_depth(table):
    rows = [
        (f"http://depth{depth}.test{'/w' * depth}/{section}/{slug}", label)
        for depth in (2, 6, 300)
        for section, is_spam in [("ads", True), ("news", False)]
        for slug, label in [
            ("new", None),
            *((s, is_spam) for s in generate_text(0, 60, "ghijk").split()),
        ]
    ]
    unlabeled_df = classify_url_rows(table, rows).where("spam IS NULL")
    assert [verdict for _, verdict in values(unlabeled_df, "url", "verdict")] == [
        "block",
        "allow",
    ] * 3


def test_templates_generalise_merge_sections_and_block_spam(table):
    # All hosts and paths are synthetic.
    slugs = generate_text(0, 30, "ghijklmnop").split()
    sections = {"ads": True, "promo": True, "news": False, "docs": False, "new": None}
    rows = [
        (f"http://a.test/{section}/{2000 + i}/{slug}", label)
        for section, label in sections.items()
        for i, slug in enumerate(slugs)
    ]
    expected = {
        "http://a.test/promo/7/unseen": ("/{ads|promo}/{n}/*", "block"),
        "http://a.test/docs/7/unseen": ("/{docs|news}/{n}/*", "allow"),
        "http://a.test/new/7/unseen": ("/new/{n}/*", "allow"),
        "http://a.test/ads/7": ("/{ads|promo}/{n}", "allow"),
        "http://b.test/ads/7/unseen": ("/ads/{n}/unseen", "allow"),
        "http://c.test/3f2a9c1e-77b0-4d1c-9e55-0123456789ab.gif": (
            "/{id}.gif",
            "allow",
        ),
    }
    rows += [(url, None) for url in expected] + [("http://d.test/once", True)]
    results = {row.url: row for row in classify_url_rows(table, rows).collect()}
    assert {
        url: (results[url].template, results[url].verdict) for url in expected
    } == expected
    assert results["http://a.test/promo/7/unseen"].purity == pytest.approx(
        (60 + 4 * 61 / 121) / 64
    )
    assert results["http://d.test/once"].verdict == "allow"


def test_parses_host_and_path_and_applies_longest_matching_rule(table):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?a=/en/", "example.com", "", None, "allow"),
        ("HTTP://EXAMPLE.COM/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "x://É.Example.com/en/1#a?b",
            "É.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("://net/es/\nx://y", "net", "/es/\nx://y", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.org" + "/x" * 20_000, "a.org", "/x" * 20_000, None, "allow"),
    ]
    result_df = classify_url_rows(table, [(case[0], None) for case in cases], URL_RULES)
    rows = values(result_df, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in rows] == cases


def test_rule_overrides_template_and_duplicate_rows_are_counted(table):
    rows = [(f"http://a.{tld}/1", True) for tld in ("com", "org")] * 30
    counts_df = (
        classify_url_rows(table, rows, URL_RULES).groupBy("host", "verdict").count()
    )
    assert values(counts_df) == [("a.com", "allow", 30), ("a.org", "block", 30)]


def test_handles_conflicting_columns_and_empty_input(table):
    pages_df = add_conflicting_columns(
        table([(None, "http://a/b", None)], SCHEMA), "row shape is_bad host verdict"
    )
    result_df = classify_urls(pages_df, F.col("spam"))
    assert values(result_df, "page_id", "shape", "host", "verdict") == [
        (None, "clash", "a", "allow")
    ]
    assert classify_url_rows(table, []).isEmpty()


def test_query_classifies_every_page_without_python_udfs(spark, small_dir):
    verdicts_df = url_verdicts(spark, small_dir)
    pages = pq.read_table(f"{small_dir}/pages.parquet").sort_by("page_id").to_pylist()
    for page, (page_id, host, path, rule, verdict, *_) in zip(
        pages, values(verdicts_df), strict=True
    ):
        assert page_id == page["page_id"] and f"://{host}{path}" in page["url"]
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda r: len(r.host + r.path), default=None
        )
        assert (
            (rule, verdict)
            == (longest_rule.host + longest_rule.path, longest_rule.verdict)
            if longest_rule
            else rule is None
        )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
