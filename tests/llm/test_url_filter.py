"""Test site rules against SQL and term matching against regular expressions. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm.support import (
    PAGES_SCHEMA,
    create_duckdb_with_tables,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from tillroll.llm.queries import SITE_RULES, equivalent_sql, url_verdicts
from tillroll.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls

CASES = [
    ("https://WWW.Example.COM/en/casino", "www.example.com/en/", ALLOW),
    ("http://blog.example.com/en/1?x=/es/", "example.com/en/", BLOCK),
    ("http://notexample.com/en/1", "com/", ALLOW),
    ("http://example.com/EN/1", "com/", ALLOW),
    ("http://net/es/", "net/es/", BLOCK),
    ("http://a.example.net/es", None, ALLOW),
    ("http://casino.example.com", None, BLOCK),
    ("http://example.com:8080/en/", None, ALLOW),
    ("http://É.example.org?next=http://example.net/fr/", None, ALLOW),
    ("http://essex.example.org/alphabet", None, ALLOW),
    ("http://free.example.org/free/free", None, ALLOW),
    ("http://free-bets24.example.org/", None, BLOCK),
    ("http://example.org/?q=%43asino", None, BLOCK),
    ("casino.example.org/en/", None, BLOCK),
    ("http://example.org/%ff%00\n" + "x" * 500_000 + "/casino", None, BLOCK),
    ("://", None, ALLOW),
    ("", None, ALLOW),
    (None, None, ALLOW),
]


def create_pages_df(spark, urls):
    return create_df(
        spark, PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_sample_matches_sql_without_shuffle(spark, data_dir, sample):
    verdicts = url_verdicts(spark, data_dir)
    rule_matches = verdicts.select("page_id", "host", "path", "rule")
    assert_matches_sql(
        rule_matches,
        create_duckdb_with_tables(pages=sample("pages")),
        equivalent_sql("site_rules"),
    )
    assert "Exchange" not in get_physical_plan(verdicts)


def test_site_rules_take_precedence_over_terms_for_edge_case_urls(spark):
    pages = create_pages_df(spark, [url for url, _, _ in CASES])
    verdicts = classify_urls(with_conflicting_columns(pages), SITE_RULES).orderBy(
        "page_id"
    )
    assert collect_tuples(verdicts, "rule", "verdict") == [case[1:] for case in CASES]
    rule_matches = verdicts.select("page_id", "host", "path", "rule")
    assert_matches_sql(
        rule_matches,
        create_duckdb_with_tables(pages=pages),
        equivalent_sql("site_rules"),
    )


def test_term_counts_match_regex_reference(spark):
    rng = random.Random(4)
    strict_terms = ["abba"]
    soft_terms = ["a", "ab", "b-a", "ba", "a-a"]
    urls = ["".join(rng.choices("aabb-1é", k=rng.randint(0, 25))) for _ in range(600)]

    def reference_classify_url(url):
        counts = {
            term: len(re.findall(f"(?<![abé])(?={term}(?![abé]))", url))
            for term in strict_terms + soft_terms
        }
        matched_terms = sorted(term for term in counts if counts[term])
        blocked = counts["abba"] or len(matched_terms) >= 3
        return (
            BLOCK if blocked else ALLOW,
            counts["abba"],
            sum(counts[term] for term in soft_terms),
            matched_terms,
        )

    verdicts = classify_urls(
        create_pages_df(spark, urls), (), strict_terms, soft_terms, soft_limit=3
    ).orderBy("page_id")
    assert collect_tuples(verdicts, "verdict", "n_strict", "n_soft", "terms") == list(
        map(reference_classify_url, urls)
    )


def test_handles_conflicting_rules_duplicate_rows_and_empty_inputs(spark):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "http://a.example/casino", None) for page_id in (None, 1, 1)],
    )
    conflicting_rules = [SiteRule(ALLOW, "example"), SiteRule(BLOCK, "example")]
    assert collect_tuples(
        classify_urls(pages, conflicting_rules), "page_id", "verdict"
    ) == [(None, BLOCK), (1, BLOCK), (1, BLOCK)]
    assert collect_tuples(classify_urls(pages, (), (), ()), "verdict") == [(ALLOW,)] * 3
    assert collect_tuples(classify_urls(create_pages_df(spark, []), SITE_RULES)) == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages, [SiteRule("maybe", "example")])
