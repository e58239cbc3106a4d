import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import queries, queries_sql, url_filter
from cardloom.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import columns, collect_rows

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("xy/", max_size=4).map("/".__add__)
RULES = st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)


def test_query_matches_reference_sql(spark, large_tables):
    result_df = queries.url_verdicts(spark, large_tables)
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, large_tables)


@settings(deadline=None, max_examples=300)
@given(st.lists(RULES, max_size=12), HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    expected = max(matches, key=Rule.precedence, default=None)
    assert url_filter.build_trie(rules).match(host, path) == expected


def test_handles_edge_case_urls(spark):
    long_path = "/de" + "/x" * 50_000
    cases = [
        (None, "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?next=/es/", "example.org", "", None, ALLOW),
        (
            "://É.Example.ORG/en/15#a",
            "É.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://example.org/es", "example.org", "/es", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("ftp://com/de/?u=http://org/", "com", "/de/", "com/de/", BLOCK),
        ("ftp://com/de/?u=http://org/", "com", "/de/", "com/de/", BLOCK),
        (f"http://com{long_path}", "com", long_path, "com/de/", BLOCK),
    ]
    pages_df = with_conflicting_columns(
        columns(spark, url=[case[0] for case in cases]), "host", "verdict"
    )
    classified_df = url_filter.classify_urls(pages_df, queries.URL_RULES)
    assert (
        collect_rows(classified_df, "url", "host", "path", "rule", "verdict") == cases
    )
    assert url_filter.classify_urls(pages_df.limit(0), queries.URL_RULES).isEmpty()


def test_block_takes_precedence_on_ties_and_default_is_configurable(spark):
    rules = [
        Rule(BLOCK, "a.org", "/x"),
        Rule(ALLOW, "a.org", "/x"),
        Rule(ALLOW, "a.org"),
    ]
    pages_df = columns(spark, url=["http://a.org/x", "http://a.org", "http://b.org/"])
    classified_df = url_filter.classify_urls(pages_df, rules, default=BLOCK)
    assert collect_rows(classified_df, "verdict") == [(BLOCK,), (ALLOW,), (BLOCK,)]


def test_rejects_invalid_and_oversized_rule_lists(monkeypatch):
    with pytest.raises(ValueError, match="allows or blocks"):
        url_filter.build_trie([Rule("maybe", "org")])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 10)
    with pytest.raises(ValueError, match="broadcast"):
        url_filter.build_trie(queries.URL_RULES)
