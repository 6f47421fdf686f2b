import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.errors import DataError
from hazeline.llm.queries import (
    URL_RULES_CONF,
    SITE_RULES,
    read_corpus_table,
    url_verdicts,
)
from hazeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    Automaton,
    Rule,
    host_word_rule,
    classify_urls,
    parse_rules,
    site_rule,
)
from hazeline.llm.urls import canonical_url, canonicalize_urls
from tests.comparing import rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "page_id long, url string"
GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}

# Synthetic test URLs.
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com/",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/1#top",
    "http://www.example.com/EN/",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://badexample.com/en/",
    "http://example.com:80/en/",
    "http://site.org/a.example.com/en/",
    "http://site.org/?next=http://example.com/en/",
    "http://É.net/es/\n*",
    "http://x.net/fr",
    "http://" + "a." * 10_000 + "net/fr/" + "b" * 10_000,
]


def reference_url_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith("." + rule.name.split("/")[0])
        and path.startswith(rule.name[rule.name.index("/") :])
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "é", "/", "*", "**", "?", r"\*"]), max_size=6
        ).map("".join),
        max_size=60,
    ),
    st.lists(st.text("abé/*", max_size=7), min_size=1, max_size=20),
)
def test_automaton_matches_regex_reference(globs, urls):
    patterns = [
        "".join(
            GLOB_TO_REGEX.get(token, token) for token in re.findall(r"\\.|\*\*|.", glob)
        )
        for glob in globs
    ]
    expected = [
        next(
            (
                glob
                for glob, pattern in zip(globs, patterns)
                if re.fullmatch(pattern, url)
            ),
            None,
        )
        for url in urls
    ]
    rules = [
        Rule("filler", ALLOW, ("z" * 59,)),
        *(Rule(glob, BLOCK, (glob,)) for glob in globs),
    ]
    assert Automaton(rules).judge(pa.array(urls))["rule"].to_pylist() == expected


def test_automaton_handles_rules_spanning_many_bitset_words():
    automaton = Automaton([site_rule(BLOCK, f"site{i}.org") for i in range(2000)])
    urls = [f"www.site{i}.org/page" for i in range(1900, 2100)]
    assert (
        automaton.judge(pa.array(urls))["rule"].to_pylist()
        == [f"site{i}.org/" for i in range(1900, 2000)] + [None] * 100
    )


def test_host_word_rule_matches_only_whole_words_in_host():
    urls = [
        "ads.x.org/",
        "a.ads-x.org",
        "my-ads.org/p",
        "roads.org/",
        "x.org/ads.html",
        "x.org/a.ads.b",
    ]
    assert (
        Automaton([host_word_rule(BLOCK, "ads")])
        .judge(pa.array(urls))["verdict"]
        .to_pylist()
        == [BLOCK] * 3 + [None] * 3
    )


def test_classifies_edge_case_and_duplicate_rows(spark):
    pages = [(None, URLS[4]), *enumerate(URLS), (len(URLS) - 1, URLS[-1])]
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, SCHEMA), "host", "rule", "text", "canonical_url"
    )
    result = classify_urls(pages_df, [], default=BLOCK, literal_rules=SITE_RULES).drop(
        "canonical_url", "canonical_rule"
    )
    expected_matches = [(page_id, *reference_url_match(url)) for page_id, url in pages]
    assert rows(result) == [
        (*row, rule and rule.name, rule.verdict if rule else BLOCK)
        for *row, rule in expected_matches
    ]


def test_empty_tables_and_no_rules(spark):
    assert rows(classify_urls(spark.createDataFrame([], SCHEMA), SITE_RULES)) == []
    no_rules_result = classify_urls(spark.createDataFrame([(1, "a://b/c")], SCHEMA), [])
    assert rows(no_rules_result) == [(1, "b", "/c", None, ALLOW, "b/c", None)]


@pytest.mark.parametrize(
    "written, canonical",
    [
        ("", ""),
        ("a.org", "a.org/"),
        ("me:pw@x@a.org.:8080/", "a.org/"),
        ("%41..org。/%65n/%2f%c3%a9é 100%", "a.org/en/%2F%C3%A9%C3%A9%20100%25"),
        ("a.org/x/./../../en//y/%2E%2e", "a.org/en/"),
        ("a.org\\@b.org/e\tn/.well-known", "a.org/@b.org/en/.well-known"),
        ("bÜcher.example:/", "xn--bcher-kva.example/"),
        ("[2001:db8::1]:80/EN", "[2001:db8::1]/EN"),
    ],
)
def test_canonical_forms(written, canonical):
    assert canonical_url(written) == canonical_url(canonical) == canonical


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text("aB1../%:@é\n", max_size=8).map("a.b/".__add__)
        | st.text("a./:", max_size=6),
        min_size=1,
    )
)
def test_batch_canonicalization_matches_scalar(urls):
    assert canonicalize_urls(pa.array(urls)).to_pylist() == list(
        map(canonical_url, urls)
    )


def test_blocks_url_variants_and_loads_rules_from_file(spark, tmp_path):
    variants = [
        "example.com:80/en/x",
        "example.com./en/x",
        "a.net:443/es/x",
        "me@A.NET/x/../%66r/",
        "casino.org",
    ]
    urls = [
        f"https://{url}"
        for url in (*variants, "a.org/logo.png", "bücher.org/neu/1", "a.org/")
    ]
    spark.createDataFrame(list(enumerate(urls)), SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def get_blocked_rows():
        return rows(
            url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'"),
            "page_id",
            "rule",
            "canonical_rule",
        )

    site_matches = [
        (i, None, rule)
        for i, rule in enumerate(
            ["example.com/en/", "example.com/en/", "net/es/", "net/fr/"]
        )
    ]
    assert get_blocked_rows() == [
        *site_matches,
        (4, None, "casino"),
        (5, None, "*/**.png"),
    ]
    (tmp_path / "rules.txt").write_text(
        "# Ours\n\nblock site Bücher.org:80/neu/  # too new\n", encoding="utf-8"
    )
    spark.conf.set(URL_RULES_CONF, str(tmp_path / "rules.txt"))
    try:
        assert get_blocked_rows() == [
            *site_matches,
            (6, None, "xn--bcher-kva.org/neu/"),
        ]
    finally:
        spark.conf.unset(URL_RULES_CONF)
    with pytest.raises(DataError, match="line 2"):
        parse_rules("allow word good\ndeny word bad")


def test_sample_verdicts_match_reference(spark, sample_dir):
    urls = dict(rows(read_corpus_table(spark, sample_dir, "pages"), "page_id", "url"))
    result = url_verdicts(spark, sample_dir).collect()
    assert len(result) == len(urls)
    for row in result:
        host, path, rule = reference_url_match(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        assert row.verdict == (
            rule.verdict if rule else BLOCK if row.canonical_rule else ALLOW
        )
