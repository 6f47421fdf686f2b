import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import main_text as extraction
from hazeline.llm.articles import main_text
from hazeline.llm.html_tokens import TEXT, Node, parse_page
from hazeline.llm.main_text import extract_main_text, infer_wrappers
from hazeline.llm.queries import main_texts, read_corpus_table
from hazeline.llm.wrappers import (
    GROUP,
    MAX_TERMS,
    decode,
    encode,
    expression,
    generalise,
    outline,
)
from tests.comparing import rows
from tests.llm.corpus import generate_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"

# All sites and pages in this file are synthetic test data.
SITES = {
    "declared": """<header><h1>The Daily Kalo</h1>{menu}</header><div class="cookieNotice">{other}</div>
        <main><article class="post tag-cookies"><header><h1>{title}</h1><p>{other}</p></header>{body}
        <div class="ad-slot">{other}</div><form><label>Mail</label><input></form><footer>{other}</footer>
        <article><p>{other}</p></article></article><section id="comments"><p>{other}</p></section></main>
        <aside><article><h1>{other}</h1></article></aside>""",
    "nameless": """<div>{menu}</div><div>{fixed}</div>{maybe}<div><h1>{title}</h1>{body}<div>Tell a friend</div></div>
        <div>{records}</div><div>{fixed} {fixed}</div>""",
    "meaningless": """<div class="x1">{menu}</div><div class="c"><div class="k"><h1>{title}</h1><div class="q7">{body}
        {menu}</div></div><div class="z"><p>{fixed}</p><p>{other}</p></div></div><div class="y">{records}</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{fixed}</table></form>""",
    "sections": """<body class="has-sidebar"><div id="page">{menu}<div class="content-sidebar-wrap"><div class="story">
        <h1>{title}</h1>{sections}</div><div class="sidebar">{other}</div></div></div>""",
    "flat": """{menu}<div>{fixed}</div><h1>{title}</h1>{body}<div class="w">{records}</div>""",
    "far": """<div class=t><h1>The Daily Kalo</h1>{menu}</div><div class=w><div class=u><h1>{title}</h1></div></div>
        <div class=m><div class=b>{body}</div><div class=s><p>{other}</p></div></div><div class=f>{fixed}</div>""",
    "commented": """{menu}<article><h1>{title}</h1>{body}<div class=x>{records}</div></article>""",
    "framed": """<form><div class=nav>{menu}</div><div class=post><h2>{title}</h2>{body}</div></form>""",
    "wrapped": """<div class="layout sidebar-right"><main><article><h2>{title}</h2>{body}</article></main>
        <div class=sidebar><p>{other}</p></div></div>""",
    "stateful": """<header><h1>The Daily Kalo</h1></header><h1>{title}</h1><article class="post comments-open">{body}
        <div role=dialog>{other}</div><ins class=adsbygoogle>{other}</ins><ol class=commentlist><li>{other}</ol>""",
    "titled": """<article><h1>{title}</h1><div class=newsletter><h1>Join us</h1><p>{other}</p></div>{body}
        <section class=comments><h1>Comments</h1><p>{other}</p></section></article>""",
    "teasing": """<div class=post><h1>{title}</h1>{body}</div><div class=more><article><p>{other}</article></div>""",
}


def generate_page(site, seed):
    rng = random.Random(seed)
    title = generate_text(seed, 5)
    tags = ["p", *rng.choices(["p", "p", "p", "h2", "blockquote"], k=rng.randint(1, 9))]
    texts = [generate_text(rng.random(), rng.randint(15, 60)) for _ in tags]
    page = SITES[site].format(
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, texts)),
        sections="".join(
            f"<section><div class='text'><p>{text}</p></div></section>"
            for text in texts
        ),
        menu="<ul>"
        + "".join(
            f"<li><a href=/{n}>{generate_text(rng.random(), 2)}</a>"
            for n in range(2 + seed % 5)
        )
        + "</ul>",
        other=generate_text(rng.random(), 20),
        fixed=generate_text(-1, 500),
        maybe=f"<div>{generate_text(rng.random(), 8)}</div>" * (seed % 2),
        records="".join(
            f"<div><h4>{n}</h4><p>{generate_text(rng.random(), 40)}</p></div>"
            for n in range(seed % 13)
        ),
    )
    return page, "\n".join([title, *texts])


def induce_wrapper(*pages):
    return decode(encode(generalise(outline(parse_page(page)) for page in pages)))


def reference_match_ends(term, nodes, starts):
    """Return the positions in `nodes` where a match of `term` can end, starting from any position in `starts`."""

    def match_sequence(terms, nodes, positions):
        for subterm in terms:
            positions = reference_match_ends(subterm, nodes, positions)
        return positions

    def match_once(positions):
        if term.label == GROUP:
            return match_sequence(term.terms, nodes, positions)
        candidates = (
            pos
            for pos in positions
            if pos < len(nodes) and nodes[pos].label == term.label
        )
        return {
            pos + 1
            for pos in candidates
            if len(nodes[pos].children)
            in match_sequence(term.terms, nodes[pos].children, {0})
        }

    ends = match_once(starts)
    while term.repeated and not (next_ends := match_once(ends)) <= ends:
        ends |= next_ends
    return ends | starts if term.optional else ends


NODES = st.recursive(
    st.builds(lambda text: Node(TEXT, TEXT, text=text), st.sampled_from("xy")),
    lambda child_strategy: st.builds(
        lambda tag, children: Node(tag, tag, None, children),
        st.sampled_from("abc"),
        st.lists(child_strategy),
    ),
    max_leaves=12,
)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.lists(NODES, max_size=6), min_size=2, max_size=5))
def test_wrapper_matches_all_training_pages(bodies):
    pages = [Node("page", "page", None, body) for body in bodies]
    wrapper = generalise(
        generalise(map(outline, half)) for half in (pages[::2], pages[1::2])
    )
    assert all(reference_match_ends(wrapper, [page], {0}) == {1} for page in pages)


def test_wrapper_matches_flat_training_pages_with_repeated_tags():
    rng = random.Random(1)
    fragments = ["a", "b", "c", "d", "ab", "abab", "abc"]
    for _ in range(3000):
        tag_sequences = [
            "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(6)
        ]
        pages = [
            Node("page", "page", None, [Node(tag, tag) for tag in tags])
            for tags in tag_sequences
        ]
        wrapper = generalise(
            generalise(map(outline, half)) for half in (pages[:3], pages[3:])
        )
        assert all(
            reference_match_ends(wrapper, [page], {0}) == {1} for page in pages
        ), tag_sequences


def test_mismatches_become_slots_optional_terms_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>A</h1><dl><dt>a<dd>1</dl><ul><li>x</ul><footer>Ours</footer>",
        "<h1>B</h1><p>New</p><dl><dt>a<dd>2<dt>b<dd>3</dl><ul><li>y<li>z</ul><footer>Ours</footer>",
    )
    assert (
        expression(wrapper)
        == "page(h1(#slot) p(#fixed)? dl((dt(#slot) dd(#slot))+) ul(li(#slot)+) footer(#fixed))"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("no markup &lt;at&gt; all < 3", "no markup <at> all < 3"),
        ("<nav>Home</nav><article></article><footer>Ours</footer>", ""),
        (
            "<P>a<B>b</B> \n\t c&nbsp;&amp;amp;&#x1F600;&#00000000065;&am<br>d<p>e",
            "ab c &amp;😀A&am\nd\ne",
        ),
        ("<p title='a>b'>a<script>x='</p>'</script><!-- <p>no --> b<style>p{}", "a b"),
        (
            "<p>a <span class=ad>no<span>no</span>no</span><button>no</button>b<svg/> c<i hidden>no</p><p>d",
            "a b c\nd",
        ),
        (
            "<article><p>a</p></div></span><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f<p",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<article><p><a href=x>only a link</a></p><p>same</p><p>same</p>",
            "only a link\nsame\nsame",
        ),
        (
            "<article><h1>a</h1><p>lead</p>"
            + "<div class=part><h2>b</h2><p>c</p></div>" * 2,
            "a\nlead\nb\nc\nb\nc",
        ),
        (
            "<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after",
            "deep\nafter",
        ),
        ("<p>a&#" + "9" * 5000 + ";" + "<a " * 50_000, "a�"),
        (
            "<article>" + "<p>word<h2>head</h2>" * 20_000,
            "\n".join(["word", "head"] * 20_000),
        ),
        (
            "<pre><span class=code-comment># a</span> b</pre><p>c <a class=related href=x>d</a> e",
            "# a b\nc d e",
        ),
        ("<p>a<p> <span class=share>no</span>", "a"),
        ("<script src='x'/><p>a<iframe src=x /><p>b<script src=x/>no</script>", "a\nb"),
        ("<p>a<!--><p>b<!-- no --!><p>c", "a\nb\nc"),
        ("<article><a name=top><ul><li>a<li>b</ul></article>", "a\nb"),
        ("<form><h2>Sign in</h2><p>Name, please</p></form>", ""),
    ],
    ids=range(18),
)
def test_extracts_edge_case_pages_with_and_without_wrapper(page, text):
    assert (
        main_text(parse_page(page), None)
        == main_text(parse_page(page), induce_wrapper(page, page, page))
        == text
    )


@pytest.mark.parametrize("site", SITES)
def test_wrapper_from_three_pages_generalises_to_unseen_pages(site):
    wrapper = induce_wrapper(*(generate_page(site, seed)[0] for seed in (1, 2, 3)))
    unseen = [generate_page(site, seed) for seed in range(100, 140)]
    assert [main_text(parse_page(page), wrapper) for page, _ in unseen] == [
        text for _, text in unseen
    ]


def test_keeps_template_heading_only_when_followed_by_article_text():
    layout = "<article><h1>{}</h1><h2>Method</h2><p>{}</p><h4>Advert</h4><div class=ad>Buy</div><p>{}</p><h2>More</h2>"
    texts = [
        [generate_text(3 * seed + part, 20) for part in range(3)] for seed in range(5)
    ]
    wrapper, (title, first, second) = (
        induce_wrapper(*(layout.format(*page_texts) for page_texts in texts)),
        texts[0],
    )
    assert (
        main_text(parse_page(layout.format(*texts[0])), wrapper)
        == f"{title}\nMethod\n{first}\n{second}"
    )


def test_wrapper_size_is_bounded_and_unmatched_content_is_still_extracted():
    names = [generate_text(seed, 4).replace(" ", "") for seed in range(2 * MAX_TERMS)]
    pages = [
        f"<article><h1>{name}</h1><div class={name}>own text</div></article>"
        for name in names
    ]
    wrapper = induce_wrapper("".join(pages), *pages[:50])
    assert encode(wrapper).count('"') <= 2 * MAX_TERMS + 2
    assert main_text(parse_page(pages[-1]), wrapper) == f"{names[-1]}\nown text"


@pytest.mark.parametrize(
    "slices, broadcast_bytes", [((1024, 1), 1 << 20), ((4, 2, 1), 0)]
)
def test_extracts_articles_with_and_without_semantic_markup(
    spark, monkeypatch, slices, broadcast_bytes
):
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", broadcast_bytes)
    pages = [
        (seed, f"https://{site}.example/", *generate_page(site, seed))
        for site in SITES
        for seed in range(30)
    ]
    pages += [pages[0], *[pages[40]] * 50, (None, None, *generate_page("declared", 1))]
    pages += [
        (-1, "https://table.example/", None, ""),
        (-2, "no host", "", ""),
        (-3, "https://é/", "<p>é😀", "é😀"),
    ]
    input_df = with_clashing_columns(
        spark.createDataFrame([row[:3] for row in pages], SCHEMA),
        "text",
        "host",
        "wrapper",
        "salt",
        "n_chars",
    )
    wrappers = infer_wrappers(input_df, slices)
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in pages]
    assert sorted(rows(extract_main_text(input_df, wrappers)), key=str) == sorted(
        expected, key=str
    )
    assert rows(wrappers, "host", "n_pages") == sorted(
        [("é", 1), *((f"{site}.example", 30) for site in SITES)]
    )
    assert rows(infer_wrappers(input_df.repartition(3), slices)) == rows(wrappers)


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert rows(extract_main_text(empty_df, infer_wrappers(empty_df))) == []


def test_extracts_article_blocks_from_sample_data(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = rows(read_corpus_table(spark, sample_dir, "pages"), "page_id", "html")
    assert rows(main_texts(spark, sample_dir), "page_id", "text") == [
        (i, extract_article_text(page)) for i, page in pages
    ]
