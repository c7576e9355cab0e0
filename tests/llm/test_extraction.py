"""All pages in this file, including the malformed ones, are synthetic test data."""

import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import sort_by_repr, generate_text
from tunemart.llm import wrappers
from tunemart.llm.extraction import extract_main_text, infer_wrappers, extract_page_text

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>"
    "{title}</h1></header>{body}<aside>{noise}</aside><div>Tell a friend!</div></article>"
    "<section id=comments><article><p>{talk}</article></section></main><footer>{noise}</footer>",
    "named": "<div class='page has-sidebar'><div id=topMenu>{menu}</div>"
    "<div class=cookie-bar>{noise}</div>"
    "<div class=post><h1>{title}</h1><div class=txt>{body}<div class=ad>{noise}</div></div>"
    "</div><div class=comment-list><p>{talk}</div><form><label>{noise}</label></form></div>",
    "nameless": "<div>{menu}</div><div>{noise}</div><div><h1>{title}</h1>{body}<div>Tell a friend!"
    "</div><div><h3>More</h3>{menu}</div></div><div><p>"
    + "All rights reserved. " * 80
    + "</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>Imprint</table>",
    "numbered": "<div class=c2><p>{noise}</div><div class=c3><p>{title}</p>{body}</div>",
    "cryptic": "<div class=zq><h1>{title}</h1>{body}</div><div class=kx><p>{noise}<p>{talk}</div>",
    "split": "<div>{menu}</div><div><div><h1>{title}</h1></div><div>{body}</div></div><p>{noise}",
}


def generate_page(rng, layout):
    title = generate_text(rng, 5)
    paragraphs = [generate_text(rng, 40) for _ in range(rng.randint(1, 5))]
    links = "".join(
        f"<li><a href='/{n}'>{generate_text(rng, 3)}</a>"
        for n in range(rng.randint(2, 6))
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    boilerplate = {
        "noise": generate_text(rng, 8),
        "talk": generate_text(rng, 150),
        "menu": f"<ul>{links}</ul>",
    }
    return LAYOUTS[layout].format(title=title, body=body, **boilerplate), " ".join(
        [title, *paragraphs]
    )


def infer_page_wrapper(*pages):
    return reduce(wrappers.generalise, (wrappers.parse_page(html)[0] for html in pages))


def test_mismatches_become_slots_optionals_and_repeated_groups():
    wrapper = infer_page_wrapper(
        "<h1>Shop</h1><dl><dt>Item<dd>Tea</dl>",
        "<h1>Shop</h1><p>Sale!</p><dl><dt>Item<dd>Jam<dt>Item<dd>Oil</dl>",
    )
    expected = (
        "<h1>#fixed</h1>(<p>#fixed</p>)?<dl>(<dt>#fixed</dt><dd>#slot</dd>)+</dl>"
    )
    assert (
        wrappers.loads(wrappers.serialize_wrapper(wrapper)).pattern()
        == f"<body>{expected}</body>"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("just\n text, 1 < 2", "just text, 1 < 2"),
        ("<p>a &amp;amp; b&#233;&#x1F642; &lt;p&gt;", "a &amp; bé🙂 <p>"),
        ("<P><b>un<i>closed<br>line<p>next", "unclosed line next"),
        (
            "<title>t</title><script>x='</p><p>'</script><!-- <p>c --><p title='a>b'>kept",
            "kept",
        ),
        ("<p>cut<style>p {", "cut"),
        (
            "</div></p><p>a<span class=ad>buy</span>b<p hidden>c<p style='display: none'>d",
            "a b",
        ),
        ("<div>an advert</div><article></article>", ""),
        (
            "<article><p><a href=x>link</a></p><ul><li>one<li>two</ul></article>",
            "link one two",
        ),
        ("<nav><a href=x>menu</a><article><h1>left</h1><p>open</article>", "left open"),
        (
            "<p>ad<div class=post><div class=post-header><h1>top</div><p>text</div>",
            "top text",
        ),
        (
            "<div><h1>A long title</h1><p>by me</div><div><p>brief</div>",
            "A long title by me brief",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_without_wrapper(html, expected):
    assert extract_page_text(html) == expected


TAGS = [*"<p> </p> <div> </div> <ul> <li> </ul> <h2> <td> <hr>".split(), None, None]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TAGS), max_size=40), min_size=1, max_size=4))
def test_alignment_preserves_variable_article_text_in_order(tag_lists):
    page_parts = [
        [tag or f" w{n}-{i} " for i, tag in enumerate(tags)]
        for n, tags in enumerate(tag_lists)
    ]
    pages = ["<article>" + "".join(parts) for parts in page_parts]
    wrapper = wrappers.loads(wrappers.serialize_wrapper(infer_page_wrapper(*pages)))
    for html, parts in zip(pages, page_parts):
        assert extract_page_text(html, wrapper).split() == [
            p.strip() for p in parts if p not in TAGS
        ]


def test_extracts_articles_from_all_layouts(frame):
    rng = random.Random(0)
    sites = enumerate([*LAYOUTS] * 9)
    cases = [
        (f"https://{name}.example.com/{n}", *generate_page(rng, name))
        for n, name in sites
    ]
    long_text = generate_text(rng, 60_000)
    cases += [("http://copies.example.com", *generate_page(rng, "named"))] * 5
    cases += [
        (None, None, ""),
        ("no url", "", ""),
        (None, f"<p>{long_text}", long_text),
    ]
    rows = [(n % 40 or None, *row) for n, row in enumerate(cases)]
    pages = frame([row[:3] for row in rows], PAGES_SCHEMA).repartition(3)
    actual = extract_main_text(
        pages.selectExpr("*", "0 AS text", "0 AS host")
    ).collect()
    assert sort_by_repr(actual) == sort_by_repr(
        (page_id, url, text) for page_id, url, _, text in rows
    )

    inferred = infer_wrappers(pages).collect()
    page_counts = {row.host: wrappers.loads(row.wrapper).pages for row in inferred}
    assert page_counts == {"": 3, "copies.example.com": 5} | {
        f"{n}.example.com": 9 for n in LAYOUTS
    }


def test_layout_without_class_names_requires_wrapper():
    rng = random.Random(1)
    wrapper = infer_page_wrapper(*(generate_page(rng, "nameless")[0] for _ in range(4)))
    html, expected = generate_page(rng, "nameless")
    assert extract_page_text(html, wrapper) == expected != extract_page_text(html)


def test_pruned_wrapper_preserves_text(monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_TERMS", 5)
    pages = [
        f"<article><div class={name}><p>{name}</div></article>" for name in "bcdefg"
    ]
    wrapper = wrappers.loads(wrappers.serialize_wrapper(infer_page_wrapper(*pages)))
    assert len(list(wrapper.walk())) <= 5
    assert [extract_page_text(html, wrapper) for html in pages] == list("bcdefg")


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame([], PAGES_SCHEMA)).collect() == []
