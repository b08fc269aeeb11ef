"""Extraction must return the full article without boilerplate. All pages here are synthetic."""

import random

from lanewright.llm.wrappers import Slot, extract_articles, induce_wrappers, match_trees
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import random_text

PAGE_SCHEMA = "page_id long, url string, html string"
TERMS = "All of this site is provided as it is. " * 30

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>a="</p>"</script></head><body>
        <header><h1>Site</h1></header><nav><a>{noise}</a></nav><div class="ad">{noise}</div>
        <article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside></article>
        <section id="comments"><article class="comment"><p>{noise}</article></section>
        <footer>{noise}</footer>""",
    "nameless": f"""<div><div><a>Home</a></div><div><a>News</a></div></div>
        <div><div><h1>{{title}}</h1>{{body}}<p>Tell your friends.</p></div>
        <div><h3>Lately</h3><ul><li>{{noise}}<li>more</ul></div></div><div><p>{TERMS}</p></div>""",
    "tabular": f"""<form><table><tr><td><p>{TERMS}<td class=x1><h1>{{title}}</h1>{{body}}
        <tr><td>{{noise}}</table></form>""",
    "scrambled": """<div class=c1><a href=/>{noise}</a> | <a href=/x>{noise}</a></div>
        <div class="c2 f7ad1"><h1>{title}</h1>{body}<ul><li><a href=/next>{noise}</a></ul></div>
        <div class=c3>"""
    + "<p>{noise} {noise}</p>" * 9,
    "plain": """<div class="page-with-sidebar"><h2>{title}</h2>{body}</div><div>{noise}</div>""",
    "split": """<div class="has-sidebar"><div class=k1><h1>{title}</h1></div>
        <div class=m>{body}</div><div class=z><p>{noise}</p></div></div>""",
}


def make_page(rng: random.Random, layout: str, lines: list[str]) -> str:
    body = "".join(f"<p>{line}</p>" for line in lines[1:])
    return LAYOUTS[layout].format(title=lines[0], body=body, noise=random_text(rng, 8))


def assert_extracts(table, cases: list[tuple[str | None, str | None, str]]) -> None:
    pages = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    expected = [(page_id, url, text) for page_id, (url, _, text) in enumerate(cases)]
    assert_same_rows(
        collect_sorted_rows(extract_articles(table(pages + pages[:2], PAGE_SCHEMA))),
        expected + expected[:2],
    )


def test_learns_templates_per_host(table):
    rng, cases = random.Random(1), []
    for i in range(20 * len(LAYOUTS)):
        layout = [*LAYOUTS][i % len(LAYOUTS)]
        lines = [
            random_text(rng, 4),
            *(random_text(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 7))),
        ]
        lines += ["A line that many articles quote."] * rng.randrange(3)
        cases.append(
            (
                f"https://{layout}.example.org/{i}",
                make_page(rng, layout, lines),
                "\n".join(lines),
            )
        )
    assert_extracts(table, cases)


def test_duplicate_articles_are_not_treated_as_boilerplate(table):
    rng = random.Random(2)
    lines = [random_text(rng, 20) for _ in range(6)]
    cases = [
        ("//same.example.org", make_page(rng, "semantic", lines), "\n".join(lines))
    ] * 8
    for _ in range(8):
        near_duplicate = [*lines, random_text(rng, 5)]
        cases.append(
            (
                "//near.example.org",
                make_page(rng, "semantic", near_duplicate),
                "\n".join(near_duplicate),
            )
        )
    assert_extracts(table, cases)


def test_handles_malformed_and_edge_case_html(table):
    expected_by_html = {
        None: "",
        "": "",
        "<script>only()": "",
        "bare   text": "bare text",
        "<P title='a>b'>x<b>y</b>\n z&nbsp;&amp;lt; 1 < 2": "xy z &lt; 1 < 2",
        "<p>yes<!-- <p>no --><p>&#x1F642;": "yes\n🙂",
        "<article>a<br>b</p></div><ul><li>c<li>d</ul><p hidden>e": "a\nb\nc\nd",
        "<div>" * 5000 + "deep": "deep",
        "<p>again</p>" * 20_000: "\n".join(["again"] * 20_000),
        "<p>&#" + "9" * 5000 + ";" + "<a " * 50_000: "�",
    }
    urls = [
        None,
        "",
        *(f"http://host{i}.example.org" for i in range(len(expected_by_html))),
    ]
    assert_extracts(
        table, [(url, *case) for url, case in zip(urls, expected_by_html.items())]
    )


def test_wrapper_size_is_bounded_without_losing_text(table):
    rng, cases = random.Random(3), []
    for _ in range(60):
        lines = [random_text(rng, 6) for _ in range(40)]
        blocks = (
            f"<div class='{line[:9]}'><p class='{line}'>{line}</div>" for line in lines
        )
        cases.append(
            ("http://wild.example.org", f"<article>{''.join(blocks)}", "\n".join(lines))
        )
    assert_extracts(table, cases)
    ((_, wrapper),) = induce_wrappers(
        table([(0, *case[:2]) for case in cases], PAGE_SCHEMA)
    ).collect()
    assert wrapper.count('"label"') <= 512


def test_learns_all_layouts_of_a_host(table):
    rng, cases = random.Random(4), []
    for layout in range(200):
        for _ in range(5):
            title = random_text(rng, 4)
            body = random_text(rng, 30)
            html = f"<article class=k{layout}><h1>{title}</h1><p>{body}<p>Tell your friends."
            cases.append(("//many.example.org", html, f"{title}\n{body}"))
    assert_extracts(table, cases)


def test_removes_boilerplate_from_middle_of_long_article(table):
    rng, cases = random.Random(5), []
    for _ in range(6):
        lines = [random_text(rng, 8) for _ in range(100)]
        html = make_page(rng, "semantic", [*lines[:50], "Read on below.", *lines[50:]])
        cases.append(("//long.example.org", html, "\n".join(lines)))
    assert_extracts(table, cases)


def test_tree_matching_respects_order_and_hierarchy():
    def node(label: str, *children: Slot) -> Slot:
        return Slot(label, children=list(children))

    left = node("r", node("a"), node("b", node("x"), node("y")), node("c"))
    right = node("r", node("b", node("x"), node("y")), node("a"), node("d", node("c")))
    assert [slot.label for slot, _ in match_trees(left, right)] == ["r", "b", "x", "y"]


def test_empty_table(table):
    assert extract_articles(table([], PAGE_SCHEMA)).isEmpty()
