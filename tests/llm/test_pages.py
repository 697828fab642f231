"""Main text of made-up pages, and tree matching on small trees."""

from __future__ import annotations

from replyscope.llm.pages import extract_main_text, main_texts, match_trees, parse
from tests.llm.helpers import words


def page(k: int, body: str, article: bool = True) -> str:
    shell = ("<article>", "</article>") if article else ('<div class="text">', "</div>")
    return (
        f"<!DOCTYPE html><html><head><title>t{k}</title><style>p{{}}</style><script>var a='</p>';</script></head><body><header><h2>Site</h2></header>"
        f"<nav><ul><li><a href=/>{words(2, k)}</a><li>b</ul></nav><div class='top ad'>{words(9, k + 1)}</div><p>We never sleep.</p>{shell[0]}{body}{shell[1]}"
        f"<section id=comments><p>{words(8, k + 2)}</p></section><form><label>Mail</label><input></form><footer>&copy; {k}</footer>"
    )


def test_articles(spark):
    rows, expected = [], {}
    for k in range(150):
        title, first, second = words(4, 10 * k), words(30, 10 * k + 1), words(20, 10 * k + 2)
        body = f"<h1>{title} &amp; more</h1><p><b>{first[:40]}</b>{first[40:]}<br>end\n\t x<p>{second}<!-- no --> &lt;i&gt;<ul><li>one {k}<li>two {k}</ul><ul><li>one<li>two</ul>"
        rows.append((k, f"http://{'big' if k % 3 else 'small'}.example.com/{k}", page(k, body, k % 2 == 0), "clash"))
        expected[k] = f"{title} & more\n{first} end x\n{second} <i>\none {k}\ntwo {k}"
    rows += [(900, None, None, ""), (901, "", "", ""), (902, "x", "plain &eacute; text", ""), (903, "//one.example.org", page(3, "<p>Alone.</p>"), "")]
    rows += [(910 + i, "http://copy.example.com", page(5, "<p>Same everywhere.</p>"), "") for i in range(5)]
    expected |= {900: "", 901: "", 902: "plain é text", 903: "Alone."} | {910 + i: "Same everywhere." for i in range(5)}
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["id"]: (r["text"], r["n_chars"]) for r in extract_main_text(table).collect()}
    assert got == {k: (t, len(t)) for k, t in expected.items()}
    assert extract_main_text(table.where("page_id < 0")).collect() == []


def test_tree_matching_skips_what_only_one_page_has():
    a = parse("<div><h1>A</h1><p>1<p>2</div><table><tr><td>x</table>")
    b = parse("<h3>extra</h3><div><ul><li>z</ul><h1>B</h1><p>3</div><table><tr><td>x</table>")
    assert sorted((p.text, q.text) for p, q in match_trees(a, b)) == [("1", "3"), ("A", "B"), ("x", "x")]


def test_what_stays_the_same_within_articles_is_dropped():
    def body(k: int) -> str:
        return "".join(f"<p>{words(9, 50 * k + i)}</p>" for i in range(2 + k % 4))

    pages = [f"<article><h1>{words(3, 999 + k)}</h1><p>Tell your friends.</p>{body(k)}<p>We keep no records.</p></article>" for k in range(8)]
    assert main_texts(pages) == ["\n".join([words(3, 999 + k), *(words(9, 50 * k + i) for i in range(2 + k % 4))]) for k in range(8)]


def test_headings_and_lines_that_articles_share_are_kept():
    def recipe(k: int) -> list[str]:
        shared = ["Serve at once."] if k in (2, 3, 4) else []
        return [words(3, k), "Ingredients", words(20, 50 + k), "Method", "First", words(30, 90 + k), *shared]

    def markup(lines: list[str]) -> str:
        tags = {"Ingredients": "h2", "Method": "h2", "First": "h3"}
        body = "".join(f"<{tags.get(x, 'p')}>{x}</{tags.get(x, 'p')}>" for x in lines)
        return f"<p>We never sleep.</p><article>{body}<h2>Stay in touch</h2><p>Tell your friends.</p></article>"

    assert main_texts([markup(recipe(k)) for k in range(9)]) == ["\n".join(recipe(k)) for k in range(9)]


def test_only_other_pages_tell_an_unnamed_menu():
    pages = [f"<div><p>Home<p>Prices</div><div><p>{words(20, k)}</div>" for k in range(4)]
    assert main_texts(pages) == [words(20, k) for k in range(4)]
    assert main_texts(pages[:1]) == [f"Home\nPrices\n{words(20, 0)}"]


def test_names_around_the_article_do_not_exclude_it():
    shells = [
        '<body class="has-sidebar"><article>{}</article>',
        '<div class="content-sidebar-wrap"><article>{}</article></div>',
        '<article class="post comments-open">{}</article>',
        '<div class="sidebar"><article>{}</article><div class="comments"><article>Nice.</article></div></div>',
        '<div class="widget"><div>{}</div></div><div class="ad">Buy</div>',
    ]
    for shell in shells:
        for n in (1, 4):
            assert main_texts([shell.format(f"<p>{words(20, k)}</p>") for k in range(n)]) == [words(20, k) for k in range(n)]


def test_unmarked_articles_are_kept_whole():
    pages = [f"<p>We never sleep.</p><div><h1>{words(3, k)}</h1><div>{words(60, k + 10)}</div></div>" for k in range(5)]
    assert main_texts(pages) == [f"{words(3, k)}\n{words(60, k + 10)}" for k in range(5)]
    pages = [f"<div><p>{words(4, k)}</p><blockquote>{words(60, k + 10)}</blockquote><p>{words(5, k + 20)}</p></div>" for k in range(5)]
    assert main_texts(pages) == [f"{words(4, k)}\n{words(60, k + 10)}\n{words(5, k + 20)}" for k in range(5)]


def test_deeply_nested_pages():
    pages = ["<div>" * 3000 + f"<p>{words(5, k)}" for k in range(3)]
    assert main_texts(pages) == [words(5, k) for k in range(3)]
