"""Main texts of pages of several shapes."""

import pytest

from reachgraph.llm import page_text

PAGES = "page_id long, url string, html string, _host string, _layout int"


def texts(spark, pages):
    """The texts of ``pages``, all from one host; own columns must come through."""
    rows = [(i, "http://a.example/", page, "mine", 7) for i, page in enumerate(pages)]
    out = page_text.extract_articles(spark.createDataFrame(rows, PAGES)).collect()
    assert {(r._host, r._layout) for r in out} == {("mine", 7)}
    return [r.text for r in sorted(out)]


def test_articles_in_sidebars_and_comments_stay_outside(spark):
    page = ("<body class=has-sidebar><div class='with-sidebar'><article><h1>T{0}</h1><p>Words of {0} <span class='ad'>Buy <span>now</span></span>end"
            "<section class=comments><article>First!</article></section></article></div><aside><article>Teaser {0}</article></aside>")
    assert texts(spark, [page.format(i) for i in range(4)]) == [f"T{i}\nWords of {i} end" for i in range(4)]


@pytest.mark.parametrize("pages", [1, 9, 10])
def test_pages_without_article_tags(spark, pages):
    page = ("<body><ul class=menu><li>Home</ul><h1>Title {0}</h1><div class=text><p>The first words of page {0}.<p>More words of page {0}.</div>"
            "<div class=imprint>{1}</div>")
    imprint = "All rights kept by us" if pages > 1 else ""
    assert texts(spark, [page.format(i, imprint) for i in range(pages)]) == [
        f"Title {i}\nThe first words of page {i}.\nMore words of page {i}." for i in range(pages)]


def test_wrappers_find_articles_without_hints():
    pages = [f"<nav><ul><li>Go {i}<li>Up {i}</ul></nav><div class=ad>Buy {i}</div><article><h1>Title {i}</h1>"
             f"<p>{'Many words on one thing. ' * (5 + i)}</p><p>Others {i}</p></article><footer>By {i}</footer>" for i in range(5)]
    wrapper = page_text.wrapper_of(pages[0], hints=False)
    for page in pages[1:]:
        wrapper = page_text.aligned(wrapper, page_text.wrapper_of(page, hints=False))
    plan = page_text.layout(wrapper)
    assert plan == {"fixed": [], "body": "article"}
    for i, page in enumerate(pages):
        assert page_text.article_of(page, set(), plan["body"], hints=False).split("\n") == [
            f"Title {i}", ("Many words on one thing. " * (5 + i)).strip(), f"Others {i}"]
