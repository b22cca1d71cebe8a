"""Main text of pages made up for these tests."""

import time

import pytest

from tidemart.llm.html_text import main_text

LONG = "This is one of the many long lines of the text that was to be read in the end."
FINNISH = "Vanha kalastaja istui laiturilla ja katseli, kuinka aamun sumu hiljalleen hälveni järven yltä."


@pytest.mark.parametrize("name", ["has-sidebar", "page-with-sidebar", "layout no-comments"])
def test_state_of_the_page_is_no_boilerplate(name):
    page = f'<div class="{name}"><article><p>{LONG}</p></article><div class="left sidebar"><p>{LONG} Again.</p></div></div>'
    assert main_text(page) == LONG


def test_teaser_in_an_article_element_does_not_replace_the_text():
    page = f"<div><h1>Title</h1><p>{LONG}</p><p>{LONG} More.</p></div><nav>Menu</nav><article><a href=x>Read this next</a></article>"
    assert main_text(page).startswith(f"Title\n{LONG}\n{LONG} More.")


def test_text_in_a_language_without_stop_words():
    links = "<p><a href=a>Yksi</a> <a href=b>kaksi</a></p>"
    assert main_text(f"<div>{links}<p>{FINNISH}</p><p>{FINNISH} Toinen.</p>{links}</div>") == f"{FINNISH}\n{FINNISH} Toinen."


def test_quotes_count_only_where_a_value_begins():
    assert main_text("<article><p title=don't>One.</p><p>Two.</p><p id=it's>Three.</p></article>") == "One.\nTwo.\nThree."
    assert main_text("""<article><p title="a"b">One.</p><p title = 'x > "y"'>Two.</p></article>""") == "One.\nTwo."


def test_references_made_of_links_stay_in_the_article():
    page = f"<article><p>{LONG}</p><ol><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ol></article><ul><li><a href=c>Other page</a></li></ul>"
    assert main_text(page) == f"{LONG}\nFirst source\nSecond source"


@pytest.mark.parametrize("part", ["<div>a", "<p a", '<p title="x', "<div>x</i>", "<!", "<div><p>t</span></div>"])
def test_time_grows_with_the_length_of_broken_pages(part):
    start = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - start < 15


def test_deep_nesting():
    assert main_text("<div>" * 50_000 + f"<p>{LONG}</p>" + "</div>" * 50_000) == LONG
