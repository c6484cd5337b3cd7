"""Tags of broken pages, read as browsers read them."""

from __future__ import annotations

from random import Random
from time import perf_counter

import pytest
from shelfwise.llm.main_text import read_page


def shown(page: str) -> str:
    """The text outside tags, read one character at a time."""
    text, at = [], 0
    while at < len(page):
        name = page[at + 1 : at + 3].lstrip("/")[:1]
        if page[at] != "<" or not (name.isalpha() or page[at + 1 : at + 2] == "/"):
            text.append(page[at])
            at += 1
            continue
        if not name.isalpha():  # no tag, but left out up to the next >
            at = page.find(">", at) + 1 or len(page)
            continue
        state, at = "name", at + 1 + (page[at + 1] == "/")
        while at < len(page) and page[at] not in " />":
            at += 1
        state = "between"
        while at < len(page):
            c = page[at]
            at += 1
            if state in "\"'":
                state = "between" if c == state else state
            elif c == ">":
                break
            elif state == "between":
                state = state if c in " /" else "attribute"
            elif state in ("attribute", "after"):
                if c == "=":
                    state = "equals"
                elif c == "/":
                    state = "between"
                elif c == " ":
                    state = "after"
                elif state == "after":
                    state = "attribute"
            elif state == "equals":
                state = c if c in "\"'" else state if c == " " else "value"
            elif state == "value":
                state = "between" if c == " " else state
    return " ".join("".join(text).split())


def test_random_pages_show_what_browsers_show():
    pick = Random(1)
    for _ in range(20_000):
        page = "".join(pick.choice("<<xy \"'>>/=") for _ in range(pick.randrange(30)))
        assert read_page(page).text() == shown(page), page


def test_stray_quotes_neither_print_tags_nor_hide_text():
    assert read_page('<p><a href="x"">link</a> here').text() == "link here"
    assert read_page("<p><a title=Today's href=x>link</a> that's all").text() == "link that's all"


@pytest.mark.parametrize("part", ["<a ", '<a "', "<svg ", "<!", "<b>", "<div>", "<p>", "</i>", "<b x='"])
def test_long_broken_pages_take_time_in_proportion_to_their_length(part):
    start = perf_counter()
    read_page(part * (300_000 // len(part)))
    assert perf_counter() - start < 20


def test_a_side_word_in_an_article_needs_a_name_that_is_one():
    page = "<article><p>one<div class='share-price'>12.50</div><div class='share-buttons'>tell</div><p class=social>us</article>"
    assert read_page(page).text() == "one\n12.50"
