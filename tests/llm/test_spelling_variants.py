"""Spelling variants against a comparison of all words with all."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from llm_texts import ODD_TEXTS
from shelfwise.llm.spelling_variants import VariantRule, near_words, spelling_variants


def one_apart(x: str, y: str) -> bool:
    """Whether one letter changed, added or removed makes ``x`` into ``y``."""
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return any(y[:i] + y[i + 1 :] == x for i in range(len(y)))


def test_composition_accepts_each_near_pair_once():
    pick = Random(4)
    for letters in ("ab", "abcde"):
        words = list({"".join(pick.choice(letters) for _ in range(pick.randrange(7))) for _ in range(250)})
        found = [tuple(sorted(pair)) for pair in near_words(words)]
        assert len(found) == len(set(found))
        assert set(found) == {(x, y) for x in words for y in words if x < y and one_apart(x, y)}


def test_very_long_words_are_compared():
    word = "ab" * 20_000
    assert list(near_words([word, word + "c"])) == [(word, word + "c")]


@pytest.mark.parametrize("group", [20_000, 5])
def test_variants_match_all_pairs(documents, group):
    pick = Random(5)
    stems = ["".join(pick.choice("abé") for _ in range(pick.randrange(5, 10))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * pick.choice((1, 2, 5, 40, 600))
        words += [stem[:3] + pick.choice("abÀ") + stem[4:] for _ in range(4)]
    words += ["bookcase"] * 2 + ["bookcade"] * 30 + ["bookfade"] * 400  # one form leads to another
    pick.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + ODD_TEXTS + ["LibraryCard library-card"] * 2
    rule = VariantRule(least_letters=6, group=group, cached=20)
    found = {r.word: r for r in spelling_variants(documents(enumerate(texts)), rule).collect()}

    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(run for t in lowered for run in re.findall("[a-zÀ-ÿ]+", t) if len(run) >= 6)
    counts = {word: n for word, n in counts.items() if n > 1}
    assert {w: r.n for w, r in found.items()} == counts
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if other != word and one_apart(word, other)]
        assert found[word].n_near == len(near)
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        assert (found[word].form, found[word].form_n) == (forms[word], counts.get(forms[word]))
    assert found["bookcase"].root == "bookfade"
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_no_documents_have_no_words(documents):
    assert spelling_variants(documents([])).isEmpty()
    assert spelling_variants(documents([(1, None), (2, "short words only")])).isEmpty()
