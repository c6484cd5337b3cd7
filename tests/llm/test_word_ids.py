"""Token ids of single words against the tokenizers library on whole texts."""

from __future__ import annotations

from random import Random

import numpy as np
from shelfwise.llm.packing import ID, WordIds
from shelfwise.llm.token_counts import load_tokenizer, read_text


def test_ids_are_those_of_the_library_around_letters_and_marks(vocabulary):
    definition = read_text(vocabulary("word_bpe_49k.json"))
    library, known = load_tokenizer(definition), WordIds(definition)
    pick = Random(1)
    texts = ["İ! ok", "aİ?", "İ.İ,"]
    texts += ["".join(pick.choice("abkİIΣé́̇̈!.,'-3 漢ß") for _ in range(pick.randrange(25))) for _ in range(6000)]
    for text in texts:
        ids = np.frombuffer(b"".join(map(known.__getitem__, text.encode().lower().split())), ID)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
