"""Texts that operators must not trip over."""

#: Texts with nulls, white space of several kinds, special strings, repeats and one very long word.
ODD_TEXTS = [
    None, "", " ", "a", "a  b\n\n c ", "x y z", "<|endoftext|> a <|ENDOFTEXT|>", "it's 3.5, no? İΣ",
    "café café \U0001f600 漢字", "z" * 5000, "the same words again " * 40, "the same words again " * 40,
]
