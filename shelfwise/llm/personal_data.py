"""Personal data in texts: strict patterns, completed by a semi-Markov random field.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers in
their plain forms. What they leave over is read by a semi-Markov conditional random
field: stretches of words with digits, an at sign or an assignment, and addresses written out in
words, are cut into segments of at most :data:`LONGEST` words, each a whole entity or a plain word. Features describe a
whole segment (its shape, number of digits, checksum, the word before), and
dynamic programming picks boundaries and kinds together. It adds numbers and addresses in other
notations, bank accounts and access credentials, and never removes a strict match.

The field is fitted on made-up phrases when a job is planned, in about a second, and
broadcast. Texts are independent rows, so nothing is shuffled.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import struct_array

STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "secret", "account")
Span = tuple[str, int, int]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")


def account_checks(number: str) -> bool:
    """Whether the two check digits of an international bank account number fit the rest."""
    number = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[Span]:
    """Matches of the strict patterns, by kind and then by place.

    Per kind, matches are taken from the left without overlap. An IP address has no part
    over 255; a card number has 13 to 19 digits with a right check digit; a phone number
    has 9 to 15 digits. A match that fails is dropped as a whole.
    """
    spans: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", at + 1)
    if not re.search("[0-9]", text):
        return spans
    for match in IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= len(_digits(match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


#: Most words of one entity; bank accounts are written in up to seven groups.
LONGEST = 7
FEATURES = 1 << 13
LABELS = ("none", *KINDS)

#: Names whose values are credentials even if they are plain words, and endings that written-out addresses are known by.
CREDENTIALS = ("password", "passwd", "pwd", "secret")
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "uk", "eu")

EDGE = " \t\n.,;:!?\"'<>[]{}#$%&*|"
#: What follows the name in an address that is written out, such as ``at mail dot org`` or ``[at] mail.org``.
WRITTEN_HOST = r"(?:\sat\s[\w-]+(?:\sdot\s\w+)+|\s?[\[(]at[\])]\s?[\w-]+(?:(?:\.|\s?[\[(]dot[\])]\s?)\w+)+)"
ANCHOR = re.compile(rf"[0-9@=]\S*|{WRITTEN_HOST}")
WRITTEN_ADDRESS = re.compile(rf"[\w.+-]+{WRITTEN_HOST}")


def _shape(text: str) -> str:
    """Letters and digits by class, runs shortened: ``(162) 555-68`` gives ``(3) 3-2``."""
    text = re.sub("[0-9]+", lambda m: chr(0xE000 + min(9, len(m[0]))), text)
    text = re.sub("[^\\W\\d_]+", lambda m: "a" if m[0].islower() else "A" if m[0].isupper() else "x", text)
    return text[:40]


def _describe(segment: str, before: str, words: int) -> list[int]:
    """Numbers of the features of a whole segment."""
    digits, letters = sum(c.isdigit() for c in segment), sum(c.isalpha() for c in segment)
    core = segment.rpartition("=")[2].strip(EDGE)
    found = [
        "constant",
        f"words {words}",
        f"shape {words} {_shape(segment)}" if len(segment) < 60 else "long",
        f"digits {min(digits, 20)} {letters > 0}",
        f"length {min(len(core) // 4, 12)} {letters > 0} {digits > 0}",
        f"before {before.lower().strip(EDGE + '=')[-12:]} {words}",
        f"edge {segment[:1] in '+('} {segment[-1:].isalnum()}",
        f"at {'@' in segment} {'.' in segment}",
    ]
    if digits and letters and len(core) >= 16 and core.isalnum():
        mixed = sum(a.isdigit() != b.isdigit() for a, b in zip(core, core[1:]))
        found.append(f"key {min(3, mixed * 8 // len(core))} {core.isupper() or core.islower()}")
    if 13 <= digits <= 19 and not letters:
        found.append(f"card {luhn(_digits(segment))}")
    if words == 1 and "=" in segment:
        name = segment.partition("=")[0].lower().strip(EDGE)
        found += ["assigned " + name[-12:], f"credential {name.endswith(CREDENTIALS)} {digits > 0}"]
    if WRITTEN_ADDRESS.fullmatch(core):
        found.append(f"address {re.split(r'\W', core)[-1].lower() in DOMAIN_ENDINGS}")
    if "[.]" in segment:
        found.append(f"guarded dots {min(4, segment.count('[.]'))} {letters > 0}")
    if segment[:1] == "0" and not letters:
        found.append(f"zero {words} {min(digits, 12)}")
    if 15 <= digits + letters <= 34 and ACCOUNT.fullmatch(core):
        found.append(f"account {account_checks(core)}")
    return [crc32(f.encode()) % FEATURES for f in found]


class SegmentField:
    """Scores segments and finds the best cut of a stretch of words."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def scores(self, words: list[str], before: str) -> np.ndarray:
        """Score by end word, number of words less one, and label; impossible ones are minus infinity."""
        scores = np.full((len(words), LONGEST, len(LABELS)), -np.inf)
        for end, length, features in segments(words, before):
            scores[end, length - 1] = self.weights[features].sum(0)
            if length > 1:
                scores[end, length - 1, 0] = -np.inf
        return scores

    def best(self, words: list[str], before: str) -> list[tuple[int, int, str]]:
        """The entities of the best cut: first word, word after the last, kind."""
        scores = self.scores(words, before)
        total, came = [0.0], [(0, 0)]
        for end in range(len(words)):
            options = [(total[end + 1 - n] + scores[end, n - 1].max(), n) for n in range(1, min(LONGEST, end + 1) + 1)]
            value, length = max(options)
            total.append(value)
            came.append((length, int(scores[end, length - 1].argmax())))
        found, end = [], len(words)
        while end:
            length, label = came[end]
            if label:
                found.append((end - length, end, LABELS[label]))
            end -= length
        return found[::-1]


def segments(words: list[str], before: str) -> Iterator[tuple[int, int, list[int]]]:
    """Every segment of at most :data:`LONGEST` words: last word, number of words, features."""
    for end in range(len(words)):
        for length in range(1, min(LONGEST, end + 1) + 1):
            start = end + 1 - length
            text = " ".join(words[start : end + 1])
            yield end, length, _describe(text, words[start - 1] if start else before, length)


def _phrases(count: int, seed: int = 5) -> Iterator[tuple[list[str], list[tuple[int, int, str]]]]:
    """Made-up phrases with their entities, for fitting."""
    pick = random.Random(seed)
    digits = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    symbols = lambda n, of: "".join(pick.choice(of) for _ in range(n))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = "the of and in page version on at for from was is license number year over about under room".split()

    def card(right: bool = True) -> str:
        body = pick.choice("3456" if right else "123456789") + digits(14)
        number = body + next(d for d in "0123456789" if luhn(body + d) == right)
        return number if pick.random() < 0.5 else " ".join(number[i : i + 4] for i in range(0, 16, 4))

    def account() -> str:
        country, rest = pick.choice(("DE", "FR", "ES", "IT", "NL", "GB")), digits(pick.choice((14, 16, 18, 20, 23)))
        if country in ("GB", "NL"):
            rest = symbols(4, capitals) + rest[4:]
        number = next(n for n in (f"{country}{check:02}{rest}" for check in range(2, 99)) if account_checks(n))
        return number if pick.random() < 0.4 else " ".join(number[i : i + 4] for i in range(0, len(number), 4))

    def address() -> str:
        name, host = (symbols(pick.randrange(3, 9), capitals.lower()) for _ in "nh")
        end = pick.choice(DOMAIN_ENDINGS)
        return pick.choice((
            f"{name} at {host} dot {end}", f"{name} at {host} dot {end}", f"{name} [at] {host} [dot] {end}",
            f"{name}(at){host}.{end}", f"{name} (at) {host}.{end}", f"{name}@{host}[.]{end}",
        ))

    def secret() -> str:
        upper, low = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
        value = symbols(pick.choice((16, 24, 32, 40)), low)
        name = pick.choice(("token", "password", "secret", "api_key", "key"))
        if pick.random() < 0.25:
            word = symbols(pick.randrange(6, 16), capitals.lower())
            return f"{pick.choice(CREDENTIALS)}={word}"
        return pick.choice((
            "AKIA" + symbols(16, upper), f"{name}={value}", f'{name}="{value}"', f'"{value}"', value,
        ))

    makers = {
        "phone": lambda: pick.choice((
            f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
            f"1-{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)}.{digits(3)}.{digits(4)}",
            f"0{digits(2)} {digits(7)}", f"0{digits(3)} {digits(6)}",
        )),
        "card": card,
        "secret": secret,
        "account": account,
        "email": address,
        "ip": lambda: "[.]".join(str(pick.randrange(256)) for _ in range(4)),
    }
    others = (
        lambda: digits(pick.randrange(1, 9)), lambda: f"{digits(1)}.{digits(1)}", lambda: f"{digits(1)}.{digits(1)}.",
        lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}", lambda: f"{digits(1)},{digits(3)},{digits(3)}",
        lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(4)}-{digits(4)}", lambda: f"{pick.choice(plain)}{digits(2)}",
        lambda: f"@{pick.choice(plain)}", lambda: f"{digits(2)}%", lambda: f"${digits(3)}.{digits(2)}",
        lambda: f"x={digits(3)}", lambda: digits(pick.randrange(10, 25)), lambda: f"{digits(3)}-{digits(1)}-{digits(5)}-{digits(1)}",
        lambda: f"{digits(3)}.{digits(3)}.{digits(3)}.{digits(3)}", lambda: f"{pick.choice(plain)}@{pick.choice(plain)}",
        lambda: f"{pick.choice(plain)} at {pick.choice(plain)} dot {pick.choice(plain)}",
        lambda: f"{symbols(pick.randrange(1, 10), capitals.lower())}={symbols(pick.randrange(1, 12), capitals.lower())}",
        lambda: f"{pick.choice(('class', 'name', 'key', 'id', 'type', 'value'))}={pick.choice(plain).title()}{pick.choice(',);')}",
        lambda: card(right=False), lambda: card(right=False),
        lambda: f"{pick.choice(plain)} at {pick.choice(plain)} dot {symbols(pick.randrange(4, 9), capitals.lower())}",
        lambda: f"0{digits(1)} 0{digits(1)} {digits(4)}", lambda: f"0{digits(2)} {digits(3)}",
    )
    for _ in range(count):
        words, entities = [], []
        for _ in range(pick.randrange(1, 4)):
            if pick.random() < 0.45:
                kind = pick.choice(tuple(makers))
                own = makers[kind]().split(" ")
                entities.append((len(words), len(words) + len(own), kind))
            else:
                own = pick.choice(others)().split(" ")
            words += own
        yield [pick.choice((*plain, "token", "=", "call", "card")), *words], entities


@lru_cache(maxsize=1)
def fitted_field(phrases: int = 1000, epochs: int = 4, rate: float = 0.5) -> SegmentField:
    """A field fitted by gradient steps on the likelihood of the right cuts."""
    weights = np.zeros((FEATURES, len(LABELS)))
    seen = np.full((FEATURES, len(LABELS)), 1e-2)
    examples = []
    for (before, *words), entities in _phrases(phrases):
        cut = list(segments(words, before))
        right = np.zeros((len(cut), len(LABELS)))
        index = {(end, length): i for i, (end, length, _) in enumerate(cut)}
        covered = set()
        for first, after, kind in entities:
            right[index[after - 1, after - first], LABELS.index(kind)] = 1
            covered.update(range(first, after))
        for word in set(range(len(words))) - covered:
            right[index[word, 1], 0] = 1
        examples.append((len(words), cut, right))
    for _ in range(epochs):
        for size, cut, right in examples:
            scores = np.stack([weights[features].sum(0) for _, _, features in cut])
            scores[[length > 1 for _, length, _ in cut], 0] = -np.inf
            of_segment = np.logaddexp.reduce(scores, 1)
            forward, backward = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
            forward[0] = backward[size] = 0
            for i, (end, length, _) in enumerate(cut):
                forward[end + 1] = np.logaddexp(forward[end + 1], forward[end + 1 - length] + of_segment[i])
            for i in range(len(cut) - 1, -1, -1):
                end, length, _ = cut[i]
                start = end + 1 - length
                backward[start] = np.logaddexp(backward[start], backward[end + 1] + of_segment[i])
            outside = np.array([forward[end + 1 - n] + backward[end + 1] for end, n, _ in cut]) - forward[size]
            slopes = np.exp(scores + outside[:, None]) - right
            for (_, _, features), slope in zip(cut, slopes):
                seen[features] += slope**2
                weights[features] -= rate * slope / np.sqrt(seen[features])
    return SegmentField(weights.astype(np.float32))


def further_spans(text: str, strict: list[Span], model: SegmentField) -> list[Span]:
    """Entities that the field finds outside the strict matches, by place."""
    taken = sorted((start, end) for _, start, end in strict)
    words: list[tuple[int, int]] = []
    end = 0
    for anchor in ANCHOR.finditer(text):
        start = anchor.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = anchor.end()
        words += ((start + word.start(), start + word.end()) for word in re.finditer(r"\S+", text[start:end]))
    found: list[Span] = []
    stretch: list[tuple[int, int]] = []
    at = 0

    def read() -> None:
        if stretch:
            lead = text[max(0, stretch[0][0] - 40) : stretch[0][0]].split()
            before = next((w for w in reversed(lead) if w != "="), "")
            for first, after, kind in model.best([text[a:b] for a, b in stretch], before):
                a, b = stretch[first][0], stretch[after - 1][1]
                while b > a and text[b - 1] in EDGE:
                    b -= 1
                while a < b and text[a] in EDGE:
                    a += 1
                found.append((kind, a, b))
            stretch.clear()

    for start, end in words:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            read()
            continue
        if stretch and start - stretch[-1][1] > 1:
            read()
        stretch.append((start, end))
    read()
    return found


def find_personal_data(text: str | None, model: SegmentField) -> tuple[list[Span], list[Span]]:
    """The strict matches and all spans of a text, both by kind and then by place."""
    if not text:
        return [], []
    strict = strict_spans(text)
    more = further_spans(text, strict, model)
    return strict, sorted(strict + more, key=lambda s: (KINDS.index(s[0]), s[1])) if more else strict


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of strict matches of each kind, their list and that of all spans.

    Returns ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``strict_spans`` and ``spans``;
    lists are written as ``kind:start:end`` in code points, end exclusive, by kind and
    then by place. A null text has none. Repeated rows and null ids are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted_field())

    @F.arrow_udf("n_email long, n_ip long, n_card long, n_phone long, strict_spans string, spans string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [find_personal_data(text, shared.value) for text in batch.to_pylist()]
            counts = {
                f"n_{kind}": pa.array([sum(s[0] == kind for s in strict) for strict, _ in found], pa.int64())
                for kind in STRICT
            }
            yield struct_array(
                **counts,
                strict_spans=pa.array([written(strict) for strict, _ in found], pa.string()),
                spans=pa.array([written(every) for _, every in found], pa.string()),
            )

    return docs.select(F.col(id_col), find(F.col(text_col)).alias("found")).select(id_col, "found.*")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping ones by the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> Column:
    """A text column with its personal data masked; null stays null, and clean texts stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted_field())

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [t and masked(t, find_personal_data(t, shared.value)[1]) for t in batch.to_pylist()], pa.string()
            )

    return mask(F.col(text_col))
