"""Synthetic training examples for the PII tagger, for use when no hand-labelled spans are available.

Randomly generated PII values are inserted into corpus text, along with non-PII values that act as hard negatives.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from tapewatch.llm.personal_patterns import find_pattern_spans
from tapewatch.llm.tagger import Span
from tapewatch.llm.tagger_training import EXAMPLE_LENGTH, Example

# Placeholders: 9 = digit, A = uppercase letter, O = octet (0-255), X = up to four hex digits, H = digest, W = word.
PII_FORMATS = {
    "email": [
        "W@W.com",
        "W.W@W.org",
        "W.99@W9.W.com",
        "W_W@W-W.net",
        "W [at] W [dot] com",
        "W.W(at)W.de",
        "W[at]W.fr",
    ],
    "ip": ["O.O.O.O", "O.O.O.O", "O[.]O[.]O[.]O", "X:X:X:X:X:X:X:X", "X:X::X:X:X"],
    "card": [
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "+99 9 999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
    ],
    "id": ["999-99-9999", "AA99 9999 9999 9999 9999 99", "AA99999999999999999999"],
}
NON_PII_FORMATS = [
    *[
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "999999",
        "9999999",
        "9.9",
        "99.99",
        "9,999",
        "9,999,999",
        "$999.99",
        "99%",
    ],
    *[
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "99:99",
        "99:99:99",
        "9999-99-99 99:99",
        "9999-9999",
        "(9999)",
    ],
    *[
        "v9.9.9",
        "9.99.9",
        "AA AA-AA 9.9",
        "W-9.9",
        "[99]",
        "99-99",
        "9 99 9",
        "9.999999",
        "#X",
        "H",
        'W = "H"',
    ],
    *[
        "@W",
        "W.com",
        "www.W.org/W",
        "https://W.W.net/9999",
        "W at W",
        "(W)",
        "[W]",
        "W: W",
        "W_W",
    ],
]
_FALLBACK_PASSAGE = "Write to us at the office, or call if the answer is late. We keep no copy of the form."
_PII_HINT = re.compile("[0-9@]")


def generate_labelled_examples(
    passages: Sequence[str], count: int = 12_000, seed: int = 0
) -> Iterator[Example]:
    """Yield short texts with labelled PII spans. Pattern matches in ``passages`` are used as extra PII values."""
    rng = random.Random(seed)
    corpus_pii = [
        (span.kind, text[span.start : span.end])
        for text in passages
        for span in find_pattern_spans(text)
    ]
    filler_words = [
        word
        for text in [*passages, _FALLBACK_PASSAGE]
        for word in re.findall(r"\S+\s", f"{text} ")
    ]
    filler_words = [
        word for word in filler_words if len(word) < 30 and not _PII_HINT.search(word)
    ]
    vocab = [
        word[:-1].lower()
        for word in filler_words
        if word[:-1].isalpha() and word.isascii() and len(word) < 12
    ]
    for _ in range(count):
        text, spans = " " * rng.choice([0] * 9 + [rng.randrange(30)]), []
        while True:
            kind, value = _sample_item(rng, filler_words, vocab, corpus_pii)
            if len(text) + len(value) > EXAMPLE_LENGTH:
                break
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
            if not value[-1].isspace():
                text += rng.choice(
                    [
                        "",
                        "",
                        "",
                        ".",
                        ",",
                        rng.choice("!#$%&*)>;?\"'") * rng.randint(1, 3),
                    ]
                )
                text += rng.choice("    \n")
            if rng.random() < 0.04:
                text += rng.choice(
                    ["(", "<", '"', f"{rng.choice(vocab)}:", f"{rng.choice(vocab)}="]
                )
        yield text[:EXAMPLE_LENGTH], spans


def _sample_item(
    rng: random.Random,
    filler_words: list[str],
    vocab: list[str],
    corpus_pii: list[tuple[str, str]],
) -> tuple[str | None, str]:
    draw = rng.random()
    if draw < 0.7:
        return None, rng.choice(filler_words)
    if draw < 0.83:
        return None, _fill_template(rng.choice(NON_PII_FORMATS), rng, vocab)
    if draw < 0.84 and corpus_pii:
        return rng.choice(corpus_pii)
    kind = rng.choice(list(PII_FORMATS))
    return kind, _fill_template(rng.choice(PII_FORMATS[kind]), rng, vocab)


def _fill_template(template: str, rng: random.Random, vocab: list[str]) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "A": lambda: rng.choice(string.ascii_uppercase),
        "O": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "X": lambda: f"{rng.getrandbits(16):x}",
        "H": lambda: f"{rng.getrandbits(rng.choice([64, 128, 160])):x}",
        "W": lambda: rng.choice(
            [
                rng.choice(vocab),
                "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
            ]
        ),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
