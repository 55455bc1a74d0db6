"""Synthetic training examples for a corpus without PII annotations.

Synthetic PII values and hard negatives are inserted between words from the corpus itself, so the
classifier is trained on the same contexts it will see at inference time.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from tillwater.llm.pii.features import CUES, KEY_PREFIXES, iban_remainder
from tillwater.llm.pii.spans import KINDS, Span, extract_digits, passes_luhn

# In a format, `{9*4}` expands to four random characters from the alphabet with key "9".
_ALPHABETS = {
    "9": string.digits,
    "1": "123456789",
    "2": "23456789",
    "5": "012345",
    "x": "0123456789abcdef",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "B": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*?",
}
_FORMATS = {
    "email": (
        "{a*5}.{a*7}@{a*6}.com",
        "{a*4}.{9*2}@{a*4}{9*1}.{a*7}.org",
        "{a*3}é{a*3}@{a*4}ü{a*2}.de",
        "{a*6} [at] {a*7} [dot] com",
        "{a*7}(at){a*5}.net",
        "{a*5} at {a*6} dot org",
        "{a*8} @ {a*5}.com",
    ),
    "ip": (
        "1{9*2}.{2*2}.{9*1}.2{5*1}{5*1}",
        "{2*2}.1{9*2}.1{9*2}.{2*2}",
        "{2*2}[.]1{9*2}[.]{2*2}[.]{2*1}",
        "2001:{x*4}:{x*4}:{x*4}:{x*4}:{x*4}:{x*4}:{x*4}",
        "2a0{9*1}:{x*3}::{x*4}:{x*2}",
        "fe80::{x*4}:{x*4}:{x*4}:{x*4}",
    ),
    "card": (
        "4{9*15}",
        "{9*16}",
        "5{9*3} {9*4} {9*4} {9*4}",
        "4{9*3} {9*4} {9*4} {9*4}",
        "4{9*3}-{9*4}-{9*4}-{9*4}",
        "37{9*2} {9*6} {9*5}",
        "34{9*13}",
    ),
    "phone": (
        "+1 ({9*3}) {2*3}-{9*4}",
        "({2*3}) {2*3}-{9*4}",
        "{2*1}{9*2}-{2*3}-{9*4}",
        "{2*1}{9*2}.{2*3}.{9*4}",
        "+44 {2*2} {9*4} {9*4}",
        "+{2*2}{9*9}",
        "+33 {2*1} {9*2} {9*2} {9*2} {9*2}",
        "0{2*1} {9*2} {9*2} {9*2} {9*2}",
        "0{2*2} {9*4} {9*4}",
        "0{2*3}/{9*7}",
    ),
    "national_id": (
        "{5*1}{9*2}-{9*2}-{9*4}",
        "{2*1}{9*2}-{9*2}-{9*4}",
        "{5*1}{9*2} {9*2} {9*4}",
    ),
    "iban": (
        "DE00{9*18}",
        "DE00 {9*4} {9*4} {9*4} {9*4} {9*2}",
        "FR00 {9*4} {9*4} {9*4} {9*4} {9*4} {9*3}",
        "ES00{9*20}",
        "GB00 {A*4} {9*4} {9*4} {9*4} {9*2}",
    ),
    "secret": (
        *(
            prefix + ("{B*16}" if prefix.isupper() else "{w*32}")
            for prefix in KEY_PREFIXES
        ),
        "AKIA{B*16}",
        "AKIA{A*16}",
    ),
}
# Values that are secrets only because they are assigned to a name such as `password`.
_SECRET_VALUE_FORMATS = (
    "{x*12}",
    "{x*18}",
    "{x*24}",
    "{x*32}",
    "{x*40}",
    "{w*20}",
    "{w*43}",
    "{p*11}",
)
_NON_PII_FORMATS = (
    *(
        "20{5*2}-0{2*1}-1{9*1}",
        "1{9*1}.0{2*1}.19{9*2}",
        "0{2*1}/2{9*1}/20{5*2}",
        "19{9*2}-20{5*2}",
    ),
    *(
        "20{5*2}-0{2*1}-1{9*1} 1{9*1}:{5*2}:{5*2}",
        "1{9*1}:{5*2}:{5*2}",
        "1{9*9}",
        "1{9*12}",
    ),
    *(
        "{2*1}.{9*1}.{2*1}{9*2}.{9*4}",
        "{2*1}.{9*2}.9{9*2}.{9*2}",
        "{2*1}.{9*8}",
        "{2*5}.{9*2}",
    ),
    *(
        "{2*2} {9*3} {9*3}",
        "{2*1}.{9*3}.{9*3}",
        "{2*2} {2*1} {2*3} {2*2} {2*1} {2*2} {2*3}",
    ),
    *("19{9*2} 19{9*2} 20{5*2} 20{5*2}", "978-{9*1}-{9*4}-{9*4}-{9*1}", "978{9*10}"),
    *(
        "{9*7}",
        "{9*8}",
        "{9*9}",
        "{9*12}",
        "{9*22}",
        "{A*2}{9*2}{B*12}",
        "{A*3}-{9*4}-{9*6}",
    ),
    *(
        "{x*32}",
        "{x*40}",
        "{x*64}",
        "{x*8}-{x*4}-{x*4}-{x*4}-{x*12}",
        "{A*20}",
        "{A*24}",
    ),
    *("{a*6}_{a*8}_v{9*1}", "{a*4}/{a*7}/20{5*2}/{a*6}", "{a*6} at {a*6}.{a*3} {2*1}"),
    *("key: {a*7}", "pass: {a*9}", "token = {a*4}.{a*6}()"),
)
# Non-PII values used in space-separated rows of numbers.
_DATE_FORMATS = (
    "20{5*2}-0{2*1}-1{9*1}",
    "19{9*2}-0{2*1}-2{9*1}",
    "1{9*1}.0{2*1}.19{9*2}",
)
_NUMBER_FORMATS = (
    *(
        "{9*1}",
        "{1*1}{9*1}",
        "{1*1}{9*2}",
        "{1*1}{9*2}",
        "{1*1}{9*3}",
        "{1*1}{9*4}",
        "{1*1}{9*5}",
    ),
    *("19{9*2}", "{1*2}.{9*2}"),
)
_NUMBER_KINDS = ("phone", "card", "national_id")
_ROW_SHARE = 0.2
_PLACEHOLDER_PATTERN = re.compile(r"\{(.)\*(\d+)\}")
_TRAILING_PUNCTUATION = ("", "", "", "", ".", ",", ";", ")", "!", "*")


def generate_synthetic_examples(
    contexts: Sequence[str], n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (text, true spans) pairs, with synthetic values inserted among `contexts` words."""
    rng = Random(seed)
    word_lists = [
        words for text in contexts if (words := _extract_non_pii_words(text))
    ] or [[]]
    for _ in range(n_examples):
        words = rng.choice(word_lists)
        position = rng.randint(0, len(words))
        text, spans = (
            "".join(f"{word} " for word in words[max(position - 6, 0) : position]),
            [],
        )
        for kind, prefix, value, suffix in _sample_values(rng):
            if rng.random() < 0.05 and kind != "email":
                prefix, value = prefix.upper(), value if not prefix else value.upper()
            if kind in KINDS:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += f"{prefix}{value}{suffix} "
        yield (
            text + " ".join(words[position : position + rng.randint(0, 3)])
        ).rstrip(), spans


def _extract_non_pii_words(text: str) -> list[str]:
    """Return the words that cannot be part of real PII, which would otherwise go unlabelled."""
    return [word for word in text.split() if not re.search(r"[\d@=:]", word)]


def _sample_values(rng: Random) -> Iterator[tuple[str, str, str, str]]:
    """Sample one or two values of any kind, or a space-separated row of numbers."""
    if rng.random() < _ROW_SHARE:
        *leading, last = _sample_numeric_row(rng)
        yield from leading
        to_punctuate = [last]
    else:
        kinds = [*KINDS, "assigned", "referenced", *["harmless"] * 5]
        to_punctuate = [
            _sample_value(rng.choice(kinds), rng)
            for _ in range(rng.choice((1, 1, 1, 2)))
        ]
    for kind, prefix, value, suffix in to_punctuate:
        yield kind, prefix, value, suffix + rng.choice(_TRAILING_PUNCTUATION)


def _sample_numeric_row(rng: Random) -> list[tuple[str, str, str, str]]:
    """Sample a row of non-PII numbers, or numeric PII next to other PII, dates or numbers."""
    formats = rng.sample(_NUMBER_FORMATS, rng.choice((1, 1, 2, 4)))
    padding_counts = (0, 0, 1, 2, 5)

    def sample_negatives(count: int) -> list[tuple[str, str, str, str]]:
        return [
            ("harmless", "", _fill_random_format(formats, rng), "")
            for _ in range(count)
        ]

    if rng.random() < 0.3:
        return sample_negatives(rng.randint(4, 14))
    if rng.random() < 0.4:
        formats, padding_counts = _DATE_FORMATS, (0, 1)
    kinds = rng.choices(_NUMBER_KINDS, k=2)
    kinds = rng.choice((kinds[:1], kinds[:1], kinds[:1] * 2, kinds))
    positives = [(kind, "", _sample_value(kind, rng)[2], "") for kind in kinds]
    row = [
        *sample_negatives(rng.choice(padding_counts)),
        *positives,
        *sample_negatives(rng.choice(padding_counts)),
    ]
    kind, _, value, suffix = row[0]
    return [
        (kind, _sample_cue(kinds[0], rng) if rng.random() < 0.5 else "", value, suffix),
        *row[1:],
    ]


def _sample_value(kind: str, rng: Random) -> tuple[str, str, str, str]:
    """Sample a (kind, prefix, value, suffix) tuple, where kind is "harmless" for non-PII."""
    if kind == "assigned":
        quote = rng.choice(("", "", '"', "'"))
        separator = rng.choice(("=", " = ", ": "))
        return (
            "secret",
            rng.choice(CUES["secret"]) + separator + quote,
            _fill_random_format(_SECRET_VALUE_FORMATS, rng),
            quote,
        )
    if kind == "referenced":
        number = _fill_random_format(
            ("{9*16}", "{9*15}", "{9*10}", "{9*4}-{9*4}-{9*4}-{9*4}"), rng
        )
        return "harmless", _sample_cue("harmless", rng), number, ""

    value = _fill_random_format(_FORMATS.get(kind, _NON_PII_FORMATS), rng)
    # A mistyped card number leaks nearly as much as a valid one, so let some fail the Luhn check.
    if kind == "card" and (len(extract_digits(value)) != 16 or rng.random() < 0.5):
        candidates = (value[:-1] + digit for digit in string.digits)
        value = next(
            candidate
            for candidate in candidates
            if passes_luhn(extract_digits(candidate))
        )
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    return kind, _sample_cue(kind, rng) if rng.random() < 0.4 else "", value, ""


def _sample_cue(kind: str, rng: Random) -> str:
    return rng.choice(CUES[kind]) + rng.choice((" ", ": ", " is ", " no. ", " #"))


def _fill_random_format(formats: Sequence[str], rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, rng.choice(formats))
