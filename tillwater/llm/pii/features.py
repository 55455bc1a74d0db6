"""Feature extraction for candidate spans: format, boundary characters and preceding cue words."""

import math
import re
from collections import Counter

from tillwater.llm.pii.spans import (
    KINDS,
    Span,
    extract_digits,
    has_valid_octets,
    passes_luhn,
)

# Cue words that typically precede each kind of PII, and those that precede non-PII codes.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "address", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("password", "passwd", "pwd", "secret", "token", "api_key", "bearer"),
    "harmless": (
        *(
            "order",
            "invoice",
            "tracking",
            "serial",
            "isbn",
            "sku",
            "ref",
            "version",
            "build",
        ),
        *(
            "commit",
            "sha",
            "md5",
            "checksum",
            "hash",
            "uuid",
            "total",
            "price",
            "timestamp",
        ),
    ),
}
# API key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk_live_", "xoxb-")

_CUE_PATTERNS = [
    re.compile(rf"(?<![^\W_])(?:{'|'.join(words)})\b") for words in CUES.values()
]
_CONTEXT_CHARS = 32
_DATE = re.compile(
    r"(?:19|20)\d\d[-./][01]\d[-./][0-3]\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d"
)
_DIGITS = re.compile(r"[0-9]+")
_NUMBERS = re.compile(r"[0-9 ./-]*")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{8,30}")
_HEX = re.compile(r"[0-9A-Fa-f]+")
_SPECIAL_CHARS = " -./:(+@_"


def describe(text: str, span: Span) -> list[float]:
    """Return the fixed-length feature vector for a span."""
    span_text = text[span.start : span.end]
    before = (
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower().rjust(2, "\n")
    )
    after = text[span.end : span.end + 2].ljust(2, "\n")
    cue_distances = [_distance_to_cue(pattern, before) for pattern in _CUE_PATTERNS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_shape_features(span_text),
        *_validation_features(span_text),
        *map(_character_class, before[-2:] + after),
        *_neighbour_features(
            span_text, before, text[span.end : span.end + _CONTEXT_CHARS]
        ),
        *cue_distances,
        cue_distances[KINDS.index(span.kind)],
    ]


def _shape_features(span_text: str) -> list[float]:
    group_lengths = [len(group) for group in _DIGITS.findall(span_text)] or [0]
    char_counts = Counter(span_text)
    entropy = -sum(
        n / len(span_text) * math.log2(n / len(span_text)) for n in char_counts.values()
    )
    return [
        len(span_text),
        sum(group_lengths),
        sum(map(str.isupper, span_text)) / len(span_text),
        sum(map(str.islower, span_text)) / len(span_text),
        entropy,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(extract_digits(span_text)[:1] or -1),
        _character_class(span_text[0]),
        sum(char in char_counts for char in _SPECIAL_CHARS),
        *(char_counts[char] for char in _SPECIAL_CHARS),
    ]


def _neighbour_features(span_text: str, before: str, after: str) -> list[float]:
    """Compare digit group lengths on either side with the span's own, to detect numeric tables."""
    span_group_lengths = {len(group) for group in _DIGITS.findall(span_text)}
    features = [len(span_group_lengths)]
    for context in (before[::-1], after):
        lengths = [len(group) for group in _DIGITS.findall(_NUMBERS.match(context)[0])]
        n_matching = sum(length in span_group_lengths for length in lengths)
        features += (
            [len(lengths), lengths[0], n_matching / len(lengths)]
            if lengths
            else [0, 0, 0]
        )
    return features


def _validation_features(span_text: str) -> list[bool]:
    return [
        passes_luhn(extract_digits(span_text)),
        _passes_iban_check(span_text.replace(" ", "")),
        span_text.count(".") == 3 and has_valid_octets(span_text.replace("[.]", ".")),
        bool(_DATE.search(span_text)),
        bool(_HEX.fullmatch(span_text)),
        span_text.startswith(KEY_PREFIXES),
    ]


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _passes_iban_check(candidate: str) -> bool:
    return bool(_IBAN.fullmatch(candidate)) and iban_remainder(candidate) == 1


def _character_class(character: str) -> int:
    """Return an ordinal class, from 0 (whitespace, a clear boundary) to 6 (a digit)."""
    if character.isalnum():
        return 6 if character.isdigit() else 5
    classes = ("\"'=", "-./:+()", "_@")
    matching_ranks = (
        rank for rank, chars in enumerate(classes, 2) if character in chars
    )
    return next(matching_ranks, int(not character.isspace()))


def _distance_to_cue(pattern: re.Pattern, before: str) -> int:
    distances = (len(before) - cue.end() for cue in pattern.finditer(before))
    return min(distances, default=_CONTEXT_CHARS)
