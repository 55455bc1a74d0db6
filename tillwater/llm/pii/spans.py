"""PII span matching: strict patterns for definite matches and loose patterns for candidates."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from tillwater.llm.arrays import lengths_to_offsets

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
STRICT_KINDS = KINDS[:4]


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        return KINDS.index(self.kind), self.start, self.end


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def has_valid_octets(address: str) -> bool:
    """Return whether every octet of a dotted address is at most 255, ignoring leading zeros."""
    octets = (part.lstrip("0") for part in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


# Strict patterns, each with a validator that a match must pass. The first two also consume a
# leading run even when the rest doesn't match, which keeps the scan linear in the text length.
_STRICT_MATCHERS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (
        re.compile(r"[0-9]++(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"),
        lambda text: "." in text and has_valid_octets(text),
    ),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}

# Prefilter: every span lies within a single line that matches this pattern.
_TRIGGER_PATTERN = r"[0-9@=:]|[(\[](?:at|dot)[)\]]| dot |[A-Z]{20}"

_AT = r"(?: ?[(\[]at[)\]] ?| at | ?@ ?)"
_DOT = r"(?: ?[(\[]dot[)\]] ?| dot |\.)"
_SECRET_NAME = (
    r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth\w{0,10}|credentials?)"
)
_LABEL = r"[\w-]{1,63}+"
_DOMAIN = rf"(?:{_LABEL}{_DOT}){{1,6}}[^\W\d_]{{2,24}}+"
_LOOSE_PATTERNS = [
    ("email", rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}{_DOMAIN})"),
    ("ip", r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])"),
    ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{16,}+)(?!\w)"),
    ("secret", r"\b([A-Z]{20,}+)\b"),
    ("secret", rf"""{_SECRET_NAME}["']? ?[:=] ?["']?([^\s"']{{6,}}+)"""),
]
_LOOSE_MATCHERS = [(kind, re.compile(pattern)) for kind, pattern in _LOOSE_PATTERNS]
_DIGIT_GROUP = re.compile(r"\+?(?:\([0-9]++\)|[0-9]++)")
_DIGIT_COUNTS = {
    "phone": range(7, 16),
    "national_id": range(9, 10),
    "card": range(13, 20),
}
_MAX_DIGITS = max(counts[-1] for counts in _DIGIT_COUNTS.values())


def find_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Return (row, start, end) for each line matching the trigger pattern. Most lines don't."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    rows = pc.list_parent_indices(line_lists).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    starts = lengths_to_offsets(lengths + 1)
    starts = starts[:-1] - starts[line_lists.offsets.to_numpy()[rows]]
    has_trigger = pc.match_substring_regex(lines, _TRIGGER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return zip(
        *(column[has_trigger].tolist() for column in (rows, starts, starts + lengths))
    )


def find_strict_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    for kind, (pattern, is_valid) in _STRICT_MATCHERS.items():
        for match in pattern.finditer(text, start, end):
            if is_valid(match[0]):
                yield Span(kind, *match.span())


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield every span that could be PII. Candidates may overlap, and most are false positives."""
    for kind, pattern in _LOOSE_MATCHERS:
        for match in pattern.finditer(text, start, end):
            yield Span(kind, *match.span(1))
    yield from _find_numeric_spans(text, start, end)


def _find_numeric_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield every run of adjacent digit groups, once for each kind that allows its digit count.

    Runs are capped at `_MAX_DIGITS`, which keeps their number linear in the text length.
    """
    active_runs, previous_end = [], start
    for group in _DIGIT_GROUP.finditer(text, start, end):
        if text[previous_end : group.start()] not in ("", " ", "-", ".", "/"):
            active_runs = []
        previous_end, n_digits = group.end(), len(extract_digits(group[0]))
        extended_runs = [
            (run_start, count + n_digits)
            for run_start, count in [*active_runs, (group.start(), 0)]
        ]
        active_runs = [
            (run_start, count)
            for run_start, count in extended_runs
            if count <= _MAX_DIGITS
        ]
        for run_start, count in active_runs:
            for kind, valid_counts in _DIGIT_COUNTS.items():
                if count in valid_counts:
                    yield Span(kind, run_start, group.end())
