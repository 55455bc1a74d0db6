"""PII detection using strict patterns, plus boosted trees that classify looser candidates."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    sha2,
    size,
    substring,
    transform,
    xxhash64,
)

from tillwater.llm.batches import apply_text_udf, unique_column_name, sanitized_text
from tillwater.llm.pii.boosting import BoostedTrees, Calibration
from tillwater.llm.pii.examples import generate_synthetic_examples
from tillwater.llm.pii.features import describe
from tillwater.llm.pii.spans import (
    KINDS,
    STRICT_KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    find_candidate_lines,
)
from tillwater.llm.tables import read_documents

CONTEXT_DOCUMENTS = 1000
TRAINING_EXAMPLES = 8000
# The cost of a false negative relative to a false positive. This sets each kind's threshold.
FALSE_NEGATIVE_COSTS = dict.fromkeys(KINDS, 1.0) | {
    "card": 2.0,
    "iban": 2.0,
    "secret": 2.0,
}

_CONTEXT_CHARS = 400
_CANDIDATE_BATCH_SIZE = 10_000
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, strict boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "strict": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted-tree classifier with a probability threshold for each kind of PII."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        false_negative_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
    ) -> "Detector":
        """Train on texts and their true spans, holding out every fourth text for calibration."""
        texts, true_spans = zip(*examples)
        candidates = list(
            _iter_candidates(texts, find_candidate_lines(pa.array(texts)))
        )
        features = np.array([describe(texts[row], span) for row, span in candidates])
        labels = np.array([span in true_spans[row] for row, span in candidates])
        held_out = np.array([row % 4 == 0 for row, _ in candidates])
        trees = BoostedTrees.fit(
            features[~held_out], labels[~held_out], n_trees=80, depth=6, rate=0.5
        )
        calibration = Calibration.fit(
            trees.margins(features[held_out]), labels[held_out]
        )
        return cls(
            trees,
            calibration,
            {kind: 1 / (1 + false_negative_costs[kind]) for kind in KINDS},
        )

    def find(self, texts: pa.Array) -> list[list[tuple[Span, bool]]]:
        """Return (span, is_strict) pairs for each text, sorted by kind and start offset."""
        strings = texts.to_pylist()
        lines = list(find_candidate_lines(texts))
        strict: list[list[Span]] = [[] for _ in strings]
        for row, start, end in lines:
            strict[row] += find_strict_spans(strings[row], start, end)

        likely: list[list[tuple[float, Span]]] = [[] for _ in strings]
        candidates = _iter_candidates(strings, lines)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([describe(strings[row], s) for row, s in batch])
            )
            meets_threshold = self.calibration.chance(margins) >= [
                self.thresholds[s.kind] for _, s in batch
            ]
            for (row, span), margin in compress(zip(batch, margins), meets_threshold):
                likely[row].append((margin, span))
        return list(map(_select_spans, strict, likely))


def train_detector(
    docs: DataFrame,
    n_contexts: int = CONTEXT_DOCUMENTS,
    n_examples: int = TRAINING_EXAMPLES,
) -> Detector:
    """Fit a detector on `n_examples` synthetic examples built from `n_contexts` text prefixes.

    Prefixes are sampled by hash, so training is deterministic for a given corpus. With an empty
    corpus, the detector learns only formats and cue words.
    """
    prefixes = docs.select(
        substring(sanitized_text(), 1, _CONTEXT_CHARS).alias("opening")
    )
    # Downsample first so that each task doesn't send its own `n_contexts` rows.
    prefix_hash = xxhash64("opening")
    modulus = docs.count() // (2 * n_contexts) + 1
    sample = (
        prefixes.where(prefix_hash % modulus == 0)
        .distinct()
        .orderBy(prefix_hash)
        .limit(n_contexts)
    )
    return Detector.fit(
        generate_synthetic_examples(
            [row.opening for row in sample.collect()], n_examples
        )
    )


def add_pii_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add `spans`, each with `kind`, `start`, `end` (code points, exclusive) and a `strict` flag.

    Strict matches are always kept; the classifier only adds to them. Null or empty text has no
    spans. Each text is scanned independently and in full, and no other column is read.
    """
    broadcast_detector = docs.sparkSession.sparkContext.broadcast(detector)

    def detect_spans(texts: pa.Array) -> pa.Array:
        detections = broadcast_detector.value.find(texts)
        return pa.array(
            [[(*span, is_strict) for span, is_strict in row] for row in detections],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("spans", apply_text_udf(detect_spans, _SPANS_SCHEMA))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in `text` with its kind, such as `[EMAIL]`, merging overlapping spans.

    No rows are dropped. Null text and text without spans are left unchanged. If there is an
    `n_chars` column, it is recomputed for the redacted rows.
    """
    broadcast_detector = docs.sparkSession.sparkContext.broadcast(detector)

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, broadcast_detector.value.find(texts))
        redacted = [
            _redact_text(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    temp_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(temp_col), "n_chars")
    return (
        docs.withColumn(temp_col, apply_text_udf(redact_batch, "string"))
        .withColumns(updates)
        .drop(temp_col)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict match counts and digest, plus all its spans as a string."""
    docs = read_documents(spark, data_dir)
    strict = F.filter("spans", lambda span: span.strict)

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict, lambda span: span.kind == kind)).cast("long")

    return add_pii_spans(docs, train_detector(docs)).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        sha2(_format_spans(strict), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def _iter_candidates(
    texts: Sequence[str], lines: Iterable[tuple[int, int, int]]
) -> Iterator[tuple[int, Span]]:
    return (
        (row, span)
        for row, *bounds in lines
        for span in find_candidate_spans(texts[row], *bounds)
    )


def _select_spans(
    strict: list[Span], likely: list[tuple[float, Span]]
) -> list[tuple[Span, bool]]:
    """Keep all strict spans, then greedily add likely spans in descending score order.

    A likely span is skipped if strict spans fully cover it, or if it overlaps a strict span of
    the same kind or a likely span that was already selected.
    """
    selected = [(span, True) for span in strict]
    mask_length = max((span.end for _, span in likely), default=0)
    strict_mask, added_mask = np.zeros((2, mask_length), bool)
    kind_masks = {
        kind: np.zeros(mask_length, bool) for kind in {span.kind for _, span in likely}
    }
    for kind, start, end in strict:
        strict_mask[start:end] = kind_masks.get(kind, strict_mask)[start:end] = True
    for _, span in sorted(likely, reverse=True):
        region = slice(span.start, span.end)
        if not (
            strict_mask[region].all()
            or kind_masks[span.kind][region].any()
            or added_mask[region].any()
        ):
            added_mask[region] = True
            selected.append((span, False))
    return sorted(selected, key=lambda detection: detection[0].order())


def _redact_text(text: str, detections: list[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in sorted(
        detections, key=lambda detection: (detection[0].start, -detection[0].end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
