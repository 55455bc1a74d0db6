"""Document quality filtering with adaptive thresholds per language and source.

Each signal is summarised per group in a mergeable quantile sketch: a histogram with logarithmic
buckets, as in DDSketch (Masson et al., 2019). A document is rejected if any signal falls outside
its group's IQR fences. A percentile cutoff would reject some documents even from a clean source.

To keep low-quality data from skewing the thresholds, texts are deduplicated, and a group with an
outlier-contaminated quartile falls back to its language's fences, and a language to the corpus's.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwater.llm.arrays import factorize, row_sums, offsets_to_row_indices
from tillwater.llm.batches import apply_text_udf, unique_column_name, with_struct_fields
from tillwater.llm.tables import read_documents
from tillwater.llm.text import (
    Words,
    all_characters,
    code_points,
    split_words,
    window_starts,
)
from tillwater.operators.joins import join_null_safe
from tillwater.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_DOCUMENTS = 100
IQR_MULTIPLIER = 3.0
SKETCH_ACCURACY = 0.005
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

_SYMBOLS = "#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_BUCKET_GROWTH_FACTOR = (1 + SKETCH_ACCURACY) / (1 - SKETCH_ACCURACY)
_MIN_SKETCH_VALUE = 1e-4
_GROUP_KEYS = ["lang", "source"]
_IN_WORD, _SYMBOL, _LETTER, _CAPITAL = 1, 2, 4, 8

BASE_COUNTS_SQL = r"""
WITH split AS (
  SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
positioned AS (SELECT n, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM split),
windows AS (
  SELECT n, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
  FROM positioned WINDOW w AS (PARTITION BY n ORDER BY i)),
repeated AS (
  SELECT n, i FROM windows WHERE three IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY n, three) > 1),
covered AS (
  SELECT n, count(DISTINCT i + step) AS n_covered FROM repeated, range(3) steps(step) GROUP BY n),
counted AS (
  SELECT doc_id, len(words) AS n_words,
         length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
         [line FOR line IN string_split(text, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
         coalesce(n_covered, 0) AS n_repeat_words
  FROM split LEFT JOIN covered USING (n))
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns, with flags for rejecting low and high outliers.

    `least_spread` is a lower bound on the interquartile range (IQR), which can collapse when
    most documents contain no symbols or are near-duplicates of one another.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal(
        "letters", "n_letters", "word_chars", 0.08, low_is_bad=True, high_is_bad=False
    ),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.1),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


def measure(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS`, `text_hash` and a `base_failed` flag for short or repetitive texts.

    Null or empty texts have zero counts and fail. `n_dup_lines` counts non-blank lines that
    duplicate an earlier line; `n_repeat_words` counts words covered by a repeated trigram.
    """
    with_counts = with_struct_fields(
        docs,
        apply_text_udf(_count, ", ".join(f"{name} long" for name in COUNT_COLUMNS)),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return with_counts.withColumns(
        {"text_hash": xxhash64("text"), "base_failed": base_failed}
    )


def sketch_signals(measured: DataFrame) -> DataFrame:
    """Build quantile sketches: distinct text counts `n` by `lang`, `source`, `signal` and `bucket`.

    `depth` is the rollup level: 2 for a group, 1 for a language and 0 for the corpus. Texts are
    deduplicated at each level, even across sources. Documents failing the base rules are excluded.
    Sketches from separate crawls can be unioned to update thresholds without rescanning old
    text; each text is then counted once per crawl.
    """
    min_value = lit(_MIN_SKETCH_VALUE)
    buckets = [
        ceil(log(_BUCKET_GROWTH_FACTOR, greatest(s.value(), min_value))).alias(s.name)
        for s in SIGNALS
    ]
    depths = explode(sequence(lit(0), lit(len(_GROUP_KEYS)))).alias("depth")
    bucketed = measured.where(~col("base_failed")).select(
        *_GROUP_KEYS, "text_hash", *buckets
    )
    rollup_keys = {
        key: when(col("depth") > i, col(key)) for i, key in enumerate(_GROUP_KEYS)
    }
    deduplicated = (
        bucketed.select("*", depths)
        .withColumns(rollup_keys)
        .distinct()
        .drop("text_hash")
    )
    by_signal = deduplicated.unpivot(["depth", *_GROUP_KEYS], None, "signal", "bucket")
    return by_signal.groupBy("depth", *_GROUP_KEYS, "signal", "bucket").agg(
        count("*").alias("n")
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, min_documents: int = MIN_GROUP_DOCUMENTS
) -> DataFrame:
    """Compute `limits`, a map from signal to `low` and `high` fences, per `lang` and `source`.

    A group falls back to its language's fences if it has fewer than `min_documents` distinct texts
    or is contaminated: it mixes inliers with enough outliers to make a quartile an outlier. A
    language likewise falls back to the corpus, and a contaminated corpus to fences centred on its
    median. A group with both quartiles beyond the same fence, such as source code, is treated as a
    separate distribution and keeps its fences. Null languages and sources are valid group keys.
    """
    group_quartiles = _estimate_quartiles(sketches, _GROUP_KEYS, "own")
    language_quartiles = _estimate_quartiles(sketches, ["lang"], "language")
    corpus_quartiles = _estimate_quartiles(sketches, [], "corpus")
    levels = join_null_safe(
        group_quartiles, language_quartiles.hint("rebalance"), ["lang", "signal"]
    )
    levels = levels.join(broadcast(corpus_quartiles), "signal")

    median = col("corpus.median")
    half_width = least(median - col("corpus.q1"), col("corpus.q3") - median)
    levels = levels.withColumn(
        "fences", _iqr_fences(median - half_width, median + half_width)
    )
    for level, min_count in (
        ("corpus", 0),
        ("language", min_documents),
        ("own", min_documents),
    ):
        levels = levels.withColumn(
            "fences", _fences_with_fallback(col(level), col("fences"), min_count)
        )
    entry = struct("signal", struct("fences.low", "fences.high"))
    return levels.groupBy(_GROUP_KEYS).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def judge(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Apply thresholds, adding `faults` (signals outside the group's limits) and a `kept` flag.

    Limits are inclusive. Groups without thresholds are checked against the base rules only.
    """
    lang_col, source_col, limits_col = (
        unique_column_name(measured, f"group_{name}")
        for name in (*_GROUP_KEYS, "limits")
    )
    join_condition = [
        col("lang").eqNullSafe(col(lang_col)),
        col("source").eqNullSafe(col(source_col)),
    ]
    group_thresholds = thresholds.select(*_GROUP_KEYS, "limits").toDF(
        lang_col, source_col, limits_col
    )
    joined = measured.join(group_thresholds, join_condition, "left")
    failed_signals = array_compact(
        array([_flag_outlier(s, col(limits_col)[s.name]) for s in SIGNALS])
    )
    passed = ~col("base_failed") & (size(failed_signals) == 0)
    return joined.withColumns({"faults": failed_signals, "kept": passed}).drop(
        lang_col, source_col, limits_col
    )


def filter_by_quality(
    docs: DataFrame, min_documents: int = MIN_GROUP_DOCUMENTS
) -> DataFrame:
    """Return passing rows unchanged. Duplicate rows are treated identically and ids are ignored.

    Counts are computed twice, for sketching and for filtering, to avoid materializing the texts.
    Thresholds are materialized first so that Spark can broadcast them if they are small enough.
    """
    thresholds = _learn_thresholds(
        measure(docs.select("text", *_GROUP_KEYS)), min_documents
    )
    wrapped = docs.select(struct("*").alias("row"), "text", *_GROUP_KEYS)
    return judge(measure(wrapped), thresholds).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, pass/fail result and failed signals."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", *_GROUP_KEYS)
    measured = materialize(measure(docs).drop("text"))
    results = judge(measured, _learn_thresholds(measured, MIN_GROUP_DOCUMENTS))
    return results.select("doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept", "faults")


def _learn_thresholds(measured: DataFrame, min_documents: int) -> DataFrame:
    return materialize(
        compute_adaptive_thresholds(
            materialize(sketch_signals(measured)), min_documents
        )
    )


def _estimate_quartiles(
    sketches: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Merge sketches by key and estimate quartiles. A sketch has at most a few thousand buckets."""
    level_sketches = sketches.where(col("depth") == len(keys))
    merged = level_sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("n").alias("n")
    )
    buckets = sort_array(collect_list(struct("bucket", "n")))
    total = F.sum("n")

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, bucket: Column) -> Column:
            cumulative = bucket.withField("n", acc.n + bucket.n)
            return when(acc.n >= probability * total, acc).otherwise(cumulative)

        initial = struct(lit(0), lit(0)).cast("struct<bucket: long, n: long>")
        return (
            2
            * _BUCKET_GROWTH_FACTOR ** aggregate(buckets, initial, accumulate).bucket
            / (1 + _BUCKET_GROWTH_FACTOR)
        )

    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    summary = struct(
        total.alias("n"),
        *(estimate_quantile(p).alias(name) for name, p in probabilities.items()),
    )
    return merged.groupBy(*keys, "signal").agg(summary.alias(output_col))


def _iqr_fences(q1: Column, q3: Column) -> Column:
    """Return the signal's `low` and `high` fences and their margin (`reach`) from the quartiles."""
    min_iqr_by_signal = create_map(
        [lit(x) for s in SIGNALS for x in (s.name, s.least_spread)]
    )
    margin = IQR_MULTIPLIER * greatest(q3 - q1, min_iqr_by_signal[col("signal")])
    return struct(
        (q1 - margin).alias("low"), (q3 + margin).alias("high"), margin.alias("reach")
    )


def _fences_with_fallback(
    stats: Column, parent_fences: Column, min_documents: int
) -> Column:
    """Return a level's fences, or its parent's if the sample is too small or contaminated."""
    has_inliers = (stats.q1 <= parent_fences.high) & (stats.q3 >= parent_fences.low)
    is_contaminated = has_inliers & (stats.q3 - stats.q1 > parent_fences.reach)
    return when((stats.n < min_documents) | is_contaminated, parent_fences).otherwise(
        _iqr_fences(stats.q1, stats.q3)
    )


def _flag_outlier(signal: QualitySignal, fences: Column) -> Column:
    too_low = (signal.value() < fences.low) & signal.low_is_bad
    too_high = (signal.value() > fences.high) & signal.high_is_bad
    return when(too_low | too_high, signal.name)


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    codes, offsets = code_points(texts)
    classes = _character_classes().take(codes)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(classes & _IN_WORD > 0, offsets),
        "n_symbols": row_sums(classes & _SYMBOL > 0, offsets),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letters": row_sums(classes & _LETTER > 0, offsets),
        "n_capitals": row_sums(classes & _CAPITAL > 0, offsets),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    row_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids, _ = factorize(lines.flatten().filter(has_word))
    distinct_line_rows = np.unique(row_indices << 32 | line_ids) >> 32
    return np.bincount(row_indices, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids, _ = factorize(words.items)
    starts = window_starts(words.offsets, _REPEAT_NGRAM_SIZE)
    ngram_ids = offsets_to_row_indices(starts.offsets)
    for offset in range(_REPEAT_NGRAM_SIZE):
        ngram_ids, _ = factorize(ngram_ids << 32 | word_ids[starts.values + offset])
    repeated_starts = starts.values[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return row_sums(is_covered, words.offsets)


@cache
def _character_classes() -> np.ndarray:
    characters = all_characters()
    classes = np.full(len(characters), _IN_WORD, np.uint8)
    classes[list(b" \t\n\v\f\r")] = 0
    classes[list(_SYMBOLS.encode())] |= _SYMBOL
    classes[np.strings.isalpha(characters)] |= _LETTER
    classes[np.strings.isupper(characters)] |= _CAPITAL
    return classes
