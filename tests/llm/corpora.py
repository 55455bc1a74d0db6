"""Builders for small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.archives import sample_archive_path
from tillwater.llm.tables import read_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "two words",
    "  Leading, and trailing  \n\n",
    "it's we'll THEY'RE 'tis 12345 3.14",
    "no\u00a0break \u00a0 \u3000 wide\u2028 \x85 \x1c\x1f x",
    "à \n\n é\u0301 \u0301 İstanbul ΟΔΟΣ ß ﬁ",
    "日本語のテキスト、中文。🙂🙂 👩\u200d👩\u200d👧",
    "nul\x00byte \ufffd \U0010ffff ▁piece",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|startoftext|>c <|endoftext",
    "a" * 700,
    "=" * 333 + " " * 257 + "ab" * 150,
    "again and " * 120,
]


def generate_text(
    seed: object, n_words: int, syllables: str = "ka ri to men su lo ve na di por"
) -> str:
    """Generate seeded random words from `syllables`. Word 5-grams are very unlikely to repeat."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    padded_rows = [
        (*row, "xx", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and very long texts, a duplicate, and shared or null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)]))
    duplicate_row = (100, generate_text("twice", 60))
    shared_id_rows = [
        (101, generate_text("first", 60)),
        (101, generate_text("second", 60)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *shared_id_rows,
        (None, generate_text("no id", 60)),
        (None, None),
        (-5, "neg"),
    ]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output and intermediate names, and one that needs quoting."""
    default_names = ("rank", "tag", "fields", "count", "key", "a.b c")
    return docs.select(
        "*", *(lit("mine").alias(name) for name in {*default_names, *names})
    )


def write_corpus(
    docs: DataFrame, directory: object, benchmark: Iterable[tuple] = ()
) -> str:
    docs.write.parquet(f"{directory}/documents.parquet")
    benchmark_df = docs.sparkSession.createDataFrame(
        list(benchmark), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def load_sample_rows(spark: SparkSession) -> list[tuple]:
    docs = read_documents(spark, sample_archive_path("sf0.001"))
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
