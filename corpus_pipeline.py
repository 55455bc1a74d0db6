"""Pipeline that turns raw documents into token IDs for a training set.

Quality filtering runs first so that a low-quality copy can't be the one that survives
deduplication. PII is redacted only after deduplication and decontamination, which need the
original text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillwater.llm.batches import sanitized_text
from tillwater.llm.decontamination import drop_contaminated
from tillwater.llm.dedup.simhash import drop_near_duplicates
from tillwater.llm.pii.detection import redact, train_detector
from tillwater.llm.quality import filter_by_quality
from tillwater.llm.tables import read_benchmark, read_documents
from tillwater.llm.tokens.byte_bpe import RANKS_FILE, encode_texts
from tillwater.llm.tokens.vocabulary import vocabulary_path
from tillwater.session import build_session
from tillwater.storage.scratch import StageMaterializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers for their language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest ID, per group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in `sf_dir`. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and credentials. All rows are kept, and clean or null texts are unchanged."""
    return redact(docs, train_detector(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` (none for null text) and flag whether it round-trips."""
    return encode_texts(docs, vocabulary_path(RANKS_FILE)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitized_text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each to shared scratch Parquet."""
    docs = read_documents(spark, sf_dir)
    materializer = StageMaterializer()
    for _, stage in STAGES:
        docs = materializer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="a folder for the token ids, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
