"""On-disk storage for a tokenized corpus, sorted by `doc_id`, at just over one byte per token.

Token ids are mapped to their frequency rank, so common tokens take one byte in `varbyte`
encoding. A store is a folder of three Parquet tables, which Spark can commit on any file system:

- `ranks`: each observed `token_id`, with its `rank` and `frequency`.
- `documents`: sorted shards with one row per document: `shard`, `doc_id`, the `offset` of its
  first token within the shard, `n_tokens`, and the `control` and `data` bytes.
- `shards`: each `shard`'s global token offset, `start`. Written last as a completion marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, crc32, xxhash64

from tillwater.llm.arrays import Ragged, lengths_to_offsets, chunk_row_ranges
from tillwater.llm.batches import (
    make_arrow_udf,
    map_batches,
    apply_text_udf,
    sanitized_text,
)
from tillwater.llm.tables import read_documents
from tillwater.llm.tokens import varbyte
from tillwater.llm.tokens.byte_bpe import pack_token_ids
from tillwater.llm.tokens.encoder import DocumentEncoder
from tillwater.llm.tokens.memo import CHUNK_BYTES
from tillwater.llm.tokens.vocabulary import vocabulary_path
from tillwater.storage.scratch import cached, scratch_folder

END_ID = 2

_TOKENS_PER_CHUNK = 1 << 20
_DOCUMENTS_SCHEMA = (
    "shard int, doc_id long, offset long, n_tokens long, control binary, data binary"
)
_SHARDS_SCHEMA = "shard int, start long"


def write_token_store(docs: DataFrame, encoder: DocumentEncoder, folder: str) -> None:
    """Write a token store to `folder`, which must not already contain one.

    Null or empty text is stored as just the end token. No rows are dropped: null ids sort last,
    and duplicate ids are ordered by text hash. Empty input produces an empty store.
    Texts are tokenized once, and the compressed token ids are cached while ranks are computed.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    with cached(_encode_documents(docs, broadcast_encoder)) as tokenized:
        ranks = _rank_by_frequency(tokenized, broadcast_encoder)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
        token_ids = ranks["token_id"].to_numpy()
        id_to_rank = np.zeros(token_ids.max(initial=0) + 1, np.uint32)
        id_to_rank[token_ids] = ranks["rank"].to_numpy()

        sort_keys = [asc_nulls_last("doc_id"), "digest"]
        shards = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        encoded_shards = _encode_shards(
            shards, broadcast_encoder, spark.sparkContext.broadcast(id_to_rank)
        )
        encoded_shards.write.parquet(f"{folder}/documents", compression="none")

    stored_docs = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    sizes = (
        stored_docs.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = pa.table(
        {
            "shard": sizes["shard"],
            "start": lengths_to_offsets(sizes["size"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(shard_offsets).coalesce(1).write.parquet(f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `token_ids`."""
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    rank_to_id = spark.sparkContext.broadcast(ranks["token_id"].to_numpy())

    def decode_token_ids(
        control: pa.Array, data: pa.Array, n_tokens: pa.Array
    ) -> pa.Array:
        control = Ragged.of_bytes(control).values
        data = Ragged.of_bytes(data).values
        token_ranks = varbyte.decode(control, data, n_tokens.to_numpy())
        return Ragged(
            rank_to_id.value[token_ranks.values], token_ranks.offsets
        ).to_lists()

    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    # Small enough to broadcast: 12 bytes per task that wrote the store.
    shard_offsets = broadcast(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    )
    return documents.join(shard_offsets, "shard").select(
        "doc_id",
        (col("start") + col("offset")).alias("start"),
        "n_tokens",
        make_arrow_udf(decode_token_ids, "array<int>")(
            "control", "data", "n_tokens"
        ).alias("token_ids"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus, read it back, and return each document's offset, length and checksum."""
    folder = scratch_folder(spark, "tokens")
    encoder = DocumentEncoder(
        vocabulary_path("word_bpe_49k.json"), END_ID, by_words=True
    )
    write_token_store(read_documents(spark, data_dir), encoder, folder)
    checksum = crc32(pack_token_ids("token_ids")).alias("ids_crc32")
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def _encode_documents(docs: DataFrame, encoder: Broadcast) -> DataFrame:
    def tokenize_and_compress(texts: pa.Array) -> dict:
        ids = encoder.value.encode(texts)
        rows = Ragged(ids.values.astype(encoder.value.id_type), ids.offsets).to_binary()
        codec = pa.Codec("zstd")
        compressed_rows = [
            codec.compress(row.as_buffer(), asbytes=True) for row in rows
        ]
        return {"n_tokens": ids.lengths, "ids": pa.array(compressed_rows, pa.binary())}

    tokens = apply_text_udf(
        tokenize_and_compress, "n_tokens long, ids binary", CHUNK_BYTES
    ).alias("found")
    sort_keys = col("doc_id").cast("long"), xxhash64(sanitized_text()).alias("digest")
    return docs.select(*sort_keys, tokens).select("doc_id", "digest", "found.*")


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield chunks of tokenized documents with their decompressed token ids."""
    codec = pa.Codec("zstd")
    for batch in batches:
        token_counts = batch["n_tokens"].to_numpy()
        for start, end in chunk_row_ranges(
            lengths_to_offsets(token_counts), _TOKENS_PER_CHUNK
        ):
            byte_sizes = (token_counts[start:end] * id_type.itemsize).tolist()
            data = b"".join(
                map(codec.decompress, batch["ids"][start:end].to_pylist(), byte_sizes)
            )
            ids = Ragged.of_lengths(
                np.frombuffer(data, id_type), token_counts[start:end]
            )
            yield batch[start:end], ids


def _rank_by_frequency(tokenized: DataFrame, encoder: Broadcast) -> pa.Table:
    """Rank token ids by frequency, breaking ties by id. Returns at most one row per vocabulary id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for _, ids in _decompress_batches(batches, encoder.value.id_type):
            counts = np.bincount(ids.values, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch(
            {"token_id": seen_ids.astype(np.int32), "frequency": totals[seen_ids]}
        )

    partial_counts = map_batches(
        tokenized, count_tokens, "token_id int, frequency long"
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("frequency").alias("frequency"))
        .toArrow()
    )
    ranked = totals.sort_by([("frequency", "descending"), ("token_id", "ascending")])
    return ranked.append_column(
        "rank", pa.array(np.arange(len(ranked), dtype=np.int32))
    )


def _encode_shards(
    shards: DataFrame, encoder: Broadcast, id_to_rank: Broadcast
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for rows, ids in _decompress_batches(batches, encoder.value.id_type):
            control, data = varbyte.encode(
                Ragged(id_to_rank.value.take(ids.values), ids.offsets)
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(rows), shard, np.int32),
                    "doc_id": rows["doc_id"],
                    "offset": offset + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "control": control.to_binary().cast(pa.binary()),
                    "data": data.to_binary().cast(pa.binary()),
                }
            )
            offset += len(ids.values)

    return map_batches(shards, encode_partition, _DOCUMENTS_SCHEMA)
