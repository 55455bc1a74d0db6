"""Exact item co-occurrence counts for baskets of any size.

Enumerating a basket's pairs is quadratic, and a crawler's session can contain the whole catalog.
Only baskets of at most `SMALL_BASKET` items are exploded into pairs, which bounds the rows per
item. For larger baskets, the co-occurrence matrix is partitioned into tiles by hashing both
items. Each tile receives its slices of those baskets, and a task accumulates them in an array of
bounded size, emitting only the cells that pass the caller's filters. A pair from small baskets
is shuffled to its tile only if some large basket could contain both items.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_max,
    bit_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    sort_array,
    to_json,
    xxhash64,
)

from tillwater.functions.numbers import zero_if_null
from tillwater.operators.joins import union_all
from tillwater.operators.ranking import top_per_key
from tillwater.storage.scratch import materialize

SMALL_BASKET = 64
_TILE_SIZE = 1024


@dataclass(frozen=True)
class _Baskets:
    """Small baskets as sorted `items` arrays, and large baskets as (`basket`, `item`) rows."""

    small: DataFrame
    large: DataFrame | None


def top_cooccurring_items(
    basket_items: DataFrame, count: int, at_least: int
) -> DataFrame:
    """Return the `count` items that co-occur most often with each `item`.

    `basket_items` has one row per `basket` and string `item`, and is read more than once. The
    result has each `partner`, the number of shared baskets (`together`) and its rank
    (`position`). Ties are broken by ascending `partner`.
    """
    baskets = _split_baskets_by_size(basket_items)
    exploded = baskets.small.withColumn("left", explode("items"))
    exploded = exploded.select("left", explode("items").alias("right"))
    pairs = _count(exploded.where(col("left") != col("right")))
    if baskets.large is not None:
        num_items = basket_items.agg(approx_count_distinct("item")).first()[0]
        # Tiles include self-pairs, so keep one extra partner.
        count_tile = _tile_counter(at_least, top=count + 1)
        pairs = _add_large_basket_counts(
            pairs, baskets.large, baskets.large, (num_items, num_items), count_tile
        )
    frequent = pairs.where(
        (col("together") >= at_least) & (col("left") != col("right"))
    )
    ranked = top_per_key(frequent, ["left"], [desc("together"), "right"], count)
    return ranked.withColumnsRenamed({"left": "item", "right": "partner"})


def find_frequent_itemsets(
    basket_items: DataFrame, max_size: int, at_least: int
) -> DataFrame:
    """Return all itemsets of two to `max_size` items with a minimum support of `at_least`.

    The result has the sorted `items` and their basket count (`together`). Itemsets are extended
    one item at a time, and only frequent itemsets are extended.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= at_least)
    )
    frequent_items = materialize(frequent_items)
    baskets = _split_baskets_by_size(
        materialize(basket_items.join(frequent_items, "item", "left_semi"))
    )

    # Track each itemset occurrence with its remaining items (small baskets) or basket ID (large).
    empty_itemset = array().cast("array<string>").alias("left")
    small_occurrences = _extend_itemsets(
        _explode_next_items(
            baskets.small.select(empty_itemset, col("items").alias("rest"))
        )
    )
    large_occurrences = baskets.large and baskets.large.select(
        "basket", array("item").alias("left")
    )
    levels = [frequent_items]
    for size in range(2, max_size + 1):
        candidates = _explode_next_items(small_occurrences)
        pairs = _count(candidates)
        if large_occurrences is not None:
            cardinalities = (levels[-1].count(), frequent_items.count())
            pairs = _add_large_basket_itemsets(
                pairs, large_occurrences, baskets.large, cardinalities, at_least
            )
        frequent = materialize(pairs.where(col("together") >= at_least))
        levels.append(frequent)
        if size == max_size:
            break
        small_occurrences = materialize(
            _extend_itemsets(candidates.join(frequent, ["left", "right"], "left_semi"))
        )
        if large_occurrences is not None:
            right_items = baskets.large.toDF("basket", "right")
            extended = large_occurrences.join(frequent.drop("together"), "left")
            large_occurrences = materialize(
                _extend_itemsets(
                    extended.join(right_items, ["basket", "right"], "left_semi")
                )
            )
    return _extend_itemsets(union_all(levels[1:])).withColumnRenamed("left", "items")


def _split_baskets_by_size(basket_items: DataFrame) -> _Baskets:
    sizes = basket_items.groupBy("basket").count()
    large_ids = materialize(sizes.where(col("count") > SMALL_BASKET))
    large = None
    if not large_ids.isEmpty():
        large = materialize(basket_items.join(large_ids, "basket", "left_semi"))
        basket_items = materialize(basket_items.join(large_ids, "basket", "left_anti"))
    small = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return _Baskets(
        materialize(small.where(F.size("items") > 1).select("items")), large
    )


def _explode_next_items(occurrences: DataFrame) -> DataFrame:
    """Explode `rest` into `right` for each itemset `left`, keeping the later items in `rest`."""
    exploded = occurrences.select(
        "left", "rest", posexplode("rest").alias("place", "right")
    )
    remaining = F.slice("rest", col("place") + 2, lit(SMALL_BASKET))
    return exploded.select("left", "right", remaining.alias("rest"))


def _extend_itemsets(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("left", array_append("left", col("right"))).drop("right")


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("left", "right").agg(F.count("*").alias("together"))


def _add_large_basket_itemsets(
    pairs: DataFrame,
    itemsets: DataFrame,
    items: DataFrame,
    cardinalities: tuple[int, int],
    at_least: int,
) -> DataFrame:
    """Apply `_add_large_basket_counts` with the left-side itemsets serialized as JSON."""
    itemset_json = to_json("left")
    serialized = itemsets.select("basket", itemset_json.alias("item"))
    count_tile = _tile_counter(at_least)
    totals = _add_large_basket_counts(
        pairs.withColumn("left", itemset_json),
        serialized,
        items,
        cardinalities,
        count_tile,
    )
    deserialized = totals.withColumn("left", from_json("left", "array<string>"))
    return deserialized.where(col("right") > array_max("left"))


def _add_large_basket_counts(
    pairs: DataFrame,
    left_items: DataFrame,
    right_items: DataFrame,
    cardinalities: tuple[int, int],
    count_tile: Callable,
) -> DataFrame:
    """Add large-basket counts to `pairs`. `cardinalities` estimates the distinct items per side."""
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bands = {
        side: max(math.ceil(cardinality / _TILE_SIZE), 2 * math.isqrt(num_partitions))
        for side, cardinality in zip(("left", "right"), cardinalities, strict=True)
    }

    def hash_to_band(side: str, item_col: str) -> Column:
        return pmod(xxhash64(item_col), lit(num_bands[side])).alias(f"{side}_band")

    def slice_baskets(side: str, basket_items: DataFrame) -> DataFrame:
        return basket_items.groupBy("basket", hash_to_band(side, "item")).agg(
            collect_list("item").alias(side)
        )

    def build_signatures(side: str, basket_items: DataFrame) -> DataFrame:
        """Hash each item's large baskets into a bitmask. Disjoint masks mean no shared basket."""
        bit = expr("shiftleft(1L, int(pmod(xxhash64(basket), 64)))")
        return (
            basket_items.groupBy("item")
            .agg(bit_or(bit))
            .toDF(side, f"{side}_signature")
        )

    right_slices = slice_baskets("right", right_items)
    right_bands = right_slices.groupBy("basket").agg(
        collect_list("right_band").alias("reached")
    )
    large_inputs = (
        slice_baskets("left", left_items)
        .join(right_bands, "basket")
        .repartition("basket", "left_band")
        .withColumn("right_band", explode("reached"))
        .join(right_slices, ["basket", "right_band"])
        .select("left_band", "right_band", "left", "right", lit(1).alias("together"))
    )
    with_signatures = pairs.join(build_signatures("left", left_items), "left", "left")
    with_signatures = with_signatures.join(
        build_signatures("right", right_items), "right", "left"
    )
    shared_bits = col("left_signature").bitwiseAND(col("right_signature"))
    may_cooccur = (zero_if_null(shared_bits) != 0).alias("may_meet")
    pairs = materialize(
        with_signatures.select("left", "right", "together", may_cooccur)
    )
    small_inputs = pairs.where("may_meet").select(
        hash_to_band("left", "left"),
        hash_to_band("right", "right"),
        array("left"),
        array("right"),
        "together",
    )
    tiles = large_inputs.union(small_inputs).groupBy("left_band", "right_band")
    tile_counts = tiles.applyInArrow(
        count_tile, "left string, right string, together long"
    )
    return tile_counts.union(pairs.where(~col("may_meet")).drop("may_meet"))


def _tile_counter(at_least: int, top: int | None = None) -> Callable:
    """Build a UDF that sums one tile and emits counts >= `at_least`, at most `top` per row.

    Helpers are nested so that Spark serializes them and executors don't need this package.
    """

    def encode_items(
        lists: pa.ListArray, item_index: dict[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened tile indices and list offsets, adding new items to `item_index`."""
        encoded = lists.flatten().dictionary_encode()
        tile_indices = np.array(
            [
                item_index.setdefault(item, len(item_index))
                for item in encoded.dictionary.tolist()
            ]
        )
        offsets = lists.offsets.to_numpy()
        return tile_indices[encoded.indices.to_numpy()], offsets - offsets[0]

    def build_incidence_matrix(
        indices: np.ndarray, offsets: np.ndarray, mask: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a binary row for each list selected by `mask`. Each represents one basket."""
        matrix = np.zeros((mask.sum(), width), np.float32)
        lengths = np.diff(offsets)
        matrix[
            np.arange(len(matrix)).repeat(lengths[mask]), indices[mask.repeat(lengths)]
        ] = 1
        return matrix

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_index, column_index = {}, {}
        tile = np.zeros((0, 0), dtype=np.int64)
        for batch in batches:
            rows, row_offsets = encode_items(batch["left"], row_index)
            columns, column_offsets = encode_items(batch["right"], column_index)
            pad_rows, pad_columns = np.subtract(
                (len(row_index), len(column_index)), tile.shape
            )
            tile = np.pad(tile, ((0, pad_rows), (0, pad_columns)))
            weights = batch["together"].to_numpy()
            is_pair = (np.diff(row_offsets) == 1) & (np.diff(column_offsets) == 1)
            cells = (
                rows[row_offsets[:-1][is_pair]],
                columns[column_offsets[:-1][is_pair]],
            )
            np.add.at(tile, cells, weights[is_pair])
            if not is_pair.all():
                row_incidence = build_incidence_matrix(
                    rows, row_offsets, ~is_pair, len(row_index)
                )
                column_incidence = build_incidence_matrix(
                    columns, column_offsets, ~is_pair, len(column_index)
                )
                tile += (row_incidence.T @ column_incidence).astype(np.int64)

        row_items = pa.array(list(row_index))
        column_items = pa.array(sorted(column_index))
        tile = tile[:, [column_index[item] for item in sorted(column_index)]]
        rows, columns = np.nonzero(tile >= at_least)
        if top is not None:
            sort_order = np.lexsort((columns, -tile[rows, columns], rows))
            rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
            top_indices = sort_order[rank_in_row < top]
            rows = rows[top_indices]
            columns = columns[top_indices]
        yield pa.record_batch(
            [row_items.take(rows), column_items.take(columns), tile[rows, columns]],
            names=["left", "right", "together"],
        )

    return count_tile
