"""Exact top-k targets per chooser, without scoring every link of every source.

This is a batched version of the threshold algorithm of Fagin, Lotem and Naor (2001). Each
source's links are scanned in descending strength to a given depth. The *residual bound* is the
most that unscanned links could add to a chooser's scores. Once it falls below the k-th best
score, only targets already seen can reach the top k. The remaining links of viable candidates
are then looked up, if that is cheaper than scanning further. All other choosers are rescanned
at a greater depth.

A chooser scans hundreds of targets per result, so these pairs are never materialized as rows.
Choosers are hash-partitioned into blocks of bounded size, each block receives the strongest links
of its sources once, and its task emits only the candidates. A chooser with too many sources for
a block, such as a crawler, falls back to a regular join distributed across all tasks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillwater.functions.numbers import zero_if_null
from tillwater.operators.joins import union_all
from tillwater.operators.ordered import SumSoFar, add_window_measures
from tillwater.operators.ranking import top_per_key
from tillwater.storage.scratch import materialize

INITIAL_DEPTH = 32
# Approximate limit on the total links scanned by the choosers in one block.
BLOCK_LINKS = 2**24
MOST_SOURCES = 4096
_DEPTH_GROWTH_FACTOR = 16
# Used when the pending choosers would exceed one block at the full growth factor.
_SMALL_DEPTH_GROWTH_FACTOR = 4
# Assumed cost of looking up a link in a join, relative to scanning one in a block.
_LOOKUP_COST = 4
# Allow for floating-point summation error when comparing bounds.
_TOLERANCE_FACTOR = 1 - 1e-9
_PAIR_KEYS = ["chooser", "target"]


def top_unseen_targets(
    interests: DataFrame, links: DataFrame, count: int, depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Return the top `count` targets for each `chooser`, excluding its own sources.

    `interests` has `chooser`, `source` and `interest`; `links` has `source`, `target` and
    `strength`. A target's `score` is the sum of interest times strength, both of which must be
    positive. Ties are broken by ascending `target`. `depth` is the initial number of links
    scanned per source and does not affect the result.
    """
    with_sort_key = materialize(links).withColumn("weakness", -col("strength"))
    ranked = add_window_measures(
        with_sort_key, ["source"], ["weakness", "target"], turn=SumSoFar(lit(1))
    )
    links = materialize(ranked.drop("weakness"))

    choices, oversized = _split_by_source_count(interests)
    settled_dfs = []
    while num_pending_sources := choices.agg(F.sum(size("sources"))).first()[0]:
        if settled_dfs:
            depth *= (
                _DEPTH_GROWTH_FACTOR
                if num_pending_sources * depth * _DEPTH_GROWTH_FACTOR <= BLOCK_LINKS
                else _SMALL_DEPTH_GROWTH_FACTOR
            )
        fits_block = size("sources") <= BLOCK_LINKS // depth
        oversized = oversized.unionByName(
            choices.where(~fits_block).select("chooser", inline("sources"))
        )
        num_blocks = math.ceil(num_pending_sources * depth / BLOCK_LINKS)
        scanned = materialize(
            _scan_to_depth(choices.where(fits_block), links, count, depth, num_blocks)
        )
        settled_dfs.append(scanned.where("settled").withColumn("depth", lit(depth)))
        choices = scanned.where("NOT settled").select("chooser", "sources")

    scores = _score_all_links(oversized, links)
    if settled_dfs:
        scores = scores.union(_score_candidates(union_all(settled_dfs), links))
    return top_per_key(scores, ["chooser"], [desc("score"), "target"], count)


def _split_by_source_count(interests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `sources` arrays for choosers within `MOST_SOURCES`, and interest rows for others."""
    source_counts = interests.groupBy("chooser").count()
    oversized_ids = materialize(source_counts.where(col("count") > MOST_SOURCES))
    regular, oversized = (
        interests.join(oversized_ids, "chooser", how)
        for how in ("left_anti", "left_semi")
    )
    sources = sort_array(collect_list(struct("source", "interest"))).alias("sources")
    choices = materialize(regular.groupBy("chooser").agg(sources))
    return choices, oversized.select("chooser", "source", "interest")


def _score_all_links(interests: DataFrame, links: DataFrame) -> DataFrame:
    return (
        interests.join(links, "source")
        .groupBy(_PAIR_KEYS)
        .agg(F.sum(col("interest") * col("strength")).alias("score"))
        .join(interests.withColumnRenamed("source", "target"), _PAIR_KEYS, "left_anti")
    )


def _score_candidates(settled: DataFrame, links: DataFrame) -> DataFrame:
    """Complete each candidate's partial score with the links beyond its chooser's scan `depth`."""
    candidates = settled.select("chooser", "sources", "depth", inline("contenders"))
    residual_scores = (
        candidates.select(*_PAIR_KEYS, "depth", inline("sources"))
        .join(links, ["source", "target"])
        .where("turn > depth")
        .select(*_PAIR_KEYS, col("interest") * col("strength"))
    )
    scores = candidates.select(*_PAIR_KEYS, "score").union(residual_scores)
    return scores.groupBy(_PAIR_KEYS).agg(F.sum("score").alias("score"))


def _scan_to_depth(
    choices: DataFrame, links: DataFrame, count: int, depth: int, num_blocks: int
) -> DataFrame:
    """Scan links to `depth` and mark choosers that meet the stopping condition as `settled`.

    A settled chooser has its candidates in `contenders`, and retains only the `sources` that
    have unscanned links.
    """
    link_rank = col("turn")
    top_links = (
        links.where(link_rank <= depth + 1)
        .groupBy("source")
        .agg(
            collect_list(when(link_rank <= depth, struct("target", "strength"))).alias(
                "head"
            ),
            zero_if_null(F.max(when(link_rank > depth, col("strength")))).alias(
                "next_strength"
            ),
        )
        .select("source", "head.target", "head.strength", "next_strength")
    )
    num_blocks = max(num_blocks, choices.sparkSession.sparkContext.defaultParallelism)
    block_id = pmod(xxhash64("chooser"), lit(num_blocks))
    block_sources = choices.select(
        block_id.alias("block"), explode("sources.source").alias("source")
    )
    block_links = block_sources.distinct().join(top_links, "source")

    candidate_type = (
        StructType()
        .add("target", links.schema["target"].dataType)
        .add("score", "double")
    )
    schema = StructType(list(choices.schema)).add(
        "contenders", ArrayType(candidate_type)
    )
    cogrouped = (
        choices.withColumn("block", block_id)
        .groupBy("block")
        .cogroup(block_links.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _make_block_scorer(count), schema.add("settled", "boolean")
    )


def _make_block_scorer(count: int) -> Callable:
    """Build a UDF that computes each chooser's partial scores from the links sent to its block.

    Helpers are nested so that Spark serializes them and executors don't need this package.
    """

    def find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
        """Return each value's index in `value_set`, or `len(value_set)` if it is missing."""
        return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()

    def to_list_array(groups: list[np.ndarray], values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, groups)], dtype=np.int32), values
        )

    def score_block(choices: pa.Table, top_links: pa.Table) -> pa.Table:
        target_ids = pc.unique(pc.list_flatten(top_links["target"]))
        target_codes = find_indices(pc.list_flatten(top_links["target"]), target_ids)
        strengths = pc.list_flatten(top_links["strength"]).to_numpy()
        list_lengths = np.append(
            pc.list_value_length(top_links["target"]).to_numpy(), 0
        )

        sources = choices["sources"].combine_chunks().flatten()
        list_idx = find_indices(
            sources.field("source"), top_links["source"].combine_chunks()
        )
        excluded_codes = find_indices(sources.field("source"), target_ids)
        interests = np.array(sources.field("interest"))
        link_counts = list_lengths[list_idx]
        end_offsets = list_lengths.cumsum()[list_idx]
        residual_bounds = (
            interests * np.append(top_links["next_strength"].to_numpy(), 0)[list_idx]
        )
        bin_by_target = np.zeros(len(target_ids) + 1, np.intp)

        def score_chooser(
            rows: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
            """Return one chooser's remaining sources, candidates, scores and settled flag."""
            lengths = link_counts[rows]
            bounds = residual_bounds[rows]
            scan_idx = np.arange(lengths.sum())
            link_idx = scan_idx + (end_offsets[rows] - lengths.cumsum()).repeat(lengths)
            # Use one of each target's scan indices as its bin; own sources go to a discarded bin.
            targets = target_codes[link_idx].astype(np.intp)
            bin_by_target[targets], bin_by_target[excluded_codes[rows]] = scan_idx, len(
                scan_idx
            )
            bins = bin_by_target[targets]
            seen_bins = np.flatnonzero(bins == scan_idx)
            partial_scores = np.bincount(
                bins, interests[rows].repeat(lengths) * strengths[link_idx]
            )[seen_bins]
            seen_bounds = np.bincount(bins, bounds.repeat(lengths))[seen_bins]
            total_bound = bounds.sum()

            threshold = (
                np.partition(partial_scores, -count)[-count] * _TOLERANCE_FACTOR
                if 0 < count <= len(seen_bins)
                else 0
            )
            candidate_idx = np.flatnonzero(
                partial_scores + total_bound - seen_bounds >= threshold
            )
            lookup_rows = rows[bounds > 0]
            is_lookup_cheaper = len(candidate_idx) * len(
                lookup_rows
            ) * _LOOKUP_COST <= len(scan_idx)
            if total_bound == 0 or (total_bound < threshold and is_lookup_cheaper):
                return (
                    lookup_rows,
                    targets[seen_bins[candidate_idx]],
                    partial_scores[candidate_idx],
                    True,
                )
            return rows, np.empty(0, np.intp), np.empty(0), False

        chooser_ends = pc.list_value_length(choices["sources"]).to_numpy().cumsum()
        results = map(
            score_chooser, np.split(np.arange(len(sources)), chooser_ends[:-1])
        )
        remaining_rows, candidate_codes, scores, settled = zip(*results, strict=True)
        candidates = pa.StructArray.from_arrays(
            [
                target_ids.take(np.concatenate(candidate_codes)),
                np.concatenate(scores, dtype=float),
            ],
            names=["target", "score"],
        )
        return pa.table(
            {
                "chooser": choices["chooser"],
                "sources": to_list_array(
                    remaining_rows, sources.take(np.concatenate(remaining_rows))
                ),
                "contenders": to_list_array(candidate_codes, candidates),
                "settled": pa.array(settled),
            }
        )

    return score_block
