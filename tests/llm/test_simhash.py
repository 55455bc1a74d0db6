"""SimHash fingerprints and groups match a reference using scalar hashing and all-pairs comparison."""

import random

from xxhash import xxh64_intdigest

from tests.cases import concurrent_cases
from tests.llm.corpora import (
    to_multiset,
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwater.llm.dedup import simhash


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(nodes, max_distance: int = 3):
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates() -> list[tuple]:
    words = generate_text("original", 400).split()
    edited = [
        " ".join([*words[:i], "EDIT", *words[i + 1 :]]) for i in range(0, 400, 10)
    ]
    return make_edge_case_rows() + list(
        enumerate([*edited, generate_text("original", 400).upper()], 500)
    )


def check_groups(spark, folder):
    rows = make_near_duplicates()
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert max(map(len, components.values())) > 5
    expected = []
    for (doc_id, _), doc_hash in zip(rows, fingerprints):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in components[doc_hash] and i is not None
        ]
        expected.append((doc_id, f"{doc_hash:016x}", min(ids, default=None)))
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    assert to_multiset(
        simhash.simhash_groups(spark, write_corpus(docs, folder))
    ) == to_multiset(expected)


def check_one_of_each_group_stays(spark, _folder):
    a, b, c, d = (generate_text(seed, 60) for seed in "abcd")
    rows = [
        (3, a),
        (1, a.upper()),
        (None, a),
        (7, b, "fr"),
        (7, b, "de"),
        (7, c),
        (None, d),
    ]
    rows += [(None, d), (9, None), (8, "")]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "row", "turn", "first"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (1, a.upper(), "xx"),
        (7, b, "de"),
        (7, c, "xx"),
        (None, d, "xx"),
        (8, "", "xx"),
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text", "lang")) == to_multiset(
        expected
    )


def check_crowded_buckets_lose_no_link(spark, _folder):
    rng = random.Random(1)
    varying_bits = [63, *rng.sample(range(63), 19)]
    fingerprints = {
        sum(rng.getrandbits(1) << bit for bit in varying_bits) for _ in range(600)
    }
    nodes = [node - 2**63 for node in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes * 2], "fingerprint long"
    )
    edges = simhash.build_similarity_edges(fingerprints_df, bucket_size=8).collect()
    expected = find_connected_components(nodes, find_pairs_within_distance(nodes))
    assert 100 < len(set(expected.values())) < 500
    assert find_connected_components(nodes, edges) == expected


CHECKS = {
    "groups": check_groups,
    "one_of_each_group_stays": check_one_of_each_group_stays,
    "crowded_buckets_lose_no_link": check_crowded_buckets_lose_no_link,
}


@concurrent_cases(CHECKS)
def test_simhash(name, spark, folder):
    CHECKS[name](spark, folder)
