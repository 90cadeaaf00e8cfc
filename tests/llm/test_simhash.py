"""Test SimHash, bit-sliced Hamming search and connected components against naive references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tabreg.llm import hamming, simhash
from tabreg.llm.components import component_roots
from tabreg.runtime import local_frame
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents,
    edge_case_rows,
    prose,
    deterministic_settings,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def components_by_all_pairs(fingerprints):
    """Map each fingerprint to the smallest signed fingerprint in its connected component."""
    components = {bits: {bits} for bits in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 3 and components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {bits: min(map(signed, component)) for bits, component in components.items()}


def flip_random_bits(rng, bits, max_flips):
    return bits ^ sum(
        1 << index for index in rng.sample(range(64), rng.randint(0, max_flips))
    )


@deterministic_settings
@given(
    st.integers(0, 99),
    st.lists(st.integers(1, 150), min_size=1, max_size=4),
    st.integers(0, 9),
)
def test_bit_sliced_pair_search_matches_brute_force(seed, bucket_sizes, radius):
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    members = [
        (bucket, flip_random_bits(rng, center, 7))
        for bucket, n in enumerate(bucket_sizes)
        for _ in range(n)
    ]
    expected = [
        (j, i)
        for (i, a), (j, b) in combinations(enumerate(members), 2)
        if a[0] == b[0] and (a[1] ^ b[1]).bit_count() <= radius
    ]
    fingerprints = np.array([bits for _, bits in members], np.uint64)
    actual = hamming.find_close_pairs(fingerprints, np.array(bucket_sizes), radius)
    assert sorted(zip(*actual)) == sorted(expected)


@pytest.mark.parametrize("max_bucket", [60, 1024])
def test_splitting_oversized_buckets_preserves_components(spark, max_bucket):
    rng = random.Random(1)
    centers = [0] * 600 + [rng.getrandbits(64) for _ in range(40)] * 10
    roots = components_by_all_pairs(
        {flip_random_bits(rng, center, 5) for center in centers}
    )
    fingerprints_df = local_frame(spark, zip(map(signed, roots)), "fingerprint bigint")
    edges_df = hamming.link_close_fingerprints(fingerprints_df, 3, max_bucket)
    expected = [
        (signed(bits), root) for bits, root in roots.items() if signed(bits) != root
    ]
    assert_rows_equal(component_roots(edges_df), expected)


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(2).sample(range(200), 200)
    edges = [
        *pairwise(path_nodes),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7, 7),
        (9000, 9000),
    ]
    roots = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 2000), 5000], 1000
    )
    assert_rows_equal(
        component_roots(local_frame(spark, edges, "a bigint, b bigint")), roots.items()
    )


@pytest.mark.usefixtures("many_partitions")
def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    original = prose(5, n_lines=20)
    rows = [*edge_case_rows(), *((100 + i, f"{original} note {i}") for i in range(30))]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = list(map(components_by_all_pairs(fingerprints).get, fingerprints))
    ids_by_root = {
        root: [row[0] for row, row_root in zip(rows, roots) if row_root == root]
        for root in roots
    }
    expected = [
        (
            row[0],
            signed(bits),
            min(set(ids_by_root[root]) - {None}, default=None),
            len(ids_by_root[root]),
        )
        for row, bits, root in zip(rows, fingerprints, roots)
    ]
    assert expected[-1][2:] == (100, 30) and len(set(fingerprints[-30:])) > 1
    assert_rows_equal(
        simhash.group_near_duplicates(make_documents(spark, rows)), expected
    )

    deduped_rows = simhash.drop_near_duplicates(make_documents(spark, rows)).collect()
    expected_ids = [
        None if None in group else min(group) for group in ids_by_root.values()
    ]
    assert Counter(row.doc_id for row in deduped_rows) == Counter(expected_ids)
    assert set(map(tuple, deduped_rows)) <= set(rows)
