import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import pigeonring, queries, simhash
from termloom.llm.components import connected_components
from termloom.llm.pigeonring import Ring, find_spanning_edges
from termloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import (
    frame,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            small, large = sorted((components[left], components[right]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    keys = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    neighbors = (
        np.flatnonzero(np.bitwise_count(fingerprint ^ bits) <= max_distance)
        for fingerprint in bits
    )
    return [
        (key, keys[index]) for key, indices in zip(keys, neighbors) for index in indices
    ]


@settings(deadline=None)
@given(st.text("aB É\t\n\x0b\x1c\u00a0", max_size=40))
def test_fingerprint_is_independent_of_chunk_size(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "STRETCH", re.compile(rb".{1,3}\S*", re.DOTALL))
        assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=10))
def test_pairs_within_distance_share_a_key_and_pass_its_chain_checks(flipped_bits):
    ring = Ring(len(flipped_bits))
    diff_mask = sum(1 << bit for bit in flipped_bits)
    checks = ring.checks()
    assert any(
        not diff_mask & key
        and all(
            (diff_mask & int(masks[start])).bit_count() <= max_bits
            for masks, max_bits in checks
        )
        for start, key in ring.keys()
    )


def test_chain_checks_prune_pairs_that_share_a_key():
    ring = Ring(3)
    start, key = ring.keys()[0]
    (first_chain, max_bits), *_ = ring.checks()
    diff_mask = 0b11 << 16
    assert (key % 2**64).bit_count() == 32 and not diff_mask & key
    assert (diff_mask & int(first_chain[start])).bit_count() > max_bits


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 1_024), (3, 16), (5, 1_024)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, max_bucket
):
    monkeypatch.setattr(pigeonring, "MAX_BUCKET", max_bucket)
    rng, fingerprints = random.Random(5), set()
    for variable_bits, cluster_size in [
        (range(50, 64), 400),
        (range(0, 64, 3), 300),
        *[(range(64), 12)] * 40,
    ]:
        center = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
            for _ in range(cluster_size)
        )
        fingerprints |= {(center ^ mask) - 2**63 for mask in flip_masks}
    edges = collect_rows(
        find_spanning_edges(
            frame(spark, zip(fingerprints), "fingerprint bigint"), max_distance
        )
    )
    expected = find_near_duplicate_pairs(
        dict(zip(fingerprints, fingerprints)), max_distance
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected
    )


def test_connected_components_of_path_and_star_graphs_without_broadcast(
    spark, little_memory
):
    edges = [
        *zip(range(40), range(1, 41)),
        *((500, leaf) for leaf in range(300, 500)),
        (900, 901),
        (901, 900),
    ]
    labels = dict(
        collect_rows(
            connected_components(
                frame(spark, edges, "left bigint, right bigint")
            ).frame["node", "label"]
        )
    )
    assert reference_components(labels, labels.items()) == reference_components(
        {*sum(edges, ())}, edges
    )
    assert len(set(labels.values())) == 3


def test_edge_case_rows(spark):
    long_text = generate_text("long", 300_000)
    other_text = generate_text("other", 50)
    docs = [
        (3, None),
        (2, " \n"),
        (None, ""),
        (5, long_text),
        (4, long_text + " more"),
        (6, other_text),
        (6, other_text),
        (5, "ab"),
    ]
    result_df = find_near_duplicates(with_conflicting_columns(frame(spark, docs))).drop(
        "fingerprint"
    )
    expected = [
        (2, 3, False),
        (2, 3, True),
        (2, 3, False),
        (4, 2, False),
        (4, 2, True),
        (6, 2, True),
        (6, 2, False),
    ]
    assert_same_rows(
        result_df,
        [(doc_id, *row) for (doc_id, _), row in zip(docs, [*expected, (5, 1, True)])],
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(frame(spark, docs)))
    assert_same_rows(
        check_and_drop_conflicting_columns(deduplicated_df),
        [(2, " \n"), (4, long_text + " more"), (6, other_text), (5, "ab")],
    )


def test_empty_input(spark):
    assert find_near_duplicates(frame(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))
    result_df = queries.near_copies(spark, data_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{value:016x}", components[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )
