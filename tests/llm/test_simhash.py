import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_prose,
)
from tillworks.llm import queries
from tillworks.llm.components import connected_components
from tillworks.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillworks.llm.trie_join import find_hamming_edges


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints: dict, max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    return reference_components(
        fingerprints,
        (
            p
            for p in pairs
            if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= max_distance
        ),
    )


def flip_random_bits(rng, key: int, bit_positions, count: int) -> int:
    return key ^ sum(1 << bit for bit in rng.sample(bit_positions, count))


@pytest.mark.parametrize(
    ("distance", "node_size"), [(4, 65_536), (4, 60), (1, 500), (7, 500)]
)
def test_hamming_edges_produce_same_components_as_brute_force(
    spark, distance, node_size
):
    rng = random.Random(node_size)
    keys = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(700):
        keys.append(
            flip_random_bits(
                rng, rng.choice(keys), range(64), distance + rng.randrange(2)
            )
        )
    noisy_bits = rng.sample(range(64), 24)
    keys += [
        flip_random_bits(rng, keys[3], noisy_bits, rng.randrange(12))
        for _ in range(400)
    ]
    keys = dict(enumerate(set(keys)))
    keys_df = create_test_df(
        spark, [(n, signed(key)) for n, key in keys.items()], "id long, key long"
    )
    edges = find_hamming_edges(keys_df, distance, node_size).collect()
    assert reference_components(keys, edges) == brute_force_components(keys, distance)


def test_dense_cluster_has_bounded_edge_count(spark):
    edges = find_hamming_edges(spark.range(2**14).selectExpr("id", "id AS key"), 4)
    assert 2**14 - 1 <= edges.count() < 20 * 2**14


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(300, 600)), (7, 7)]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_test_df(spark, edges, "left long, right long")
    ).collect()
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    long_text = generate_prose(9, 3000)
    rows = [
        *edge_case_rows(),
        (50, long_text),
        (51, long_text.upper()),
        (52, long_text + " one more"),
    ]
    component_ids = brute_force_components(
        {n: reference_simhash(text) for n, text in rows if n is not None}, 4
    )
    assert component_ids[52] == component_ids[51] == 50 and component_ids[2] == 0
    expected = [
        (n, signed(reference_simhash(text)), component_ids.get(n)) for n, text in rows
    ]
    docs = create_test_df(spark, rows)
    assert sorted_rows(find_near_duplicate_groups(docs).collect()) == sorted_rows(
        expected
    )

    deduplicated = drop_near_duplicates(docs.select(sorted(docs.columns, reverse=True)))
    assert deduplicated.columns == sorted(docs.columns, reverse=True)
    expected = {(n, text) for n, text in rows if component_ids.get(n) == n}
    assert sorted_rows(deduplicated.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_prose(seed, 3000) for seed in range(9, 13))
    rows = [(None, a), (4, a), (None, b), (None, b), (None, b.upper())]
    rows += [(7, c), (7, c.upper()), (7, a.upper()), (8, c), (8, d)]
    results = [
        sorted_rows(drop_near_duplicates(docs).select("doc_id", "text").collect())
        for docs in (
            create_test_df(spark, rows),
            create_test_df(spark, rows[::-1], partitions=1),
        )
    ]
    assert results[0] == results[1]
    assert [(n, text.lower()) for n, text in results[0]] == [
        (4, a),
        (7, c),
        (8, d),
        (None, b),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_test_df(spark, [])).collect() == []


def test_simhash_components_query_matches_brute_force(spark, folders, corpus):
    fingerprints = {
        doc.doc_id: reference_simhash(doc.text) for doc in corpus().collect()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in brute_force_components(fingerprints, 4).items()
    ]
    assert sorted(
        queries.simhash_components(spark, folders["sf0.001"]).collect()
    ) == sorted(expected)
