import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from flatworth.llm import queries
from flatworth.llm.components import connected_components
from flatworth.llm.jaccard import drop_near_duplicates, jaccard_join
from flatworth.llm.shingles import min_overlap, prefix_signatures
from flatworth.llm.tasks import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def all_pairs_join(rows, width: int, threshold_pct: int) -> list[tuple]:
    shingles = {}
    for row in {tuple(row) for row in rows if row[0] is not None}:
        words = [word.encode().lower() for word in split_words(row[1])]
        shingles[row] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    degrees, edges = dict.fromkeys(shingles, 0), []
    for (left, a), (right, b) in combinations(shingles.items(), 2):
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b):
            edges.append((left, right))
            degrees[left] += 1
            degrees[right] += 1
    components = find_connected_components(shingles, edges)
    return sorted(
        (
            row[0],
            len(shingles[row]),
            min(member[0] for member in components[row]),
            degrees[row],
        )
        for row in shingles
    )


def make_near_duplicate_clusters() -> list[tuple]:
    """Build near-duplicates: varied lengths, one large cluster, a transitive chain, shared lines and templated text."""
    texts = [
        apply_random_edits(generate_text(n, n), seed, seed % 5)
        for n in (8, 15, 40, 64, 130, 700)
        for seed in range(14)
    ]
    texts += [
        apply_random_edits(generate_text(1, 130), seed, 1 + seed % 5)
        for seed in range(220)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        "\n".join(
            generate_text(line, 12) for line in random.Random(seed).sample(range(7), 6)
        )
        for seed in range(70)
    ]
    texts += (
        [generate_text(3, 60)] * 150
        + [generate_text(3, 60).replace("w", "W").replace(" ", "\n ")]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{generate_text(n, 60)} {generate_text(n * 100 + i, n)}"
        for n in (4, 6, 9, 30)
        for i in range(5)
    ] * 2 + [generate_text(9, 60)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("width", "percent", "block_weight"),
    [(4, 85, 1 << 19), (5, 80, 18_000), (1, 50, 60_000)],
)
def test_jaccard_join_matches_brute_force(
    spark, uncoalesced, small_batches, width, percent, block_weight
):
    rows = make_near_duplicate_clusters()
    result_df = jaccard_join(
        make_documents_df(spark, rows), width, percent / 100, block_weight
    )
    assert sorted(map(tuple, result_df.collect())) == all_pairs_join(
        rows, width, percent
    )


@pytest.mark.parametrize("block_weight", [2_500, 25_000])
def test_drop_near_duplicates_matches_brute_force_clusters(spark, block_weight):
    rows = make_near_duplicate_clusters()
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows), block_weight=block_weight
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[2] for row in all_pairs_join(rows, 5, 80)}
    )


def test_jaccard_join_uses_inclusive_threshold_and_handles_edge_cases(spark):
    words = generate_text(0, 22).split()
    long_text = generate_text(1, 120_000)
    rows = [
        (1, " ".join(words[:17])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[5:])),
        (4, "É"),
        (5, "é"),
    ]
    rows += [
        (6, long_text),
        (7, apply_random_edits(long_text, 0, 50)),
        (8, "A b"),
        (8, "A b"),
        (8, "other"),
        (9, "a\tB"),
        (None, "a b"),
    ]
    result = sorted(
        map(
            tuple,
            jaccard_join(
                make_documents_df(spark, rows, "size", "row_key"), 1, 0.85
            ).collect(),
        )
    )
    assert result == all_pairs_join(rows, 1, 85)
    assert [component for _, _, component, _ in result] == [
        1,
        1,
        3,
        4,
        5,
        6,
        6,
        8,
        8,
        8,
    ]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (5, text),
        (9, apply_random_edits(text, 1, 1)),
        (7, None),
        (8, None),
        (None, text),
        (2, generate_text(1, 50)),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows, "row_key", "component_id")
    )
    assert deduped_df.columns == ["doc_id", "text", "row_key", "component_id"]
    assert sorted((row.doc_id or 0, row.row_key) for row in deduped_df.collect()) == [
        (i, "extra") for i in (0, 2, 5, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "similarity", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_signature_without_rarest_shingles(similarity):
    rng = np.random.default_rng(0)
    for size in [*range(1, 140), 255, 256, 300, 4_100]:
        shingles = rng.integers(-(2**63), 2**63 - 1, size)
        frequencies = np.sort(
            rng.choice([2, 40, 2_000], size, p=rng.dirichlet([0.2, 1, 1]))
        )
        overlap = min_overlap(size, similarity)
        superset_signatures = prefix_signatures(shingles, frequencies, size, similarity)
        subset_signatures = prefix_signatures(
            shingles[-overlap:], frequencies[-overlap:], overlap, similarity
        )
        assert (
            len(np.intersect1d(superset_signatures, subset_signatures))
            and len(superset_signatures) <= 60 * size
        )


def test_connected_components_on_path_and_star_graphs_with_random_ids(spark):
    nodes = random.Random(0).sample(range(10_000), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((max(nodes[200:]), node) for node in nodes[200:]),
    ]
    with ScratchSpace(spark) as scratch:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            ).collect()
        )
    assert roots == {
        node: min(component)
        for node, component in find_connected_components(nodes, edges).items()
        if node != min(component)
    }


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_dataset(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, data_dir).collect())
    ) == all_pairs_join(rows, 4, 85)
