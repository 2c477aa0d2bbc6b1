"""Tests for the Jaccard similarity join, checked against a brute-force reference."""

import random

import numpy as np
import pytest

from hearsift.llm.components import spanning_stars, with_components
from hearsift.llm.jaccard.prefixes import choose_min_prefix_overlap
from tests.rows import sorted_values


def reference_component_labels(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst, *_ in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def test_prefixes_grow_while_shingles_are_rare():
    postings = np.array(
        [[40, 41, 42, 43], [40, 41, 900, 901], [40, 41, 42, 43], [1, 90, 91, 92]]
    )
    min_overlaps = choose_min_prefix_overlap(
        postings, np.full(4, 100), most=np.array([9, 9, 3, 9])
    )
    assert min_overlaps.tolist() == [4, 2, 3, 1]


def test_connected_components_of_shuffled_path_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *(tuple(rng.sample(range(60, 150), 2)) for _ in range(50)),
    ]
    expected = reference_component_labels(150, edges)
    star_edges = list(zip(*spanning_stars(*np.array(edges).T)))
    assert reference_component_labels(150, star_edges) == expected
    edges_df = spark.createDataFrame(edges, "left long, right long")
    components_df = with_components(spark.range(150).toDF("node"), edges_df)
    assert sorted_values(components_df, "node", "component") == list(
        enumerate(expected)
    )
