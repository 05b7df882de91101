"""Bit-sliced top-k search exactly matches a brute-force inner product search."""

import math
import random

import pytest

from shelfwise.llm.top_k_search import build_index, quantize, search
from tests.comparing import assert_rows_equal
from tests.llm.corpora import table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "block_values", "tiles"),
    [(0.3, 2**18, {}), (1e6, 900, {"tile_blocks": 2, "tile_values": 2000})],
)
def test_search_matches_reference(spark, spread, block_values, tiles):
    rng = random.Random(13)
    vectors = [
        [rng.uniform(-spread, spread) for _ in range(rng.choice([19, 19, 19, 3, 40]))]
        for _ in range(200)
    ]
    vectors += [vectors[0]] * 100 + [[0.0] * 19, [], [-1 / 256] * 19]
    rows = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors))
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    edge_case_rows = [
        *enumerate(invalid_vectors, 1000),
        (None, [1.0]),
        rows[0],
        (rows[1][0], [2 * spread]),
    ]
    quantized = quantize(table(spark, rows + edge_case_rows, EMBEDDING_SCHEMA))
    assert_rows_equal(
        search(build_index(quantized, block_values), quantized, 5, **tiles),
        reference_top_k(rows, 5),
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_small_index_returns_fewer_than_k_results(spark, n_rows):
    rows = [(vec_id, [0.5, -vec_id / 7]) for vec_id in range(n_rows)]
    quantized = quantize(table(spark, rows, EMBEDDING_SCHEMA))
    index = build_index(quantized, block_values=4)
    assert_rows_equal(search(index, quantized), reference_top_k(rows, 5))
    assert search(index, quantized.filter("vec_id < 0")).collect() == []
