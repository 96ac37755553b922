import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from costloom.llm import hyperminhash, queries
from costloom.llm.arrays import Ragged
from costloom.llm.components import find_connected_components
from costloom.llm.near_copies import SimilarityConfig, find_near_duplicates
from costloom.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)


def brute_force_components(texts: dict, shingle_size: int, threshold_pct: int) -> dict:
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, 1 if tokens else 0))
        shingles[doc_id] = {
            b" ".join(tokens[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            min_size
            and components[a] != components[b]
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                min_id, max_id = sorted([components[a], components[b]])
                components = {
                    doc_id: min_id if old_id == max_id else old_id
                    for doc_id, old_id in components.items()
                }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles}


def collect_components(result_df) -> dict:
    rows = collect_by_id(result_df)
    assert all(
        row["kept"] == (doc_id == row["component_id"]) for doc_id, row in rows.items()
    )
    return {
        doc_id: (row["n_shingles"], row["component_id"]) for doc_id, row in rows.items()
    }


def apply_random_edits(original: list[str], num_edits: int, seed: object) -> list[str]:
    edited = list(original)
    for index in random.Random(str(seed)).sample(range(len(edited)), num_edits):
        edited[index] = f"edit{seed}.{index}"
    return edited


def test_matches_brute_force_on_chains_clusters_boilerplate_and_edge_cases(spark):
    base = words(100, "base")
    chain = [words(120, "chain")]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], 2, f"step{step}"))
    cluster = [apply_random_edits(base, 1 + n % 4, n) for n in range(150)]
    boilerplate = [words(80, "terms") + words(5 + n % 30, n) for n in range(90)]
    texts = [" ".join(tokens) for tokens in [*chain, *cluster, *boilerplate]]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB",
        "a b c",
        "É",
        *[generate_text(50, 1)] * 30,
    ]
    texts += [generate_text(40_000, "long"), generate_text(39_000, "long")]
    random.Random(0).shuffle(texts)
    config = SimilarityConfig(3, 0.85, tile_shingles=8_000)
    result_df = find_near_duplicates(documents(spark, texts), config)
    assert collect_components(result_df) == brute_force_components(
        dict(enumerate(texts)), 3, 85
    )


@pytest.mark.parametrize("tile_shingles", [700, 100_000])
def test_finds_matches_between_non_pivot_documents(spark, tile_shingles):
    """Cover pairs that each have unique shingles and whose overlap resembles a more central text."""
    core = [f"core{n}" for n in range(400)]
    texts = [core + [f"hub{n}" for n in range(38)]]
    texts += [texts[0] + [f"spoke{k}.{n}" for n in range(90)] for k in range(8)]
    texts += [core + [f"own{k}.{n}" for n in range(34 + k // 2)] for k in range(10)]
    texts = [" ".join(tokens) for tokens in texts]
    expected = brute_force_components(dict(enumerate(texts)), 1, 85)
    assert expected[10][1] == 9 and expected[9][1] != expected[0][1]
    config = SimilarityConfig(1, 0.85, tile_shingles=tile_shingles)
    assert (
        collect_components(find_near_duplicates(documents(spark, texts), config))
        == expected
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_reported(spark):
    tokens = [f"w{n}" for n in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(tokens[:count]) for count in (104, 84, 67)
    )
    docs_df = documents(
        spark,
        [full_text, at_threshold, at_threshold, below_threshold, full_text],
        [1, 2, 2, 3, None],
    )
    actual = sorted(map(tuple, find_near_duplicates(docs_df).collect()), key=str)
    assert actual == [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (2, 80, 1, False),
        (3, 63, 3, True),
        (None, 100, None, True),
    ]


@pytest.mark.parametrize("task_edges", [300, 10_000])
def test_finds_chain_and_star_components_regardless_of_contraction_depth(
    spark, task_edges
):
    chain = random.Random(0).sample(range(1_000), 1_000)
    edges = [
        *pairwise(chain),
        *((5_000, leaf) for leaf in range(2_000, 2_500)),
        (-1, -2),
    ]
    components_df = find_connected_components(
        create_local_dataframe(spark, edges, {"a": "bigint", "b": "bigint"}), task_edges
    )
    star = dict.fromkeys([*range(2_000, 2_500), 5_000], 2_000)
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | star | {
        -1: -2,
        -2: -2,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [0, 1_000, 1_900])
def test_corrected_jaccard_estimate_is_unbiased(shared):
    rng, errors = np.random.default_rng(0), []
    for _ in range(1_500):
        hashes = rng.integers(0, 2**64, 4_000 - shared, np.uint64)
        pair_hashes = np.concatenate(
            [np.sort(hashes[:2_000]), np.sort(hashes[-2_000:])]
        )
        sketch_a, sketch_b = hyperminhash.compute_sketches(
            Ragged.from_lengths(pair_hashes, [2_000, 2_000])
        )
        estimates, _ = hyperminhash.estimate_jaccard(
            sketch_a, 2_000, sketch_b[None], np.array([2_000])
        )
        errors.append(estimates[0] - shared / len(hashes))
    assert abs(np.mean(errors)) < 3 * np.std(errors) / len(errors) ** 0.5


def test_query_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = brute_force_components(dict(zip(table["doc_id"], table["text"])), 3, 85)
    assert collect_components(queries.near_copy_groups(spark, medium_dir)) == expected
