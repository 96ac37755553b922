"""Near-duplicate detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold.
Duplicate clusters are the connected components of this graph. Each component needs only enough
edges to connect it, so candidate buckets are never expanded into all pairs:

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Representatives with a matching band share an LSH bucket. The member with the most collisions is
   the bucket's pivot. Its neighbours are hash-partitioned into tiles of bounded size. Within each
   tile, they are compared with the pivot, then with any documents they aren't yet connected to.
3. Edges may be missing if a neighbourhood spans multiple tiles and still has multiple components.
   A count filter prunes documents that share too few shingles with other components. Each remaining
   document outside the largest component is compared with all the others, again in tiles.

Each comparison estimates similarity from the sketches, then verifies it on the shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm import hyperminhash
from costloom.llm.arrays import Ragged, dictionary_encode
from costloom.llm.batches import (
    BATCH_BYTES,
    Columns,
    split_batches,
    prepare_corpus,
    freeing_shuffles,
    map_partitions,
    map_texts,
    group_sorted_batches,
)
from costloom.llm.bloom import build_bloom_filter
from costloom.llm.components import find_connected_components
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import skew_join
from costloom.session import checkpoint, materialize

ESTIMATE_MARGIN_SIGMAS = 6
EDGES_PER_BATCH = 1 << 16

# A document's contribution to tile size, measured in shingles.
DOC_LOAD_EXPR = f"n_shingles + {hyperminhash.BUCKETS}"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    `miss_chance` bounds the probability that a pair exactly at the threshold shares no LSH band.
    `tile_shingles` is the approximate number of shingles on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-8
    tile_shingles: int = 1 << 17

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def profile(self, texts: pa.Array) -> Columns:
        shingle_sets = hyperminhash.build_shingle_sets(texts, self.shingle_words)
        band_width = hyperminhash.choose_band_width(self.threshold, self.miss_chance)
        bands = hyperminhash.band_keys(
            hyperminhash.compute_sketches(shingle_sets), band_width
        )
        return {
            "n_shingles": shingle_sets.lengths,
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), bands.shape[1]),
        }

    def _with_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with its registers and shingles.

        This runs after the shuffle because they are twice the size of the text.
        """
        for batch in split_batches(batches, BATCH_BYTES):
            shingle_sets = hyperminhash.build_shingle_sets(
                batch["text"], self.shingle_words
            )
            registers = pa.array(
                [row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)]
            )
            sketch_batch = batch.drop_columns("text").append_column(
                "registers", registers
            )
            yield sketch_batch.append_column("shingles", shingle_sets.to_lists())

    def shingles(self, texts: pa.Array) -> Columns:
        shingle_sets = hyperminhash.build_shingle_sets(texts, self.shingle_words)
        return {
            "shingles": Ragged(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            ).to_lists()
        }

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tiles = group_sorted_batches(self._with_sets(batches), "tile")
        edges = chain.from_iterable(map(self._links_in, tiles))
        for edge_batch in batched(edges, EDGES_PER_BATCH):
            yield {"a": [a for a, _ in edge_batch], "b": [b for _, b in edge_batch]}

    def _links_in(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Compare the tile's probes with its targets and yield pairs of components to merge."""
        components = tile["component"].to_pylist()
        merged_labels = tile["component"].to_numpy().copy()
        is_probe = np.array(tile["is_probe"])
        is_target = np.array(tile["is_target"])
        registers = Ragged.from_binary(tile["registers"], np.uint16).values.reshape(
            len(tile), -1
        )
        hashes = Ragged.from_lists(tile["shingles"])
        shingle_ids, unique_hashes = dictionary_encode(hashes.values)
        shingle_sets = Ragged(shingle_ids, hashes.offsets)
        sizes = hashes.lengths
        in_probe = np.zeros(len(unique_hashes), bool)
        numerator, denominator = self.ratio
        for probe in np.flatnonzero(is_probe):
            is_target[probe] = False
            if not len(
                targets := np.flatnonzero(
                    is_target & (merged_labels != merged_labels[probe])
                )
            ):
                continue
            estimates, num_occupied = hyperminhash.estimate_jaccard(
                registers[probe], sizes[probe], registers[targets], sizes[targets]
            )
            sigma = np.sqrt(self.threshold * (1 - self.threshold) / num_occupied)
            margin = ESTIMATE_MARGIN_SIGMAS * sigma + 1 / num_occupied
            targets = targets[estimates >= self.threshold - margin]

            candidates = shingle_sets.take(targets)
            in_probe[shingle_sets[probe]] = True
            intersection_sizes = candidates.sums(in_probe[candidates.values])
            in_probe[shingle_sets[probe]] = False
            union_sizes = sizes[probe] + sizes[targets] - intersection_sizes
            matches = targets[
                denominator * intersection_sizes >= numerator * union_sizes
            ]
            matched_labels, first_indices = np.unique(
                merged_labels[matches], return_index=True
            )
            yield from (
                (components[probe], components[target])
                for target in matches[first_indices]
            )
            merged_labels[np.isin(merged_labels, matched_labels)] = merged_labels[probe]


def _assign_representatives(signatures_df: DataFrame) -> DataFrame:
    """Add each document's `representative`: the minimum `doc_id` with the same shingle set."""
    representatives_df = aggregate(
        signatures_df, ["set_key"], representative="min(doc_id)"
    )
    return skew_join(signatures_df, representatives_df, ["set_key"])


def _find_bucket_collisions(representatives_df: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their shared `bands` and `collisions` count."""
    bands_df = representatives_df.selectExpr(
        "doc_id", "n_shingles", "explode(bands) AS band"
    )
    shared_bands_df = aggregate(bands_df, ["band"], members="count(*)").where(
        "members > 1"
    )
    return aggregate(
        skew_join(bands_df, shared_bands_df, ["band"]),
        ["doc_id"],
        n_shingles="max(n_shingles)",
        bands="collect_set(band)",
        collisions="sum(members - 1)",
    )


def _build_neighbourhoods(collisions_df: DataFrame) -> DataFrame:
    """Return one row per (`pivot`, document) pair that shares a bucket, including self-pairs."""
    bands_df = collisions_df.selectExpr(
        "doc_id", "n_shingles", "collisions", "explode(bands) AS band"
    )
    pivots_df = aggregate(
        bands_df, ["band"], pivot="max_by(doc_id, struct(collisions, doc_id))"
    )
    return (
        skew_join(bands_df, pivots_df, ["band"])
        .select("pivot", "doc_id", "n_shingles")
        .distinct()
    )


def _find_edges(
    assignments_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare documents within each `tile` and return the edges (a, b) between their components."""
    tiles_df = skew_join(assignments_df, texts_df, ["doc_id"]).repartition("tile")
    sorted_df = tiles_df.sortWithinPartitions("tile", "is_target", "doc_id")
    return map_partitions(sorted_df, similarity.link_tiles, "a long, b long")


def _assign_pivot_tiles(neighbours_df: DataFrame) -> DataFrame:
    """Hash each neighbour to one of its pivot's `tiles` and replicate the pivot to all of them."""
    tile_indices_expr = "IF(doc_id = pivot, sequence(0L, tiles - 1), array(pmod(xxhash64(doc_id), tiles)))"
    return with_columns(
        neighbours_df, number=f"explode({tile_indices_expr})"
    ).selectExpr(
        "doc_id",
        "doc_id AS component",
        "xxhash64(pivot, number) AS tile",
        "true AS is_probe",
        "doc_id != pivot AS is_target",
    )


def _assign_outsider_tiles(split_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each neighbourhood into probe and target blocks, with one tile per block pair.

    Documents outside the largest component are probes, and all documents are targets.
    """
    block_counts_df = aggregate(
        split_df,
        ["pivot"],
        probe_blocks=f"ceil(sum(IF(is_outsider, {DOC_LOAD_EXPR}, 0)) / {tile_shingles})",
        target_blocks=f"ceil(sum({DOC_LOAD_EXPR}) / {tile_shingles})",
    )
    probe_tiles_expr = """transform(sequence(0L, target_blocks - 1), block -> (
        xxhash64(pivot, pmod(xxhash64(doc_id), probe_blocks), block) AS tile, true AS is_probe))"""
    target_tiles_expr = """transform(sequence(0L, probe_blocks - 1), block -> (
        xxhash64(pivot, block, pmod(xxhash64(doc_id), target_blocks)) AS tile, false AS is_probe)
    )"""
    assignments_df = skew_join(split_df, block_counts_df, ["pivot"]).selectExpr(
        "doc_id",
        "component",
        f"inline(IF(is_outsider, {probe_tiles_expr}, array()) || {target_tiles_expr})",
    )
    return with_columns(assignments_df, is_target="NOT is_probe")


def _add_component_ids(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each document's `component`, defaulting to its own `doc_id` if it has no edges."""
    joined_df = skew_join(df, components_df, ["doc_id"], "left")
    return with_columns(joined_df, component="coalesce(component, doc_id)")


def _find_split_neighbourhoods(neighbours_df: DataFrame) -> DataFrame:
    """Return neighbourhoods with multiple components, flagging rows outside the largest one."""
    component_sizes_df = aggregate(
        neighbours_df, ["pivot", "component"], members="count(*)"
    )
    largest_df = aggregate(
        component_sizes_df,
        ["pivot"],
        groups="count(*)",
        largest="max_by(component, (members, component))",
    ).where("groups > 1")
    return skew_join(neighbours_df, largest_df, ["pivot"]).selectExpr(
        "pivot",
        "doc_id",
        "n_shingles",
        "component",
        "component != largest AS is_outsider",
    )


def _find_cross_component_candidates(
    split_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return IDs of documents sharing enough shingles with other components to meet the threshold.

    This prunes buckets dominated by boilerplate, at a cost linear in their size.
    """
    members_df = (
        split_df.select("doc_id", "component").distinct().join(texts_df, "doc_id")
    )
    shingles_df = map_texts(
        members_df, similarity.shingles, "shingles array<long>"
    ).selectExpr(
        "doc_id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_flags_df = aggregate(
        shingles_df, ["shingle"], crosses="min(component) < max(component)"
    )
    shared_shingles_df = skew_join(
        shingles_df, shingle_flags_df.where("crosses"), ["shingle"], "left_semi"
    )
    numerator, denominator = similarity.ratio
    shared_counts_df = aggregate(
        shared_shingles_df, ["doc_id", "size"], crossing="count(*)"
    )
    return shared_counts_df.where(
        f"{denominator}L * crossing >= {numerator}L * size"
    ).select("doc_id")


def _compute_components(
    corpus_df: DataFrame, signatures_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `doc_id` that has at least one edge."""
    eligible_df = checkpoint(
        _assign_representatives(
            signatures_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
        )
    )
    collisions_df, num_rows = materialize(
        _find_bucket_collisions(eligible_df.where("doc_id = representative"))
    )
    # Shuffle only candidate texts. Later joins drop the Bloom filter's few false positives.
    may_collide = F.arrow_udf(
        build_bloom_filter(collisions_df.select("doc_id"), num_rows), "boolean"
    )
    texts_df = checkpoint(
        corpus_df.where(may_collide("doc_id") & F.col("text").rlike(r"\S"))
    )

    neighbours_df = _build_neighbourhoods(collisions_df)
    tile_count_expr = f"ceil(sum({DOC_LOAD_EXPR}) / {similarity.tile_shingles})"
    tile_counts_df = aggregate(neighbours_df, ["pivot"], tiles=tile_count_expr)
    neighbours_df, _ = materialize(skew_join(neighbours_df, tile_counts_df, ["pivot"]))
    edges_df = _find_edges(_assign_pivot_tiles(neighbours_df), texts_df, similarity)
    components_df = find_connected_components(
        edges_df.union(eligible_df.select("doc_id", "representative"))
    )

    multi_tile_df = _add_component_ids(neighbours_df.where("tiles > 1"), components_df)
    split_df, num_rows = materialize(_find_split_neighbourhoods(multi_tile_df))
    if num_rows:
        candidates_df = split_df.join(
            _find_cross_component_candidates(split_df, texts_df, similarity),
            "doc_id",
            "left_semi",
        )
        split_df, num_rows = materialize(
            _find_split_neighbourhoods(materialize(candidates_df)[0])
        )
    if not num_rows:
        return components_df
    edges_df = _find_edges(
        _assign_outsider_tiles(split_df, similarity.tile_shingles), texts_df, similarity
    )
    return find_connected_components(edges_df.union(components_df))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the minimum `doc_id` in the connected component, and that document is kept.
    Texts with no words never match. Rows with a null `doc_id` never match and are always kept. Rows
    sharing a `doc_id` are returned individually but treated as one document, which can match on any
    of their texts.
    """
    corpus_df = prepare_corpus(docs)
    signatures_df = checkpoint(
        map_texts(
            corpus_df,
            similarity.profile,
            "n_shingles long, set_key binary, bands array<long>",
        )
    )
    with freeing_shuffles(docs.sparkSession):
        components_df = _compute_components(corpus_df, signatures_df, similarity)
    return _add_component_ids(
        signatures_df.select("doc_id", "n_shingles"), components_df
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "component <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping each component's minimum `doc_id` and preserving all columns.

    Rows that don't match a Bloom filter of the duplicate IDs skip the anti join and its shuffle.
    """
    duplicates_df, num_duplicates = materialize(
        find_near_duplicates(docs, similarity).where("NOT kept")
    )
    may_be_duplicate = F.arrow_udf(
        build_bloom_filter(duplicates_df.select("doc_id"), num_duplicates), "boolean"
    )("doc_id")
    corpus_df = prepare_corpus(docs, with_rows=True).drop("text")
    false_positives_df = corpus_df.where(may_be_duplicate).join(
        duplicates_df, "doc_id", "left_anti"
    )
    return corpus_df.where(~may_be_duplicate).union(false_positives_df).select("row.*")
