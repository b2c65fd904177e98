"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH banding (Broder, 1997).

1. Compute signatures in one pass. Texts with equal n-gram sets collapse into one node, so duplicates add no work.
2. Shuffle nodes by band hash. Buckets with the same minimum node id form one cell, so a text is shuffled
   to a near-duplicate once rather than once per shared band.
3. Compare each candidate with its leader, the minimum node id in its buckets. Jaccard distance is a metric, so nodes
   within half the maximum distance of a leader form a clique, which needs only one comparison per member.
4. Verify each cell's remaining pairs on their full n-gram sets, in tiles of bounded size. Tasks return
   link counts and a spanning forest, never the pairs.

Each candidate pair is assigned to the cell of its first shared band, so it is counted exactly once.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from drawlake.llm.arrays import (
    Tokens,
    make_batch_udf,
    to_list_array,
    to_matrix,
    counts_to_offsets,
    mix64,
    to_struct_array,
)
from drawlake.llm.tables import document_key, unpack_row, pack_row
from drawlake.operators.graph import component_labels
from drawlake.operators.joins import skew_join
from drawlake.storage import materialize

# Each text counts as at least this many n-grams, which also bounds the number of texts per block.
_MIN_WEIGHT = 1024
_MAX_MATRIX_CELLS = 1 << 22
_MAX_BANDS = 63
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a MinHash signature into ``bands`` of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, _MAX_BANDS) + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def jaccard_join(
    docs_df: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_ngrams: int = 1 << 19,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per input row.

    The output columns are ``doc_id``, ``n_links``, ``class_id``, ``class_size``, ``document`` and ``is_first``.

    Two rows are linked if the sets of ``ngram`` consecutive words in their texts have a Jaccard similarity of at
    least ``threshold``. There are no false positives. A pair at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability. Each connected component is a cluster whose ``class_id`` is its
    minimum ``doc_id``; that document is flagged ``is_first``.

    A text shorter than ``ngram`` words is treated as one n-gram. Null and blank texts have no links. Duplicate rows
    are linked like any other identical texts. ``block_ngrams`` bounds task memory and does not affect the result.
    If ``count_links`` is false, ``n_links`` is omitted and texts linked to the same leader are not compared pairwise.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    signature_udf = make_batch_udf(
        partial(_compute_signatures, ngram, banding),
        "digest binary, size bigint, bands array<bigint>",
        1 << 20,
    )
    signatures_df = docs_df.select(
        document_key().alias("document"), signature_udf("text").alias("signature")
    )
    signatures_df = materialize(
        signatures_df.select("document", "signature.*"), "signatures"
    )

    grouped_signatures = signatures_df.filter(col("size") > 0).groupBy(
        "digest", "size", "bands"
    )
    nodes_df = grouped_signatures.agg(
        F.min("document").alias("document"), count("*").alias("copies")
    )
    nodes_df = materialize(
        nodes_df.withColumn("node", monotonically_increasing_id()), "ngram-sets"
    )

    cells_df = materialize(_cells(nodes_df), "cells")
    candidates_df = materialize(
        _candidate_texts(docs_df, nodes_df, cells_df), "candidates"
    )
    clique_threshold = (
        (1 + threshold) / 2 + _ROUNDING_MARGIN if count_links else threshold
    )
    cliques_df = materialize(
        _assign_cliques(candidates_df, ngram, clique_threshold), "cliques"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, ngram, threshold)

    tiles = _assign_tiles(
        cells_df.join(cliques_df, "node"), candidates_df, block_ngrams
    ).groupBy("cell", "low", "high")
    verified_df = tiles.applyInArrow(
        verify_tile, "node bigint, label bigint, links bigint"
    )
    links_df = materialize(verified_df.union(_clique_links(cliques_df)), "links")

    clustered_df = skew_join(
        signatures_df.select("document", "digest"),
        _build_duplicate_clusters(nodes_df, links_df),
        ["digest"],
        "left",
    )
    representative = coalesce("first", "document")
    result_df = clustered_df.select(
        "document.doc_id",
        zeroifnull("n_links").alias("n_links"),
        representative.doc_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        "document",
        (representative == col("document")).alias("is_first"),
    )
    return result_df if count_links else result_df.drop("n_links")


def drop_near_duplicates(docs_df: DataFrame, **join_options) -> DataFrame:
    """Keep the first document of each `jaccard_join` cluster, deduplicating rows with the same id and text."""
    representatives_df = (
        jaccard_join(docs_df, count_links=False, **join_options)
        .filter("is_first")
        .select("document")
    )
    unique_docs_df = docs_df.select(
        document_key().alias("document"), pack_row()
    ).dropDuplicates(["document"])
    return unpack_row(unique_docs_df.join(representatives_df, "document", "left_semi"))


def _ngram_sets(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit n-gram hashes, concatenated in text order, and the count per text."""
    words = Tokens.words(texts)
    counts = np.maximum(words.counts - ngram + 1, words.counts > 0)
    hashes = words.window_hashes(ngram)[words.first_places(counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_new = hashes != np.roll(hashes, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], np.diff(counts_to_offsets(is_new)[offsets])


def _compute_signatures(
    ngram: int, banding: Banding, texts: pa.Array
) -> pa.StructArray:
    """Compute each text's band hashes, along with the 128-bit digest and size of its n-gram set."""
    hashes, sizes = _ngram_sets(texts, ngram)
    is_nonempty = sizes > 0
    starts = counts_to_offsets(sizes)[:-1][is_nonempty]
    hashes = mix64(hashes)
    digest = np.zeros((len(texts), 2), np.uint64)
    digest[is_nonempty] = np.column_stack(
        [np.add.reduceat(half, starts) for half in (hashes, mix64(hashes))]
    )

    # Multiplying by an odd number permutes the 32-bit values.
    seeds = mix64(
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    ).reshape(banding.bands, -1)
    hashes32 = hashes.astype(np.uint32)
    bands = np.zeros((len(texts), banding.bands), np.uint64)
    for band, band_seeds in enumerate(seeds):
        band_hashes = band_seeds[:1]
        for multiplier in band_seeds.astype(np.uint32) | 1:
            band_hashes = mix64(
                band_hashes + np.minimum.reduceat(hashes32 * multiplier, starts)
            )
        bands[is_nonempty, band] = band_hashes
    return to_struct_array(
        digest=pa.array([row.tobytes() for row in digest], pa.binary()),
        size=sizes,
        bands=to_list_array(bands.view(np.int64)),
    )


def _cells(nodes_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``cell`` of each shared bucket; ``owned`` is a bitmask of its bands in that cell."""
    node_bands_df = nodes_df.select("node", posexplode("bands").alias("band", "bucket"))
    buckets_df = node_bands_df.groupBy("bucket").agg(
        F.min("node").alias("cell"), count("*").alias("count")
    )
    collisions_df = skew_join(
        node_bands_df, buckets_df.filter(col("count") > 1), ["bucket"]
    )
    return collisions_df.groupBy("cell", "node").agg(
        expr("bit_or(shiftleft(1L, band))").alias("owned")
    )


def _candidate_texts(
    docs_df: DataFrame, nodes_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    """Return nodes that share a bucket, with their ``text`` and ``leader`` (the minimum node id in their buckets)."""
    leaders_df = cells_df.groupBy("node").agg(F.min("cell").alias("leader"))
    texts_df = docs_df.select(document_key().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    return (
        nodes_df.join(leaders_df, "node")
        .join(texts_df, "document")
        .drop("document", "digest")
    )


def _assign_cliques(
    candidates_df: DataFrame, ngram: int, clique_threshold: float
) -> DataFrame:
    """Set ``clique`` to the leader if similarity to it meets ``clique_threshold``, or else to a unique negative id."""

    def compute_similarities(pairs: pa.StructArray) -> pa.Array:
        (hashes, sizes), (leader_hashes, leader_sizes) = (
            _ngram_sets(texts, ngram) for texts in pairs.flatten()
        )
        set_pairs = zip(
            np.split(hashes, sizes.cumsum()[:-1]),
            np.split(leader_hashes, leader_sizes.cumsum()[:-1]),
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
        )
        return pa.array(
            intersection_sizes / (sizes + leader_sizes - intersection_sizes)
        )

    with_leader_df = skew_join(
        candidates_df,
        candidates_df.selectExpr("node AS leader", "text AS leader_text"),
        ["leader"],
    )
    is_similar = (
        make_batch_udf(compute_similarities, "double")(struct("text", "leader_text"))
        >= clique_threshold
    )
    clique = when(is_similar, col("leader")).otherwise(-1 - col("node"))
    return with_leader_df.select("node", "copies", "size", clique.alias("clique"))


def _clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return labels and link counts for the pairs within each clique, in the same schema as `_verify_tile`."""
    members_df = cliques_df.filter(col("clique") >= 0)
    totals_df = members_df.groupBy("clique").agg(F.sum("copies").alias("total"))
    return skew_join(members_df, totals_df, ["clique"]).selectExpr(
        "node", "clique AS label", "total - copies AS links"
    )


def _assign_tiles(
    members_df: DataFrame, candidates_df: DataFrame, block_ngrams: int
) -> DataFrame:
    """Replicate each member's text to all of its tiles. A tile is a (``low``, ``high``) pair of blocks in a cell.

    If a cell's largest clique by weight fills a block, it gets dedicated trailing blocks that are not paired
    with each other.
    """
    weight = F.sum(least(greatest("size", lit(_MIN_WEIGHT)), lit(block_ngrams))).alias(
        "weight"
    )
    cell_weights_df = (
        members_df.groupBy("cell", "clique")
        .agg(weight)
        .groupBy("cell")
        .agg(
            F.max(struct("weight", "clique")).alias("heaviest"),
            F.sum("weight").alias("weight"),
        )
        .filter("weight > heaviest.weight")
    )
    dedicated_weight = when(
        col("heaviest.weight") >= block_ngrams, col("heaviest.weight")
    ).otherwise(0)
    layouts_df = cell_weights_df.withColumns(
        {
            "closed": ceil(dedicated_weight / block_ngrams),
            "open": ceil((col("weight") - dedicated_weight) / block_ngrams),
        }
    )
    in_dedicated_block = expr("closed > 0 AND clique = heaviest.clique")
    node_hash = xxhash64("node")
    block = when(in_dedicated_block, col("open") + pmod(node_hash, "closed")).otherwise(
        pmod(node_hash, "open")
    )
    num_paired_blocks = col("open") + when(in_dedicated_block, 0).otherwise(
        col("closed")
    )
    return (
        skew_join(members_df, layouts_df, ["cell"])
        .join(candidates_df.select("node", "bands", "text"), "node")
        .select(
            "*",
            block.alias("block"),
            explode(sequence(lit(0), num_paired_blocks - 1)).alias("facing"),
        )
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select(
            "cell",
            "low",
            "high",
            "block",
            "node",
            "clique",
            "copies",
            "owned",
            "bands",
            "text",
        )
    )


def _verify_tile(tile: pa.Table, ngram: int, threshold: float) -> pa.Table:
    """Return each linked node's count of linked rows and the minimum node id of its component within this tile."""
    node, clique, copies, band_masks, block, low, high = (
        tile[name].to_numpy()
        for name in ("node", "clique", "copies", "owned", "block", "low", "high")
    )
    bands = to_matrix(tile["bands"], -1)
    left, right = _candidate_pairs(
        bands, band_masks, np.flatnonzero(block == low), np.flatnonzero(block == high)
    )
    is_cross_clique = clique[left] != clique[right]
    left = left[is_cross_clique]
    right = right[is_cross_clique]
    if len(left):
        is_similar = (
            _jaccard_similarities(tile["text"].combine_chunks(), left, right, ngram)
            >= threshold
        )
        left, right = left[is_similar], right[is_similar]
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    label = node.copy()
    while not np.array_equal(label[left], label[right]):
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": node[has_links],
            "label": label[has_links],
            "links": link_counts[has_links].astype(np.int64),
        }
    )


def _candidate_pairs(
    bands: np.ndarray,
    band_masks: np.ndarray,
    low_indices: np.ndarray,
    high_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs across two blocks, or within one, whose first shared band belongs to this cell."""
    band_matches = bands[low_indices, None] == bands[None, high_indices]
    is_candidate = band_matches.any(axis=2) & (
        band_masks[low_indices, None] >> band_matches.argmax(axis=2) & 1 == 1
    )
    left, right = np.nonzero(
        np.triu(is_candidate, 1)
        if np.array_equal(low_indices, high_indices)
        else is_candidate
    )
    return low_indices[left], high_indices[right]


def _jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram: int
) -> np.ndarray:
    """Compute the Jaccard similarity of text pairs from products of their incidence matrix over shared n-grams."""
    is_paired = np.zeros(len(texts), bool)
    is_paired[left] = is_paired[right] = True
    compact_indices = np.cumsum(is_paired) - 1
    left = compact_indices[left]
    right = compact_indices[right]
    hashes, sizes = _ngram_sets(texts.filter(is_paired), ngram)

    order = np.argsort(hashes)
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_shared = ~(is_new & np.roll(is_new, -1))
    text_indices = text_indices[is_shared]
    ngram_ids = np.cumsum(is_new[is_shared]) - 1

    intersection_sizes = np.zeros(len(left))
    width = ngram_ids.max(initial=-1) + 1
    chunk_width = math.ceil(_MAX_MATRIX_CELLS / len(sizes))
    for start in range(0, width, chunk_width):
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + chunk_width]))
        incidence = np.zeros((len(sizes), min(chunk_width, width - start)), np.float32)
        incidence[text_indices[chunk], ngram_ids[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _build_duplicate_clusters(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``n_links`` for each linked ``digest``, with the ``class_size`` and ``first`` document of its cluster."""
    labels_df = component_labels(
        links_df.filter("node != label").select(col("node").alias("member"), "label")
    )
    labelled_df = (
        nodes_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(labels_df.withColumnRenamed("member", "node"), "node", "left")
        .select(
            *("digest", "document", "copies"),
            coalesce("label", "node").alias("label"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    clusters_df = labelled_df.groupBy("label").agg(
        F.min("document").alias("first"), F.sum("copies").alias("class_size")
    )
    return skew_join(labelled_df, clusters_df, ["label"]).select(
        "digest", "n_links", "first", "class_size"
    )
