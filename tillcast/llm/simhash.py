"""Near-duplicate detection with SimHash (Charikar 2002), using a self-join over binary tries of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.frames import union_all
from tillcast.llm.buffers import run_lengths, run_starts, rebatch_by_group
from tillcast.llm.columns import column, unique_column_name, valid_utf8_text
from tillcast.llm.components import union_labels, connected_components
from tillcast.llm.keyed import lookup_join, anti_join
from tillcast.sources.scratch import materialise

FINGERPRINT_BITS = 64
HASH_SEED = 42

# A trie with more fingerprints than this is split across several tasks.
MAX_TRIE_KEYS = 250_000
# Number of shingles or node pairs that a task processes at a time.
_CHUNK_SIZE = 1 << 14


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a non-null text column, as a long.

    ASCII letters are lower-cased. A bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, duplicates included. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(fingerprint_batch, "long")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the connected component) per row.

    Two documents match if the Hamming distance between their fingerprints is at most ``max_distance``. Every match is
    found. Fingerprints are deduplicated first, so a group of exact duplicates costs no more than one document.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows get the same
    result. A row with a null id gets a fingerprint and a null component, and is excluded from matching. Other columns
    are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"A shingle needs a word, and the distance must lie between 0 and {FINGERPRINT_BITS - 1}."
        )
    fingerprint_expr = fingerprint(valid_utf8_text(text_column), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialise(
        docs.select(column(id_column).cast("long").alias("doc_id"), fingerprint_expr)
    )
    valid_df = fingerprints.filter("doc_id IS NOT NULL")
    keys = materialise(
        valid_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_rows")
        )
    )

    # Deduplicate, because fixing the same blocks in a different order can produce the same trie.
    tries = (
        _partition_into_tries(keys, max_distance)
        .repartition("fixed", "root")
        .distinct()
    )
    edges = tries.sortWithinPartitions("fixed", "root", "fingerprint").mapInArrow(
        partial(_link_within_tries, max_distance=max_distance), "high long, low long"
    )
    components = keys.join(
        connected_components(edges), F.col("node") == F.col("high"), "left"
    )
    duplicate_keys = components.filter("n_rows > 1 OR low IS NOT NULL")
    component_lookup = materialise(
        duplicate_keys.selectExpr(
            "fingerprint AS key", "n_rows", "coalesce(low, node) AS value"
        )
    )
    return lookup_join(
        fingerprints, F.col("fingerprint"), component_lookup, "shared"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, coalesce(shared, doc_id)) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, with all its columns.

    Rows with the same id are deduplicated. Rows with a null id belong to no group and are dropped. The ids to drop
    are computed on the narrow fingerprint table and filtered out within each partition, so only rows with a duplicate
    id need to be shuffled.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    id_stats = groups.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats = id_stats.agg(
        F.expr("bool_or(doc_id = component_id) AS wins"), F.count("*").alias("n_rows")
    )
    excluded_ids = materialise(id_stats.filter("NOT wins OR n_rows > 1"))
    doc_id = column(id_column).cast("long")
    unique_docs = anti_join(
        docs.filter(doc_id.isNotNull()), doc_id, excluded_ids.select("doc_id")
    )
    duplicate_ids = excluded_ids.filter("wins").select(
        F.col("doc_id").alias(join_key := unique_column_name(docs, "repeated"))
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_id_docs = docs.join(duplicate_ids, doc_id == F.col(join_key), "left_semi")
    return unique_docs.union(duplicate_id_docs.dropDuplicates([id_column]))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _partition_into_tries(keys: DataFrame, max_distance: int) -> DataFrame:
    """Replicate fingerprints into bounded-size tries, so that every matching pair shares at least one trie.

    A trie holds the fingerprints whose ``fixed`` bits equal its ``root``. If the remaining bits are split into
    ``max_distance + 1`` blocks, two matching fingerprints agree on at least one whole block, so fixing each block in
    turn loses no match. Oversized tries are split again. This terminates because k free bits allow only 2^k
    fingerprints.
    """
    pending_df, masks, finished_dfs = (
        keys.select("fingerprint", "node", F.lit(0).cast("long").alias("fixed")),
        [0],
        [],
    )
    while masks:
        child_masks = F.array(
            *(
                F.lit(_extend_prefix_masks(mask, max_distance + 1)).cast("array<long>")
                for mask in masks
            )
        )
        child_mask_map = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), child_masks
        )
        pending_df = pending_df.select(
            "fingerprint",
            "node",
            F.explode(child_mask_map[F.col("fixed")]).alias("fixed"),
        )
        pending_df = pending_df.withColumn("root", F.expr("fingerprint & fixed"))
        trie_key = F.concat_ws(" ", "fixed", "root")
        is_splittable = FINGERPRINT_BITS - F.bit_count("fixed") > max_distance
        oversized = (
            pending_df.groupBy("fixed", "root")
            .count()
            .filter((F.col("count") > MAX_TRIE_KEYS) & is_splittable)
        )
        oversized = materialise(
            oversized.select(
                trie_key.alias("key"),
                F.expr("count AS n_rows"),
                F.expr("fixed AS value"),
            )
        )
        # Safe to collect: the number of masks depends only on the distance and the number of split rounds.
        masks = [mask for (mask,) in oversized.select("value").distinct().collect()]
        if masks:
            flagged = lookup_join(pending_df, trie_key, oversized, "large")
            finished_dfs.append(flagged.filter("large IS NULL").drop("large"))
            pending_df = materialise(flagged.filter("large IS NOT NULL").drop("large"))
    return union_all([*finished_dfs, pending_df])


def _extend_prefix_masks(fixed_mask: int, n_blocks: int) -> list[int]:
    """Return the masks that each extend ``fixed_mask`` by one block of its free bits, as signed longs."""
    free_bits = [
        bit
        for bit in np.left_shift(1, np.arange(FINGERPRINT_BITS)).tolist()
        if not fixed_mask & bit
    ]
    return [
        fixed_mask | sum(block.tolist())
        for block in np.array_split(free_bits, n_blocks)
    ]


def _link_within_tries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per fingerprint, to the smallest node of its connected component within the trie."""
    for batch in rebatch_by_group(batches, "fixed", "root"):
        fixed, root, fingerprints, nodes = (
            batch[name].to_numpy() for name in ("fixed", "root", "fingerprint", "node")
        )
        labels = self_join_tries(fingerprints, run_starts(fixed, root), max_distance)
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, labels, nodes)
        has_edge = nodes != min_nodes[labels]
        yield pa.record_batch(
            {"high": nodes[has_edge], "low": min_nodes[labels][has_edge]}
        )


def self_join_tries(
    fingerprints: np.ndarray, trie_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Self-join each trie and label every key with the smallest index in its connected component.

    The tries begin at ``trie_starts`` and hold distinct longs in ascending order, so a node is an index range. Node
    pairs are traversed one bit at a time. Taking different branches adds one to the Hamming distance, and a pair that
    exceeds ``max_distance`` is pruned with its subtrees. Once both nodes are single keys, their remaining bits are
    compared with one popcount. Pairs whose keys are all already connected are also pruned, which avoids pairwise
    comparison within dense clusters.
    """
    keys = fingerprints.view(np.uint64) ^ np.uint64(1 << FINGERPRINT_BITS - 1)
    ones_before = np.zeros((FINGERPRINT_BITS, len(keys) + 1), np.int32)
    for depth in range(FINGERPRINT_BITS):
        np.cumsum(
            keys >> np.uint64(FINGERPRINT_BITS - 1 - depth) & np.uint64(1),
            out=ones_before[depth, 1:],
        )
    trie_ends = trie_starts + run_lengths(trie_starts, len(keys))
    pending = [
        (
            0,
            np.stack(
                [
                    trie_starts,
                    trie_ends,
                    trie_starts,
                    trie_ends,
                    np.zeros_like(trie_starts),
                ]
            ),
        )
    ]
    # Adjacent keys with the same label share a run id.
    labels = np.arange(len(keys))
    run_ids = np.arange(len(keys))
    while pending:
        depth, pairs = pending.pop()
        left, left_end, right, right_end, _ = pairs
        is_uniform = (run_ids[left] == run_ids[left_end - 1]) & (
            run_ids[right] == run_ids[right_end - 1]
        )
        is_unresolved = ~is_uniform | (labels[left] != labels[right])
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_match = (
            is_unresolved
            & is_leaf_pair
            & (np.bitwise_count(keys[left] ^ keys[right]) <= max_distance)
        )
        if is_match.any():
            labels = union_labels(labels, left[is_match], right[is_match])
            run_ids = (np.diff(labels, prepend=-1) != 0).cumsum()
        if (is_unresolved := is_unresolved & ~is_leaf_pair).any():
            children = _child_pairs(
                pairs[:, is_unresolved], ones_before[depth], max_distance
            )
            pending += [
                (depth + 1, children[:, start : start + _CHUNK_SIZE])
                for start in range(0, children.shape[1], _CHUNK_SIZE)
            ]
    return labels


def _child_pairs(
    pairs: np.ndarray, ones_before: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within ``max_distance``. The left node never comes after the right node."""
    left, left_end, right, right_end, distance = pairs
    left_split = left_end - (ones_before[left_end] - ones_before[left])
    right_split = right_end - (ones_before[right_end] - ones_before[right])
    children = np.hstack(
        [
            [left, left_split, right, right_split, distance],
            [left_split, left_end, right_split, right_end, distance],
            [left, left_split, right_split, right_end, distance + 1],
            [left_split, left_end, right, right_split, distance + 1],
        ]
    )
    is_non_empty = (children[0] < children[1]) & (children[2] < children[3])
    return children[
        :, is_non_empty & (children[0] <= children[2]) & (children[4] <= max_distance)
    ]
