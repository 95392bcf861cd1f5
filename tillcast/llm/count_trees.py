"""Find word pairs at edit distance 1 within a task, using a k-d tree (Bentley 1975) over letter-count vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillcast.llm.buffers import concat_ranges

LEAF_POINTS = 64
# Approximate limit on the total letters of candidate spellings held in memory at once.
_LETTERS_PER_BATCH = 1 << 21


class _AnagramIndex(NamedTuple):
    """Equal-length words stored as rows of letter ids, sorted so that each anagram group is contiguous."""

    rows: np.ndarray
    letters: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, letters: np.ndarray, alphabet_size: int
    ) -> _AnagramIndex:
        signatures = _rows_as_strings(np.sort(letters, axis=1))
        order = signatures.argsort()
        _, group_starts, group_sizes = np.unique(
            signatures[order], return_index=True, return_counts=True
        )
        flat_indices = (
            np.arange(len(group_starts))[:, None] * alphabet_size
            + letters[order[group_starts]]
        )
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(group_starts) * alphabet_size
        ).reshape(-1, alphabet_size)
        return cls(
            rows[order],
            letters[order],
            group_starts,
            group_sizes,
            counts.astype(np.int32),
        )


def find_one_edit_pairs(
    words: list[str], length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all distinct words where one edit turns the first into the second.

    The second word of each pair has ``length`` letters. All input words must have ``length`` or ``length + 1``.
    """
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    alphabet, letters = np.unique(code_points, return_inverse=True)
    letters, lengths = letters.astype(np.min_scalar_type(len(alphabet))), np.fromiter(
        map(len, words), np.intp
    )

    def build_index(word_length: int) -> _AnagramIndex:
        word_letters = letters[(lengths == word_length).repeat(lengths)].reshape(
            -1, word_length
        )
        return _AnagramIndex.of(
            (lengths == word_length).nonzero()[0], word_letters, len(alphabet)
        )

    short_index = build_index(length)
    long_index = build_index(length + 1)
    sort_order = _rows_as_strings(short_index.letters).argsort()
    sorted_words = _rows_as_strings(short_index.letters)[sort_order]
    queries = np.vstack([short_index.counts, long_index.counts])
    max_additions = np.repeat([1, 0], [len(short_index.counts), len(long_index.counts)])
    for query_ids, point_ids in range_search(
        short_index.counts, queries, max_additions
    ):
        count_diff = short_index.counts[point_ids] - queries[query_ids]
        removed = count_diff.argmin(axis=1)
        added = count_diff.argmax(axis=1)
        # Each substitution is found in both directions, so keep only one.
        is_substitution = (max_additions[query_ids] == 1) & (removed < added)
        is_deletion = max_additions[query_ids] == 0
        for edits in (
            _generate_edits(
                short_index,
                query_ids[is_substitution],
                removed[is_substitution],
                added[is_substitution],
            ),
            _generate_edits(
                long_index,
                query_ids[is_deletion] - len(short_index.counts),
                removed[is_deletion],
                None,
            ),
        ):
            for rows, candidates in edits:
                positions = np.minimum(
                    sorted_words.searchsorted(candidates), len(sorted_words) - 1
                )
                is_match = sorted_words[positions] == candidates
                yield rows[is_match], short_index.rows[sort_order[positions[is_match]]]


def range_search(
    points: np.ndarray, queries: np.ndarray, max_additions: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the (query, point) index pairs at an L1 distance of 1 or 2, one leaf at a time.

    Points must be distinct and all have the same sum. Each query has either that sum and ``max_additions`` 1, or that
    sum plus one and ``max_additions`` 0. The tree is built on the fly as the queries traverse it together. A query
    visits a node only if it can reach it by removing at most one letter and adding at most ``max_additions``.
    """
    initial_state = np.stack(
        [np.arange(len(queries)), np.ones_like(max_additions), max_additions]
    )
    stack = [(np.arange(len(points)), initial_state)]
    while stack:
        point_ids, (query_ids, removal_budget, addition_budget) = stack.pop()
        node_points = points[point_ids]
        if len(point_ids) <= LEAF_POINTS:
            # For integer vectors whose sums differ by at most 1, L1 and squared L2 distances agree up to 2.
            query_vectors = queries[query_ids].astype(float)
            point_vectors = node_points.astype(float)
            squared_distances = (
                np.square(query_vectors).sum(axis=1)[:, None]
                + np.square(point_vectors).sum(axis=1)
                - 2 * query_vectors @ point_vectors.T
            )
            query_matches, point_matches = (
                (squared_distances > 0) & (squared_distances <= 2)
            ).nonzero()
            yield query_ids[query_matches], point_ids[point_matches]
            continue
        thresholds = node_points.sum(axis=0) // len(point_ids)
        split_dim = np.abs((node_points > thresholds).mean(axis=0) - 0.5).argmin()
        is_above = node_points[:, split_dim] > thresholds[split_dim]
        excess = queries[query_ids, split_dim] - thresholds[split_dim]
        lower_state = np.stack(
            [query_ids, removal_budget - np.maximum(excess, 0), addition_budget]
        )
        upper_state = np.stack(
            [query_ids, removal_budget, addition_budget - np.maximum(1 - excess, 0)]
        )
        for child_mask, child_state in (
            (~is_above, lower_state),
            (is_above, upper_state),
        ):
            stack.append(
                (point_ids[child_mask], child_state[:, (child_state >= 0).all(axis=0)])
            )


def _generate_edits(
    index: _AnagramIndex,
    group_ids: np.ndarray,
    removed: np.ndarray,
    added: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every single-edit candidate for the words in the given anagram groups.

    Each candidate replaces one occurrence of the ``removed`` letter with ``added``, or deletes it if ``added`` is
    None. Looking up the candidates verifies letter order without a cross join of two anagram groups.
    """
    group_sizes = index.sizes[group_ids]
    length = index.letters.shape[1]
    word_ids = concat_ranges(index.firsts[group_ids], group_sizes)
    edit_ids = np.arange(len(group_ids)).repeat(group_sizes)
    batch_size = max(_LETTERS_PER_BATCH // length, 1)
    for word_slice in _iter_slices(len(word_ids), batch_size):
        is_removed = (
            index.letters[word_ids[word_slice]] == removed[edit_ids[word_slice], None]
        )
        if added is None:
            # Deleting any letter in a run of repeats gives the same word, so only delete the first.
            is_removed[:, 1:] &= ~is_removed[:, :-1]
        match_rows, positions = is_removed.nonzero()
        for match_slice in _iter_slices(len(match_rows), batch_size):
            source_ids = word_ids[word_slice][match_rows[match_slice]]
            is_edited = positions[match_slice, None] == np.arange(length)
            candidates = index.letters[source_ids]
            if added is None:
                candidates = candidates[~is_edited].reshape(-1, length - 1)
            else:
                candidates[is_edited] = added[
                    edit_ids[word_slice][match_rows[match_slice]]
                ]
            yield index.rows[source_ids], _rows_as_strings(candidates)


def _iter_slices(total: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, total, step))


def _rows_as_strings(letters: np.ndarray) -> np.ndarray:
    """View each matrix row as a fixed-width byte string, so that whole rows can be sorted and compared."""
    return (
        np.ascontiguousarray(letters)
        .view(f"S{letters.shape[1] * letters.itemsize}")
        .ravel()
    )
