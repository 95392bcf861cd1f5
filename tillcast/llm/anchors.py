"""Split texts into segments using minimizers (Roberts et al. 2004), so that identical windows can be grouped.

A window's anchor (its minimizer) is the fixed-length substring with the smallest hash, so identical windows have the
same anchor at the same offset. A segment is a run of consecutive windows that share an anchor. Every window belongs
to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tillcast.llm.buffers import SLICE_BYTES, run_lengths, run_starts

MAX_WINDOW = SLICE_BYTES

# Mask for the low bits of a hash, which are overwritten with the position within the slice.
_POSITION_MASK = np.uint64(2 * SLICE_BYTES - 1)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class AnchorConfig:
    """Segmentation parameters: the window size (``window``) and anchor size (``anchor_bytes``), both in bytes."""

    window: int
    anchor_bytes: int

    @classmethod
    def coarsest(cls, window: int) -> AnchorConfig:
        """Return a config with anchors long enough to be rare but short enough to be shared by many windows."""
        return cls(window, max(1, window // 3))

    def finer(self) -> AnchorConfig:
        """Return a config with longer, more selective anchors. Repeated calls converge to the full window size."""
        return replace(self, anchor_bytes=self.window - (self.offsets - 1) // 5)

    @property
    def offsets(self) -> int:
        """The number of possible anchor positions within a window."""
        return self.window - self.anchor_bytes + 1

    def segments(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the segments of the texts delimited by ``text_offsets``, in order, as one array per slice.

        Each array has five rows: text index, start offset within the text, window count, anchor hash, and whether
        the anchor occurs more than once, as it does in periodic text.
        """
        # Also split segments where each text's range of windows begins and ends.
        boundaries = np.sort(
            np.concatenate([text_offsets, text_offsets - self.window + 1])
        )
        for slice_start in range(0, len(data) - self.window + 1, SLICE_BYTES):
            hashes = self._hashes(
                data[slice_start : slice_start + SLICE_BYTES + self.window - 1]
            )
            minimizers = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            for step in _doubling_steps(self.offsets):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            is_boundary = np.zeros(len(minimizers), bool)
            is_boundary[
                boundaries[
                    slice(
                        *boundaries.searchsorted(
                            [slice_start, slice_start + len(minimizers)]
                        )
                    )
                ]
                - slice_start
            ] = True
            starts = (
                is_boundary
                | np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
            ).nonzero()[0]
            anchors = hashes[(minimizers[starts] & _POSITION_MASK).view(np.int64)].view(
                np.int64
            )
            group_starts = run_starts(
                anchors, is_boundary[starts].cumsum(), starts // (2 * self.window)
            )
            is_repeated = run_lengths(group_starts, len(starts)) > 1
            starts = starts[group_starts]
            anchors = anchors[group_starts]
            text_indices = (
                text_offsets.searchsorted(slice_start + starts, side="right") - 1
            )
            rows = [
                text_indices,
                slice_start + starts - text_offsets[text_indices],
                run_lengths(starts, len(minimizers)),
                anchors,
                is_repeated,
            ]
            yield np.stack(rows)[
                :, slice_start + starts + self.window <= text_offsets[text_indices + 1]
            ]

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash the anchor-sized substring at each position. Collisions affect performance but not correctness."""
        hashes = data.astype(np.uint64) + np.uint64(1)
        multiplier = _GOLDEN_RATIO
        for step in _doubling_steps(self.anchor_bytes):
            hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
            multiplier = multiplier**2 % 2**64
        return (hashes ^ hashes >> np.uint64(32)) * np.uint64(_GOLDEN_RATIO)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one position to ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
