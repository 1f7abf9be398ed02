"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets.

For each sample, the collision probability of two sets equals their weighted Jaccard similarity.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from clickrank.llm.arrays import mix64
from clickrank.llm.shingles import WeightedSet

SAMPLE_TYPE = np.dtype("<u2")

# Shingles per chunk for each requested sample. Larger sets are reduced chunk by chunk, in rounds.
SHINGLES_PER_SAMPLE = 8

_RANDOM_TABLE_SIZE = 1 << 13


@dataclass
class WeightedSampler:
    """Draws ``samples`` consistent samples and keeps a 16-bit hash of each.

    Every shingle needs three random numbers per sample. They are precomputed in three lookup
    tables, each indexed by a different bit range of the shingle's hash.
    """

    samples: int
    seed: int = 0

    @cached_property
    def _draws(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        shape = (_RANDOM_TABLE_SIZE, self.samples)
        steps = rng.gamma(2, size=shape)
        scales = rng.gamma(2, size=shape)
        return np.array([steps, rng.random(shape), np.log(scales)], np.float32)

    def _winners(
        self, hashes: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected shingle's index and quantized log weight for each sample."""
        step, shift, log_scale = (
            table.take(
                (hashes >> bit_offset & _RANDOM_TABLE_SIZE - 1).view(np.int64), axis=0
            )
            for table, bit_offset in zip(self._draws, (0, 16, 32))
        )
        levels = np.floor(log_weights[:, None] / step + shift)
        indices = (log_scale - step * (levels - shift + 1)).argmin(axis=0)
        return indices, levels[indices, np.arange(self.samples)]

    def sketch(self, shingles: WeightedSet) -> np.ndarray:
        """Compute the weighted MinHash signature of a non-empty set."""
        hashes, log_weights = shingles.hashes, np.log(shingles.weights).astype(
            np.float32
        )
        chunk_size = SHINGLES_PER_SAMPLE * self.samples
        while len(hashes) > chunk_size:
            chunks = [
                slice(start, start + chunk_size)
                for start in range(0, len(hashes), chunk_size)
            ]
            candidates = [
                chunk.start + self._winners(hashes[chunk], log_weights[chunk])[0]
                for chunk in chunks
            ]
            unique_candidates = np.unique(candidates)
            hashes, log_weights = (
                hashes[unique_candidates],
                log_weights[unique_candidates],
            )
        indices, levels = self._winners(hashes, log_weights)
        sample_keys = (hashes[indices] << 16) + levels.astype(np.int64).view(np.uint64)
        return mix64(sample_keys).astype(SAMPLE_TYPE)
