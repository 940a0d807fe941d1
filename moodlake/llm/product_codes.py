"""Spherical-cap filters whose directions form a random product code.

Each direction concatenates one random unit vector (codeword) per block of coordinates. There are
exponentially many directions, but those near a vector can be enumerated from its per-block dot
products alone. See Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor
Searching", SODA 2016.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from moodlake.llm.arrays import lengths_to_run_ids, concat_ranges

MAX_WORDS_PER_BLOCK = 8192


@dataclass(frozen=True)
class ProductCode:
    """A random product code for locality-sensitive filtering.

    `blocks` holds each block's codewords as columns in the full space, `height` is the cap height,
    and `least_filters` is the minimum number of filters that each vector passes.
    """

    blocks: tuple[np.ndarray, ...]
    height: float
    least_filters: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        cap_share: float,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> "ProductCode":
        """Build a code whose caps each cover `cap_share` of the sphere.

        The code is sized so that two vectors with cosine similarity `threshold` share no cap with
        probability about `miss_rate`. The same arguments give the same code on every machine.
        """
        normal = NormalDist()
        cap_share = min(cap_share, 0.25)
        z_score = -normal.inv_cdf(cap_share)
        height = math.sqrt(1 - math.exp(-(z_score**2) / max(dimensions - 1.5, 0.5)))
        z_scale = math.sqrt(
            (1 - threshold) / (1 + threshold) * dimensions / (1 - height**2 + 1e-9)
        )
        collision_prob = min(max(2 * normal.cdf(-height * z_scale), 0.02), 0.5)
        num_filters = math.ceil(2 * math.log(miss_rate) / math.log(1 - collision_prob))

        # Directions that share a codeword are correlated, so each extra block needs more filters.
        num_blocks = min(2, dimensions)
        while (
            num_filters / cap_share > MAX_WORDS_PER_BLOCK**num_blocks
            and num_blocks < dimensions
        ):
            num_blocks = num_blocks + 1
            num_filters = 3 * num_filters
        num_codewords = min(
            math.ceil((num_filters / cap_share) ** (1 / num_blocks)),
            MAX_WORDS_PER_BLOCK,
        )
        rng = np.random.RandomState([seed, dimensions])
        rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        blocks = []
        for basis in np.array_split(rotation, num_blocks, axis=1):
            block = rng.standard_normal((basis.shape[1], num_codewords))
            blocks.append(
                basis @ (block / np.linalg.norm(block, axis=0)) / math.sqrt(num_blocks)
            )
        return cls(tuple(blocks), height, num_filters)

    def list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter ID) pairs whose dot product reaches the cap height, in row order.

        If a vector passes fewer than `least_filters` filters, its cap height is lowered until it
        passes that many.
        """
        scores = [unit_vectors @ block for block in self.blocks]
        orders = [np.argsort(-block_scores, axis=1) for block_scores in scores]
        scores = [
            np.take_along_axis(s, o, axis=1)
            for s, o in zip(scores, orders, strict=True)
        ]
        heights = np.minimum(self.height, self._last_of_best(scores)) - 1e-9

        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        slack = sum(s[:, 0] for s in scores) - heights
        for block_scores, order in zip(scores, orders, strict=True):
            # A codeword is feasible if its gap to the block's best score is within the slack.
            gaps = block_scores[:, :1] - block_scores
            num_codewords = block_scores.shape[1]
            search_keys = (gaps + 4 * np.arange(len(unit_vectors))[:, None]).ravel()
            num_feasible = (
                np.searchsorted(search_keys, 4 * rows + slack.clip(0, 3), "right")
                - rows * num_codewords
            )
            parents = lengths_to_run_ids(num_feasible)
            ranks = concat_ranges(np.zeros_like(num_feasible), num_feasible)
            rows = rows[parents]
            filter_ids = filter_ids[parents] * num_codewords + order[rows, ranks]
            slack = slack[parents] - gaps[rows, ranks]
        return rows, filter_ids

    def _last_of_best(self, scores: list[np.ndarray]) -> np.ndarray:
        """Return each vector's dot product with its k-th nearest direction, k = `least_filters`."""
        top_k = np.zeros((len(scores[0]), 1))
        for block_scores in scores:
            sums = top_k[:, :, None] + block_scores[:, None, : self.least_filters]
            top_k = np.sort(sums.reshape(len(top_k), -1), axis=1)[
                :, -self.least_filters :
            ]
        return top_k[:, 0]
