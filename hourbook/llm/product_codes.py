"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap height. Similar vectors
pass many of the same filters. The directions are the Cartesian product of B random codewords for each of m coordinate
blocks. List decoding finds which of these B^m filters a vector passes, at a cost that scales with B and the output
size rather than with the total number of filters.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_MIN_WIDTH = 64
_MAX_CODEWORDS = 512
_TRIAL_PAIRS = 20_000
_MIN_FILTERS = 10_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Scaling by the largest component first avoids overflow and underflow when squaring."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cap_height(fraction: float, dimension: int) -> float:
    """Return the inner product threshold of a spherical cap that covers `fraction` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)[1:-1]
    density = (1 - heights**2) ** ((dimension - 3) / 2)
    return float(np.interp(fraction, np.cumsum(density) / density.sum(), heights))


@dataclass(frozen=True)
class ProductCode:
    """A product code whose per-block `codewords` are applied after each of `rotations` independent random rotations."""

    codewords: np.ndarray
    height: float
    rotations: int
    seed: int

    @classmethod
    def design(
        cls, n_vectors: int, cosine: float, miss: float, crowding: float, seed: int = 0
    ) -> Self:
        """Build a code in which, on average, `crowding` out of `n_vectors` unrelated vectors pass each filter.

        The code grows with the corpus, so random collisions per filter stay bounded. It uses the fewest blocks that
        keep decoding cheap, since filters that share codewords are correlated. The number of rotations is chosen so
        that a pair with similarity exactly `cosine` shares no filter with probability only `miss`. Random rotation
        makes all such pairs identically distributed, so this is estimated on random pairs and holds for any data.
        """
        rng = np.random.default_rng(seed)
        n_filters = max(n_vectors / crowding, _MIN_FILTERS)
        n_blocks = math.ceil(math.log(n_filters, _MAX_CODEWORDS))
        n_codewords = math.ceil(n_filters ** (1 / n_blocks))
        block_width = math.ceil(_MIN_WIDTH / n_blocks)
        codewords = normalize_rows(
            rng.normal(size=(n_blocks, n_codewords, block_width))
        ) / math.sqrt(n_blocks)
        code = cls(
            codewords.astype(np.float32),
            cap_height(n_codewords**-n_blocks, n_blocks * block_width),
            1,
            seed,
        )

        n_collisions = 0
        for first, noise in np.split(
            rng.normal(size=(2, _TRIAL_PAIRS, code.width)), 10, axis=1
        ):
            second = cosine * first + math.sqrt(1 - cosine**2) * noise
            matches = [
                set(zip(*code.list_decode(normalize_rows(vectors))))
                for vectors in (first, second)
            ]
            n_collisions += len({row for row, _ in matches[0] & matches[1]})
        if not n_collisions:
            raise ValueError(
                f"Filters this narrow cannot find pairs at a cosine of {cosine}. Allow more crowding."
            )
        return replace(
            code,
            rotations=math.ceil(
                math.log(miss) / math.log(1 - n_collisions / _TRIAL_PAIRS)
            ),
        )

    @property
    def width(self) -> int:
        """The dimension of the code space."""
        return self.codewords[:, 0].size

    def list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every (row, filter) pair whose inner product is at least the cap height.

        Codewords are chosen block by block, and a branch is pruned if even the best codewords of the remaining blocks
        cannot reach the height. Every surviving branch therefore yields at least one filter.
        """
        blocks = (
            unit_vectors.astype(np.float32)
            .reshape(len(unit_vectors), len(self.codewords), -1)
            .transpose(1, 0, 2)
        )
        products = blocks @ self.codewords.transpose(0, 2, 1)
        max_products = products.max(axis=2)
        rows = np.flatnonzero(max_products.sum(axis=0) >= self.height)
        filter_ids = np.zeros(len(rows), np.int64)
        slack = max_products[:, rows].sum(axis=0) - self.height
        for block in range(len(blocks)):
            remaining_slack = (
                products[block, rows] - max_products[block, rows, None] + slack[:, None]
            )
            branch, codeword = np.nonzero(remaining_slack >= 0)
            rows = rows[branch]
            slack = remaining_slack[branch, codeword]
            filter_ids = filter_ids[branch] * self.codewords.shape[1] + codeword
        return rows, filter_ids

    def rotations_for(self, dimension: int) -> np.ndarray:
        """Return random projections to code space. Angles are exact up to 64 dimensions and hold on average beyond."""
        shape = (self.rotations, max(dimension, self.width), self.width)
        q, r = np.linalg.qr(
            np.random.default_rng([self.seed, dimension]).normal(size=shape)
        )
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        return (q * signs[:, None, :])[:, :dimension].astype(np.float32)

    def filters_of(
        self, vectors: np.ndarray, rotations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `list_decode` after each rotation. Each rotation and input dimension has its own range of filter ids."""
        unit_vectors = normalize_rows(vectors).astype(np.float32)
        rows = []
        filter_ids = []
        n_filters = self.codewords.shape[1] ** len(self.codewords)
        for rotation_idx, rotation in enumerate(rotations):
            matched_rows, matched_filters = self.list_decode(
                normalize_rows(unit_vectors @ rotation)
            )
            id_offset = (
                (vectors.shape[1] * self.rotations + rotation_idx) * n_filters % 2**62
            )
            rows.append(matched_rows)
            filter_ids.append(matched_filters + id_offset)
        return np.concatenate(rows), np.concatenate(filter_ids)
