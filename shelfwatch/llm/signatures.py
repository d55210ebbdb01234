"""SuperMinHash signatures of shingle sets and their bands.

Every element ranks all slots of the signature by its own random permutation,
and each slot keeps the lowest rank any element gave it. Because one element
never gives two slots the same rank, slots are negatively correlated and the
signature estimates set similarity with less variance than independent hashes.
Ranks are drawn in rising order for all elements at once, and drawing stops as
soon as no slot could still improve: after a draw or two for a long text.
"""

from __future__ import annotations

import numpy as np

from shelfwatch.llm.shingles import BASE, chained, mixed

LOW_32 = np.uint64(0xFFFFFFFF)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """The lowest rank per slot over all elements; ``slots`` is at most 256."""
    lowest = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    draws, order, rows = elements, None, np.arange(len(elements))
    for place in range(slots):
        floor = np.uint64(place << 32)
        if lowest.max() < floor or not len(elements):
            break
        draws = mixed(draws + BASE)
        picked = (place + (draws >> np.uint64(32)) % np.uint64(slots - place)).astype(np.intp)
        if place == 0:
            slot = picked
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
                order[rows, first], order[:, 0] = 0, first
            slot = order[rows, picked]
            order[rows, picked] = order[:, place]
        if place == 0:
            first = picked
        np.minimum.at(lowest, slot, (draws & LOW_32) | floor)
    return lowest


def band_keys(ranks: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; the band's number is part of the key."""
    bands = mixed(ranks).reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys * BASE + column)
    return keys.view(np.int64)
