"""Word splitting shared by the corpus operators; only A-Z are lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Every ASCII byte that is no letter or digit ends a word; other characters belong to words.
_ENDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def letter_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters."""
    return text.encode().lower().translate(_ENDS).split() if text else []


def slices(texts: list[str | None], most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts with about ``most`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= most:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every bit spread over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words between white space, and where each text's words begin (with the total at the end)."""
    parts = [(t or "").encode().lower() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    after_gap = np.concatenate([[True], gap[:-1]])
    starts, ends = np.flatnonzero(~gap & after_gap), np.flatnonzero(gap & ~after_gap)
    first = np.searchsorted(starts, np.cumsum([0, *map(len, parts)]))
    if not len(starts):
        return np.zeros(0, np.uint64), first
    within = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full((ends - starts).max() + 1, STEP))
    values = np.where(gap, np.uint64(0), _BYTES[data] * powers[np.minimum(within, len(powers) - 1)])
    return mixed(np.add.reduceat(values, starts)), first
