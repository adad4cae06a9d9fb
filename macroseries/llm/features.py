"""Hashed text features in numpy, computed on executors one text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x100000001B3)
SEGMENT = 1 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def segments(text: str, overlap: int) -> Iterator[str]:
    """The whole text in pieces that fit into memory, each repeating the last ``overlap`` characters."""
    for at in range(0, max(1, len(text) - overlap), SEGMENT):
        yield text[at:at + SEGMENT + overlap]


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes * MIX) >> np.uint64(64 - bits)).astype(np.int32)


def char_grams(codes: np.ndarray, sizes: Sequence[int], bits: int, salt: int = 0) -> list[np.ndarray]:
    """One array of feature slots per n-gram size."""
    found, run = [], np.full(len(codes), salt + 1, np.uint64)
    for n in range(1, max(sizes) + 1):
        if len(codes) < n:
            break
        run = run[:len(codes) - n + 1] * BASE + codes[n - 1:]
        if n in sizes:
            found.append(slots(run, bits))
    return found


def counted(found: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different slots and the share of all features that each has."""
    every = [x for x in found if len(x)]
    if not every:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    ids, counts = np.unique(np.concatenate(every), return_counts=True)
    return ids.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)
