"""Hashed text features of many documents at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text worked on at once, so that the arrays stay in a processor's cache.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}

#: 0: white space and control characters, 1: letters, digits and everything beyond ASCII, 2: other signs.
_KIND = np.array([0 if b <= 32 or b == 127 else 1 if chr(b).isalnum() or b >= 128 else 2 for b in range(256)], np.uint8)


def chunks(bodies: Sequence[bytes], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The documents in order, in lists of about ``size`` bytes; a longer document is a list of its own."""
    chunk, held = [], 0
    for body in bodies:
        chunk.append(body)
        held += len(body)
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, 2 * CHUNK_BYTES), factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(values: np.ndarray, bits: int) -> np.ndarray:
    """The upper ``bits`` of the scrambled values, as positions in a table of that size."""
    values = (values ^ values >> np.uint64(32)) * _MIX
    return ((values ^ values >> np.uint64(32)) * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def word_features(bodies: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word pairs: ``(document, feature, share)``, a document's shares of words adding up to 1.

    Runs of signs count as words.  A pair hashes the exclusive or of its words, so
    its order doesn't matter, and a word followed by itself is the same feature
    for every word.
    """
    text = np.frombuffer(b"\n".join(bodies) + b"\n", np.uint8)
    kind = _KIND[text]
    starts = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
    ends = np.append(starts[1:], len(text))
    is_word = kind[starts] > 0
    starts, ends = starts[is_word], ends[is_word]
    up, down = powers(len(text) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:-1])])
    words = (sums[ends] - sums[starts]) * down[starts]
    document = np.searchsorted(np.cumsum([len(body) + 1 for body in bodies]), starts, side="right")
    share = 1 / np.maximum(1, np.bincount(document, minlength=len(bodies)))
    paired = np.flatnonzero(document[1:] == document[:-1])
    pairs = words[paired] ^ words[paired + 1]
    document = np.concatenate([document, document[paired]])
    half = 1 << bits - 1
    return document, np.concatenate([mix(words, bits - 1), mix(pairs, bits - 1) + half]), share[document]


def letter_trigrams(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigrams of all documents (0 to 65535), and where each document's begin.

    Anything but letters counts as a space.  Every document has at least one trigram.
    """
    text = np.frombuffer(b"".join(b"  " + body + b" " for body in bodies), np.uint8).astype(np.uint32)
    grams = (text[:-2] * np.uint32(0x9E3779B1) ^ text[1:-1] * np.uint32(0x85EBCA77) ^ text[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return grams, np.concatenate([[0], np.cumsum([len(body) + 3 for body in bodies])[:-1]]).astype(np.int64)
