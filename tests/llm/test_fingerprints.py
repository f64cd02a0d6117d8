"""Fingerprints tell texts apart and don't depend on where a text stands."""

import numpy as np

from tillroll.llm.fingerprints import Fingerprints
from tillroll.llm.minhash_dedup import shingles


def prints_of(data: bytes, starts, ends) -> list[int]:
    return Fingerprints(data).of(np.array(starts), np.array(ends)).tolist()


def test_equal_strings_have_equal_fingerprints_at_any_place():
    rnd = np.random.default_rng(3)
    data = bytes(rnd.integers(97, 99, 3000, dtype=np.uint8))
    for size in (1, 7, 10):
        starts = np.arange(len(data) - size + 1)
        found = prints_of(data, starts, starts + size)
        strings = [data[i:i + size] for i in starts]
        assert len(set(zip(strings, found))) == len(set(strings)) == len(set(found))


def test_regular_words_of_two_letters_differ():
    """Words that swap a and b by the parity of the bits of each position."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    assert prints_of((word + other).encode(), [0], [1024]) != prints_of((word + other).encode(), [1024], [2048])
    assert shingles(f"one {word} two three four", 5).tolist() != shingles(f"one {other} two three four", 5).tolist()


def test_sums_equal_exact_arithmetic():
    data = b"\xff\x00" * 40_000
    half = prints_of(data, [0, 40_000], [40_000, 80_000])
    assert half[0] == half[1] != prints_of(data, [1], [40_001])[0]
