"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import split_words


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words produces a single
    shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    dictionary_hashes = map(
        xxhash.xxh3_64_intdigest, words.dictionary.cast(pa.large_binary()).to_pylist()
    )
    hashes = np.fromiter(dictionary_hashes, np.uint64)[words.indices.to_numpy()]
    shingles = _windows(hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            yield _windows(hashes[start:end], max(1, end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]


def _windows(hashes: np.ndarray, width: int) -> np.ndarray:
    window_hashes = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for shift in range(width):
        window_hashes += hashes[shift : shift + len(window_hashes)]
        window_hashes *= np.uint64(0xFF51AFD7ED558CCD)
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes.view(np.int64)
