"""Convert texts to token ids, with a cache so that each distinct word is encoded only once."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.batches import counts_to_offsets, slice_by_weight, split_words

_PROBE_TEXT = " It's  12 o'clock,\tisn't it?\r\n\nÉté: (a+b)\x0b...\x0cend "
_CHARS_PER_BATCH = 2**16


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """Encodes texts with the tokenizer in the JSON `definition`, without adding special tokens.

    If the tokenizer ignores whitespace and case, and encodes words and punctuation separately, the ids of up to
    `max_words` words are cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, max_words: int = 2_000_000):
        # Each task has a single core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)
        self._goes_by_word = self._by_word(pa.array([_PROBE_TEXT])) == self._encode(
            pa.array([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        encoded = self._by_word(texts) if self._goes_by_word else self._encode(texts)
        return np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy())[1:-1]

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_words(texts)
        parts = _split_trailing_punctuation(
            words.dictionary.cast(pa.string())
        ).dictionary_encode()
        ids_by_word = _concat_list_groups(
            self._look_up(parts.dictionary).take(parts.indices), slice(None, None, 2)
        )
        return _concat_list_groups(ids_by_word.take(words.indices), text_offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table from the input words and probe it with the much larger cache, to keep the table small.
        input_positions = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_positions.drop_null().to_numpy()] = pc.indices_nonzero(
            input_positions.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        if (
            len(self._words) < self._max_words
            and self._words.nbytes < 32 * self._max_words
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids, counts = [np.empty(0, self.id_type)], []
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _CHARS_PER_BATCH
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            counts += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.id_type))
        return pa.ListArray.from_arrays(counts_to_offsets(counts), np.concatenate(ids))


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its ASCII-lowercased stem and its trailing punctuation.

    If the stem is not alphabetic, the parts are the unchanged word and an empty string.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    sizes = pc.binary_length(words).to_numpy()
    stem_sizes = pc.binary_length(stems).to_numpy()
    split_points = np.where(pc.utf8_is_alpha(stems), stem_sizes, sizes)
    offsets = counts_to_offsets(
        np.column_stack([split_points, sizes - split_points]).ravel()
    ).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)


def _concat_list_groups(
    lists: pa.ListArray, boundaries: np.ndarray | slice
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `boundaries`."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[boundaries], lists.values)
