"""Tokenise text columns, caching token IDs so that each distinct word is encoded only once."""

import os
import string
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.kernels.arrays import lengths_to_offsets, from_binary, to_binary

SLICE_BYTES = 2 * 2**20
CACHE_BYTES = 48 * 2**20

_CALL_FRAGMENTS = 512
_OTHER, _LETTER, _MARK, _BLANK, _NEWLINE = range(5)
_PROBE_PARTS = (
    "the",
    "Ré",
    "42",
    " ",
    "\n",
    ".",
    ")",
    "'s",
    "\N{COMBINING ACUTE ACCENT}",
)


class TextEncoder:
    """Produces the same token IDs as tokenising whole texts without special tokens, but several times faster.

    Texts are split into fragments at word boundaries shared by common pre-tokenizers, and each fragment's token IDs
    are stored in a bounded cache. If splitting changes how a probe text is pre-tokenised or encoded, for example
    because the tokenizer adds a leading space, the encoder falls back to tokenising whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._known = self._known_ids = pa.array([], pa.binary())

        added = tokenizer.get_added_tokens_decoder().values()
        reserved = {char for token in added for char in token.content}
        self._kinds = np.full(256, _OTHER, np.uint8)
        self._kinds[list((string.ascii_letters + string.digits).encode())] = _LETTER
        self._kinds[
            [ord(char) for char in string.punctuation if char not in reserved]
        ] = _MARK
        self._kinds[[ord(" "), ord("\n")]] = _BLANK, _NEWLINE
        needs_context = reserved & {" ", "\n"} or any(
            tok.lstrip or tok.rstrip or tok.single_word for tok in added
        )
        self.cuts_texts = not needs_context and self._survives_cutting()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` appended to each text, and the per-text offsets."""
        data, offsets = from_binary(texts)
        split_points = (
            self._cuts(data, offsets) if self.cuts_texts else np.unique(offsets)
        )
        fragments = to_binary(data, split_points).dictionary_encode()
        ids, fragment_offsets = from_binary(
            self._look_up(fragments.dictionary).take(fragments.indices), np.uint32
        )
        id_offsets = fragment_offsets[np.searchsorted(split_points, offsets)]
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find splits between a letter and punctuation, between either and whitespace, and after a single newline."""
        classes = np.frombuffer(bytearray(data).translate(self._kinds), np.uint8)
        # Two-byte Latin, Greek and Cyrillic characters are never whitespace; À to ÿ are letters except × and ÷.
        two_byte_starts = np.flatnonzero((data >= 0xC3) & (data <= 0xD3))
        visible = (classes == _LETTER) | (classes == _MARK)
        visible[two_byte_starts] = visible[two_byte_starts + 1] = True
        classes[
            two_byte_starts[
                (data[two_byte_starts] == 0xC3)
                & (data[two_byte_starts + 1] | 0x20 != 0xB7)
            ]
            + 1
        ] = _LETTER

        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = visible[:-1] & (classes[1:] >= _BLANK) | (
            classes[:-1] == _LETTER
        ) & (classes[1:] == _MARK)
        is_split[2:-1] |= visible[:-2] & (classes[1:-1] == _NEWLINE) & visible[2:]
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return token IDs for distinct fragments. A full cache evicts its newer half, where fragments are rarer."""
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        hits = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[start : start + _CALL_FRAGMENTS]
            for start in range(0, len(misses), _CALL_FRAGMENTS)
        )
        cached_ids = pa.concat_arrays([self._known_ids, *map(self._tokenize, batches)])
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, misses]),
            cached_ids,
        )
        return cached_ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_binary(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _survives_cutting(self) -> bool:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return False

        def get_words_and_ids(fragments: pa.Array) -> tuple:
            texts = map(
                normalizer.normalize_str if normalizer else str,
                fragments.cast(pa.string()).to_pylist(),
            )
            words = [
                word
                for text in texts
                for word, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
            return words, b"".join(self._tokenize(fragments).to_pylist())

        probe = pa.array(
            ["".join(chain.from_iterable(product(_PROBE_PARTS, repeat=3)))]
        )
        data, offsets = from_binary(probe)
        return get_words_and_ids(probe) == get_words_and_ids(
            to_binary(data, self._cuts(data, offsets))
        )
