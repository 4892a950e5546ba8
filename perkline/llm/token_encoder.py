"""A caching wrapper for a ``tokenizers`` tokenizer that avoids re-encoding repeated words."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from perkline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)

# Maximum number of cached pieces. On overflow, the newer half is evicted, since common words are cached early.
MAX_REMEMBERED = 1_000_000

_PIECES_PER_CALL = 500


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


# Lookup table of byte pairs that the byte-level pre-tokenizer always splits, regardless of context:
# a letter followed by a digit or punctuation, or any of these followed by whitespace.
_LETTER = _build_byte_mask(string.ascii_letters)
_SIGN = _build_byte_mask(string.digits + string.punctuation)
_IS_SPLIT_BOUNDARY = (
    np.outer(_LETTER, _SIGN)
    | np.outer(_LETTER | _SIGN, _build_byte_mask(string.whitespace))
).ravel()


class TokenEncoder:
    """An encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at those boundaries
    and the pieces are looked up in a cache. Other tokenizers, and texts that contain a special token,
    bypass the cache. Truncation and padding are always disabled.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        settings = json.loads(tokenizer_json)
        self._by_pieces = _splits_like_byte_level(settings)
        self._special = [token["content"] for token in settings["added_tokens"]]
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Texts must not be null."""
        bypass_cache = np.full(len(texts), not self._by_pieces)
        for token in self._special:
            bypass_cache |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        if not bypass_cache.any():
            return self._encode_by_pieces(texts)
        encoded = [
            self._encode_by_pieces(texts.filter(~bypass_cache)),
            self._encode_whole(texts.filter(bypass_cache)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(bypass_cache, kind="stable"))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by id. Byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _ask(self, text: str | tuple[str, ...]) -> list[int]:
        is_pretokenized = not isinstance(text, str)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )[0].ids

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ask, texts.to_pylist()), self._ids.type)

    def _encode_by_pieces(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        if not len(data):
            return pa.array([[]] * len(texts), self._ids.type)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPLIT_BOUNDARY[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        # A space always attaches to the following word.
        is_boundary[:-2] |= (
            (data[:-1] == ord(" ")) & (data[1:] > ord(" ")) & (data[1:] <= ord("~"))
        )
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_lists(
            self._look_up(to_binary_array(data, piece_offsets))
        )
        return to_list_array(ids, id_offsets[np.searchsorted(piece_offsets, offsets)])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if len(self._pieces) > MAX_REMEMBERED:
            self._pieces, self._ids = (
                self._pieces[: MAX_REMEMBERED // 2],
                self._ids[: MAX_REMEMBERED // 2],
            )
        dict_array = pieces.dictionary_encode()
        matches = pc.index_in(self._pieces, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._learn(dict_array.dictionary.take(cache_misses))
        return self._ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _learn(self, pieces: pa.Array) -> None:
        batches = batched(pieces.cast(pa.string()).to_pylist(), _PIECES_PER_CALL)
        ids = np.fromiter(chain.from_iterable(map(self._ask, batches)), np.int32)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(pieces)[1]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, to_list_array(ids, id_offsets)])


def _splits_like_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
