"""Encode texts as token IDs using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from staymart.llm.arrays import (
    to_binary_array,
    run_start_mask,
    rebatch_by_bytes,
    flatten_binary,
    lengths_to_offsets,
    slice_by_weight,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_CHUNK_BYTES = 4 << 20
# Each task clears its fragment cache once the cached fragments exceed this size.
_CACHE_BYTES = 16 << 20
# Target bytes per string (the size at which the tokenizer is fastest) and per tokenizer call.
_STRING_BYTES, _CALL_BYTES = 1 << 9, 1 << 16
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class EncodedBatch(NamedTuple):
    """A batch of encoded documents. The token IDs of document ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Encodes whole texts without adding special tokens, then appends ``end_id`` to each.

    ``path`` is read on the driver and defaults to a file in the directory set by the ``TOKENIZER_DIR`` environment
    variable. Token IDs are little-endian unsigned integers of ``id_bytes`` bytes; the default is 2 if all IDs fit,
    otherwise 4. With ``plain_specials``, special token strings in the input are encoded as ordinary text. Invalid
    UTF-8 bytes are decoded as the replacement character.
    """

    def __init__(
        self,
        end_id: int,
        path: str | None = None,
        id_bytes: int | None = None,
        plain_specials: bool = False,
    ):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        added_ids = [token["id"] for token in config["added_tokens"]]
        max_id = max(len(config["model"]["vocab"]) - 1, end_id, *added_ids)
        self.end_id = end_id
        self.dtype = np.dtype(f"<u{id_bytes or (2 if max_id < 1 << 16 else 4)}")
        self._plain_specials = plain_specials
        self._method = (
            _FragmentEncoder if _is_plain_byte_level(config) else _WholeTextEncoder
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode a task's batches of ``doc_id`` and binary ``text``, a few megabytes at a time."""
        encoder = self._method(self._load(), self.dtype)
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            ids, offsets = encoder.encode(_decode_utf8(batch["text"]))
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield EncodedBatch(
                batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
            )

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer


class _WholeTextEncoder:
    """Passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer, self._dtype = tokenizer, dtype

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        id_chunks = [np.empty(0, self._dtype)]
        lengths = []
        for batch_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _CALL_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain(*ids), self._dtype))
            lengths += map(len, ids)
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)


class _FragmentEncoder(_WholeTextEncoder):
    """Splits texts at word ends, which byte-level BPE never merges across, and caches each fragment's token IDs."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__(tokenizer, dtype)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known_ids = pa.array([], pa.binary())
        data, offsets = flatten_binary(texts)
        fragment_offsets = self._cuts(texts, data, offsets)
        n_cached = len(self._known)
        # Put cached fragments first so that their dictionary indices stay stable.
        dict_encoded = pa.concat_arrays(
            [self._known, to_binary_array(data, fragment_offsets)]
        ).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(self._known[n_cached:])]
        )
        packed_ids, byte_offsets = flatten_binary(
            self._known_ids.take(dict_encoded.indices[n_cached:])
        )
        return (
            packed_ids.view(self._dtype),
            byte_offsets[np.searchsorted(fragment_offsets, offsets)]
            // self._dtype.itemsize,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets at which the texts can be split without changing their token IDs."""
        is_boundary = _whitespace_start_mask(data)
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for token in self._added_tokens:
            for text_idx in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's packed token IDs. Words are concatenated for encoding, then split by byte length."""
        data, offsets = flatten_binary(fragments)
        is_string_boundary = ~_whitespace_start_mask(data)[offsets] | run_start_mask(
            offsets // _STRING_BYTES
        )
        ids, _ = super().encode(
            to_binary_array(data, offsets[is_string_boundary]).cast(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _whitespace_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets ``0..len(data)`` marking spaces and newlines known not to follow other whitespace."""
    mask = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    second_prev_byte = data[positions - 2]
    prev_byte = data[positions - 1]
    mask[positions] = (prev_byte > ord(" ")) & ~(
        (prev_byte >= 0x80) & np.isin(second_prev_byte, _UNICODE_SPACE_BYTES)
    )
    return mask


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits on word boundaries and each token character represents exactly one byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported_options += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            not re.fullmatch("[!-~]+", token["content"]),
        ]
    splits_at_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_all_bytes = all(
        byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet()
    )
    return splits_at_words and has_all_bytes and not any(unsupported_options)
