"""Tests that fragment-based encoding produces the same token ids as tokenizing the full text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm import encoding
from staymart.llm.encoding import Encoder
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, tokenizer, tokenizer_path

# Whitespace variants, plus strings the byte-level pre-tokenizer handles specially next to whitespace.
_EDGE_CASE_STRINGS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u1680\u180e\u2000\u2009\u2028\u2029\u202f\u205f\u3000",
    *"aZé語Àā1,.'_\x00\x7f",
    *["  ", " ", "\n", "'s", "'ll", "word", "<|endoftext|>", "\U0001f600"],
]


def encode(encoder: Encoder, texts: list[bytes]) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    return [
        ids.tolist()
        for encoded in encoder.encode([batch])
        for ids in np.split(encoded.ids, encoded.offsets[1:-1])
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(_EDGE_CASE_STRINGS, k=rng.randint(0, 12)))
        for _ in range(5000)
    ]
    texts += [text or "" for _, text in EDGE_CASE_DOCS]
    expected = [
        [*encoded.ids, 7]
        for encoded in tokenizer(name).encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        encode(Encoder(7, tokenizer_path(name)), [text.encode() for text in texts])
        == expected
    )


def test_cache_reset_does_not_change_token_ids(monkeypatch):
    texts = [generate_text(seed, 300).encode() for seed in range(3)] * 1000
    expected = encode(Encoder(0), texts[:3]) * 1000
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 0)
    assert encode(Encoder(0), texts) == expected


def test_special_tokens_can_be_plain_text_and_invalid_utf8_is_replaced():
    assert encode(Encoder(0), [b"<|endoftext|>"]) == [[50256, 0]]
    assert 50256 not in encode(Encoder(0, plain_specials=True), [b"<|endoftext|>"])[0]
    assert encode(Encoder(0), [b"a \xff b"]) == encode(
        Encoder(0), ["a \ufffd b".encode()]
    )


def test_dtype_defaults_to_smallest_that_fits_vocabulary_and_end_id():
    assert [Encoder(0).dtype, Encoder(70_000).dtype, Encoder(0, id_bytes=4).dtype] == [
        "<u2",
        "<u4",
        "<u4",
    ]
