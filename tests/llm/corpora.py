"""Synthetic test documents and pure-Python helpers shared by the brute-force reference implementations."""

from __future__ import annotations

import os
import random
import re
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

Doc = tuple[int | None, str | None]

# Column names the operators use internally, plus variants of their two input column names.
COLLIDING_COLUMN_NAMES = [
    "row",
    "length",
    "prefix",
    "digest",
    "_slot",
    "_word",
    "score",
    "shard",
    "kept",
    "c0",
    "a.b",
    "TEXT",
]
_SYLLABLES = (
    "an ble ción der ea für ing ko lu mi né or pa que ri sta tho ul ve wh".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, determined by the seed."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(
            word
            + (
                "."
                if i == n_words - 1
                else rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
            )
        )
    return "".join(words)


LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "Ünï ÇODE\u00a0 é\u3000 \U0001f600 a\x00b  tab\tend \r\n"),
    (6, generate_text(2, 80)),
    (6, generate_text(2, 80)),
    (7, generate_text(3, 40)),
    (7, generate_text(4, 40)),
    (None, generate_text(2, 80)),
    (None, generate_text(5, 30)),
    (None, None),
    (-8, generate_text(3, 40)),
    (2**40, LONG_TEXT),
    (9, "before <|endoftext|> after, it's 12,5%"),
]


def write_tables(folder: Path, docs: list[Doc], **extra_tables: pa.Table) -> str:
    """Write ``documents`` and any extra tables as Parquet files and return the folder path."""
    documents = table("doc_id:int64 text:string", docs)
    for name, arrow_table in {"documents": documents, **extra_tables}.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def table(columns: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from space-separated ``name:type`` pairs and row tuples."""
    schema = pa.schema([tuple(column.split(":")) for column in columns.split()])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def ids_of(text: str | None, end_id: int) -> list[int]:
    """Tokenize the full text in a single call and append ``end_id``."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
