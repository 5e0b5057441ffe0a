"""A Bloom filter in plain SQL, to set rows aside before their texts are hashed or shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from staymart.functions import named_exprs
from staymart.sources.storage import checkpoint

# The broadcast has at most this many rows of two longs.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
# With this many keys to a word, over nine in ten other keys pass.
_KEYS_PER_SATURATED_WORD = 64
# Four fields of a key's hash each choose one bit of its word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class BloomFilter:
    """A summary of a set of keys that never misses one of them and lets about 1% of other keys through.

    Its size is capped. Beyond eight million keys it lets more others through, which costs time only. Once it
    would stop hardly any, it isn't built at all, and nothing is scanned for rows that it might clear.
    """

    def __init__(self, keys: DataFrame, most_words: int = MAX_FILTER_WORDS):
        keys = checkpoint(keys)
        n_keys = keys.count()
        words = min(n_keys // _KEYS_PER_WORD + 1, most_words)
        self._is_full = n_keys > words * _KEYS_PER_SATURATED_WORD
        # Equal numbers of different types hash differently.
        hashed = f"xxhash64({', '.join(f'try_cast({name} AS {kind})' for name, kind in keys.dtypes)})"
        self._word = f"pmod({hashed}, {words})"
        self._bits = " | ".join(
            f"shiftleft(1L, int(shiftright({hashed}, {field}) & 63))"
            for field in _HASH_BIT_OFFSETS
        )
        self._words = keys.groupBy(*named_exprs(_word=self._word)).agg(
            *named_exprs(_set=f"bit_or({self._bits})")
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the column ``name``: whether the row's key may be in the set."""
        if self._is_full:
            return rows.withColumn(name, lit(True))
        probed = rows.join(
            broadcast(self._words), expr(f"{self._word} = _word"), "left"
        )
        return probed.withColumn(
            name, expr(f"(({self._bits}) & ~coalesce(_set, 0L)) = 0")
        ).drop("_word", "_set")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be in the set, and those whose key certainly isn't."""
        marked = self.mark(rows, "_passes")
        return marked.filter("_passes").drop("_passes"), marked.filter(
            "NOT _passes"
        ).drop("_passes")
