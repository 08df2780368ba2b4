"""A log-frequency Bloom filter that stores approximate counts for large key sets in a few bits per key.

Each count is quantised to level 1 + floor(log(count)), and the key is inserted once per level up to that one.
A lookup probes successive levels until the first miss, so the level is never underestimated. See Talbot and
Osborne, "Smoothed Bloom filter language models" (2007). The filter is sharded so tasks can build it in parallel.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, lit, log, pmod, sequence, xxhash64

from tallyward.llm.batches import (
    GOLDEN_RATIO_64,
    byte_view,
    from_binary,
    mix64,
    find_run_starts,
    to_binary,
)
from tallyward.runtime.scratch import stage

REQUEST_SCHEMA = "block long, shard long, keys binary"

_WORDS_PER_SHARD = 1 << 16
_MIN_WORDS_PER_SHARD = 16
_KEYS_PER_TASK = 1 << 21
_EPSILON = 1e-9
_TWO_BIT_MASKS = np.array(
    [(1 << (pair >> 6)) | (1 << (pair & 63)) for pair in range(1 << 12)], np.uint64
)


@dataclass(frozen=True)
class BloomFilterLayout:
    """Maps keys to bit positions. A key's six bits for a level share a word, so a probe is one memory access."""

    shards: int
    words_per_shard: int
    base: float
    top_level: int

    @property
    def size_in_bytes(self) -> int:
        return 8 * self.shards * self.words_per_shard

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) % self.shards

    def fill_shard(self, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Insert the keys into an empty shard and return its 64-bit words."""
        words = np.zeros(self.words_per_shard, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *self._bits(keys, level))
        return words

    def levels(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level, or 0 if absent. `words` is the full filter or the shard all the keys map to."""
        is_full_filter = len(words) > self.words_per_shard
        offsets = (
            self.shard_of(keys) * self.words_per_shard
            if is_full_filter
            else np.zeros(len(keys), np.int64)
        )
        key_levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        for level in range(1, self.top_level + 1):
            word_indices, mask = self._bits(keys[active], level)
            active = active[words.take(offsets[active] + word_indices) & mask == mask]
            if not active.size:
                break
            key_levels[active] = level
        return key_levels

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric midpoint of each level's integer range."""
        bounds = np.ceil(self.base ** (np.arange(self.top_level + 1) - _EPSILON))
        return np.append(
            0.0, np.sqrt(bounds[:-1] * np.maximum(bounds[1:] - 1, bounds[:-1]))
        )[levels]

    def request(self, block_id: int, keys: np.ndarray) -> pa.RecordBatch:
        """Build a block's lookup requests for `LogFrequencyFilter.answer`, grouping its keys by shard."""
        keys = keys[self._by_shard(keys)]
        shards = self.shard_of(keys)
        starts = find_run_starts(shards)
        columns = [
            np.full(len(starts), block_id),
            shards[starts],
            to_binary(keys, np.append(starts, len(keys))),
        ]
        return pa.record_batch(columns, ["block", "shard", "keys"])

    def answered_levels(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode the responses to a `request` into levels, in the original key order."""
        levels = np.empty(len(keys), np.uint8)
        levels[self._by_shard(keys)] = from_binary(
            responses.sort_by("shard")["levels"], np.uint8
        )
        return levels

    def _by_shard(self, keys: np.ndarray) -> np.ndarray:
        return np.argsort(
            self.shard_of(keys).astype(np.min_scalar_type(self.shards)), kind="stable"
        )

    def _bits(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + np.uint64(level * int(GOLDEN_RATIO_64) % 2**64)).view(
            np.int64
        )
        mask = (
            _TWO_BIT_MASKS.take(hashes & 4095)
            | _TWO_BIT_MASKS.take(hashes >> 12 & 4095)
            | _TWO_BIT_MASKS.take(hashes >> 24 & 4095)
        )
        return (hashes >> 36 & (1 << 28) - 1) * self.words_per_shard >> 28, mask


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A distributed Bloom filter, stored as a layout and a DataFrame with the `words` of each `shard`."""

    layout: BloomFilterLayout
    table: DataFrame

    @classmethod
    def build(
        cls, counts_df: DataFrame, base: float = 1.5, bits_per_entry: int = 16
    ) -> "LogFrequencyFilter":
        """Build a filter from `key` and positive `count` columns. 16 bits per entry gives 0.4% false positives."""
        if base < 1.2:
            raise ValueError(
                "base must be at least 1.2, so that every level fits a byte."
            )
        level = floor(log(float(base), "count") + _EPSILON).cast("int") + 1
        entries_df = counts_df.select("key", level.alias("level"))
        num_entries, max_level = entries_df.agg(F.sum("level"), F.max("level")).first()
        num_words = (num_entries or 0) * bits_per_entry / 64
        num_partitions = int(
            counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_shards = math.ceil(
            max(num_words / _WORDS_PER_SHARD, math.sqrt(num_words), 1)
        )
        layout = BloomFilterLayout(
            num_shards,
            max(_MIN_WORDS_PER_SHARD, math.ceil(num_words / num_shards)),
            base,
            max_level or 0,
        )

        def build_shard(
            group_key: tuple[pa.Scalar, ...], entries: pa.Table
        ) -> pa.Table:
            words = layout.fill_shard(
                entries["key"].to_numpy().view(np.uint64), entries["level"].to_numpy()
            )
            return pa.table(
                {"shard": [group_key[0].as_py()], "words": [words.tobytes()]}
            )

        sharded_df = entries_df.withColumn(
            "shard", pmod("key", lit(num_shards))
        ).repartition(num_partitions, "shard")
        return cls(
            layout,
            stage(
                sharded_df.groupBy("shard").applyInArrow(
                    build_shard, "shard long, words binary"
                )
            ),
        )

    def words(self) -> np.ndarray:
        """Collect the full filter into driver memory. Check `layout.size_in_bytes` first."""
        words = np.zeros((self.layout.shards, self.layout.words_per_shard), np.uint64)
        for shard_id, shard_bytes in self.table.toLocalIterator(
            prefetchPartitions=True
        ):
            words[shard_id] = np.frombuffer(shard_bytes, np.uint64)
        return words.ravel()

    def answer(self, requests_df: DataFrame, expected_keys: int) -> DataFrame:
        """Probe a filter of any size by shuffling the keys to their shards.

        Each request has a `block` ID, a `shard` and its packed `keys`; each response has `levels` instead of `keys`.
        """
        layout = self.layout
        num_salts = expected_keys // (self.layout.shards * _KEYS_PER_TASK) + 1

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            # An empty shard has no row and is treated as all zeros.
            words = np.resize(
                from_binary(shard["words"], np.uint64), layout.words_per_shard
            )
            key_bytes, offsets = byte_view(requests["keys"].combine_chunks())
            levels = to_binary(
                layout.levels(words, key_bytes.view(np.uint64)), offsets // 8
            )
            return pa.table(
                {
                    "block": requests["block"],
                    "shard": requests["shard"],
                    "levels": levels,
                }
            )

        grouped_requests = requests_df.withColumn(
            "group", pmod(xxhash64("block"), lit(num_salts))
        ).groupBy("shard", "group")
        replicated_df = self.table.withColumn(
            "group", explode(sequence(lit(0).cast("long"), lit(num_salts - 1)))
        )
        cogrouped = grouped_requests.cogroup(replicated_df.groupBy("shard", "group"))
        return cogrouped.applyInArrow(
            probe_shard, "block long, shard long, levels binary"
        )
