"""Compute corpus-wide counts for every n-gram of every document without shuffling one row per n-gram.

Documents are partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and sends the distinct
ones, as packed requests, to the shards that own them. Each shard sums the counts and responds with only the totals,
in request order. The responses are then cogrouped with the block's documents.

A block emits each key once regardless of its frequency, so there are no hot shards. Block assignment depends only on
row content, so a retried task sends the same requests in the same order. If a row has enough duplicates to overflow
its block, they are spread across overflow blocks by copy number.

With millions of shards, a block would have less than one key per shard. Fan-out is therefore capped at a few thousand
shards per task: in a large corpus, keys are routed to their shard in several stages and re-aggregated at each one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.llm import arrays, texts
from caseload.llm.piles import explode_copies
from caseload.scratch import spill

BLOCK_BYTES = 4 * 2**20
SHARD_KEYS = 2 * 2**20
FAN_OUT_BITS = 12
_GROUPS_PER_TASK = 16
_ROW_BYTES = "octet_length(text) + 16L"
# A few more bits than are needed to index the keys of one block.
_PREFIX_BITS = 22
# Blocks may shrink by up to this factor to use idle cores. Anything smaller is not worth the task overhead.
_SMALLEST_SHARE = 16
# In both schemas, ``block`` is the requester ID: a block in the first stage, a shard in later stages.
_REQUEST_SCHEMA = (
    "space long, shard long, block long, gaps binary, tails binary, counts binary"
)
_RESPONSE_SCHEMA = "space long, shard long, block long, totals binary"


class BlockKeys(NamedTuple):
    """The 64-bit hashes that a block requests totals for, and a mask of those that contribute to the totals."""

    hashes: np.ndarray
    counted: np.ndarray | bool = True


class KeySpace(NamedTuple):
    """Bit layout for one kind of key: counted by its leading ``bits``, sharded by its leading ``shard_bits``."""

    shard_bits: int
    bits: int

    @staticmethod
    def sized(keys: float, spare_bits: int) -> KeySpace:
        """Size a space for the given key count, with a per-key collision probability of about ``2 ** -spare_bits``."""
        shard_bits = ceil(log2(max(keys / SHARD_KEYS, 1)))
        return KeySpace(
            shard_bits, min(ceil(log2(max(keys, SHARD_KEYS))) + spare_bits, 63)
        )

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate each hash to the leading bits used for counting."""
        return hashes >> 64 - self.bits


class BlockTotals(NamedTuple):
    """The corpus-wide totals returned to one block."""

    spaces: Sequence[KeySpace]
    answers: pa.Table

    def lookup(self, space: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's total and dense group ID. ``hashes`` must be exactly those the block requested."""
        first_idx, group_ids = arrays.group(self.spaces[space].fingerprints(hashes))
        responses = self.answers.filter(pc.equal(self.answers["space"], space)).sort_by(
            "shard"
        )
        totals, _ = arrays.from_varints(responses["totals"])
        if len(totals) != len(first_idx):
            raise RuntimeError("The documents changed while the job was reading them")
        return totals.view(np.int64)[group_ids], group_ids


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into ``count`` blocks. ``rows`` has block, doc_id, row_key, text and any extra columns."""

    rows: DataFrame
    count: int
    text_bytes: int

    @staticmethod
    def deal(
        docs: DataFrame, *extra_cols: Column, block_bytes: int = BLOCK_BYTES
    ) -> DocumentBlocks:
        """Measure the texts and partition them into blocks. They are shuffled once per query, even when reused."""
        rows = docs.select(
            texts.doc_id(), texts.row_key(), texts.text_bytes(), *extra_cols
        )
        sizes = rows.groupBy("row_key").agg(
            F.expr(f"sum({_ROW_BYTES}) AS bytes"),
            F.expr(f"sum({_ROW_BYTES}) - max({_ROW_BYTES}) AS repeated"),
        )
        is_skewed = F.col("repeated") > block_bytes
        total_bytes, overflow_bytes = (
            n or 0
            for n in sizes.agg(
                F.sum("bytes"), F.sum(F.when(is_skewed, F.col("repeated")))
            ).first()
        )
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            ceil((total_bytes - overflow_bytes) / block_bytes),
            min(num_cores, _SMALLEST_SHARE * total_bytes // block_bytes),
            1,
        )
        # Range-partition by row key so that the relative order of rows does not depend on the number of blocks.
        block = F.shiftright((F.shiftright("row_key", 32) + 2**31) * num_blocks, 32)
        num_overflow_blocks = ceil(overflow_bytes / block_bytes)
        columns = rows.columns
        if num_overflow_blocks:
            # The first copy keeps its position in that order; the others go to overflow blocks at the end.
            rows = _number_duplicate_rows(
                rows,
                sizes.filter(is_skewed).select("row_key"),
                num_overflow_blocks,
                block_bytes,
            )
            salted_key = F.pmod("row_key", F.lit(num_overflow_blocks)) + F.col("copy")
            block = F.when(F.col("copy") == 0, block).otherwise(
                num_blocks + salted_key % num_overflow_blocks
            )
        return DocumentBlocks(
            rows.select(block.alias("block"), *columns),
            num_blocks + num_overflow_blocks,
            total_bytes,
        )

    def meet(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``messages`` on ``block`` and apply ``func(block, messages)`` to each group."""

        def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(_sort_block(block), block_messages)

        blocks, messages = (
            distribute_groups(rows, self.count, "block")
            for rows in (self.rows, messages)
        )
        return blocks.cogroup(messages).applyInArrow(process_block, schema)

    def with_totals(
        self,
        spaces: Sequence[KeySpace],
        extract_keys: Callable[[pa.Table], Iterable[BlockKeys]],
        func: Callable[[pa.Table, BlockTotals], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count ``extract_keys(block)`` (one key set per space) over all blocks, then apply ``func(block, totals)``."""
        stage = _RoutingStage(spaces)

        def build_requests(block: pa.Table) -> pa.Table:
            block_id = block["block"][0].as_py()
            key_sets = enumerate(extract_keys(_sort_block(block)))
            return pa.concat_tables(
                stage.questions(block_id, i, *_count_fingerprints(spaces[i], keys))
                for i, keys in key_sets
            )

        responses = stage.answer(
            distribute_groups(self.rows, self.count, "block").applyInArrow(
                build_requests, _REQUEST_SCHEMA
            )
        )
        return self.meet(
            responses,
            lambda block, block_responses: func(
                block, BlockTotals(spaces, block_responses)
            ),
            schema,
        )


def distribute_groups(rows: DataFrame, num_groups: int, key: str) -> GroupedData:
    """Group by ``key``, a dense ID of evenly sized groups, assigning a few groups to each task round-robin."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_groups, shuffle_partitions), ceil(num_groups / _GROUPS_PER_TASK)
    )
    return (
        rows.withColumn("task", (F.col(key) % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", key)
    )


def _number_duplicate_rows(
    rows: DataFrame, skewed_keys: DataFrame, num_blocks: int, block_bytes: int
) -> DataFrame:
    """Add a ``copy`` number to the rows matching ``skewed_keys``, which fill ``num_blocks`` blocks. Others get 0."""
    skewed_keys = spill(skewed_keys, "piled")
    duplicate_groups = join_lookup(rows, skewed_keys, "row_key").groupBy(
        F.struct(*rows.drop("text").columns).alias("pile")
    )
    deduplicated = spill(
        duplicate_groups.agg(F.count("*").alias("copies"), F.max("text").alias("text")),
        "piles",
    )
    chunk_size = F.expr(
        f"greatest({_GROUPS_PER_TASK * block_bytes} DIV ({_ROW_BYTES}), 1) AS at_once"
    )
    num_tasks = ceil(num_blocks / _GROUPS_PER_TASK)
    copies = explode_copies(
        deduplicated.select("pile", "copies", chunk_size),
        "pile",
        F.col("at_once"),
        num_tasks,
    )
    copies = join_lookup(copies, deduplicated.drop("copies"), "pile").select(
        "pile.*", "text", "copy"
    )
    return (
        join_lookup(rows, skewed_keys, "row_key", "left_anti")
        .withColumn("copy", F.lit(0))
        .unionByName(copies)
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort by doc_id (nulls last) and row_key, so the result does not depend on shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


def _count_fingerprints(
    space: KeySpace, keys: BlockKeys
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct fingerprints and the number of counted occurrences of each."""
    packed = np.sort(space.fingerprints(keys.hashes) << 1 | keys.counted)
    starts, lengths = arrays.find_runs(packed >> 1)
    return packed[starts] >> 1, arrays.sum_segments(
        packed & 1, arrays.lengths_to_offsets(lengths), np.uint64
    )


class _RoutingStage(NamedTuple):
    """A stage in routing keys to shards. Each takes more shard bits from the key and the rest from the requester ID."""

    spaces: Sequence[KeySpace]
    number: int = 1

    @property
    def count(self) -> int:
        return max(
            ceil(max(space.shard_bits for space in self.spaces) / FAN_OUT_BITS), 1
        )

    def first_shard(self, space_idx: int) -> int:
        return sum(2**space.shard_bits for space in self.spaces[:space_idx])

    def questions(
        self, requester_id: int, space_idx: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Encode the sorted keys of one space and their counts as one request row per shard."""
        space = self.spaces[space_idx]
        resolved_bits = ceil(space.shard_bits * self.number / self.count)
        shards_per_range = 2 ** (space.shard_bits - resolved_bits)
        shards = (keys >> space.bits - resolved_bits).view(
            np.int64
        ) * shards_per_range + requester_id % shards_per_range
        starts, lengths = arrays.find_runs(shards)
        # Delta-encode the sorted key prefixes, since their deltas are small. Suffixes are random and are sent as is.
        suffix_bytes = max(space.bits - _PREFIX_BITS, 0) // 8
        prefixes = keys >> 8 * suffix_bytes
        suffixes = keys.view(np.uint8).reshape(-1, 8)[:, :suffix_bytes]
        deltas = np.diff(prefixes, prepend=np.uint64(0))
        deltas[starts] = prefixes[starts]
        offsets = arrays.lengths_to_offsets(lengths)
        return arrays.to_table(
            space=space_idx,
            shard=self.first_shard(space_idx) + shards[starts],
            block=requester_id,
            gaps=arrays.to_varints(deltas, offsets),
            tails=arrays.to_binary(suffixes.ravel(), offsets * suffix_bytes),
            counts=arrays.to_varints(counts, offsets),
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the totals for every request in this stage."""
        num_shards = self.first_shard(len(self.spaces))
        next_stage = _RoutingStage(self.spaces, self.number + 1)
        shards = distribute_groups(requests, num_shards, "shard")

        def sum_counts(shard_requests: pa.Table) -> pa.Table:
            merged = _MergedRequests.of(shard_requests)
            return merged.answers(merged.counts)

        def forward_requests(shard_requests: pa.Table) -> pa.Table:
            merged = _MergedRequests.of(shard_requests)
            return next_stage.questions(
                shard_requests["shard"][0].as_py(),
                shard_requests["space"][0].as_py(),
                merged.keys,
                merged.counts,
            )

        def relay_responses(
            shard_requests: pa.Table, shard_responses: pa.Table
        ) -> pa.Table:
            return _MergedRequests.of(shard_requests).answers(
                arrays.from_varints(shard_responses.sort_by("shard")["totals"])[0]
            )

        if self.number == self.count:
            return shards.applyInArrow(sum_counts, _RESPONSE_SCHEMA)
        responses = next_stage.answer(
            shards.applyInArrow(forward_requests, _REQUEST_SCHEMA)
        )
        return shards.cogroup(
            distribute_groups(responses, num_shards, "block")
        ).applyInArrow(relay_responses, _RESPONSE_SCHEMA)


class _MergedRequests(NamedTuple):
    """One shard's requests: the distinct keys with summed counts, and each requested key's index into them."""

    asked: pa.Table
    keys: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(requests: pa.Table) -> _MergedRequests:
        deltas, offsets = arrays.from_varints(requests["gaps"])
        # Subtract the previous request's last prefix so that a single cumulative sum decodes all prefixes.
        deltas[offsets[1:-1]] -= arrays.sum_segments(deltas, offsets, np.uint64)[:-1]
        suffixes = arrays.from_binary(requests["tails"])[0].reshape(len(deltas), -1)
        keys = np.cumsum(deltas) << 8 * suffixes.shape[1]
        keys.view(np.uint8).reshape(-1, 8)[:, : suffixes.shape[1]] = suffixes
        first_idx, group_ids = arrays.group(keys)
        counts = np.zeros(len(first_idx), np.uint64)
        np.add.at(counts, group_ids, arrays.from_varints(requests["counts"])[0])
        return _MergedRequests(requests, keys[first_idx], counts, group_ids, offsets)

    def answers(self, totals: np.ndarray) -> pa.Table:
        packed = arrays.to_varints(totals[self.numbers], self.offsets)
        return self.asked.select(["space", "shard", "block"]).append_column(
            "totals", packed
        )
