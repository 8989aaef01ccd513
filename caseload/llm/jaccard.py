"""Exact, size-aware Jaccard similarity self-join on shingle sets, based on Deng, Tao and Li (2018).

1. Compute each shingle's document frequency and sort each set by ascending frequency. Prune sets that have too few
   shared shingles to reach the threshold, and deduplicate identical sets.
2. Partition the sets into bounded-size tiles by minimum shingle hash, so near-duplicates usually share a tile.
3. Generate candidates by prefix filtering: similar sets share one shingle in a short prefix, and ``c`` shingles in
   a slightly longer one. Large ("heavy") sets scan the posting lists of their prefix shingles. Small ("light") sets
   enumerate their prefix's ``c``-subsets, which are more selective. The size boundary minimises the measured cost.
4. Index tiles rather than individual sets, and run one exact comparison per pair of tiles sharing a posting list.
   The output is a spanning forest; the full list of similar pairs is never materialised.

Posting lists are never truncated and groups are never collected. A large cluster of distinct near-duplicates spans
many tiles that are all candidates for each other, so a tile in long posting lists is first compared only with their
fullest tile. Each resulting connected component (a "family") is repartitioned into its own tiles. Its sets are not
compared with each other again, because additional links between them cannot change any group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.llm import arrays, texts, verdicts
from caseload.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    BlockKeys,
    KeySpace,
    BlockTotals,
)
from caseload.llm.transfers import small_transfers
from caseload.operators.graphs import connected_components
from caseload.scratch import spill, temporary_spills

_BYTES_PER_WORD = 6
# Hash collisions only overestimate a shingle's frequency, so they cannot cause missed links.
_SPARE_BITS = 6
# Sets above this size are always treated as heavy, which bounds the size of the cost table.
_MAX_BOUNDARY = 1024
# Minimum weight of a set, which bounds the number of sets per tile.
_MIN_WEIGHT = 512
_BATCH_WEIGHT = 2**20
_COLUMN_BATCH_SIZE = 2048
_SET_ID_TYPE = "decimal(38, 0)"
_SET_FIELDS = ("set_id", "size", "n_shared", "least", "copies", "place", "shared")

MaterializeFn = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Only ``shingle_words`` (words per shingle) and ``min_percent`` affect the result. The rest tune performance.
    """

    shingle_words: int = 5
    min_percent: int = 80
    subset_size: int = 2
    # Maximum size of a light set. Chosen by the cost model by default.
    boundary: int | None = None
    tile_shingles: int = 2**18
    # Posting lists with more tiles than this are checked for families and split across tasks.
    list_tiles: int = 64
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent <= 100
            and self.shingle_words > 0
            and self.subset_size > 1
        ):
            raise ValueError(
                "The percentage must be from 1 to 100, with shingles of words and subsets of two or more"
            )

    def min_overlap(self, size):
        """Return the minimum number of shingles a set of this size must share to reach the threshold."""
        return -(-size * self.min_percent // 100)

    @property
    def smallest_light(self) -> int:
        """Minimum light set size. Smaller sets can match without sharing a full subset, so they scan posting lists."""
        return (self.subset_size - 1) * 100 // self.min_percent + 1


def find_near_duplicate_groups(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Assign each input row to a near-duplicate group and return the materialised result.

    The output columns are doc_id, row_key, n_shingles, component_id, component_size and is_first.

    Shingles are distinct, ASCII-lowercased word n-grams stored as 64-bit hashes; a text shorter than n words yields
    one shingle. component_id is the minimum doc_id in the connected component, and is_first flags the group's first
    row by doc_id, then row_key. ``count_links`` adds n_links, the number of directly linked rows. This requires all
    pairwise comparisons within a cluster, so its cost is quadratic in the cluster's number of distinct sets.

    Null or empty texts have no shingles and no links. Duplicate rows link to each other and have the same is_first
    value. Null ids sort last, so component_id is null only if every id in the group is null. Empty input returns
    no rows.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    with small_transfers(docs.sparkSession), temporary_spills(
        docs.sparkSession
    ) as store:
        doc_sets = store(_build_shingle_sets(docs, join), "sets")
        distinct_sets = (
            doc_sets.filter("set_id IS NOT NULL")
            .groupBy("set_id", "size", "n_shared", "least")
            .agg(
                F.count("*").alias("copies"),
                F.min(sort_key).alias("place"),
                F.first("shared").alias("shared"),
            )
        )
        tiles = _build_tiles(
            distinct_sets.withColumn("family", F.lit(None).cast(_SET_ID_TYPE)),
            join,
            store,
        )
        links = _find_links(tiles, join, count_links, store)

        sets = tiles.select(
            F.inline(F.arrays_zip("sets.set_id", "sets.copies", "sets.place"))
        )
        sets = sets.join(_find_components(links, "component"), "set_id", "left")
        sets = store(
            sets.withColumn("component", F.coalesce("component", "set_id")), "members"
        )
        groups = sets.groupBy("component").agg(
            F.min("place").alias("first"), F.sum("copies").alias("members")
        )
        sets = join_lookup(sets, store(groups, "groups"), "component").drop(
            "component", "place"
        )
        if count_links:
            sets = sets.join(
                links.groupBy("set_id").agg(F.sum("links").alias("links")),
                "set_id",
                "left",
            )
        first_key = F.coalesce("first", sort_key)
        doc_groups = join_lookup(
            doc_sets, store(sets, "members"), "set_id", "left"
        ).select(
            "doc_id",
            "row_key",
            F.col("size").alias("n_shingles"),
            first_key["doc_id"].alias("component_id"),
            F.coalesce("members", F.lit(1)).alias("component_size"),
            (first_key == sort_key).alias("is_first"),
            *(
                [F.expr("nvl(copies, 1) - 1 + nvl(links, 0) AS n_links")]
                if count_links
                else []
            ),
        )
        return spill(doc_groups, "groups")


def remove_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one copy of the first row in each group from ``find_near_duplicate_groups``, with all its columns."""
    groups = find_near_duplicate_groups(docs, join)
    duplicate_keys = (
        groups.filter("is_first AND component_size > 1")
        .groupBy("doc_id", "row_key")
        .count()
        .filter("count > 1")
    )
    duplicate_keys = spill(duplicate_keys.drop("count"), "repeated")
    unique_docs = verdicts.exclude_documents(
        docs,
        groups.filter("NOT is_first")
        .select(duplicate_keys.columns)
        .union(duplicate_keys),
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    row_struct = F.struct(docs["*"])
    grouped_duplicates = verdicts.select_documents(docs, duplicate_keys).groupBy(
        texts.doc_id(), texts.row_key()
    )
    return unique_docs.union(
        grouped_duplicates.agg(
            F.min_by(row_struct, F.to_json(row_struct)).alias("whole")
        ).select("whole.*")
    )


def find_optimal_boundary(
    subset_costs: dict[int, int], list_costs: dict[int, int]
) -> int:
    """Return the size cutoff that maximises savings from subset enumeration, given each strategy's cost by set size."""
    sizes = sorted({0, *subset_costs, *list_costs})
    savings = np.cumsum(
        [float(list_costs.get(size, 0) - subset_costs.get(size, 0)) for size in sizes]
    )
    return sizes[savings.argmax()]


def _extract_shingles(block: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each row in a block, along with their row indices."""
    words, hashes = texts.hash_words(
        texts.lower_ascii(texts.flatten_texts(block["text"]))
    )
    # Pad short texts to one full shingle with a sentinel that represents no word.
    padding = np.where(words.counts > 0, np.maximum(length - words.counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(words.counts + padding - length + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.counts + padding)[:-1], shingle_counts
    )
    shingles = arrays.hash_ngrams(hashes, length)[starts]
    row_indices = arrays.get_segment_ids(shingle_counts)
    distinct_mask = arrays.first_occurrence_mask(shingles, row_indices)
    return shingles[distinct_mask], row_indices[distinct_mask]


def _build_shingle_sets(docs: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Compute each row's set ``size`` and, if it could match, its set hash and shared shingles (rarest first)."""

    def build_block_sets(block: pa.Table, totals: BlockTotals) -> pa.Table:
        shingles, row_indices = _extract_shingles(block, join.shingle_words)
        doc_freq, _ = totals.lookup(0, shingles)
        size = np.bincount(row_indices, minlength=len(block))
        offsets = arrays.lengths_to_offsets(size)
        n_shared = arrays.sum_segments(doc_freq > 1, offsets)
        is_candidate = (size > 0) & (n_shared >= join.min_overlap(size))
        hash_halves = [
            arrays.sum_segments(arrays.mix64(shingles + seed), offsets, np.uint64) >> 2
            for seed in range(2)
        ]
        buffers = [
            pa.array(is_candidate).buffers()[1],
            pa.py_buffer(np.column_stack(hash_halves)),
        ]

        shared_indices = np.flatnonzero((doc_freq > 1) & is_candidate[row_indices])
        for sort_key in (shingles, doc_freq, row_indices):
            shared_indices = shared_indices[arrays.sort_order(sort_key[shared_indices])]
        min_shingle = np.full(len(block), np.iinfo(np.int64).max)
        np.minimum.at(
            min_shingle,
            row_indices[shared_indices],
            shingles[shared_indices].view(np.int64),
        )
        return arrays.to_table(
            doc_id=block["doc_id"],
            row_key=block["row_key"],
            size=size,
            set_id=pa.Array.from_buffers(pa.decimal128(38, 0), len(block), buffers),
            least=min_shingle,
            n_shared=n_shared,
            shared=arrays.to_binary(
                shingles[shared_indices],
                arrays.lengths_to_offsets(n_shared * is_candidate),
            ),
        )

    blocks = DocumentBlocks.deal(docs, block_bytes=join.block_bytes)
    return blocks.with_totals(
        [KeySpace.sized(blocks.text_bytes / _BYTES_PER_WORD, _SPARE_BITS)],
        lambda block: [BlockKeys(_extract_shingles(block, join.shingle_words)[0])],
        build_block_sets,
        f"doc_id long, row_key long, size long, set_id {_SET_ID_TYPE}, least long, n_shared long, shared binary",
    )


def _build_tiles(
    sets: DataFrame, join: JaccardJoinConfig, store: MaterializeFn
) -> DataFrame:
    """Partition ``sets`` into tiles by family, or by minimum shingle if they have none, salting oversized keys."""
    partition_key = F.when(F.isnull("family"), F.col("least")).otherwise(
        F.xxhash64("family")
    )
    sets = sets.withColumns(
        {"home": partition_key, "weight": F.greatest("n_shared", F.lit(_MIN_WEIGHT))}
    )
    skewed_keys = (
        sets.groupBy("home")
        .agg(F.ceil(F.sum("weight") / join.tile_shingles).alias("tiles"))
        .filter("tiles > 1")
    )
    tile_id = F.expr("xxhash64(home, pmod(xxhash64(set_id), nvl(tiles, 1))) AS tile")
    tiles = (
        join_lookup(sets, store(skewed_keys, "crowded"), "home", "left")
        .groupBy(tile_id)
        .agg(
            F.expr(
                "if(count(family) = count(*) AND min(family) = max(family), min(family), NULL) AS family"
            ),
            F.sum("weight").alias("weight"),
            F.min("size").alias("smallest"),
            F.collect_list(F.struct(*_SET_FIELDS)).alias("sets"),
        )
    )
    return store(tiles, "tiles")


def _find_links(
    tiles: DataFrame, join: JaccardJoinConfig, exhaustive: bool, store: MaterializeFn
) -> DataFrame:
    """Run ``_compare_tiles`` on enough tile pairs to connect every group, or to count every link if ``exhaustive``."""
    entries = _build_posting_entries(tiles, join, store)
    long_lists = _summarize_long_posting_lists(entries, join, store)
    if exhaustive or long_lists.isEmpty():
        return store(
            _compare_tiles(
                tiles, _find_candidate_tile_pairs(entries, long_lists, join), join
            ),
            "links",
        )

    long_list_tiles = (
        join_lookup(entries, long_lists, "signature")
        .groupBy("tile")
        .agg(F.max("fullest").alias("fullest"))
    )
    probe_pairs = long_list_tiles.selectExpr(
        "tile AS a", "explode(array_distinct(array(tile, fullest.tile))) AS b"
    )
    probe_links = store(_compare_tiles(tiles, probe_pairs, join), "links")
    families = store(_find_components(probe_links, "family"), "families")
    tiles = _build_tiles(
        join_lookup(tiles.select(F.inline("sets")), families, "set_id", "left"),
        join,
        store,
    )
    return probe_links.union(_find_links(tiles, join, True, store))


def _find_components(links: DataFrame, name: str) -> DataFrame:
    edges = (
        links.filter("set_id <> root").selectExpr("set_id AS a", "root AS b").distinct()
    )
    return connected_components(edges).toDF("set_id", name)


class _ShingleSets(NamedTuple):
    """A columnar batch of shingle sets. The shared shingles of set ``i`` start at ``offsets[i]``."""

    ids: pa.Array
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(sets: pa.StructArray) -> _ShingleSets:
        sizes = sets.field("size").to_numpy()
        copies = sets.field("copies").to_numpy()
        return _ShingleSets(
            sets.field("set_id"),
            sizes,
            copies,
            *arrays.from_binary(sets.field("shared"), np.uint64),
        )


def _generate_signatures(
    tiles: DataFrame, join: JaccardJoinConfig, subset_size: int, size_range: range
) -> DataFrame:
    """Hash each combination of ``subset_size`` prefix shingles for sets in ``size_range``, deduplicated per tile."""

    def enumerate_subsets(batch: pa.RecordBatch) -> pa.Table:
        sets = _ShingleSets.of(batch["sets"].flatten())
        row_indices = arrays.get_segment_ids(batch["sets"].value_lengths().to_numpy())
        tile_ids = batch["tile"].to_numpy()[row_indices]
        prefix_lengths = (
            np.diff(sets.offsets) - join.min_overlap(sets.sizes) + subset_size
        )
        prefix_lengths[
            (sets.sizes < size_range.start) | (sets.sizes >= size_range.stop)
        ] = 0
        chunks = []
        for length in np.unique(prefix_lengths):
            selected_sets = np.flatnonzero(prefix_lengths == length)
            subset_positions = np.array(
                list(combinations(range(length), subset_size)), np.int64
            ).reshape(-1, subset_size)
            subsets = sets.shingles[
                sets.offsets[selected_sets, None, None] + subset_positions
            ]
            chunks.append(
                (
                    subsets.sum(axis=2).ravel(),
                    np.repeat(selected_sets, len(subset_positions)),
                )
            )
        signatures, set_indices = map(np.concatenate, zip(*chunks))
        order = arrays.sort_order(
            arrays.combine_hashes(signatures, tile_ids[set_indices].view(np.uint64))
        )
        signatures = signatures[order]
        set_indices = set_indices[order]
        run_starts, counts = arrays.find_runs(signatures, tile_ids[set_indices])
        return arrays.to_table(
            signature=signatures[run_starts].view(np.int64),
            tile=tile_ids[set_indices[run_starts]],
            family=batch["family"].take(row_indices[set_indices[run_starts]]),
            sets=counts,
            smallest=np.minimum.reduceat(sets.sizes[set_indices], run_starts),
            largest=np.maximum.reduceat(sets.sizes[set_indices], run_starts),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in arrays.split_by_weight(
                batch["weight"].to_numpy(), _BATCH_WEIGHT // subset_size**3
            ):
                yield from enumerate_subsets(batch.slice(start, length)).to_batches()

    schema = f"signature long, tile long, family {_SET_ID_TYPE}, sets long, smallest long, largest long"
    return tiles.filter(F.col("smallest") < size_range.stop).mapInArrow(
        process_batches, schema
    )


def _choose_boundary(
    tiles: DataFrame, postings: DataFrame, join: JaccardJoinConfig
) -> int:
    """Choose the light/heavy boundary, costing a light set by its subset count and an n-entry list as n * (n - 1)."""
    list_stats = postings.groupBy("signature").agg(
        F.count("*").alias("n"), F.ceil(F.avg("largest")).alias("size")
    )
    in_light_range = F.col("size").between(join.smallest_light, _MAX_BOUNDARY)
    list_costs = (
        list_stats.filter(in_light_range)
        .groupBy("size")
        .agg(F.expr("sum(double(n) * (n - 1))"))
        .collect()
    )
    set_sizes = tiles.select(
        F.inline(F.arrays_zip("sets.size", "sets.n_shared"))
    ).filter(in_light_range)
    subset_costs: dict[int, int] = {}
    for size, n_shared, count in (
        set_sizes.groupBy("size", "n_shared").count().collect()
    ):
        n_subsets = comb(
            n_shared - join.min_overlap(size) + join.subset_size, join.subset_size
        )
        subset_costs[size] = subset_costs.get(size, 0) + count * n_subsets
    return find_optimal_boundary(subset_costs, dict(list_costs))


def _build_posting_entries(
    tiles: DataFrame, join: JaccardJoinConfig, store: MaterializeFn
) -> DataFrame:
    """Index tiles by shingle and by subset. ``scans`` flags tiles with a set that must scan that posting list."""
    postings = store(_generate_signatures(tiles, join, 1, range(1, 2**62)), "postings")
    boundary = (
        _choose_boundary(tiles, postings, join)
        if join.boundary is None
        else join.boundary
    )
    subset_postings = store(
        _generate_signatures(
            tiles, join, join.subset_size, range(join.smallest_light, boundary + 1)
        ),
        "subsets",
    )
    # Light sets appear in the single-shingle posting lists only so that heavy sets can find them.
    needs_scan = (F.col("largest") > boundary) | (
        F.col("smallest") < join.smallest_light
    )
    return postings.withColumn("scans", needs_scan).union(
        subset_postings.withColumn("scans", F.lit(True))
    )


def _summarize_long_posting_lists(
    entries: DataFrame, join: JaccardJoinConfig, store: MaterializeFn
) -> DataFrame:
    """Return each long posting list's ``fullest`` tile, largest (``main``) family and join partition counts."""
    skewed_signatures = (
        entries.groupBy("signature")
        .count()
        .filter(F.col("count") > join.list_tiles)
        .drop("count")
    )
    by_family = join_lookup(
        entries, store(skewed_signatures, "long"), "signature"
    ).groupBy("signature", "family")
    by_signature = by_family.agg(
        F.count("*").alias("tiles"), F.max(F.struct("sets", "tile")).alias("fullest")
    ).groupBy("signature")
    main_tiles_expr = "max(if(family IS NULL, 0, tiles))"
    list_stats = by_signature.agg(
        F.max("fullest").alias("fullest"),
        F.expr("max_by(family, struct(if(family IS NULL, 0, tiles), family)) AS main"),
        F.expr(f"ceil(sum(tiles) / {join.list_tiles}) AS parts"),
        F.expr(
            f"greatest(ceil((sum(tiles) - {main_tiles_expr}) / {join.list_tiles}), 1) AS other_parts"
        ),
    )
    return store(list_stats, "long")


def _find_candidate_tile_pairs(
    entries: DataFrame, long_lists: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return tile pairs ``a``, ``b`` (including self-pairs) where two sets share a posting list but not a family.

    A list's main family appears on only one side of the join, so pairs within it are never generated. Long lists
    are joined on a grid of partitions to limit skew.
    """
    grid_entries = join_lookup(entries, long_lists, "signature", "left").selectExpr(
        "signature",
        "struct(tile, family, nvl(family = main, false) AS is_main, scans, smallest, largest) AS entry",
        "nvl(other_parts, 1) AS rows",
        "nvl(parts, 1) AS columns",
    )
    left = grid_entries.filter("NOT entry.is_main").selectExpr(
        "signature",
        "entry AS x",
        "pmod(entry.tile, rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
    )
    right = grid_entries.selectExpr(
        "signature",
        "entry AS y",
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(entry.tile, columns) AS column",
    )
    cross_tile_pairs = left.join(
        right.hint("merge"), ["signature", "row", "column"]
    ).filter(
        "(x.tile < y.tile OR y.is_main) AND nvl(x.family <> y.family, true) AND (x.scans OR y.scans) "
        f"AND 100 * least(x.largest, y.largest) >= {join.min_percent} * greatest(x.smallest, y.smallest)"
    )
    self_pairs = entries.filter("scans AND sets > 1 AND family IS NULL").selectExpr(
        "tile AS a", "tile AS b"
    )
    return self_pairs.union(cross_tile_pairs.select("x.tile", "y.tile")).distinct()


def _compare_tiles(
    tiles: DataFrame, candidates: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """For each tile pair, return each linked set's matching row count (``links``) and local component ``root``."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["x"], batch["y"])
            matches = [
                _find_similar_pairs(first.values, second.values, join.min_percent)
                for first, second in pairs
            ]
            yield from pa.concat_tables(matches).combine_chunks().to_batches()

    def join_tile_sets(pairs: DataFrame, join_key: str, name: str) -> DataFrame:
        return pairs.join(
            tiles.selectExpr(f"tile AS {join_key}", f"sets AS {name}").hint("merge"),
            join_key,
        )

    pairs = join_tile_sets(join_tile_sets(candidates, "a", "x"), "b", "y").selectExpr(
        "x", "if(a = b, NULL, y) AS y"
    )
    return pairs.mapInArrow(
        compare_batches, f"set_id {_SET_ID_TYPE}, root {_SET_ID_TYPE}, links long"
    )


def _find_similar_pairs(
    first: pa.StructArray, second: pa.StructArray | None, min_percent: int
) -> pa.Table:
    """Compare sets by exact Jaccard similarity across two tiles, or within ``first`` if ``second`` is None."""
    sets = _ShingleSets.of(
        first if second is None else pa.concat_arrays([first, second])
    )
    left = slice(0, len(first))
    right = slice(0 if second is None else len(first), None)
    order = arrays.sort_order(sets.shingles)
    _, sets_per_shingle = arrays.find_runs(sets.shingles[order])
    set_indices = arrays.get_segment_ids(np.diff(sets.offsets))[
        order[np.repeat(sets_per_shingle > 1, sets_per_shingle)]
    ]
    column_indices = arrays.get_segment_ids(sets_per_shingle[sets_per_shingle > 1])

    # Multiply the set-shingle incidence matrix by its transpose to compute all intersection sizes at once.
    overlap = np.zeros((len(first), len(sets.sizes[right])), np.int64)
    for start, length in zip(*arrays.find_runs(column_indices // _COLUMN_BATCH_SIZE)):
        batch_columns = column_indices[start : start + length] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(sets.sizes), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start : start + length], batch_columns] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    a, b = np.nonzero(
        100 * overlap
        >= min_percent * (sets.sizes[left, None] + sets.sizes[right] - overlap)
    )
    b += right.start
    a, b = a[a < b], b[a < b]

    link_counts = np.zeros(len(sets.sizes), np.int64)
    np.add.at(link_counts, a, sets.copies[b])
    np.add.at(link_counts, b, sets.copies[a])
    linked_indices = np.flatnonzero(link_counts)
    roots = _find_roots(a, b, len(link_counts))[linked_indices]
    return arrays.to_table(
        set_id=sets.ids.take(linked_indices),
        root=sets.ids.take(roots),
        links=link_counts[linked_indices],
    )


def _find_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given edges ``(a[i], b[i])``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots
