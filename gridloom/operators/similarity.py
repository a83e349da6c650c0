"""Approximate nearest-neighbor search over sets by Jaccard similarity, with bounded error.

A self-join on items would produce a pair for every two sets that share an item. Instead:

1. Each set gets an initial match from a linear number of candidates, which sets its threshold.
2. An item is used as a search key only if a set whose rarest shared item it is could beat the
   initial match by more than the tolerance. This prunes the most frequent items, and all items of
   a set that has a duplicate.
3. Sets of similar size are stored in *host* blocks, and a set probes each block that contains one
   of its search items. One task scores it against the whole block and returns only the best match.
4. A set that probes few blocks is replicated for each. A *wide probe* set, which has to probe a
   large fraction of all blocks, is stored once with other such sets and read by every block's task.

This is the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search"
(2007), with a per-set threshold. No candidate is pruned for any other reason. When all similarities
are low, every set has to be compared with every block, but even then the pairs are never
materialized, and the number of shuffled items grows only with the input.
"""

from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log2,
    struct,
    xxhash64,
)

from gridloom.operators.blocks import BlockStore, open_block_store
from gridloom.operators.grouping import map_groups
from gridloom.operators.joins import Lookup, join_lookup
from gridloom.operators.relational import spread, union_all
from gridloom.workers import Batches, map_batches, register_pickle_by_value
from gridloom.workspace import materialize, delete_materialized, run_concurrently

register_pickle_by_value(__name__)

ITEMS_PER_BLOCK = 200_000

# A set is a wide probe if it hits at least this many sampled blocks. This only affects routing.
ROAMING_FROM = 4
_PROBED_BLOCKS = 63
_HOSTS_PER_RUN = 64

# A block ID modulo this value is its size class: its sets have 4^class to 4^(class + 1) items.
_N_SIZE_CLASSES = 32
# A probe block's target is a host block ID. These sentinels mark wide probe blocks and host blocks.
_EVERYWHERE, _AT_HOME = -1, -2

_PAIR_KEY = ["owner", "size", "other", "other_size"]
_PART_KEY = ["target", "block", "part"]


def _jaccard_sql(overlap: str, other_size: str = "other_size") -> str:
    return f"({overlap}) / (size + {other_size} - ({overlap}))"


def _min_set_size_sql(block: str) -> str:
    return f"pow(4, {block} % {_N_SIZE_CLASSES})"


def _n_parts_sql(block: str) -> str:
    """Return SQL for a block's part count, a power of two so that parts align across blocks.

    Sets too large for one task are partitioned by item.
    """
    return f"bigint(pow(2, greatest(ceil(log2(4 * {_min_set_size_sql(block)} / {ITEMS_PER_BLOCK})), 0)))"


def _size_filter_sql(min_size: str, max_size: str, host_block: str) -> str:
    """Return a SQL predicate for whether sets of these sizes can meet the threshold in a block."""
    return f"{min_size} * bar <= 4 * {_min_set_size_sql(host_block)} AND {_min_set_size_sql(host_block)} * bar <= {max_size}"


def find_nearest_sets(owner_items: DataFrame, tolerance: float) -> DataFrame:
    """Return each owner's ``size``, ``nearest`` and ``similarity`` from ``(owner, item)`` rows.

    The similarity is exact for the returned pair, and at most ``tolerance`` below the owner's true
    maximum. An owner that shares no items has a null match.
    """
    distinct_items = materialize(owner_items.select("owner", "item").distinct())
    owners = Lookup(
        distinct_items.groupBy("owner").agg(
            count("*").alias("size"), bit_xor(xxhash64("item")).alias("fingerprint")
        )
    )
    items_with_size = owners.attach_to(distinct_items, ["owner"], ["item"])
    smallest_set = F.min(struct("size", "owner")).alias("smallest")
    item_stats, fingerprints = run_concurrently(
        owner_items.sparkSession,
        lambda: Lookup(
            items_with_size.groupBy("item").agg(
                count("*").alias("holders"), smallest_set
            )
        ),
        lambda: Lookup(owners.rows.groupBy("fingerprint").agg(smallest_set)),
    )
    shared_items = materialize(
        item_stats.attach_to(items_with_size, ["item"], ["owner"]).filter("holders > 1")
    )

    candidates = _find_initial_candidates(
        shared_items, fingerprints.attach_to(owners.rows, ["fingerprint"], ["owner"])
    )
    initial_matches = Lookup(
        _select_best_match(
            _compute_similarities(_find_common_items(candidates, shared_items))
        )
    )
    host_blocks = _assign_blocks(
        owners.rows.selectExpr("owner", "size", f"{_AT_HOME}L AS target")
    )
    flagged_items = materialize(
        host_blocks.attach_to(
            _flag_search_items(shared_items, initial_matches.rows, tolerance),
            ["owner"],
            ["item"],
        )
    )
    delete_materialized(distinct_items, shared_items)
    block_matches = _search_blocks(flagged_items)
    delete_materialized(flagged_items)

    best_matches = _select_best_match(union_all([initial_matches.rows, block_matches]))
    return owners.rows.join(best_matches, "owner", "left").selectExpr(
        "owner", "size", "other AS nearest", "similarity"
    )


def _find_initial_candidates(
    shared_items: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Pick each owner's top candidate among its duplicates and the smallest sets with its items."""
    votes = union_all(
        [
            shared_items.selectExpr("owner", "size", "smallest", "1L AS votes"),
            duplicates.selectExpr("owner", "size", "smallest", "size AS votes"),
        ]
    ).filter("owner <> smallest.owner")
    symmetric_votes = votes.selectExpr(
        "votes",
        """stack(2, owner, size, smallest.owner, smallest.size,
                    smallest.owner, smallest.size, owner, size)
           AS (owner, size, other, other_size)""",
    )
    return (
        symmetric_votes.groupBy(*_PAIR_KEY)
        .agg(expr("sum(votes) / (size + other_size) AS promise"))
        .groupBy("owner", "size")
        .agg(F.max(struct("promise", "other", "other_size")).alias("best"))
        .select("owner", "size", "best.other", "best.other_size")
    )


def _flag_search_items(
    shared_items: DataFrame, initial_matches: DataFrame, tolerance: float
) -> DataFrame:
    """Add each owner's similarity threshold (``bar``) and flag its search items (``searched``)."""
    frequency_window = Window.partitionBy("owner").orderBy(desc("holders"))
    cumulative_counts = (
        shared_items.groupBy("owner", "holders")
        .count()
        .select(
            "owner", "holders", F.sum("count").over(frequency_window).alias("as_common")
        )
        .join(
            initial_matches.selectExpr("owner", f"similarity + {tolerance} AS bar"),
            "owner",
        )
    )
    upper_bound = _jaccard_sql("as_common", "greatest(as_common, smallest.size)")
    items_with_counts = Lookup(cumulative_counts).attach_to(
        shared_items, ["owner", "holders"], ["item"]
    )
    return items_with_counts.selectExpr(
        "owner", "size", "item", "bar", f"{upper_bound} >= bar AS searched"
    )


def _assign_blocks(sets: DataFrame) -> Lookup:
    """Assign a ``block`` to each ``owner`` and ``target``, grouping sets of similar size."""
    classified = sets.withColumn("size_class", floor(log2("size") / 2))
    group_keys = ["target", "size_class"]
    block_counts = classified.groupBy(*group_keys).agg(
        expr(f"ceil(sum(size) / {ITEMS_PER_BLOCK}) AS n")
    )
    block_sql = f"pmod(xxhash64(owner), n) * {_N_SIZE_CLASSES} + size_class AS block"
    with_counts = join_lookup(classified, block_counts, group_keys, ["owner"])
    return Lookup(with_counts.selectExpr("owner", "target", block_sql))


def _find_wide_probe_sets(search_items: DataFrame, item_blocks: DataFrame) -> Lookup:
    """Return the sets whose search items occur in many of the sampled blocks."""
    sampled_blocks = (
        item_blocks.select("block")
        .distinct()
        .orderBy(xxhash64("block"))
        .take(_PROBED_BLOCKS)
    )
    block_ids = lit([row.block for row in sampled_blocks]).cast("array<bigint>")
    bitmasks = (
        item_blocks.withColumn(
            "bit", array_position(block_ids, col("block")).cast("int")
        )
        .filter("bit > 0")
        .groupBy("item")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    return Lookup(
        join_lookup(search_items, bitmasks, ["item"], ["owner"])
        .groupBy("owner", "size")
        .agg(bit_count(bit_or("mask")).alias("n_visited"))
        .filter(col("n_visited") >= ROAMING_FROM)
        .selectExpr("owner", "size", f"{_EVERYWHERE}L AS target")
    )


def _assign_probe_targets(flagged_items: DataFrame) -> DataFrame:
    """Return one row for each set and ``target`` that it has to be compared with."""
    search_items = flagged_items.filter("searched").select(
        "owner", "size", "bar", "item"
    )
    item_blocks = Lookup(flagged_items.select("item", "block").distinct())
    wide_probes = _find_wide_probe_sets(search_items, item_blocks.rows)
    narrow_probe_items = wide_probes.attach_to(
        search_items, ["owner"], ["item"], "left_anti"
    )
    narrow_probes = (
        item_blocks.attach_to(narrow_probe_items, ["item"], ["owner"])
        .filter(_size_filter_sql("size", "size", "block"))
        .selectExpr("owner", "size", "block AS target")
    )
    probe_targets = materialize(narrow_probes.distinct().unionByName(wide_probes.rows))
    delete_materialized(item_blocks.rows, wide_probes.rows)
    return probe_targets


def _store_part(store: BlockStore, part: pa.RecordBatch) -> pa.RecordBatch:
    key = part.select(_PART_KEY)[:1]
    store.write(part.select(["owner", "size", "item"]), *key.to_pylist()[0].values())
    return key.append_column("bar", pa.array([pc.min(part["bar"])]))


def _store_blocks(flagged_items: DataFrame, store: BlockStore) -> DataFrame:
    """Write the host and probe blocks, and return each part's key and minimum threshold."""
    probe_items = _assign_blocks(_assign_probe_targets(flagged_items)).attach_to(
        flagged_items.drop("target", "block"), ["owner"], ["item"]
    )
    part = expr(f"pmod(xxhash64(item), {_n_parts_sql('block')})")
    items = (
        flagged_items.unionByName(probe_items).withColumn("part", part).drop("searched")
    )
    schema = "target bigint, block bigint, part bigint, bar double"
    return materialize(
        map_groups(items, _PART_KEY, partial(_store_part, store), schema)
    )


def _build_part_pairs(parts: DataFrame) -> DataFrame:
    """Pair the key of each probe part with those of the host parts it may share items with."""
    host_parts = parts.filter(f"target = {_AT_HOME}").selectExpr(
        "block AS host", "part AS host_part"
    )
    narrow_probe_parts = parts.filter("target >= 0").withColumn("host", col("target"))
    host_lookup = Lookup(host_parts, is_stored=True)
    pairs = host_lookup.attach_to(
        narrow_probe_parts, ["host"], ["block", "part"]
    ).unionByName(host_lookup.apply_to_all(parts.filter(f"target = {_EVERYWHERE}")))
    min_size = _min_set_size_sql("block")
    part_counts = f"{_n_parts_sql('block')}, {_n_parts_sql('host')}"
    return (
        pairs.filter(f"(part - host_part) % least({part_counts}) = 0")
        .filter(_size_filter_sql(min_size, f"4 * {min_size}", "host"))
        .selectExpr(
            *_PART_KEY, "host", "host_part", f"greatest({part_counts}) = 1 AS is_whole"
        )
    )


def _count_overlaps(
    probes: pa.RecordBatch, hosts: pa.RecordBatch, is_whole: bool
) -> pa.RecordBatch:
    """Count the items (``hits``) that each probe set shares with the host sets.

    If ``is_whole``, return only the most similar host. Otherwise the counts are partial, so return
    every overlapping host.
    """
    host_items, host_owners = (
        hosts[name].dictionary_encode() for name in ("item", "owner")
    )
    item_order = np.argsort(host_items.indices.to_numpy(), kind="stable")
    postings = host_owners.indices.to_numpy()[item_order]
    offsets = np.pad(np.bincount(host_items.indices).cumsum(), (1, 0))
    hosts = hosts.take(np.unique(host_owners.indices, return_index=True)[1])
    host_sizes = hosts["size"].to_numpy()

    probes = probes.append_column(
        "item_no", pc.index_in(probes["item"], host_items.dictionary)
    )
    probes = probes.append_column(
        "owner_no", probes["owner"].dictionary_encode().indices
    )
    probes = probes.filter(probes["item_no"].is_valid()).sort_by("owner_no")
    starts = np.unique(probes["owner_no"], return_index=True)[1]
    item_ids, probes = probes["item_no"].to_numpy(), probes.take(starts)
    probe_sizes = probes["size"].to_numpy()
    self_indices = (
        pc.index_in(probes["owner"], host_owners.dictionary).fill_null(-1).to_numpy()
    )

    results = [np.empty((3, 0), np.int64)]
    for probe_idx, (start, stop) in enumerate(
        pairwise([*starts.tolist(), len(item_ids)])
    ):
        ends = offsets[item_ids[start:stop] + 1]
        counts = ends - offsets[item_ids[start:stop]]
        shifts = np.repeat(ends - counts.cumsum(), counts)
        matches = postings[shifts + np.arange(len(shifts))]
        candidates, hits = np.unique(
            matches[matches != self_indices[probe_idx]], return_counts=True
        )
        if len(candidates) and is_whole:
            best = [
                np.argmax(
                    hits / (probe_sizes[probe_idx] + host_sizes[candidates] - hits)
                )
            ]
            candidates, hits = candidates[best], hits[best]
        results.append(
            np.stack([np.full(len(candidates), probe_idx), candidates, hits])
        )
    probe_idx, host_idx, hits = np.concatenate(results, axis=1)
    sides = [
        side.select(["owner", "size"])
        for side in (probes.take(probe_idx), hosts.take(host_idx))
    ]
    return pa.record_batch(
        [*sides[0].columns, *sides[1].columns, hits], [*_PAIR_KEY, "hits"]
    )


def _compare_part_pairs(store: BlockStore, part_pairs: Batches) -> Batches:
    cached_read = lru_cache(2)(store.read)
    for pair in (pair for batch in part_pairs for pair in batch.to_pylist()):
        probes = cached_read(*(pair[name] for name in _PART_KEY))
        yield _count_overlaps(
            probes,
            cached_read(_AT_HOME, pair["host"], pair["host_part"]),
            pair["is_whole"],
        )


def _search_blocks(flagged_items: DataFrame) -> DataFrame:
    """Return each set's best match in the blocks that it has to probe."""
    schema = flagged_items.selectExpr(
        "owner", "size", "owner other", "size other_size", "0L hits"
    ).schema
    with open_block_store(flagged_items.sparkSession) as store:
        # Each task compares a probe block with a range of host blocks and emits only the best matches.
        run_id = expr(f"host DIV {_N_SIZE_CLASSES * _HOSTS_PER_RUN}")
        part_pairs = _build_part_pairs(_store_blocks(flagged_items, store)).withColumn(
            "run", run_id
        )

        def count_hits(condition: str) -> DataFrame:
            partitioned = spread(
                part_pairs.filter(condition), *_PART_KEY, "run"
            ).sortWithinPartitions(*_PART_KEY)
            return map_batches(partitioned, partial(_compare_part_pairs, store), schema)

        whole_scores = count_hits("is_whole").selectExpr(
            *_PAIR_KEY, f"{_jaccard_sql('hits')} AS similarity"
        )
        return materialize(
            _select_best_match(
                whole_scores.unionByName(
                    _compute_similarities(count_hits("NOT is_whole"))
                )
            )
        )


def _find_common_items(pairs: DataFrame, shared_items: DataFrame) -> DataFrame:
    """Return one row with ``hits = 1`` for each item that both sets of a pair contain."""
    return (
        join_lookup(shared_items.select("owner", "item"), pairs, ["owner"], ["item"])
        .join(
            shared_items.selectExpr("owner AS other", "item"),
            ["other", "item"],
            "left_semi",
        )
        .withColumn("hits", lit(1))
    )


def _compute_similarities(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*_PAIR_KEY).agg(
        expr(f"{_jaccard_sql('sum(hits)')} AS similarity")
    )


def _select_best_match(scored_pairs: DataFrame) -> DataFrame:
    best = F.max(struct("similarity", "other")).alias("best")
    return (
        scored_pairs.filter("similarity > 0")
        .groupBy("owner")
        .agg(best)
        .select("owner", "best.*")
    )
