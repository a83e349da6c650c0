"""Test DataFrame operators against brute-force results, partitioned to simulate large inputs."""

import random
import statistics
from itertools import groupby
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from gridloom.operators import components, joins
from gridloom.operators.components import connected_components
from gridloom.operators.grouping import map_groups
from gridloom.operators.joins import Lookup
from gridloom.operators.ordering import exact_medians, number_rows
from gridloom.operators.relational import (
    append_rows,
    filter_by_codes,
    first_seen,
    insert_missing,
    upsert,
)
from gridloom.operators.similarity import find_nearest_sets
from gridloom.operators.spelling import find_nearest_spelling
from tests.support import assert_rows_equal, create_df, rows

HOLDINGS_SCHEMA = "owner int, item int"


def test_upsert_prefers_updates_then_last_base_row(spark):
    base_rows = [
        ("a", 1.0, 1),
        ("a", None, 2),
        ("b", 5.0, 3),
        (None, 6.0, 5),
        (None, 7.0, 4),
    ]
    merged_df = upsert(
        create_df(spark, "key string, val double, position int", base_rows),
        create_df(spark, "key string, val double", [("b", None), ("c", 9.0)]),
        ["key"],
    )
    assert_rows_equal(
        merged_df.select("key", "val"),
        [("a", None), ("b", None), ("c", 9.0), (None, 6.0)],
    )


def test_append_rows_preserves_order_for_any_position_type(spark):
    appended_df = append_rows(
        create_df(spark, "name string, position int", [("second", 9), ("first", -3)]),
        create_df(
            spark, "name string, position string", [("fourth", "b"), ("third", "a")]
        ),
        create_df(spark, "name string", [("fifth",)]),
    )
    names = [row.name for row in appended_df.orderBy("position").collect()]
    assert names == ["first", "second", "third", "fourth", "fifth"]


def test_deduplicate_filter_and_insert_missing(spark):
    df = create_df(
        spark, "code string, position int", [("A", 2), ("A", 1), ("a", 3), (None, 4)]
    )
    assert_rows_equal(
        first_seen(df, ["code"], "position"), [("A", 1), ("a", 3), (None, 4)]
    )
    assert filter_by_codes(df, "code", None).isEmpty()
    incoming_df = create_df(spark, "code string", [("A",), ("B",)])
    assert insert_missing(df, incoming_df, ["code"]).count() == 5


@pytest.fixture
def lopsided(spark):
    """Return skewed rows, most of which share one key, as a list and as a DataFrame."""
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["a", "b", None]
    data = [
        (rng.choice(groups), float(rng.randint(0, 30)), row_id) for row_id in range(600)
    ]
    return data, create_df(spark, "g string, val double, id int", data).repartition(4)


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_across_partitions(lopsided):
    data, df = lopsided
    sorted_rows = sorted(data, key=lambda row: (str(row[0]), *row[1:]))
    expected = [
        (*row, row_number)
        for _, group_rows in groupby(sorted_rows, lambda row: row[0])
        for row_number, row in enumerate(group_rows, 1)
    ]
    assert_rows_equal(number_rows(df, ["g"], ["val", "id"], "n"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact(lopsided):
    data, df = lopsided
    groups = {
        name: [row[1] for row in data if row[0] == name] for name in ("hot", "a", "b")
    }
    expected = [
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    ]
    assert_rows_equal(exact_medians(df.dropna(), ["g"], "val", "id"), expected)


@pytest.mark.parametrize(("threshold", "is_small"), [("1m", True), ("10", False)])
def test_lookup_is_broadcast_only_within_threshold(
    spark, configure, lopsided, threshold, is_small, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 100)
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    data, df = lopsided
    notes = {"hot": "x", "a": "y"}
    lookup = Lookup(create_df(spark, "g string, note string", notes.items()))
    assert lookup.is_small == is_small
    joined_df = lookup.attach_to(df, ["g"], ["id"], "left")
    assert_rows_equal(joined_df, [(*row, notes.get(row[0])) for row in data])
    unmatched_df = lookup.attach_to(df, ["g"], ["id"], "left_anti")
    assert_rows_equal(unmatched_df, [row for row in data if row[0] not in notes])


@pytest.mark.usefixtures("as_if_large")
def test_hot_join_key_is_salted_across_partitions(spark, lopsided, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 10)
    notes_df = create_df(spark, "g string, note string", [("hot", "x")])
    joined_df = joins.join_lookup(lopsided[1], notes_df, ["g"], ["id"])
    partition_sizes = [
        count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.usefixtures("as_if_large")
def test_lookup_is_shuffled_when_uncompressed_size_exceeds_threshold(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    lookup = Lookup(spark.range(500).withColumn("descr", repeat(lit("long "), 2000)))
    lookup.attach_to(spark.range(10**6), ["id"], ["id"]).explain()
    assert not lookup.is_small and "SortMergeJoin" in capsys.readouterr().out


def test_star_graph_edges_are_distributed_across_partitions(spark):
    edges_df = spark.range(1, 2001).selectExpr("0 AS layer", "0L AS a", "id AS b")
    components_df = components._find_local_components(edges_df, n_tasks=8, seed=0)
    partition_sizes = [
        count for _, count in rows(components_df.groupBy("_metadata.file_name").count())
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1000


@pytest.mark.parametrize("edges_per_task", [30, 1000])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(3)
    vertices = [f"v{i}" for i in rng.sample(range(1000), 150)]
    layers = {1: [vertices[:100], vertices[100:]], 2: [vertices[:2], vertices[2:60]]}
    edges = [
        (1, a, b) for component in layers[1] for a, b in zip(component, component[1:])
    ]
    edges += [
        (2, component[0], other) for component in layers[2] for other in component
    ]
    actual = {}
    edges_df = create_df(spark, "layer int, a string, b string", edges * 2)
    for layer, vertex, component_id in rows(connected_components(edges_df)):
        actual.setdefault((layer, component_id), []).append(vertex)
    assert sorted(
        (layer, sorted(component)) for (layer, _), component in actual.items()
    ) == sorted(
        (layer, sorted(component))
        for layer, layer_components in layers.items()
        for component in layer_components
    )


def capped_edit_distance(a: str, b: str, limit: int = 3) -> int:
    """Return the Levenshtein distance between two strings, capped at ``limit``."""
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and limit):
        return min(len(a + b), limit)
    return 1 + min(
        capped_edit_distance(*suffixes, limit - 1)
        for suffixes in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


@pytest.mark.parametrize("lengths", [range(8), range(63, 69)], ids=["short", "long"])
def test_nearest_spelling_matches_brute_force(spark, lengths):
    rng = random.Random(4)
    alphabet = "ABaÑñ_ "
    base_codes = ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    def add_typos(code):
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(code))
            code = (
                code[:index]
                + rng.choice(["", "", *alphabet])
                + code[index + rng.randint(0, 1) :]
            )
        return code

    def generate_codes(count):
        return sorted(
            {
                (rng.choice("xy"), add_typos(rng.choice(base_codes)))
                for _ in range(count)
            }
        )

    def normalize(code):
        return code.strip(" ").replace("a", "A")

    unknown = generate_codes(150)
    known = generate_codes(120)
    expected = []
    for group, code in unknown:
        candidates = [
            candidate
            for candidate_group, candidate in known
            if candidate_group == group
        ]
        distance, best_match = min(
            (capped_edit_distance(normalize(code), normalize(candidate)), candidate)
            for candidate in candidates
        )
        if distance <= 2:
            expected.append((group, code, best_match, distance))
    unknown_df, known_df = (
        create_df(spark, "g string, code string", codes) for codes in (unknown, known)
    )
    assert 0 < len(expected) < len(unknown)
    assert_rows_equal(find_nearest_spelling(unknown_df, known_df, "g"), expected)


def test_nearest_sets_does_not_materialize_all_pairs_for_low_overlap(
    spark, written_rows
):
    def count_written_rows(n_sets: int) -> int:
        rng = random.Random(n_sets)
        sets = [set(rng.sample(range(600), 60)) for _ in range(n_sets)]
        holdings = [(owner, item) for owner, items in enumerate(sets) for item in items]
        written_rows.clear()
        for owner, _, _, similarity in rows(
            find_nearest_sets(create_df(spark, HOLDINGS_SCHEMA, holdings), 0.05)
        ):
            max_overlap = max(
                len(sets[owner] & other) for other in sets if other is not sets[owner]
            )
            assert similarity >= max_overlap / (120 - max_overlap) - 0.05
        return sum(written_rows.values())

    assert count_written_rows(1000) < 2.1 * count_written_rows(500)


def test_sets_compared_with_every_block_are_not_shuffled_per_block(spark, monkeypatch):
    shuffled_row_counts = []

    def map_groups_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr("gridloom.operators.similarity.ITEMS_PER_BLOCK", 1500)
    monkeypatch.setattr("gridloom.operators.similarity.map_groups", map_groups_spy)
    rng = random.Random(4)
    sets = [set(rng.sample(range(600), 60)) for _ in range(400)]
    holdings = [(owner, item) for owner, items in enumerate(sets) for item in items]
    for owner, _, _, similarity in rows(
        find_nearest_sets(create_df(spark, HOLDINGS_SCHEMA, holdings), 0.0)
    ):
        max_overlap = max(
            len(sets[owner] & other) for other in sets if other is not sets[owner]
        )
        assert similarity == max_overlap / (120 - max_overlap)
    assert sum(shuffled_row_counts) == 2 * len(holdings)


@pytest.mark.parametrize("holdings", [[], [(1, 1), (2, 2)]])
def test_disjoint_sets_have_no_nearest_neighbor(spark, holdings):
    nearest_df = find_nearest_sets(create_df(spark, HOLDINGS_SCHEMA, holdings), 0.05)
    assert_rows_equal(nearest_df, [(owner, 1, None, None) for owner, _ in holdings])


@pytest.mark.parametrize(
    ("tolerance", "block", "roaming_from"),
    [(0.0, 20, 4), (0.0, 20, 1), (0.0, 20, 64), (0.0, 10_000, 4), (0.05, 10_000, 4)],
)
def test_nearest_sets_are_within_tolerance(
    spark, monkeypatch, tolerance, block, roaming_from
):
    monkeypatch.setattr("gridloom.operators.similarity.ITEMS_PER_BLOCK", block)
    monkeypatch.setattr("gridloom.operators.similarity.ROAMING_FROM", roaming_from)
    rng = random.Random(6)
    sets = {
        f"s{i}": {0, *(int(rng.paretovariate(0.4)) for _ in range(rng.randint(1, 40)))}
        for i in range(60)
    }
    sets |= {f"copy{i}": sets["s1"] for i in range(30)}
    sets |= {"alone": {-1}, "barely": {0, *range(-90, -2)}}
    holdings = [(owner, item) for owner, items in sets.items() for item in items]
    actual = rows(
        find_nearest_sets(
            create_df(spark, "owner string, item bigint", holdings * 2), tolerance
        )
    )

    assert len(actual) == len(sets)
    for owner, size, nearest, similarity in actual:
        owner_items = sets[owner]
        jaccard_scores = {
            name: len(owner_items & items) / len(owner_items | items)
            for name, items in sets.items()
        }
        del jaccard_scores[owner]
        assert size == len(owner_items)
        if owner == "alone":
            assert nearest is None and similarity is None
        else:
            assert (
                similarity
                == jaccard_scores[nearest]
                >= max(jaccard_scores.values()) - tolerance
            )
