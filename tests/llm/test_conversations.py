"""Tests for conversation repair. All turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit

from gridloom.llm import conversations
from gridloom.llm.conversations import (
    DEFAULT_COSTS,
    EditCosts,
    compute_edit_script,
    build_repair_report,
    apply_edit_script,
)
from gridloom.llm.survivors import SurvivorPaths
from tests.llm.plain import sha256
from tests.llm.plain_repair import (
    TURNS_SCHEMA,
    find_min_cost_repair,
    group_turns_by_conversation,
    classify_turn_faults,
    build_report_row,
)
from tests.support import assert_rows_equal, create_df, rows


def decode(turns: list[tuple[str, str]], faults=None) -> tuple[int, str, int]:
    """Run the Viterbi search and return the cost, edits and peak number of undecided turns."""
    survivors, labels, max_pending = (
        SurvivorPaths(conversations._START, DEFAULT_COSTS.slack),
        [],
        0,
    )
    for position, ((role, _), fault) in enumerate(
        zip(turns, faults or classify_turn_faults(turns)), 1
    ):
        end = conversations._END if position == len(turns) else None
        labels += survivors.advance(
            conversations._build_transitions(DEFAULT_COSTS, role[:1], fault, end)
        )
        max_pending = max(max_pending, len(survivors))
    return (
        min(survivors.costs.values()),
        "".join(edits for edits, _ in labels),
        max_pending,
    )


def test_decoder_matches_reference_for_all_short_conversations():
    turn_types = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    for sequence in (
        sequence
        for size in range(1, 5)
        for sequence in product(turn_types, repeat=size)
    ):
        turns = [
            (role, text.format(position))
            for position, (role, text) in enumerate(sequence)
        ]
        assert decode(turns)[:2] == find_min_cost_repair(turns)[:2]


def test_decoder_emits_edits_incrementally_for_long_conversation():
    rng = random.Random(1)
    roles = [role for role in ["user", "assistant"] * 2000 if rng.random() > 0.1]
    _, edits, max_pending = decode([(role, "") for role in roles], [None] * len(roles))
    assert len(edits) > 3500 and max_pending < 20


@pytest.mark.parametrize("role", ["user", "assistant", "tool"])
@pytest.mark.parametrize("ending", [[], ["user"], ["assistant"], ["user", "assistant"]])
def test_persistent_tie_is_broken_by_comparing_full_paths(role, ending):
    turns = [
        (name, f"{position}.")
        for position, name in enumerate(["system", *[role] * 121, *ending])
    ]
    cost, edits, max_pending = decode(turns)
    assert (cost, edits) == find_min_cost_repair(turns)[:2] and max_pending > 100


@pytest.fixture(scope="module")
def untidy() -> list[tuple]:
    rng = random.Random(7)
    texts = ["Yes.", "No! \t", "", " \v", None, "\N{NO-BREAK SPACE}", "and then"]
    data = []
    for conv_id, n_turns in [
        *((n, rng.randint(1, 9)) for n in range(60)),
        (None, 12),
        (99, 150),
    ]:
        for turn in range(n_turns):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 8 + ["system", "", None, "user"]
            )
            text = rng.choice([f"Point {turn}?"] * 12 + [f"Point {turn}"] * 3 + texts)
            turn_number = rng.choice([turn] * 12 + [turn + 1, 2 * turn, None])
            data += [(conv_id, turn_number, role, text)] * rng.choice([1] * 12 + [0, 2])
    data += [(100, turn, "user", f"{turn}.") for turn in range(41)]
    data += [(101, 0, "user", "Hi.")] * 30
    return [
        *data,
        (102, 0, "user", "Long " * 400_000 + "."),
        (102, 1, "usher", "Añ 😀."),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("segment_turns", [1, 7, 10_000])
def test_repairs_match_reference_for_any_segment_size(spark, untidy, segment_turns):
    extra_columns = {
        name: lit("x") for name in ("edit", "segment", "conversation", "number")
    }
    turns_df = (
        create_df(spark, TURNS_SCHEMA, untidy).withColumns(extra_columns).repartition(3)
    )
    script_df = compute_edit_script(turns_df, segment_turns=segment_turns)
    turns_by_conv = group_turns_by_conversation(untidy)
    assert_rows_equal(
        build_repair_report(script_df),
        [build_report_row(*item) for item in turns_by_conv.items()],
    )
    assert_rows_equal(
        apply_edit_script(script_df),
        [
            (conv_id, turn_number, *turn)
            for conv_id, conv_turns in turns_by_conv.items()
            for turn_number, turn in enumerate(
                find_min_cost_repair([row[1:] for row in conv_turns])[2]
            )
        ],
    )


def test_example_conversation_with_default_and_custom_costs(spark):
    turns = [
        (0, "system", "Be kind."),
        (1, "assistant", "Hello."),
        (4, "user", "Why is"),
    ]
    turns_df = create_df(
        spark,
        TURNS_SCHEMA.replace("bigint", "string", 1),
        [("a", *turn) for turn in turns],
    )
    script_df = (
        compute_edit_script(turns_df)
        .orderBy("step")
        .select("edit", "cost", "role", "turn", "fault")
    )
    assert script_df.collect() == [
        ("K", 0, "system", 0, None),
        ("I", 3, "user", None, None),
        ("K", 0, "assistant", 1, None),
        ("D", 4, "user", 4, "truncated"),
    ]
    report_df = build_repair_report(
        compute_edit_script(turns_df, EditCosts(delete=9, rerole=1))
    )
    assert rows(report_df.drop("repaired_sha256")) == [("a", 2, 0, 0, 1, 1, 5, "KRR")]
    with pytest.raises(ValueError, match="insertion"):
        compute_edit_script(turns_df, EditCosts(insert=0))


def test_empty_input_and_expected_conversation_without_turns(spark):
    script_df = compute_edit_script(create_df(spark, TURNS_SCHEMA, []))
    assert (
        rows(build_repair_report(script_df)) == rows(apply_edit_script(script_df)) == []
    )
    report_df = build_repair_report(
        script_df, expected=create_df(spark, TURNS_SCHEMA, [(5,), (5,)])
    )
    assert rows(report_df) == [(5, 0, 0, 0, 0, 0, 0, "", sha256(""))]
