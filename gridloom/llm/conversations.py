"""Repair the structure of conversations with a minimum-cost edit script.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Roles are compared by their first letter. A turn can be kept (``K``), reassigned to the expected
role (``R``) or deleted (``D``), and an empty turn can be inserted (``I``).

Faults are detected with window functions, and edits are chosen by Viterbi decoding of the sorted
turns with :class:`SurvivorPaths`. No task needs a whole conversation: a long one is split into
*segments*, and the minimum-cost path through each is computed for every possible entry state. The
same search over those summaries resolves the states at the segment boundaries, after which each
segment is decoded independently, like a short conversation.
"""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lead,
    left,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from gridloom.llm.frames import limit_arrow_batch_size, map_rows, settle
from gridloom.llm.survivors import Transition, SurvivorPaths
from gridloom.operators.joins import Lookup, join_lookup
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import compute_once, spread, union_all
from gridloom.workers import Batches, map_batches

SEGMENT_TURNS = 10_000
FAULTS = ("blank", "duplicate", "truncated")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
_STATES = range(_END)
_SORT_COLUMNS = ["turn", "role", "text"]
_SEGMENT_KEY = ["conversation", "segment"]
_DECODER_COLUMNS = ["initial", "fault", "entry", "exit"]


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for a truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @property
    def slack(self) -> int:
        """The maximum difference in remaining repair cost between any two states."""
        return 2 * self.insert + self.delete


DEFAULT_COSTS = EditCosts()


def _expected_role(state: int) -> tuple[str, int]:
    """Return the initial of the role that is always valid next, and the resulting state."""
    return ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)


def _extend_move(
    move: Transition, edit: str, role: str, state: int, cost: int
) -> Transition:
    """Append an edit to a move, whose label holds the edits and any role initials they assign."""
    return Transition(
        (move.label[0] + edit, move.label[1] + role), state, move.cost + cost
    )


def _candidate_moves(
    costs: EditCosts, initial: str, fault: str | None, state: int
) -> Iterator[Transition]:
    """Yield the moves that consume a turn. Two insertions before it are never cheaper than none."""
    no_op = Transition(("", ""), state, 0)
    penalty = costs.truncated if fault == "truncated" else 0
    for prefix in (
        no_op,
        _extend_move(no_op, "I", *_expected_role(state), costs.insert),
    ):
        yield _extend_move(prefix, "D", "-", prefix.state, costs.delete)
        if fault in ("blank", "duplicate"):
            continue
        role, next_state = _expected_role(prefix.state)
        if initial == role:
            yield _extend_move(prefix, "K", "-", next_state, penalty)
        else:
            yield _extend_move(prefix, "R", role, next_state, costs.rerole + penalty)
        if (initial, prefix.state) == ("s", _START):
            yield _extend_move(prefix, "K", "-", _AFTER_SYSTEM, penalty)


def _finalise_move(costs: EditCosts, move: Transition) -> Transition:
    while move.state not in (_START, _AFTER_ASSISTANT):
        move = _extend_move(move, "I", *_expected_role(move.state), costs.insert)
    return move._replace(state=_END)


def _build_transitions(
    costs: EditCosts, initial: str, fault: str | None, exit_state: int | None
) -> dict:
    """Build a turn's transition table, restricted to ``exit_state`` if the turn ends a segment."""
    table = {}
    for state in _STATES:
        moves = _candidate_moves(costs, initial, fault, state)
        if exit_state == _END:
            moves = (_finalise_move(costs, move) for move in moves)
        table[state] = sorted(
            move for move in moves if exit_state in (None, move.state)
        )
    return table


def _decode(costs: EditCosts, batches: Batches) -> Batches:
    """Add each turn's ``edits`` and their ``roles``, buffering a turn only until it is decoded."""
    get_transitions = cache(partial(_build_transitions, costs))
    pending = deque()
    for batch in batches:
        pending.append(batch)
        decoded = []
        for initial, fault, entry, exit_state in zip(
            *batch.select(_DECODER_COLUMNS).to_pydict().values()
        ):
            if entry is not None:
                survivors = SurvivorPaths(entry, costs.slack)
            decoded += survivors.advance(get_transitions(initial, fault, exit_state))
        while decoded:
            turns = pending.popleft()
            if len(turns) > len(decoded):
                pending.appendleft(turns[len(decoded) :])
                turns = turns[: len(decoded)]
            edits, roles = map(pa.array, zip(*decoded[: len(turns)]))
            del decoded[: len(turns)]
            yield turns.append_column("edits", edits).append_column("roles", roles)


def _summarise_segments(costs: EditCosts, turns: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each segment's minimum cost per entry and exit state, ranked by edit sequence."""
    get_transitions = cache(partial(_build_transitions, costs))
    for segment_key, segment_rows in groupby(turns, itemgetter(0, 1)):
        searches = [SurvivorPaths(entry, costs.slack) for entry in _STATES]
        for *_, initial, fault, exit_state in segment_rows:
            for survivors in searches:
                survivors.advance(get_transitions(initial, fault, exit_state))
        for entry, survivors in enumerate(searches):
            for rank, exit_and_cost in enumerate(survivors.costs.items()):
                yield *segment_key, entry, rank, *exit_and_cost


def _resolve_boundary_states(
    costs: EditCosts, summaries: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each segment's entry and exit states in the optimal repair of its conversation."""
    for conversation, conversation_summaries in groupby(summaries, itemgetter(0)):
        survivors = SurvivorPaths(_START, costs.slack)
        for segment, paths in groupby(conversation_summaries, itemgetter(1)):
            transitions = {state: [] for state in _STATES}
            for *_, entry, _, exit_state, cost in paths:
                transitions[entry].append(
                    Transition((segment, entry, exit_state), exit_state, cost)
                )
            yield from (
                (conversation, *label) for label in survivors.advance(transitions)
            )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's position in its segment (``place``), role ``initial`` and ``fault``.

    ``entry`` is kept only on the first turn of a segment, and ``exit`` only on the last.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(*_SORT_COLUMNS)
    content_window = Window.partitionBy(
        *_SEGMENT_KEY, xxhash64("role", "text"), "role", "text"
    )
    last_character = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    is_duplicate = (row_number().over(content_window.orderBy("place")) > 1) | col(
        "was_said"
    )
    fault = (
        when(last_character == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_character.isin(".", "!", "?"), "truncated")
    )
    numbered = spread(turns, *_SEGMENT_KEY).withColumns(
        {
            "place": row_number().over(segment_window),
            "entry": when(row_number().over(segment_window) == 1, col("entry")),
            "exit": when(lead("role").over(segment_window).isNull(), col("exit")),
        }
    )
    flagged = numbered.withColumns({"initial": left("role", lit(1)), "fault": fault})
    return flagged.sortWithinPartitions(*_SEGMENT_KEY, "place")


def _split_long_conversations(
    turns: DataFrame, costs: EditCosts, segment_turns: int
) -> DataFrame:
    """Split long conversations into segments, with the context to decode each independently."""
    numbered = number_rows(turns, ["conversation"], _SORT_COLUMNS, "number")
    content_hash = sha2(to_json(struct("role", "text")), 256)
    segmented = numbered.withColumns(
        {"segment": expr(f"(number - 1) DIV {segment_turns}"), "said": content_hash}
    )
    first_seen = segmented.groupBy("conversation", "said").agg(
        F.min("segment").alias("first_segment")
    )
    annotated = settle(
        join_lookup(
            segmented, first_seen, ["conversation", "said"], ["number"]
        ).selectExpr(
            *_SEGMENT_KEY,
            *_SORT_COLUMNS,
            "segment > first_segment AS was_said",
            f"{_START} AS entry",
            f"IF(segment = (n_turns - 1) DIV {segment_turns}, {_END}, NULL) AS exit",
            f"number % {segment_turns} = 0 AS ends_segment",
        )
    )
    key_ddl = annotated.select(*_SEGMENT_KEY).schema.toDDL()
    search_input = _with_faults(annotated).select(
        *_SEGMENT_KEY, "initial", "fault", "exit"
    )
    schema = f"{key_ddl}, entry int, rank int, exit int, cost bigint"
    summaries = spread(
        map_rows(search_input, partial(_summarise_segments, costs), schema),
        "conversation",
    )
    sorted_summaries = summaries.sortWithinPartitions(*_SEGMENT_KEY, "entry", "rank")
    states = map_rows(
        sorted_summaries,
        partial(_resolve_boundary_states, costs),
        f"{key_ddl}, entry int, exit int",
    )
    previous_initials = annotated.filter("ends_segment").selectExpr(
        "conversation", "segment + 1 AS segment", "left(role, 1) AS initial_before"
    )
    boundaries = states.join(previous_initials, _SEGMENT_KEY, "left")
    return annotated.drop("entry", "exit", "ends_segment").join(
        boundaries, _SEGMENT_KEY
    )


def _assign_segments(
    turns: DataFrame, costs: EditCosts, segment_turns: int
) -> DataFrame:
    """Add each turn's ``segment`` and its boundary states. A short conversation is one segment."""
    turn_counts = turns.groupBy("conversation").agg(count("*").alias("n_turns"))
    long_conversations = Lookup(turn_counts.filter(col("n_turns") > segment_turns))
    defaults = {"segment": "0L", "entry": _START, "exit": _END, "was_said": "false"}
    default_columns = {name: expr(str(value)) for name, value in defaults.items()}
    default_columns["initial_before"] = lit(None).cast("string")
    if long_conversations.rows.isEmpty():
        # Spark would constant-fold the segment out of the window partition keys and shuffle again.
        return compute_once(turns, **default_columns)
    with_counts = long_conversations.attach_to(
        turns, ["conversation"], _SORT_COLUMNS, "left"
    )
    short = (
        with_counts.filter("n_turns IS NULL")
        .drop("n_turns")
        .withColumns(default_columns)
    )
    return short.unionByName(
        _split_long_conversations(
            with_counts.filter("n_turns IS NOT NULL"), costs, segment_turns
        )
    )


def compute_edit_script(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Compute the cheapest edits that make each conversation valid, breaking ties by sort order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A turn's
    ``fault`` is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (same role
    and text as an earlier turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank
    and duplicate turns must be deleted. ``segment_turns`` limits how many turns of a conversation
    a task processes together, and does not affect the result.

    The result has one row per ``edit``, sequenced by ``step``, with its ``cost`` and the resulting
    ``role`` and ``text``. Edits other than insertions also have the source ``turn`` and ``fault``,
    and ``is_illegal``, which is true if the turn's original role may not follow the previous one.

    A null role or text is treated as a single space. Null turn numbers sort first and ties are
    ordered by role and text, so a repeated row is flagged as a duplicate. Rows with a null id form
    one conversation. Texts are compared in full regardless of length. Empty input yields no edits.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            "no cost may be negative, and an insertion must cost something"
        )
    limit_arrow_batch_size(turns.sparkSession)
    sanitised_exprs = (
        f"make_valid_utf8(coalesce(string({name}), ' ')) AS {name}"
        for name in _SORT_COLUMNS[1:]
    )
    # Wrap the id in a struct to make it a null-safe join key.
    keyed = turns.selectExpr(
        "struct(conv_id) AS conversation", "bigint(turn) AS turn", *sanitised_exprs
    )
    previous_initial = lag("initial").over(
        Window.partitionBy(*_SEGMENT_KEY).orderBy("place")
    )
    role_pair = concat(coalesce(previous_initial, "initial_before"), "initial")
    flagged = (
        _with_faults(_assign_segments(keyed, costs, segment_turns))
        .withColumn(
            "is_illegal", coalesce(~role_pair.isin("su", "ua", "au"), lit(False))
        )
        .select(*_SEGMENT_KEY, "place", *_SORT_COLUMNS, "is_illegal", *_DECODER_COLUMNS)
        .sortWithinPartitions(*_SEGMENT_KEY, "place")
    )
    schema = f"{flagged.schema.toDDL()}, edits string, roles string"
    edits = map_batches(flagged, partial(_decode, costs), schema).selectExpr(
        "*", "posexplode(split(edits, '')) AS (edit_no, edit)"
    )
    role_expr = """CASE substring(roles, edit_no + 1, 1)
              WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE role END"""
    cost_expr = f"""CASE edit WHEN 'I' THEN {costs.insert} WHEN 'D' THEN {costs.delete}
               ELSE IF(edit = 'R', {costs.rerole}, 0)
                    + IF(fault = 'truncated', {costs.truncated}, 0) END"""
    return settle(
        edits.selectExpr(
            "conversation.conv_id",
            "struct(segment, place, edit_no) AS step",
            "edit",
            f"{cost_expr} AS cost",
            f"{role_expr} AS role",
            "IF(edit = 'I', '', text) AS text",
            *(
                f"IF(edit = 'I', NULL, {name}) {name}"
                for name in ("turn", "fault", "is_illegal")
            ),
        )
    )


def apply_edit_script(script: DataFrame) -> DataFrame:
    """Apply a :func:`compute_edit_script` result and return the repaired turns, numbered from 0."""
    retained = script.filter("edit <> 'D'").select("conv_id", "step", "role", "text")
    numbered = number_rows(retained, ["conv_id"], ["step"], "number")
    return numbered.selectExpr("conv_id", "number - 1 AS turn", "role", "text")


def _fingerprint_edits(edits: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conversation_edits in groupby(edits, itemgetter(0)):
        audit = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, edit, line in conversation_edits:
            audit += edit
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        yield conv_id, audit.decode(), digest.hexdigest()


def build_repair_report(
    script: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarise a :func:`compute_edit_script` result, with one row per ``conv_id``.

    Each row counts the ``gaps`` in the turn numbers, each fault type and the ``illegal`` role
    transitions. It also has the repair ``cost``, the concatenated edits (``audit``) and the SHA-256
    of the repaired ``role:text`` lines. Every ``conv_id`` in ``expected`` is included; a
    conversation without turns has zero counts and no edits.

    Partial digests cannot be merged, so each conversation is streamed through a single task.
    """
    key_ddl = script.select("conv_id").schema.toDDL()
    sorted_script = spread(script, "conv_id").sortWithinPartitions("conv_id", "step")
    line_expr = "binary(IF(edit = 'D', NULL, role || ':' || text)) AS line"
    lines = sorted_script.selectExpr("conv_id", "binary(edit) AS edit", line_expr)
    dfs = [
        script,
        map_rows(lines, _fingerprint_edits, f"{key_ddl}, audit string, digest string"),
    ]
    if expected is not None:
        dfs.append(expected.select("conv_id"))
    gaps_expr = (
        "cast(max(turn) AS decimal(20, 0)) - min(turn) + 1 - count(DISTINCT turn)"
    )
    aggregations = (
        f"try_cast(coalesce({gaps_expr}, 0) AS bigint) AS gaps",
        *(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULTS),
        "count_if(is_illegal) AS illegal",
        "coalesce(sum(cost), 0) AS cost",
        "coalesce(max(audit), '') AS audit",
        "coalesce(max(digest), sha2('', 256)) AS repaired_sha256",
    )
    return union_all(dfs).groupBy("conv_id").agg(*map(expr, aggregations))
