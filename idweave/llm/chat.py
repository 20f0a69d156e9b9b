"""Render logged chat turns as training text, repairing invalid role sequences at minimum cost.

A valid conversation has an optional system turn followed by alternating user and assistant turns, and
ends with the assistant. A tool turn may also appear between two assistant turns. Dynamic programming
over this state machine finds the cheapest way to make a conversation valid by merging a turn into the
previous one, relabelling it, or inserting empty turns. No text is ever dropped.

Very long conversations are split into parts, and the repair is still globally optimal. Each part
produces a small state-to-state cost matrix, these matrices determine the optimal boundary states,
and each part is then repaired with its start and end states fixed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from idweave.kernels.arrays import Batches
from idweave.llm.batches import numbers
from idweave.llm.frames import sanitize_utf8
from idweave.llm.sweeps import add_running_total
from idweave.settings import task_count
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

# The state is the role of the previous turn. The fifth value means START as a state and UNKNOWN as a role.
ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL, START = _STATES = range(5)
UNKNOWN = START
VALID_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "model"),
    TOOL: ("tool", "function"),
}

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_CONVERSATION_BATCH_SIZE = 256
_RENDERED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["n_turns", "merges", "relabels", "insertions", "cost"], pa.int64()
        ),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. A turn can only be relabelled as user or assistant."""

    merge: int = 2
    insert: int = 4
    relabel: int = 5


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. Any ``marker`` in message text is escaped so it cannot start a new turn."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    marker: str = "<|"
    defused_marker: str = "< |"


class _Transition(NamedTuple):
    """The cost and repair operations of one turn's state transition."""

    cost: float
    inserted: tuple[int, ...] = ()
    is_merge: bool = False


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 2048,
) -> DataFrame:
    """Repair and render conversations from rows of (conv_id, turn, role, text).

    Output columns: conv_id, part, n_parts, n_turns, merges, relabels, insertions, cost, the message ``roles``,
    the rendered ``text``, and ``assistant_spans`` (character offsets for a loss mask). Each conversation
    produces one row unless it exceeds ``max_turns`` turns, in which case it is split into parts, numbered
    from 0, that concatenate to the full text.

    Rows are deduplicated. Turns are ordered by turn number (nulls last), then role (system, user, assistant,
    tool), then text. Null text is treated as empty, and null or unknown roles are relabelled.
    Turns with a null conv_id are dropped, and empty input produces no rows. Other columns are ignored.
    """
    role_name = F.lower(F.trim(turns["role"]))
    known_roles = (
        F.when(role_name.isin(*aliases), role) for role, aliases in ROLE_NAMES.items()
    )
    normalized = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"],
        turns["turn"].isNull().alias("unnumbered"),
        turns["turn"],
        F.coalesce(*known_roles, F.lit(UNKNOWN)).alias("role"),
        F.coalesce(sanitize_utf8(turns["text"]), F.lit("")).alias("text"),
    )
    long_convs = materialize(
        normalized.groupBy("conv_id").count().where(F.col("count") > max_turns),
        "long-conversations",
    )
    short_convs = _collect_turns(
        lookup(normalized, long_convs, "conv_id", "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    parts = short_convs.selectExpr(
        "*", "1L AS n_parts", f"{START}L AS first_state", f"{START}L AS last_state"
    )
    if long_turn_count := long_convs.agg(F.sum("count")).first()[0]:
        long_turns = lookup(normalized, long_convs, "conv_id", "left_semi")
        parts = parts.unionByName(
            _parts_with_boundary_states(long_turns, long_turn_count, max_turns, costs)
        )
    schema = StructType(
        [
            *parts.select("conv_id", "part", "n_parts").schema,
            *from_arrow_schema(_RENDERED_SCHEMA),
        ]
    )
    return parts.mapInArrow(partial(_format, costs, template), schema)


def _collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate sorted, distinct turns into (conv_id, part, roles, texts). Part sizes must be bounded."""
    turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER))).alias("turns")
    parts = df.groupBy("conv_id", "part").agg(turns)
    return parts.selectExpr(
        "conv_id", "part", "turns.role AS roles", "turns.text AS texts"
    )


def _parts_with_boundary_states(
    turns: DataFrame, row_count: int, max_turns: int, costs: RepairCosts
) -> DataFrame:
    distinct_turns = materialize(
        turns.distinct().withColumn("step", F.lit(1)), "long-turns"
    )
    ranked = add_running_total(
        distinct_turns,
        ["conv_id", *_TURN_ORDER],
        task_count(turns.sparkSession, row_count),
    )
    conv_offsets = materialize(
        ranked.groupBy("conv_id").agg(F.min("total").alias("first")), "first-turns"
    )
    numbered = lookup(ranked, conv_offsets, "conv_id").withColumn(
        "part", F.expr(f"(total - first) DIV {max_turns}")
    )
    parts = materialize(_collect_turns(numbered), "parts")
    key_schema = parts.select("conv_id", "part").schema
    boundaries = (
        parts.drop("texts")
        .mapInArrow(
            partial(_part_costs, costs),
            StructType([*key_schema]).add("costs", ArrayType(DoubleType())),
        )
        .groupBy("conv_id")
        .applyInArrow(
            lambda part_costs: _boundary_states(costs, part_costs),
            StructType([*key_schema])
            .add("n_parts", "long")
            .add("first_state", "long")
            .add("last_state", "long"),
        )
    )
    return parts.join(boundaries, ["conv_id", "part"])


def _filler_turns(state: int, role: int) -> tuple[int, ...]:
    """Return the shortest sequence of roles to insert between ``state`` and ``role`` to make the order valid."""
    paths = [(state,)]
    while role not in VALID_TRANSITIONS[paths[0][-1]]:
        path = paths.pop(0)
        paths += [(*path, next_role) for next_role in VALID_TRANSITIONS[path[-1]]]
    return paths[0][1:]


def _closing_turns(state: int) -> tuple[int, ...]:
    return () if state == ASSISTANT else (*_filler_turns(state, ASSISTANT), ASSISTANT)


def _cheapest_transition(
    costs: RepairCosts, role: int, state: int, target_role: int
) -> _Transition:
    """Return the cheapest transition from ``state`` that emits a turn labelled ``role`` as ``target_role``."""
    if (
        target_role not in (role, USER, ASSISTANT)
        or target_role == START
        or (target_role == SYSTEM and state not in (START, SYSTEM))
    ):
        return _Transition(np.inf)
    relabel_cost = costs.relabel * (target_role != role)
    candidates = []
    if target_role == state:
        candidates.append(_Transition(relabel_cost + costs.merge, is_merge=True))
    if not target_role == state == SYSTEM:
        inserted = _filler_turns(state, target_role)
        candidates.append(
            _Transition(relabel_cost + costs.insert * len(inserted), inserted)
        )
    return min(candidates)


def _turn_costs(costs: RepairCosts) -> np.ndarray:
    """Return transition costs indexed by (role, previous state, next state)."""
    return np.array(
        [_cheapest_transition(costs, *case).cost for case in product(_STATES, repeat=3)]
    ).reshape((len(_STATES),) * 3)


def _closing_costs(costs: RepairCosts) -> np.ndarray:
    return np.array(
        [costs.insert * len(_closing_turns(state)) for state in _STATES], float
    )


def _single_state_costs(state: int) -> np.ndarray:
    return np.where(np.array(_STATES) == state, 0, np.inf)


def _viterbi(
    cost_matrices: np.ndarray, first_state: int, terminal_costs: np.ndarray
) -> list[int]:
    """Return the minimum-cost state sequence, including the initial state, given one cost matrix per step."""
    best_costs = _single_state_costs(first_state)
    backpointers = np.empty(cost_matrices.shape[:2], np.uint8)
    for step, matrix in enumerate(cost_matrices):
        path_costs = best_costs[:, None] + matrix
        backpointers[step], best_costs = path_costs.argmin(axis=0), path_costs.min(
            axis=0
        )
    states = [int((best_costs + terminal_costs).argmin())]
    for predecessors in backpointers[::-1]:
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def _part_costs(costs: RepairCosts, batches: Batches) -> Batches:
    """Compute each part's cost matrix as the min-plus product of its turns' cost matrices."""
    turn_costs = _turn_costs(costs)
    for batch in batches:
        cost_matrices = [
            reduce(
                lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1),
                turn_costs[roles.as_py()],
            ).ravel()
            for roles in batch["roles"]
        ]
        yield batch.drop_columns("roles").append_column(
            "costs", pa.array(cost_matrices, pa.list_(pa.float64()))
        )


def _boundary_states(costs: RepairCosts, parts: pa.Table) -> pa.Table:
    """Find the optimal states between one conversation's parts. Needs only each part's 5x5 cost matrix, not its turns."""
    parts = parts.sort_by("part")
    cost_matrices = numbers(parts["costs"].combine_chunks().flatten()).reshape(
        len(parts), len(_STATES), len(_STATES)
    )
    states = _viterbi(cost_matrices, START, _closing_costs(costs))
    boundaries = {
        "n_parts": [len(parts)] * len(parts),
        "first_state": states[:-1],
        "last_state": states[1:],
    }
    return pa.table({"conv_id": parts["conv_id"], "part": parts["part"], **boundaries})


def _format(costs: RepairCosts, template: ChatTemplate, batches: Batches) -> Batches:
    turn_costs = _turn_costs(costs)
    closing_costs = _closing_costs(costs)

    @lru_cache(maxsize=1024)
    def plan_repairs(
        roles: tuple[int, ...], first_state: int, last_state: int | None
    ) -> list[tuple[int, int, _Transition]]:
        terminal_costs = (
            closing_costs if last_state is None else _single_state_costs(last_state)
        )
        states = _viterbi(turn_costs[list(roles)], first_state, terminal_costs)
        steps = zip(roles, pairwise(states))
        return [
            (role, next_state, _cheapest_transition(costs, role, state, next_state))
            for role, (state, next_state) in steps
        ]

    for batch in batches:
        for start in range(0, len(batch), _CONVERSATION_BATCH_SIZE):
            parts = batch[start : start + _CONVERSATION_BATCH_SIZE]
            rendered = []
            for part in parts.drop_columns("conv_id").to_pylist():
                is_last = part["part"] + 1 == part["n_parts"]
                repair_plan = plan_repairs(
                    tuple(part["roles"]),
                    part["first_state"],
                    None if is_last else part["last_state"],
                )
                rendered.append(
                    _render(
                        costs,
                        template,
                        repair_plan,
                        part["texts"],
                        part["first_state"],
                        is_last,
                    )
                )
            keys = parts.select(["conv_id", "part", "n_parts"])
            columns = pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA)
            yield pa.record_batch(
                [*keys.columns, *columns.columns],
                [*keys.column_names, *_RENDERED_SCHEMA.names],
            )


class _Transcript:
    """Incremental transcript builder. A message stays open until the next one begins, possibly in the next part."""

    def __init__(self, template: ChatTemplate, state: int):
        self.template, self.state = template, state
        self.fragments = []
        self.length = 0
        self.roles = []
        self.spans = []

    def write(self, text: str) -> None:
        """Append text to the current message and update the assistant spans."""
        start = self.length
        self._append(text)
        if self.state == ASSISTANT and text:
            if self.spans and self.spans[-1]["end"] == start:
                start = self.spans.pop()["start"]
            self.spans.append({"start": start, "end": self.length})

    def begin(self, *roles: int) -> None:
        """Start a new message for each role, closing the previous one."""
        for role in roles:
            self.close()
            self._append(self.template.opening.format(role=ROLES[role]))
            self.roles.append(ROLES[role])
            self.state = role

    def close(self) -> None:
        """Close the current message, if any."""
        if self.state != START:
            self._append(self.template.closing)

    def _append(self, text: str) -> None:
        self.fragments.append(text)
        self.length += len(text)


def _render(
    costs: RepairCosts,
    template: ChatTemplate,
    repair_plan: Sequence[tuple[int, int, _Transition]],
    texts: Sequence[str],
    first_state: int,
    is_last: bool,
) -> dict:
    transcript = _Transcript(template, first_state)
    stats = Counter(merges=0, relabels=0, insertions=0, cost=0)
    for (role, target_role, transition), text in zip(repair_plan, texts):
        if transition.is_merge:
            transcript.write(template.joiner)
        else:
            transcript.begin(*transition.inserted, target_role)
        transcript.write(text.replace(template.marker, template.defused_marker))
        stats.update(
            merges=transition.is_merge,
            relabels=target_role != role,
            insertions=len(transition.inserted),
            cost=transition.cost,
        )
    if is_last:
        closing_roles = _closing_turns(transcript.state)
        transcript.begin(*closing_roles)
        transcript.close()
        stats.update(
            insertions=len(closing_roles), cost=costs.insert * len(closing_roles)
        )
    rendered = {
        "roles": transcript.roles,
        "assistant_spans": transcript.spans,
        "text": "".join(transcript.fragments),
    }
    return {"n_turns": len(texts), **stats, **rendered}
