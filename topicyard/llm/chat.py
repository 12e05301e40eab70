"""Format conversations for training from a declarative template, using only built-in functions.

The template is a finite-state machine whose state is the previous turn's role. Each turn is checked
against the allowed transitions and emits text segments, each with a loss mask flag. Control strings
in the text are escaped reversibly, so content cannot be mistaken for a turn boundary.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    max_by,
    min_by,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
)

from topicyard.operators.ordered import running, running_max, running_sum

_ESCAPE = "&"


@dataclass(frozen=True)
class Role:
    """A state in the state machine: how a role's turns are formatted and which roles may follow."""

    opening: str
    closing: str
    followers: Collection[str] = ()
    may_start: bool = False
    may_end: bool = False
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Roles by name and reserved ``controls``. Every marker must start with a control string.

    Turns with an unknown role use the three ``unknown`` markers: one before the role name, one
    between the name and the text, and one after the text.
    """

    roles: Mapping[str, Role]
    controls: Sequence[str]
    unknown: tuple[str, str, str]
    begin: str = ""

    def __post_init__(self) -> None:
        markers = [
            *self.unknown,
            *(m for r in self.roles.values() for m in (r.opening, r.closing)),
        ]
        if not all(marker.startswith(tuple(self.controls)) for marker in markers):
            raise ValueError("every marker must start with a control string")
        if any(
            not re.fullmatch(rf"[^{_ESCAPE};\d][^{_ESCAPE};]*", c)
            for c in self.controls
        ):
            raise ValueError("a control string could be mistaken for part of an escape")
        for a, b in product(self.controls, repeat=2):
            if a != b and a in b or any(b.startswith(a[n:]) for n in range(1, len(a))):
                raise ValueError(f"the control strings {a!r} and {b!r} can overlap")
        openings = self._openings()
        if sum(a.startswith(b) for a, b in product(openings, repeat=2)) > len(openings):
            raise ValueError("one opening marker starts with another")

    def escape(self, text: Column) -> Column:
        """Escape ``&`` as ``&0;`` and the n-th control string as ``&n;``."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), self._escapes(), text
        )

    def unescape(self, text: Column) -> Column:
        replacements = [(escaped, raw) for raw, escaped in reversed(self._escapes())]
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def strip_markers(turn: Column, opening: str, closing: str) -> Column:
            return substring(
                turn, len(opening) + 1, length(turn) - len(opening + closing)
            )

        def parse_turn(turn: Column) -> Column:
            opening, separator, closing = self.unknown
            role_and_text = strip_markers(turn, opening, closing)
            role, text = (
                split_part(role_and_text, lit(separator), lit(n)) for n in (1, 2)
            )
            for name, spec in self.roles.items():
                is_role = turn.startswith(spec.opening)
                role = when(is_role, self.escape(lit(name))).otherwise(role)
                text = when(
                    is_role, strip_markers(turn, spec.opening, spec.closing)
                ).otherwise(text)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        boundary_pattern = f"(?!\\A)(?={'|'.join(map(re.escape, self._openings()))})"
        turns = split(substr(formatted, lit(len(self.begin) + 1)), boundary_pattern)
        return transform(turns, parse_turn)

    def _openings(self) -> list[str]:
        return [self.unknown[0], *(role.opening for role in self.roles.values())]

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (raw, f"{_ESCAPE}{n};") for n, raw in enumerate([_ESCAPE, *self.controls])
        ]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", followers=["user"], may_start=True),
        "user": Role("[INST]", "[/INST]", followers=["assistant"], may_start=True),
        "assistant": Role(
            "[REPLY]", "</s>", followers=["user"], may_end=True, loss=True
        ),
    },
    controls="<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [ROLE] [SAYS] [/SAYS]".split(),
    unknown=("[ROLE]", "[SAYS]", "[/SAYS]"),
    begin="<s>",
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns for each row ``conv_id``, ``position`` (1-based), ``role``, ``segments`` (an array of
    ``text`` and ``loss``) and ``fault``, which is null or one of ``missing_turn``,
    ``repeated_turn``, ``unknown_role`` and ``out_of_order``. An invalid turn is still formatted,
    and the state machine continues from its role. Very long conversations are split across tasks.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated
    as empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role = col("role")
    turn = col("turn")
    previous = col("previous")
    ordered_turns = running(
        turns.select(
            "conv_id",
            "turn",
            *(coalesce(c, lit("")).alias(c) for c in ("role", "text")),
        ),
        ["conv_id"],
        ["turn"],
        ties=["role", "text"],
        position=running_sum(lit(1)),
        previous=running_max(struct("turn", "role"), before=True),
    )
    start_roles = [name for name, spec in template.roles.items() if spec.may_start]
    is_allowed = when(previous.isNull(), role.isin(start_roles))
    for name, spec in template.roles.items():
        is_allowed = is_allowed.when(
            previous["role"] == name, role.isin(list(spec.followers))
        )
    fault = (
        when(turn.isNull(), "missing_turn")
        .when(turn == previous["turn"], "repeated_turn")
        .when(~role.isin(list(template.roles)), "unknown_role")
        .when(~is_allowed.otherwise(False), "out_of_order")
    )
    return ordered_turns.withColumn("text", template.escape(col("text"))).select(
        "conv_id",
        "position",
        "role",
        _segments(template).alias("segments"),
        fault.alias("fault"),
    )


def validate(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return the first ``fault`` of each conversation from :func:`format_turns`, or null if valid.

    A conversation whose last role is not allowed to end it is marked ``unfinished``.
    """
    return formatted.groupBy("conv_id").agg(_first_fault(template))


def assemble(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Like :func:`validate`, but also return each conversation's ``segments`` and full ``text``.

    Conversations that are too large for one row should be processed turn by turn instead.
    """
    sorted_segments = sort_array(collect_list(struct("position", "segments")))[
        "segments"
    ]
    return (
        formatted.groupBy("conv_id")
        .agg(_first_fault(template), flatten(sorted_segments).alias("segments"))
        .withColumn("text", array_join("segments.text", ""))
    )


def _first_fault(template: ChatTemplate) -> Column:
    first_fault = min_by("fault", when(col("fault").isNotNull(), col("position")))
    end_roles = [name for name, spec in template.roles.items() if spec.may_end]
    unfinished = when(~max_by("role", "position").isin(end_roles), "unfinished")
    return coalesce(first_fault, unfinished).alias("fault")


def _segments(template: ChatTemplate) -> Column:
    """Build a turn's array of segments from its escaped ``text``."""

    def to_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    role, text = col("role"), col("text")
    opening, separator, closing = template.unknown
    segments = array(
        *map(to_segment, (opening, template.escape(role), separator, text, closing))
    )
    for name, spec in template.roles.items():
        suffix = to_segment(spec.closing, spec.loss_on_closing)
        role_segments = array(
            to_segment(spec.opening), to_segment(text, spec.loss), suffix
        )
        segments = when(role == name, role_segments).otherwise(segments)
    prefix = when(col("position") == 1, array(to_segment(template.begin))).otherwise(
        array()
    )
    return concat(prefix, segments) if template.begin else segments
