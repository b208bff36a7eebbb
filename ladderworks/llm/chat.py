"""Format conversations as training text with a loss mask, using only built-in Spark expressions.

A template defines the turn delimiters, the segments included in the loss, and a finite-state machine over the roles.
The state is just the previous turn's role, so transitions are validated with an ordered window, which is split into
slices for very long conversations.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    url_decode,
    url_encode,
    xxhash64,
    zip_with,
)

from ladderworks.llm.frames import id_key, text_or_empty
from ladderworks.operators.timeline import Timeline

START = None


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format with three segments per turn: ``header`` (opening, role, separator), ``text`` and ``closing``.

    ``transitions`` maps each state (``START`` or the previous role) to the roles allowed next. A conversation is
    complete if it ends in one of ``final_roles``. ``loss_on`` lists the (role, segment) pairs included in the loss.
    In a turn's text, the ``escape`` character is doubled and inserted after the first character of each control string.
    """

    opening: str
    separator: str
    closing: str
    control_strings: tuple[str, ...]
    transitions: Mapping[str | None, Collection[str]]
    final_roles: Collection[str] = ("assistant",)
    loss_on: Collection[tuple[str, str]] = (("assistant", "text"),)
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = self.control_strings
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in controls
        ):
            raise ValueError(
                "The escape is one character, and control strings are two or more other ones"
            )
        if any(
            b.startswith(a[i:]) or b in a[i:]
            for a in controls
            for b in controls
            for i in range(1, len(a))
        ):
            raise ValueError(
                "Control strings that can overlap cannot be told from text"
            )
        if not all(
            any(control in marker for control in controls)
            for marker in (self.opening, self.closing)
        ):
            raise ValueError(
                "The opening and the closing must each hold a control string"
            )
        if (
            not self.separator
            or self.separator[0].isalnum()
            or self.separator[0] in "%+.-*_"
        ):
            raise ValueError(
                "The separator must start with a character that a percent-encoded role cannot hold"
            )

    def escaped(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no control strings."""
        text = replace(text, lit(self.escape), lit(2 * self.escape))
        for control in self.control_strings:
            text = replace(
                text, lit(control), lit(control[0] + self.escape + control[1:])
            )
        return text

    def unescaped(self, text: Column) -> Column:
        """Unescape ``text``; the inverse of :meth:`escaped`."""
        return regexp_replace(text, f"(?s){_escape_regex(self.escape)}(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is allowed."""
        allowed_transitions = [
            (source, target)
            for source, targets in self.transitions.items()
            for target in targets
        ]
        return _matches_any_pair(allowed_transitions, state, role)

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as an array of (``text``, ``loss``) structs, percent-encoding the role to escape delimiters."""
        parts = {
            "header": concat(lit(self.opening), url_encode(role), lit(self.separator)),
            "text": self.escaped(text),
            "closing": lit(self.closing),
        }
        loss_mask = {
            name: _matches_any_pair(self.loss_on, role, lit(name)) for name in parts
        }
        return array(
            *[
                struct(part.alias("text"), loss_mask[name].alias("loss"))
                for name, part in parts.items()
            ]
        )

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""
        turn_pattern = f"(?s){_escape_regex(self.opening)}(.*?){_escape_regex(self.separator)}(.*?){_escape_regex(self.closing)}"
        return zip_with(
            regexp_extract_all(formatted, lit(turn_pattern), 1),
            regexp_extract_all(formatted, lit(turn_pattern), 2),
            lambda role, text: struct(
                url_decode(role).alias("role"), self.unescaped(text).alias("text")
            ),
        )

    def learned_text(self, segments: Column) -> Column:
        """Concatenate and unescape the text of all segments included in the loss."""
        return self.unescaped(
            array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
        )


CHATML = ChatTemplate(
    opening="<|im_start|>",
    separator="\n",
    closing="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text``, without aggregating by conversation.

    Returns one row per turn with ``conv_id``, its 1-based ``position``, ``role``, ``segments``, ``in_order`` (the role
    transition is allowed) and ``completes`` (it is the last turn and has a final role). Out-of-order turns are still
    formatted, and the state machine continues from their role.

    A null text or role is treated as empty, and long texts are not truncated. Null turn numbers sort last; ties are
    broken by role, then by the text's first 32 characters and its hash. Duplicate rows count as separate turns. Rows
    with a null ``conv_id`` form one conversation. Empty input produces empty output. Other columns are ignored.
    """
    return _validate_and_format_turns(turns, template).drop("conv_key")


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Aggregate :func:`format_turns` output into one training example per conversation, which must fit in one row.

    Returns ``conv_id``, the formatted ``text``, its ``segments`` with their loss flags, ``first_fault`` (the position
    of the first out-of-order turn, or null) and ``valid`` (all turns are in order and the conversation is complete).
    """
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    grouped = _validate_and_format_turns(turns, template).groupBy("conv_key", "conv_id")
    conversations = grouped.agg(
        flatten(sorted_turns["segments"]).alias("segments"),
        expr("min(position) FILTER (WHERE NOT in_order) AS first_fault"),
        expr("bool_and(in_order) AND bool_or(completes) AS valid"),
    )
    text = array_join(col("segments.text"), "")
    return conversations.select(
        "conv_id", text.alias("text"), "segments", "first_fault", "valid"
    )


def _validate_and_format_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = coalesce("role", lit(""))
    normalized_turns = turns.select(
        id_key("conv_id").alias("conv_key"),
        "conv_id",
        "turn",
        role.alias("role"),
        text_or_empty().alias("text"),
        struct(substring(text_or_empty(), 1, 32), xxhash64(text_or_empty())).alias(
            "text_order"
        ),
    )
    timeline = Timeline.of(
        normalized_turns, ["conv_key"], ["isnull(turn)", "turn", "role", "text_order"]
    )
    numbered_turns = (
        timeline.numbered("position").lag("state", "role").marked_last("is_last").rows
    )
    return numbered_turns.select(
        "conv_key",
        "conv_id",
        "position",
        "role",
        template.segments(col("role"), col("text")).alias("segments"),
        template.allows(col("state"), col("role")).alias("in_order"),
        (col("is_last") & col("role").isin(*template.final_roles)).alias("completes"),
    )


def _matches_any_pair(
    pairs: Collection[tuple[str | None, str]], first: Column, second: Column
) -> Column:
    condition = lit(False)
    for expected_first, expected_second in pairs:
        condition = condition | (
            first.eqNullSafe(expected_first) & (second == expected_second)
        )
    return condition


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
