"""Convert a chat event log into training text with a loss mask, using only built-in Spark functions.

Each event has a ``conv_id``, a ``seq`` that orders it within its conversation, the ``message_id`` it applies to,
a ``kind``, a ``role`` and a ``text``. The kinds are:

- ``message``, ``edit`` and ``regenerate``: overwrite the message content with ``text``.
- ``delta``: append a streamed chunk of ``text`` to the message.
- ``delete``: delete the message. A later ``message``, ``edit`` or ``regenerate`` event restores it.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.documents import evaluate_once, sanitize_text
from stepfree.operators.joins import lookup_join, measured
from stepfree.operators.ordering import number_rows_within
from stepfree.storage.scratch import materialize

# Listed in tie-break order for events with the same ``seq``.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

TURNS_PER_PART = 1000

ESCAPE = "&#"


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``turn_start``, role, newline, text, ``turn_end``, newline.

    Turn markers, ``reserved`` strings and ``&#`` in the text are escaped by replacing their first character with a
    character reference: ``</s>`` becomes ``&#60;/s>``. This prevents message text from being parsed as a marker.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            not control or control[0] in "&#;0123456789" for control in self._controls()
        ):
            raise ValueError(
                "A control string can't be empty or start with a character that escapes are made of"
            )

    def header(self, role: Column) -> Column:
        """Build the turn header: the start marker, the escaped role and a newline."""
        escaped_role = F.replace(
            self.escape(role), F.lit("\n"), F.lit(_to_character_reference("\n"))
        )
        return F.concat(F.lit(self.turn_start), escaped_role, F.lit("\n"))

    def escape(self, text: Column) -> Column:
        """``text`` without any control string."""
        replacements = [
            (control, _to_character_reference(control[0]) + control[1:])
            for control in (ESCAPE, *self._controls())
        ]
        return _apply_replacements(text, replacements)

    def unescape(self, text: Column) -> Column:
        """Restore an escaped text or role to its original value."""
        escaped_chars = dict.fromkeys(
            control[0] for control in (*self._controls(), "\n", ESCAPE)
        )
        return _apply_replacements(
            text, [(_to_character_reference(char), char) for char in escaped_chars]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of turns, each with a ``role`` and ``text``."""

        def parse_turn(chunk: Column) -> Column:
            role = F.substring_index(chunk, "\n", 1)
            text = F.substring(
                chunk,
                F.length(role) + 2,
                F.length(chunk) - F.length(role) - len(self.turn_end) - 2,
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        chunks = F.split(
            formatted, "".join(f"\\x{{{ord(char):x}}}" for char in self.turn_start)
        )
        return F.transform(F.filter(chunks, lambda _, index: index > 0), parse_turn)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each span of a loss mask."""

        def extract_span(utf32: Column, span: Column) -> Column:
            # Include the newline before the span, since decoding would otherwise drop a leading byte order mark.
            chunk = F.substring(
                utf32,
                (4 * span.start - 3).cast("int"),
                (4 * (span.end - span.start + 1)).cast("int"),
            )
            return self.unescape(F.substr(F.decode(chunk, "UTF-32"), F.lit(2)))

        # UTF-32 uses four bytes per code point, so spans can be indexed without scanning from the start.
        return evaluate_once(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(loss_spans, lambda s: extract_span(utf32, s)),
        )

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved


def fold_events(events: DataFrame) -> DataFrame:
    """Reduce events to final messages: ``conv_id``, ``message_id``, the first event's ``seq``, ``role``, ``text``.

    Events are grouped per message, so long conversations are distributed across the cluster. Duplicate events count
    once. Events sort by ``seq`` with nulls last, then kind, then text. Null text is treated as empty, and null or
    unknown kinds are ignored. The first non-null role is used. Null ids are grouped like any other key.
    """
    kind = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    event = F.struct(
        F.isnull("seq"),
        "seq",
        kind.alias("kind"),
        sanitize_text().alias("text"),
        "role",
    )
    logs = (
        events.filter(kind > 0)
        .groupBy("conv_id", "message_id")
        .agg(F.sort_array(F.collect_set(event)).alias("log"))
    )

    # The last non-delta event supersedes all earlier events.
    reset_indices = F.transform(
        "log",
        lambda entry, index: F.when(
            entry.kind != _event_kind_code("delta"), index
        ).otherwise(0),
    )
    logs = logs.withColumn(
        "live", F.slice("log", F.array_max(reset_indices) + 1, F.size("log"))
    )
    return logs.filter(F.col("live")[0].kind != _event_kind_code("delete")).select(
        "conv_id",
        "message_id",
        F.col("log")[0].seq.alias("seq"),
        F.get(F.array_compact("log.role"), 0).alias("role"),
        F.array_join("live.text", "").alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    template: Template = Template(),
    *,
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of :func:`fold_events` as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Turns sort by ``seq`` with nulls last, then by ``message_id``. A null role or text is treated as empty. Spans are
    zero-based, end-exclusive code point ranges covering the escaped text of each turn with a trained role.

    Conversations are split into parts of ``turns_per_part`` turns, numbered from 0, to bound task and row size.
    With None, each conversation is a single row, which like any Spark value must stay below 2 GiB.
    """
    turns = messages.select(
        "conv_id",
        F.struct(F.isnull("seq"), "seq", "message_id").alias("place"),
        template.header(sanitize_text("role")).alias("header"),
        template.escape(sanitize_text()).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("is_trained"),
    )
    turns = (
        _assign_parts(turns, turns_per_part)
        if turns_per_part
        else turns.withColumn("part", F.lit(0).cast("bigint"))
    )
    footer = f"{template.turn_end}\n"
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("header") + F.length("body") + len(footer)).over(
        running_window
    ) - len(footer)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    turn = F.struct(
        "end",
        F.concat("header", "body", F.lit(footer)).alias("text"),
        F.when(F.col("is_trained"), span).alias("span"),
    )
    parts = (
        turns.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("all"))
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join("all.text", "").alias("formatted"),
        F.array_compact("all.span").alias("loss_spans"),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column. Only turns in long conversations need row numbers, which use a range-partitioned sort."""
    turns = materialize(turns)
    long_conv_ids = measured(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    short_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_anti", nulls_match=True
    )
    short_conv_turns = short_conv_turns.withColumn("part", F.lit(0).cast("bigint"))
    if not long_conv_ids.count:
        return short_conv_turns
    long_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_semi", nulls_match=True
    )
    numbered_df = number_rows_within(long_conv_turns, ["conv_id"], ["place"], "part")
    return short_conv_turns.unionByName(
        numbered_df.withColumn("part", F.floor((F.col("part") - 1) / turns_per_part))
    )


def _event_kind_code(name: str) -> int:
    return EVENT_KINDS.index(name) + 1


def _to_character_reference(char: str) -> str:
    return f"{ESCAPE}{ord(char)};"


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, replacement: F.replace(acc, *map(F.lit, replacement)),
        replacements,
        text,
    )
