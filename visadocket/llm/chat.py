r"""Rebuild conversations from a chat service's event log and render them for training.

Both steps use only DataFrame functions and share a single shuffle. The log is partitioned by
conversation, and long conversations are split into *parts* with a fixed number of turns, so that no
task or row has to hold one in full. A message is rendered as::

    ### role:
    text</turn>

In roles and texts, ``\`` is escaped as ``\b``, ``###`` as ``\h`` and ``</turn>`` as ``\e``; a
newline in a role becomes ``\n``. This prevents messages from injecting delimiters. Every backslash
in the output starts an escape sequence, which makes the escaping reversible.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 1024

_TURN_START, _AFTER_ROLE, _TURN_END = "### ", ":\n", "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", r"\n"))


def get_turn_part(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the ``part`` that a ``turn`` belongs to, or null for a null turn."""
    return F.call_function("div", F.col("turn"), F.lit(turns_per_part)).alias("part")


def aggregate_message_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate the event log into the final state of each message.

    An event has ``conv_id``, ``turn``, ``message``, ``seq``, ``kind``, ``role`` and ``text``. The
    first three identify a message, and a turn may have several. Events apply in ``seq`` order:

    - ``message``, ``edit`` and ``regenerate`` overwrite the current text.
    - ``delta`` appends its text.
    - ``delete`` removes the message until one of the first three kinds restores it.

    The last non-null role is used. Null texts and roles become empty strings, a null ``seq`` sorts
    first, and null ids are grouped like any other value. Duplicate events are applied once. For
    equal ``seq`` values, deltas apply last and remaining ties are broken by kind and text. Other
    kinds and columns are ignored. Overwritten text is filtered out before the aggregation.

    Returns:
        One row per message: ``conv_id``, ``part``, ``turn``, ``message``, ``role`` and ``text``.
    """
    is_delta = F.col("kind") == DELTA
    text = F.coalesce("text", F.lit("")).alias("text")
    event = F.struct("seq", is_delta.alias("is_delta"), "kind", text)
    keys = ["conv_id", "part", "turn", "message"]
    window = Window.partitionBy(keys)
    last_reset = F.max(F.when(~is_delta, event)).over(window)
    last_role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(
        window
    )
    return (
        events.filter(F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .withColumn("part", get_turn_part(turns_per_part))
        .repartition("conv_id", "part")
        .select(
            *keys,
            event.alias("event"),
            last_reset.alias("reset"),
            F.coalesce(last_role["role"], F.lit("")).alias("role"),
        )
        .filter(
            F.col("reset").isNull()
            | ((F.col("event") >= F.col("reset")) & (F.col("reset.kind") != DELETE))
        )
        .groupBy(*keys, "role")
        .agg(
            F.array_join(F.sort_array(F.collect_set("event"))["text"], "").alias("text")
        )
    )


def render_conversations(
    messages: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render aggregated messages as ``conv_id``, ``part``, ``formatted`` text and ``loss_mask``.

    Messages are ordered by ``turn`` (nulls last), then by ``message``. Concatenating the parts of a
    conversation in the same order gives its full text. The mask lists the zero-based ``start`` and
    the ``length``, in UTF-8 bytes, of each text from ``trained_roles``. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(
        F.lit(_TURN_START), _replace_all(role, _ROLE_ESCAPES), F.lit(_AFTER_ROLE)
    )
    turns = messages.select(
        "conv_id",
        "part",
        "turn",
        "message",
        F.concat(header, _replace_all(text, _TEXT_ESCAPES), F.lit(_TURN_END)).alias(
            "rendered"
        ),
        F.when(role.isin(*trained_roles), F.octet_length(header)).alias("trained_from"),
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "message", "rendered")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    size = F.octet_length("rendered")
    trained_from = F.col("trained_from")
    span = F.struct(
        (F.col("start") + trained_from).alias("start"),
        (size - trained_from - len(_TURN_END)).alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "rendered")))
    return (
        turns.withColumn(
            "start", (F.sum(size).over(cumulative_window) - size).cast("int")
        )
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["rendered"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(trained_from.isNotNull(), span))).alias(
                "loss_mask"
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(_TURN_START) + 1)), _AFTER_ROLE, 2)
        return F.struct(
            _unescape(fields[0]).alias("role"), _unescape(fields[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, _TURN_END), ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_spans(utf8: Column) -> Column:
        return F.transform(
            loss_mask,
            lambda span: _unescape(
                F.substr(utf8, span.start + 1, span.length).cast("string")
            ),
        )

    # Wrap the text in an array so that it is cast to binary once rather than once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _unescape(text: Column) -> Column:
    return _replace_all(
        text, [(escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES)]
    )
