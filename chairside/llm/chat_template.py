"""Format chat turns as training text with a loss mask, escaping content to prevent special token injection.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Within the text, a
backslash is inserted after every ``<`` that is followed by ``|`` or a backslash. This escapes these and all similar
special tokens, leaves ordinary text unchanged and is fully reversible. Roles are percent-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.expressions import bind, empty_if_null

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_SEPARATOR_PATTERN = rf"\Q{TURN_END}\E\n"


def format_chats(
    conversations: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
) -> DataFrame:
    """Format each row's ``turns`` and return ``conv_id``, the formatted ``text`` and its ``segments``.

    The segments form the loss mask: each holds a span of ``text`` and a flag for whether it counts toward the
    ``loss``. Null roles and texts become empty strings, empty ``turns`` give an empty text, and null ``turns`` give
    nulls. Duplicate rows and null ids are preserved, and other columns are ignored.

    Args:
        train_on_end: Whether the end token of a trained turn also counts toward the loss.
    """

    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn_to_segments(turn: Column) -> Column:
        role = empty_if_null(turn["role"])
        is_trained = role.isin(*trained_roles)
        return F.array(
            make_segment(
                F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")),
                F.lit(False),
            ),
            make_segment(
                escape_special_tokens(empty_if_null(turn["text"])), is_trained
            ),
            make_segment(F.lit(TURN_END), is_trained & F.lit(train_on_end)),
            make_segment(F.lit("\n"), F.lit(False)),
        )

    def build_example(segments: Column) -> Column:
        return F.struct(
            F.array_join(segments["text"], "").alias("text"), segments.alias("segments")
        )

    formatted = bind(F.flatten(F.transform("turns", turn_to_segments)), build_example)
    return conversations.select("conv_id", F.inline(F.array(formatted)))


def escape_special_tokens(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape_special_tokens(text: Column) -> Column:
    """Reverse :func:`escape_special_tokens`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(text: Column | str) -> Column:
    """Parse formatted chat text back into turns."""

    def parse_turn(turn_text: Column) -> Column:
        header = F.substring_index(turn_text, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape_special_tokens(F.substr(turn_text, F.length(header) + 2)).alias(
                "text"
            ),
        )

    return F.transform(
        F.array_remove(F.split(text, _TURN_SEPARATOR_PATTERN), ""), parse_turn
    )


def extract_trainable_text(segments: Column | str) -> Column:
    """Unescape and concatenate the segments that count toward the loss, with no separator."""
    trainable_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(
            trainable_segments, lambda segment: unescape_special_tokens(segment["text"])
        ),
        "",
    )
