r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``### role: text</turn>`` plus a newline. Backslashes and control strings
in roles and text are escaped as a backslash and a digit, which prevents turn injection and keeps
the encoding reversible: ``\### ok`` becomes ``\0\1 ok``.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.llm.chat_layouts import ASSISTANT, TURNS, make_turn
from clickrank.llm.expressions import let

FORMATTED = "formatted"
LOSS_SPANS = "loss_spans"

ESCAPE = "\\"
ROLE_END = ": "


def _escape(text: Column, controls: tuple[str, ...]) -> Column:
    for code, control in enumerate(controls):
        text = F.replace(text, F.lit(control), F.lit(f"{ESCAPE}{code}"))
    return text


def _unescape(text: Column, controls: tuple[str, ...]) -> Column:
    for code, control in reversed(list(enumerate(controls))):
        text = F.replace(text, F.lit(f"{ESCAPE}{code}"), F.lit(control))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn delimiters and the roles whose text contributes to the training loss."""

    opening: str = "###"
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self) -> None:
        markers = (self.opening, self.closing)
        if "" in markers or any(
            char in marker for char, marker in product("\\0123: \n", markers)
        ):
            raise InputError(
                "A marker must not be empty, nor hold \\, 0 to 3, a colon or a space"
            )

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return (ESCAPE, self.opening, self.closing)

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return (*self._text_controls, ROLE_END)

    def _render(self, turn: Column) -> Column:
        role = _escape(F.ifnull(turn["role"], F.lit("")), self._role_controls)
        return F.struct(
            F.concat(F.lit(f"{self.opening} "), role, F.lit(ROLE_END)).alias("head"),
            _escape(F.ifnull(turn["text"], F.lit("")), self._text_controls).alias(
                "body"
            ),
            turn["role"].isin(*self.loss_roles).alias("is_learned"),
        )

    def _join(self, rendered_turns: Column) -> Column:
        suffix = f"{self.closing}\n"

        def make_state(position: Column, spans: Column) -> Column:
            return F.struct(position.alias("position"), spans.alias("spans"))

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["position"] + F.length(turn["head"])
            length = F.length(turn["body"])
            span = F.struct(start.alias("start"), length.alias("length"))
            updated_spans = F.when(
                turn["is_learned"], F.array_append(acc["spans"], span)
            )
            return make_state(
                start + length + len(suffix), updated_spans.otherwise(acc["spans"])
            )

        empty_spans = F.array().cast("array<struct<start: int, length: int>>")
        spans = F.aggregate(
            rendered_turns, make_state(F.lit(0), empty_spans), accumulate_spans
        )["spans"]
        lines = F.transform(
            rendered_turns,
            lambda turn: F.concat(turn["head"], turn["body"], F.lit(suffix)),
        )
        return F.struct(
            F.array_join(lines, "").alias(FORMATTED), spans.alias(LOSS_SPANS)
        )

    def format(self, df: DataFrame) -> DataFrame:
        """Render each row's ``turns`` and add the ``formatted`` and ``loss_spans`` columns.

        Each span holds the zero-based ``start`` and the ``length``, in code points, of one text
        included in the loss. A null ``turns`` array yields nulls, an empty array yields empty
        results, and a null role or text is treated as an empty string.
        """
        formatted = let(F.transform(TURNS, self._render), self._join)
        fields = {name: F.col(FORMATTED)[name] for name in (FORMATTED, LOSS_SPANS)}
        return df.withColumn(FORMATTED, formatted).withColumns(fields)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(line: Column) -> Column:
            role_end = F.instr(line, ROLE_END)
            role_start = len(self.opening) + 2
            role = _unescape(
                F.substr(line, F.lit(role_start), role_end - role_start),
                self._role_controls,
            )
            return make_turn(
                role,
                _unescape(
                    F.substr(line, role_end + len(ROLE_END)), self._text_controls
                ),
            )

        lines = F.array_remove(F.split(formatted, rf"\Q{self.closing}\E\n"), "")
        return F.transform(lines, parse_turn)

    def learned_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        texts = F.transform(
            spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
        )
        return _unescape(F.array_join(texts, ""), self._text_controls)
