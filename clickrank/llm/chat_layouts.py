"""Normalize chat records from multiple layouts into canonical turns using Spark built-ins only.

Each record is JSON. Its nested field paths are extracted, filtered to those used by any layout,
sorted and hashed. The resulting fingerprint selects the layout, which declares where the turns
are. Metadata therefore never affects matching, and records that mix layouts are reported as unknown.

Paths use the form ``messages[].role``, where ``[]`` denotes array elements.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions import ColumnOrName, to_column
from clickrank.llm.expressions import let

TURNS = "turns"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _get_text_at_path(value: Column, path: str) -> Column:
    """Return the text at ``path``, concatenating the elements if the path traverses an array."""
    array_path, separator, element_path = path.partition("[].")
    if not separator:
        return _get_variant_field(value, path)
    parts = F.transform(
        _get_variant_field(value, array_path, "array<variant>"),
        lambda part: _get_text_at_path(part, element_path),
    )
    return F.coalesce(F.array_join(parts, ""), _get_variant_field(value, array_path))


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    role, text = (F.ifnull(column, F.lit("")) for column in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FixedTurn:
    """A single turn with a fixed ``role``, built by joining non-empty fields with blank lines.

    An empty turn is omitted if it has no ``required`` fields.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        """Return an array containing at most one turn."""
        fields = F.array(
            *(_get_text_at_path(record, path) for path in self.required + self.optional)
        )
        single_turn = F.array(
            make_turn(
                F.lit(self.role), F.array_join(F.array_remove(fields, ""), "\n\n")
            )
        )
        return (
            single_turn
            if self.required
            else F.filter(single_turn, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``, with role names mapped through ``roles``."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        """The path of the array itself."""
        return (self.path,)

    @property
    def optional(self) -> tuple[str, ...]:
        """The element field paths, which are absent when the array is empty."""
        element_paths = dict.fromkeys(
            (self.role, self.text.partition("[]")[0], self.text)
        )
        return tuple(f"{self.path}[].{path}" for path in element_paths)

    def turns(self, record: Column) -> Column:
        """Return the record's turns as an array."""

        def to_turn(element: Column) -> Column:
            role = _get_variant_field(element, self.role)
            mapped_roles = (
                F.when(role == source, target) for source, target in self.roles.items()
            )
            return make_turn(
                F.coalesce(*mapped_roles, role), _get_text_at_path(element, self.text)
            )

        return F.transform(
            F.ifnull(
                _get_variant_field(record, self.path, "array<variant>"), F.array()
            ),
            to_turn,
        )


Layouts = Mapping[str, Sequence[FixedTurn | TurnList]]

_SYSTEM_FIELD = FixedTurn(SYSTEM, optional=("system",))

# If two layouts match the same paths, the first takes precedence.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_FIELD, TurnList("messages", "role", "content")),
    "message_parts": (_SYSTEM_FIELD, TurnList("messages", "role", "content[].text")),
    "speakers": (
        _SYSTEM_FIELD,
        TurnList("conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}),
    ),
    "instruction": (
        _SYSTEM_FIELD,
        FixedTurn(USER, ("instruction",), ("input",)),
        FixedTurn(ASSISTANT, ("output",)),
    ),
    **{
        f"{prompt_key}_{response_key}": (
            _SYSTEM_FIELD,
            FixedTurn(USER, (prompt_key,)),
            FixedTurn(ASSISTANT, (response_key,)),
        )
        for prompt_key, response_key in (
            ("prompt", "completion"),
            ("prompt", "response"),
            ("question", "answer"),
        )
    },
}


def _get_nested_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return a JSON value's distinct paths up to ``depth`` levels, each starting with ``prefix``."""

    def make_child(segment: Column, child_value: Column) -> Column:
        return F.struct(
            F.concat(prefix, segment).alias("path"), child_value.alias("value")
        )

    def get_child_paths(child: Column) -> Column:
        return F.array_append(
            _get_nested_paths(child["value"], child["path"], depth - 1), child["path"]
        )

    fields = F.map_entries(_get_variant_field(value, "", "map<string, variant>"))
    children = F.coalesce(
        F.transform(
            fields,
            lambda entry: make_child(
                F.concat(F.lit("."), entry["key"]), entry["value"]
            ),
        ),
        F.transform(
            _get_variant_field(value, "", "array<variant>"),
            lambda element: make_child(F.lit("[]"), element),
        ),
        F.array(),
    )
    if depth == 1:
        return F.array_distinct(children["path"])
    return F.array_distinct(F.flatten(F.transform(children, get_child_paths)))


def field_paths(record: Column, depth: int) -> Column:
    """Return the sorted field paths of a parsed record, up to ``depth`` levels deep."""
    paths = _get_nested_paths(record, F.lit(""), depth)
    return F.sort_array(F.transform(paths, lambda path: F.ltrim(path, F.lit("."))))


def _iter_path_sets(
    layout: Sequence[FixedTurn | TurnList],
) -> Iterator[tuple[str, ...]]:
    required = [path for spec in layout for path in spec.required]
    optional = [path for spec in layout for path in spec.optional]
    for size in range(len(optional) + 1):
        for subset in combinations(optional, size):
            yield tuple(sorted({*required, *subset}))


def _convert_record(record: Column, layouts: Layouts) -> Column:
    """Return a struct with the fingerprint, layout and turns of a parsed record."""
    layout_by_paths = {
        paths: name
        for name in reversed(layouts)
        for paths in _iter_path_sets(layouts[name])
    }
    known_paths = sorted(set(chain(*layout_by_paths)))
    depth = 1 + max(len(re.findall(r"\.|\[\]", path)) for path in known_paths)
    matched_paths = F.array_intersect(field_paths(record, depth), F.lit(known_paths))
    layout_by_fingerprint = F.map_from_arrays(
        F.array(*(F.xxhash64(F.lit(" ".join(paths))) for paths in layout_by_paths)),
        F.lit([*layout_by_paths.values()]),
    )

    def apply_layout(fingerprint: Column) -> Column:
        layout = F.try_element_at(layout_by_fingerprint, fingerprint)
        branches = (
            F.when(layout == name, F.concat(*(spec.turns(record) for spec in specs)))
            for name, specs in layouts.items()
        )
        turns = F.coalesce(*branches).alias(TURNS)
        return F.struct(fingerprint.alias("fingerprint"), layout.alias("layout"), turns)

    return let(F.xxhash64(F.array_join(matched_paths, " ")), apply_layout)


def normalize_turns(
    df: DataFrame, record_col: ColumnOrName = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Parse JSON records and add ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``).

    For a table with nested columns, pass ``to_json(struct("*"))``. Null, malformed and unrecognized
    records are kept with null layout and turns, as are records that Spark's JSON parser rejects
    for containing a string over 20 million characters. JSON null fields become empty strings.
    Text is never truncated, and each row is converted independently, without a shuffle.
    """
    normalized = let(
        F.try_parse_json(to_column(record_col)),
        lambda value: _convert_record(value, layouts),
    )
    fields = {name: F.col(TURNS)[name] for name in ("fingerprint", "layout", TURNS)}
    return df.withColumn(TURNS, normalized).withColumns(fields)


def count_unknown_schemas(
    normalized_df: DataFrame, record_col: str = "record", depth: int = 5
) -> DataFrame:
    """Return the ``count`` of records matching no layout, grouped by their full field ``paths``."""
    paths = let(F.try_parse_json(record_col), lambda value: field_paths(value, depth))
    return (
        normalized_df.filter(F.isnull("layout"))
        .select(paths.alias("paths"))
        .groupBy("paths")
        .count()
    )


def collect_turns(df: DataFrame, part_turns: int = 256) -> DataFrame:
    """Aggregate per-turn rows (``conv_id``, ``turn``, ``role``, ``text``) into ``turns`` arrays.

    Each conversation is split into one ``part`` per ``part_turns`` turn numbers to spread very long
    conversations across tasks. Ties and duplicates are kept, ordered by role and text. Turns with
    a null turn number form the last part.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1)).alias(
        "part"
    )
    numbered_turn = F.struct(
        "turn", make_turn(F.col("role"), F.col("text")).alias("content")
    )
    sorted_turns = F.sort_array(F.collect_list(numbered_turn))["content"]
    return df.groupBy("conv_id", part).agg(sorted_turns.alias(TURNS))
