"""Conversations in many JSON layouts, turned into one list of turns with a ``role`` and a ``text``.

A record's schema fingerprint is the hash of its nested field paths, such as ``messages[].role``. Each distinct
fingerprint is matched once against the declared layouts, and records then find their mapping by that fingerprint.
A new layout is one more declaration. Only built-in functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.values import typed_literal
from chairside.llm.expressions import bind, empty_if_null
from chairside.operators.joins import Lookup

# Field paths are followed this many levels down; a list counts as a level.
MAX_PATH_DEPTH = 4


@dataclass(frozen=True)
class Says:
    """A turn of a fixed role, with the texts of ``fields`` joined by a blank line; no turn if all are missing."""

    role: str
    fields: tuple[str, ...]

    def turns(self, value: Column) -> Column:
        def turn(texts: Column) -> Column:
            text = F.array_join(F.array_remove(texts, ""), "\n\n")
            return F.when(
                F.size(texts) > 0, F.array(_turn_struct(F.lit(self.role), text))
            ).otherwise(F.array())

        return bind(
            F.array_compact(F.array(*[_text(value, name) for name in self.fields])),
            turn,
        )


@dataclass(frozen=True)
class Message:
    """A turn that names its own role, which ``roles`` may translate. A missing role or text is empty."""

    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, value: Column) -> Column:
        named = empty_if_null(_get_variant_field(value, self.role_field, "string"))
        role = F.coalesce(
            F.try_element_at(typed_literal(self.roles, "map<string,string>"), named),
            named,
        )
        return F.array(_turn_struct(role, empty_if_null(_text(value, self.text_field))))


@dataclass(frozen=True)
class ForEach:
    """The turns of ``parts`` for every element of the list at ``path``."""

    path: str
    parts: tuple["Says | Message | Each", ...]

    def turns(self, value: Column) -> Column:
        each = F.transform(
            _get_variant_field(value, self.path, "array<variant>"),
            lambda item: _extract_turns(self.parts, item),
        )
        return F.coalesce(F.flatten(each), F.array())


@dataclass(frozen=True)
class Layout:
    """Records that have all ``required`` field paths are read as ``parts``, in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Says | Message | ForEach, ...]


# The names that public chat data sets give to the two parties.
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_SYSTEM_TURN = Says("system", ("system", "system_prompt"))
_CONVERSATION_TURNS = ForEach(
    "conversations", (Message("from", "value", _ROLE_ALIASES),)
)
_HISTORY_TURNS = ForEach(
    "history", (Says("user", ("[0]",)), Says("assistant", ("[1]",)))
)


def _prompt_response_layout(asking: tuple[str, ...], answer: str) -> Layout:
    parts = (
        _SYSTEM_TURN,
        _HISTORY_TURNS,
        Says("user", asking),
        Says("assistant", (answer,)),
    )
    return Layout(f"{asking[0]}_{answer}", (asking[0], answer), parts)


LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, ForEach("messages", (Message("role", "content"),))),
    ),
    Layout("speakers", ("conversations[].from",), (_SYSTEM_TURN, _CONVERSATION_TURNS)),
    Layout(
        "contents",
        ("contents[].parts",),
        (ForEach("contents", (Message("role", "parts", _ROLE_ALIASES),)),),
    ),
    _prompt_response_layout(("instruction", "input"), "output"),
    _prompt_response_layout(("instruction", "context"), "response"),
    _prompt_response_layout(("prompt",), "completion"),
    _prompt_response_layout(("prompt",), "response"),
    _prompt_response_layout(("question",), "answer"),
)


def build_schema_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Each ``fingerprint`` among the JSON texts in ``record``: its ``paths``, ``n_records`` and ``layout``.

    Of several fitting layouts the first is taken. A null layout shows a schema that still needs a declaration.
    """
    paths = records.select(
        F.explode(F.array(_field_paths(F.try_parse_json("record")))).alias("paths")
    )
    schemas = paths.groupBy("paths").agg(F.count("*").alias("n_records"))
    fitting = [
        F.when(
            F.size(
                F.array_except(typed_literal(layout.required, "array<string>"), "paths")
            )
            == 0,
            layout.name,
        )
        for layout in layouts
    ]
    return schemas.select(
        _fingerprint(F.col("paths")),
        "paths",
        "n_records",
        F.coalesce(*fitting).alias("layout"),
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """The ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` of every row of ``records``, which is read twice.

    A ``record`` that is null, is no JSON or fits no layout keeps its row, with null layout and turns. So do repeated
    rows and null ids. A text given as a list of parts is that of its parts, joined. Other columns are ignored.
    """
    catalog = Lookup.computed(
        build_schema_catalog(records, layouts).select("fingerprint", "layout"),
        "fingerprint",
    )
    parsed = F.try_parse_json("record")
    marked = records.select("conv_id", "record", _fingerprint(_field_paths(parsed)))

    def mapped(value: Column) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("layout") == it.name, _extract_turns(it.parts, value))
                for it in layouts
            ]
        )

    chosen = catalog.join(marked, spread_by=["conv_id"])
    return chosen.select(
        "conv_id", "fingerprint", "layout", bind(parsed, mapped).alias("turns")
    )


def collect_turns(rows: DataFrame) -> DataFrame:
    """The ``turns`` of each ``conv_id`` in a table with one row per ``turn``, ``role`` and ``text``.

    Null roles and texts are empty. Null turn numbers come last, ties are ordered by role and then text, and
    repeated rows stay. A conversation is one training example, so it has to fit in one row.
    """
    turn = F.col("turn")
    placed = F.struct(
        turn.isNull().alias("unplaced"),
        turn,
        _turn_struct(empty_if_null("role"), empty_if_null("text")).alias("said"),
    )
    return rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(placed))["said"].alias("turns")
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _extract_turns(parts: Sequence[Says | Message | ForEach], value: Column) -> Column:
    return F.concat(*[part.turns(value) for part in parts])


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(
        value, f"${path}" if path[:1] in ("", "[") else f"$.{path}", data_type
    )


def _text(value: Column, path: str) -> Column:
    parts = _get_variant_field(value, path, "array<struct<text: string>>")
    return F.coalesce(
        F.array_join(parts["text"], ""), _get_variant_field(value, path, "string")
    )


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths).alias("fingerprint")


def _field_paths(value: Column) -> Column:
    """The sorted, distinct paths in a variant, found level by level."""

    def place(path: Column, inner: Column) -> Column:
        return F.struct(path.alias("path"), inner.alias("value"))

    def children(parent: Column) -> Column:
        path = parent["path"]
        fields = F.map_entries(
            _get_variant_field(parent["value"], "", "map<string,variant>")
        )
        named = F.transform(
            fields, lambda it: place(F.concat_ws(".", path, it["key"]), it["value"])
        )
        items = _get_variant_field(parent["value"], "", "array<variant>")
        listed = F.transform(
            items, lambda it: place(F.concat_ws("", path, F.lit("[]")), it)
        )
        return F.coalesce(named, listed, F.array())

    def state(level: Column, paths: Column) -> Column:
        return F.struct(level.alias("level"), paths.alias("paths"))

    def descend(so_far: Column, _: Column) -> Column:
        below = F.flatten(F.transform(so_far["level"], children))
        return bind(
            below,
            lambda level: state(level, F.array_union(so_far["paths"], level["path"])),
        )

    top = state(
        F.array(place(F.lit(None).cast("string"), value)),
        F.array().cast("array<string>"),
    )
    return F.sort_array(
        F.aggregate(F.sequence(F.lit(1), F.lit(MAX_PATH_DEPTH)), top, descend)["paths"]
    )
