"""Normalize chat records with different layouts into canonical turns, using only built-in Spark functions.

A record's schema fingerprint hashes only the nested field paths referenced by some layout, so ids and other
metadata don't affect it. The fingerprint selects a layout, which maps the record's fields to turns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    ifnull,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from logloom.functions.columns import prevent_filter_pushdown


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed role, whose text is the non-empty values at ``paths`` joined by blank lines."""

    role: str
    paths: Sequence[str]
    even_if_empty: bool = True

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *[nullif(_extract_text(record, path), lit("")) for path in self.paths],
        )
        return F.filter(
            array(_make_turn(lit(self.role), text)),
            lambda turn: (turn.text != "") | self.even_if_empty,
        )


@dataclass(frozen=True)
class Messages:
    """One turn per object in the ``within`` array, or one for the record itself if ``within`` is None.

    The text is the first non-null value among the ``texts`` paths.
    """

    within: str | None
    role: str
    texts: Sequence[str]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [
            f"{self.within}[].{path}" if self.within else path
            for path in (self.role, *self.texts)
        ]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = source_role = _extract_text(message, self.role)
            for old_role, new_role in self.renamed.items():
                role = when(source_role == old_role, new_role).otherwise(role)
            return _make_turn(
                role, coalesce(*[_extract_text(message, path) for path in self.texts])
            )

        return transform(
            _extract_array(record, self.within) if self.within else array(record),
            to_turn,
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format that concatenates the turns of its ``parts`` in order.

    A record matches if it has every path the parts reference, other than the ``optional`` ones.
    """

    name: str
    parts: Sequence[FixedRoleTurn | Messages]
    optional: Sequence[str] = ()

    def path_sets(self) -> list[list[str]]:
        paths = {path for part in self.parts for path in part.paths}
        optional_subsets = (
            set(subset)
            for n in range(len(self.optional) + 1)
            for subset in combinations(self.optional, n)
        )
        return [sorted(paths - subset) for subset in optional_subsets]


_SYSTEM_TURN = FixedRoleTurn("system", ["system"], even_if_empty=False)


def _make_qa_layout(question: str, answer: str) -> Layout:
    return Layout(
        f"{question}_{answer}",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", [question]),
            FixedRoleTurn("assistant", [answer]),
        ],
        ["system"],
    )


# Common layouts of public chat and instruction datasets.
LAYOUTS = (
    Layout("turn", [Messages(None, "role", ["text"])]),
    Layout("message", [Messages(None, "role", ["content"])]),
    Layout(
        "messages",
        [_SYSTEM_TURN, Messages("messages", "role", ["content[].text", "content"])],
        ["system", "messages[].content", "messages[].content[].text"],
    ),
    Layout(
        "conversations",
        [
            _SYSTEM_TURN,
            Messages(
                "conversations",
                "from",
                ["value"],
                {"human": "user", "gpt": "assistant"},
            ),
        ],
        ["system"],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["instruction", "input"]),
            FixedRoleTurn("assistant", ["output"]),
        ],
        ["system", "input"],
    ),
    _make_qa_layout("prompt", "completion"),
    _make_qa_layout("prompt", "response"),
    _make_qa_layout("question", "answer"),
)


def normalize_turns(
    df: DataFrame, record: Column, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add or replace the ``fingerprint``, ``layout`` and ``turns`` (array of ``role``/``text`` structs) columns.

    ``record`` is a variant, from ``try_parse_json`` on a line or ``to_variant_object`` on a struct. Null roles and
    texts become ''. Null fields are treated as missing unless no layout matches without them. Null and unmatched
    records are kept, with null ``layout`` and ``turns``. If several layouts match, the first takes precedence.
    """
    candidates = [
        (layout.name, paths) for layout in layouts for paths in layout.path_sets()
    ]
    known_paths = sorted({path for _, paths in candidates for path in paths})
    depth = 1 + max(path.count(".") for path in known_paths)
    fingerprints = array(*[xxhash64(lit(",".join(paths))) for _, paths in candidates])
    layout_names = lit([None, *(name for name, _ in candidates)])
    parsed_record = col("turns")

    def compute_fingerprint(include_nulls: bool) -> Column:
        paths = array_intersect(
            lit(known_paths), _leaf_paths(parsed_record, None, depth, include_nulls)
        )
        return xxhash64(array_join(paths, ","))

    matched_fingerprint = get(
        F.filter(
            array(compute_fingerprint(False)), lambda x: array_contains(fingerprints, x)
        ),
        0,
    )
    turn_exprs = [
        when(
            col("layout") == layout.name,
            concat(*[part.turns(parsed_record) for part in layout.parts]),
        )
        for layout in layouts
    ]
    return (
        df.withColumn("turns", prevent_filter_pushdown(record))
        .withColumn(
            "fingerprint",
            prevent_filter_pushdown(
                coalesce(matched_fingerprint, compute_fingerprint(True))
            ),
        )
        .withColumn(
            "layout",
            layout_names[array_position(fingerprints, col("fingerprint")).cast("int")],
        )
        .withColumn("turns", coalesce(*turn_exprs))
    )


def _leaf_paths(
    value: Column, path: Column | None, depth: int, include_nulls: bool
) -> Column:
    """Return the leaf field paths of a variant, such as ``messages[].role``."""
    leaf_path = array(
        when(~is_variant_null(value) | include_nulls, path).cast("string")
    )
    if depth == 0:
        return leaf_path
    as_array = try_variant_get(value, "$", "array<map<string, variant>>")
    as_map = try_variant_get(value, "$", "map<string, variant>")
    path_prefix = (
        None
        if path is None
        else concat(path, when(as_array.isNull(), ".").otherwise("[]."))
    )

    def get_child_paths(entry: Column, prefix: Column) -> Column:
        return _leaf_paths(
            entry.value, concat(prefix, entry.key), depth - 1, include_nulls
        )

    objects = (
        array(as_map)
        if path is None
        else coalesce(array_compact(as_array), array(as_map))
    )
    entries = flatten(transform(objects, lambda fields: map_entries(fields)))
    # Wrap the prefix in a single-element array so it is evaluated once rather than per entry.
    prefix_array = array(lit("") if path_prefix is None else path_prefix)
    nested_paths = transform(
        prefix_array,
        lambda prefix: flatten(
            transform(entries, lambda entry: get_child_paths(entry, prefix))
        ),
    )
    return coalesce(nested_paths[0], leaf_path)


def _extract_array(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "array<variant>")


def _extract_text(record: Column, path: str) -> Column:
    """Extract the text at ``path``. If the path traverses an array, concatenate the text of all its elements."""
    array_path, _, item_path = path.partition("[].")
    if not item_path:
        return try_variant_get(record, f"$.{path}", "string")
    return array_join(
        transform(
            _extract_array(record, array_path),
            lambda item: _extract_text(item, item_path),
        ),
        "",
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        ifnull(role, lit("")).alias("role"), ifnull(text, lit("")).alias("text")
    )
