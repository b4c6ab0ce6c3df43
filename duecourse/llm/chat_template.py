"""Format conversations for training with a loss mask, and parse them back, using Spark SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from duecourse.llm.corpus import let, null_to_empty

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and text are escaped to prevent injection of these delimiters or the model's ``reserved``
    control tokens: a backslash is inserted after each token's first character, and existing
    backslashes are doubled.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        prefix_chars = {token[:1] for token in self._controls} | {_ESCAPE}
        for token in self._controls:
            if len(token) < 2 or token[0] == _ESCAPE or prefix_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} is too short, or could overlap a control string"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape the text so that it contains no control tokens."""
        text = replace(text, lit(_ESCAPE), lit(_ESCAPE * 2))
        for token in self._controls:
            text = replace(text, lit(token), lit(token[0] + _ESCAPE + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def format_paths(self, turns: DataFrame) -> DataFrame:
        """Return ``formatted`` text and ``loss_spans`` for each ``tree_id`` and ``branch``.

        Expects one row per ``position`` with ``role`` and ``text``; nulls are treated as empty.
        Each span gives the zero-based ``start`` and ``length``, in UTF-8 bytes, of one message from
        the trained role. Each path is aggregated to one value, so one task handles all its turns.
        """
        path_keys = ["tree_id", "branch"]
        header = concat(
            lit(self.start), self.escape(null_to_empty("role")), lit(self.separator)
        )
        rendered = turns.select(
            *path_keys,
            "position",
            (null_to_empty("role") == self.trained_role).alias("trained"),
            header.alias("head"),
            self.escape(null_to_empty("text")).alias("body"),
        )
        path_window = Window.partitionBy(path_keys).orderBy("position")
        cumulative_window = path_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        body_len = octet_length("body")
        suffix_len = len(self.end.encode())
        end = F.sum(octet_length("head") + body_len + suffix_len).over(
            cumulative_window
        )
        span = struct(
            (end - suffix_len - body_len).alias("start"), body_len.alias("length")
        )
        turn = struct(
            "position",
            concat("head", "body", lit(self.end)).alias("text"),
            when(col("trained"), span).alias("span"),
        )
        return (
            rendered.select(*path_keys, turn.alias("turn"))
            .groupBy(path_keys)
            .agg(sort_array(collect_list("turn")).alias("turns"))
            .select(
                *path_keys,
                array_join("turns.text", "").alias("formatted"),
                array_compact("turns.span").alias("loss_spans"),
            )
        )

    def parse_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse(turn: Column) -> Column:
            fields = split(
                substr(turn, lit(len(self.start) + 1)), re.escape(self.separator)
            )
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(array_remove(split(formatted, re.escape(self.end)), ""), parse)

    def text_under_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_span(content: Column, span: Column) -> Column:
            return substring(content, span["start"] + 1, span["length"]).cast("string")

        def extract_all_spans(content: Column) -> Column:
            return transform(
                loss_spans, lambda span: self.unescape(extract_span(content, span))
            )

        # Seeking in binary is O(1), whereas a string would be scanned from the start for each span.
        return array_join(let(formatted.cast("binary"), extract_all_spans), "")
