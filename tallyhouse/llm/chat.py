"""Chat formatting with typed content parts.

A turn is a list of text, image, audio and document parts. A visitor renders them into the following template,
replacing each attachment with a numbered placeholder::

    <|im_start|>user
    What is on <|image_1|>?<|im_end|>

Every special token starts with ``<|``. Text is escaped by inserting a backslash after any ``<`` followed by zero or
more backslashes and a pipe. This prevents special token injection, and :func:`unescape` restores the exact text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, Columns, map_batches
from tallyhouse.plans.lookups import join_lookup, materialize_and_measure
from tallyhouse.plans.ranking import with_ranks

SECTION_TURNS = 1024
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ROW_KEY = ["conv_id", "section", "piece"]
_FORMATTED_SCHEMA = """
    conv_id long, section long, piece long, n_turns long, text string,
    loss_spans array<struct<start: long, length: long>>,
    attachments array<struct<placeholder: string, type: string, uri: string, start: long, tokens: long>>,
    attachment_tokens long
"""
_BATCH_CHARS = 4 * 1024**2


@dataclass(frozen=True)
class TokenCosts:
    """Settings that determine how many tokens a model's encoders produce for each attachment type.

    Images are downscaled to fit ``image_side`` and split into square patches. When the size is unknown, images
    default to the maximum size, audio to ``audio_seconds`` and documents to one page.
    """

    patch_side: int = 32
    image_side: int = 1024
    tokens_per_second: float = 25.0
    audio_seconds: float = 30.0
    tokens_per_page: int = 768


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role`` with ``text``, ``parts`` (see ``PARTS_SCHEMA``) or both, text first.

    Each output row is a conversation ``section`` spanning ``section_turns`` turn numbers. If duplicate or null turn
    numbers push a section over that many turns, it is split in order into rows with a zero-based ``piece`` index.
    Most conversations fit in one row, while very long ones are distributed across tasks. Each row has ``n_turns``,
    the formatted ``text``, ``loss_spans`` covering exactly the assistant's text, the ordered ``attachments`` and
    their total ``attachment_tokens``. Within each row, offsets are in code points and placeholders start at 1.

    Turns are ordered by ``turn``, nulls last, then by role and content; duplicates are preserved. A null role or
    text is treated as empty, and text length is unlimited. Rows with a null ``conv_id`` form one conversation. Parts
    of unknown type are treated as text, and null parts are skipped. Other columns are ignored, as is a ``parts``
    column that is not an array of structs.
    """

    def format_batches(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        sections, buffered_chars = [], 0
        for key, section in groupby(rows, itemgetter(*_ROW_KEY)):
            visitor = _SectionFormatter(costs)
            for row in section:
                visitor.visit_turn(
                    row["role"],
                    [{"text": row["text"]}, *filter(None, row["parts"] or ())],
                )
            sections.append((*key, *visitor.result()))
            buffered_chars += visitor.length
            if buffered_chars >= _BATCH_CHARS:
                yield list(zip(*sections))
                sections, buffered_chars = [], 0
        if sections:
            yield list(zip(*sections))

    has_parts = dict(turns.dtypes).get("parts", "").startswith("array<struct<")
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(2**63 - 1)).alias(
            "section"
        ),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        (F.coalesce("text", F.lit("")) if "text" in turns.columns else F.lit("")).alias(
            "text"
        ),
        (F.col("parts") if has_parts else F.lit(None).cast(PARTS_SCHEMA)).alias(
            "parts"
        ),
    )
    sorted_df = (
        _with_pieces(normalized_df, section_turns)
        .repartition(*_ROW_KEY)
        .sortWithinPartitions(*_ROW_KEY, *_turn_order())
    )
    return map_batches(sorted_df, format_batches, _FORMATTED_SCHEMA)


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn, leaving attachment placeholders in place."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(TURN_END).partition("\n")
        yield unquote(role), unescape(content)


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text", "parts"]


def _with_pieces(df: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``piece`` index. Only turns in oversized sections are ranked, using a range-partitioned sort."""
    # A struct join key makes the join null-safe.
    keyed_df = df.withColumns(
        {"key": F.struct("conv_id", "section"), "piece": F.lit(0).cast("long")}
    )
    oversized_keys = (
        keyed_df.groupBy("key").count().filter(F.col("count") > max_turns).select("key")
    )
    oversized_keys, is_small, oversized_count = materialize_and_measure(
        oversized_keys, F.count("*")
    )
    if not oversized_count:
        return keyed_df.drop("key")

    regular_df, oversized_df = (
        join_lookup(keyed_df, oversized_keys, ["key"], "text", how, is_small=is_small)
        for how in ("anti", "semi")
    )
    # Order among duplicate rows doesn't matter; a unique tiebreaker lets the sort spread them across partitions.
    oversized_df = oversized_df.withColumn("serial", F.monotonically_increasing_id())
    ranked_df = with_ranks(oversized_df, rank=["key", *_turn_order(), "serial"])
    ranked_df = join_lookup(
        ranked_df,
        ranked_df.groupBy("key").agg(F.min("rank").alias("first")),
        ["key"],
        "rank",
    )
    split_df = ranked_df.withColumn("piece", F.expr(f"(rank - first) div {max_turns}"))
    return regular_df.unionByName(split_df.select(*regular_df.columns)).drop("key")


class _SectionFormatter:
    """Visitor that formats the turns of one section, dispatching on each part's type."""

    def __init__(self, costs: TokenCosts) -> None:
        self.length = 0
        self._costs = costs
        self._turns = 0
        self._is_learnt = False
        self._pending_text: list[str] = []
        self._written: list[str] = []
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[tuple[str, str, str | None, int, int]] = []

    def result(self) -> tuple:
        attachment_tokens = sum(attachment[-1] for attachment in self._attachments)
        return (
            self._turns,
            "".join(self._written),
            self._loss_spans,
            self._attachments,
            attachment_tokens,
        )

    def visit_turn(self, role: str, parts: Iterable[dict]) -> None:
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._turns += 1
        self._is_learnt = role == "assistant"
        self._write(f"{TURN_START}{quote(role)}\n")
        for part in parts:
            handlers.get(part.get("type"), self.visit_text)(part)
        self._flush_text()
        self._write(TURN_END)

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a special token could span two parts.
        self._pending_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        sides = [
            _get_part_size(part, dimension, self._costs.image_side)
            for dimension in ("width", "height")
        ]
        max_side = max(*sides, self._costs.image_side)
        patch_counts = [
            -(-side * self._costs.image_side // (max_side * self._costs.patch_side))
            for side in sides
        ]
        self._attach(part, math.prod(patch_counts))

    def visit_audio(self, part: dict) -> None:
        seconds = _get_part_size(part, "seconds", self._costs.audio_seconds)
        self._attach(part, math.ceil(seconds * self._costs.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(
            part, _get_part_size(part, "pages", 1) * self._costs.tokens_per_page
        )

    def _attach(self, part: dict, token_count: int) -> None:
        self._flush_text()
        placeholder = f"<|{part['type']}_{len(self._attachments) + 1}|>"
        self._attachments.append(
            (placeholder, part["type"], part.get("uri"), self.length, token_count)
        )
        self._write(placeholder)

    def _flush_text(self) -> None:
        text = escape("".join(self._pending_text))
        self._pending_text.clear()
        if text and self._is_learnt:
            self._loss_spans.append((self.length, len(text)))
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)


def _get_part_size(part: dict, field: str, default: float) -> float:
    """Return the part's size ``field``, or ``default`` if it is missing, non-positive or implausibly large."""
    value = part.get(field)
    return value if value is not None and 0 < value < 2**31 else default
