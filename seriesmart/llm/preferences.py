"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form a completion with
a loss mask. The divergence point is computed from turn hashes, so the texts are shuffled only once.
"""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.arrays import to_struct_array
from seriesmart.llm.tables import expand_struct

TURNS_PER_ROW = 1024
CHOSEN, REJECTED = 1, 2

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used by this family of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ChatFormat:
    """Chat template that renders each turn as `turn_start`, role, newline, text, `turn_end`, newline.

    The two special tokens get the next ids after the vocabulary. Literal occurrences of them in a turn's text are
    encoded as ordinary text.
    """

    ranks: dict[bytes, int]
    split_pattern: str = SPLIT_PATTERN
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"

    @classmethod
    def from_file(cls, path: str | None = None, **options: str) -> "ChatFormat":
        """Load a tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` in the $TOKENIZER_DIR directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **options
        )

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        special_tokens = {
            token: max(self.ranks.values()) + n
            for n, token in enumerate((self.turn_start, self.turn_end), 1)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=self.split_pattern,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def render(self, turns: Column) -> Column:
        start = F.lit(self.turn_start)
        end = F.lit(f"{self.turn_end}\n")
        rendered = F.transform(
            turns,
            lambda turn: F.concat(start, turn["role"], F.lit("\n"), turn["text"], end),
        )
        return F.array_join(rendered, "")

    def tokenize(self, turns: list[dict[str, str]]) -> tuple[list[int], list[bool]]:
        """Return the token ids and a loss mask that is true for the text and end token of `trained_role` turns."""
        encode = self.encoding.encode_ordinary
        start_id, end_id = map(
            self.encoding.encode_single_token, (self.turn_start, self.turn_end)
        )
        ids, mask = [], []
        for turn in turns:
            header = [start_id, *encode(f"{turn['role']}\n")]
            body = [*encode(turn["text"]), end_id]
            footer = encode("\n")
            ids += header + body + footer
            mask += (
                [False] * len(header)
                + [turn["role"] == self.trained_role] * len(body)
                + [False] * len(footer)
            )
        return ids, mask


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    chat_format: ChatFormat,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build preference pairs by matching two (`conv_id`, `turn`, `role`, `text`) tables on `conv_id`.

    The output columns are `conv_id`, `segment`, `n_prompt_turns`, the texts `prompt`, `chosen` and `rejected`, their
    `prompt_ids`, `chosen_ids` and `rejected_ids`, `chosen_mask`, `rejected_mask` and `usable`. The prompt ends before
    the first turn number at which the sides diverge, and is never trained on. A pair is `usable` if both completions
    have a turn to train on, which excludes identical conversations and those missing from either table.

    Each pair is a single row with `segment` 0 unless its turn numbers reach `turns_per_row`. Longer pairs are split
    into segments to bound the row size; concatenate their texts and arrays to reconstruct the pair.

    Rows are deduplicated, and distinct rows with the same turn number are ordered by role and text. A null turn
    sorts first, a null role defaults to `user`, a null text is treated as empty, and null is a valid id. Other
    columns are ignored, and empty inputs produce no rows.
    """
    turns = _segment_turns(chosen, CHOSEN, turns_per_row).unionByName(
        _segment_turns(rejected, REJECTED, turns_per_row)
    )
    side_aggs = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("entry"))))
        for side in (CHOSEN, REJECTED)
    ]
    segments = turns.groupBy("piece").agg(
        side_aggs[0].alias("left"), side_aggs[1].alias("right")
    )
    pairs = segments.join(
        _find_divergence_points(turns, chat_format.trained_role), "piece"
    ).selectExpr(
        "piece.*",
        "usable",
        "filter(left, entry -> fork IS NULL OR entry.turn < fork) AS prompt",
        "filter(left, entry -> entry.turn >= fork) AS chosen",
        "filter(right, entry -> entry.turn >= fork) AS rejected",
    )

    @F.arrow_udf(
        "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,"
        " rejected_ids array<int>, rejected_mask array<boolean>"
    )
    def tokenize(prompt: pa.Array, chosen: pa.Array, rejected: pa.Array) -> pa.Array:
        columns = {}
        for name, batch in {
            "prompt": prompt,
            "chosen": chosen,
            "rejected": rejected,
        }.items():
            tokens = pa.concat_arrays(
                [
                    _tokenize_conversations(chat_format, batch[start : start + 256])
                    for start in range(0, len(batch), 256)
                ]
            )
            columns |= {
                f"{name}_ids": tokens.field("ids"),
                f"{name}_mask": tokens.field("mask"),
            }
        del columns["prompt_mask"]
        return to_struct_array(**columns)

    return pairs.select(
        "conv_id",
        "segment",
        F.size("prompt").alias("n_prompt_turns"),
        *(
            chat_format.render(F.col(name)).alias(name)
            for name in ("prompt", "chosen", "rejected")
        ),
        expand_struct(tokenize("prompt", "chosen", "rejected")),
        "usable",
    )


def _tokenize_conversations(
    chat_format: ChatFormat, conversations: pa.Array
) -> pa.StructArray:
    result_type = pa.struct(
        [("ids", pa.list_(pa.int32())), ("mask", pa.list_(pa.bool_()))]
    )
    return pa.array(
        [chat_format.tokenize(turns) for turns in conversations.to_pylist()],
        result_type,
    )


def _segment_turns(
    conversations: DataFrame, side: int, turns_per_row: int
) -> DataFrame:
    turn_expr = f"coalesce(bigint(turn), {-(2**63)}L)"
    return conversations.selectExpr(
        f"struct(conv_id, greatest(turn, 0) div {turns_per_row} AS segment) AS piece",
        f"struct({turn_expr} AS turn, coalesce(role, 'user') AS role, coalesce(text, '') AS text) AS entry",
        f"{side} AS side",
    )


def _find_divergence_points(turns: DataFrame, trained_role: str) -> DataFrame:
    """For each segment, return the first turn number at which its pair diverges and whether the pair is usable."""
    is_trained = (F.col("entry.role") == trained_role).alias("trained")
    turn_sides = turns.groupBy(
        "piece", "entry.turn", is_trained, F.xxhash64("entry")
    ).agg(F.bit_or("side").alias("sides"))
    segment_stats = turn_sides.groupBy("piece").agg(
        F.expr(f"min(turn) FILTER (WHERE sides <> {CHOSEN | REJECTED}) AS fork"),
        F.expr(
            f"max(turn) FILTER (WHERE trained AND sides <> {REJECTED}) AS last_chosen"
        ),
        F.expr(
            f"max(turn) FILTER (WHERE trained AND sides <> {CHOSEN}) AS last_rejected"
        ),
    )
    pair_window = Window.partitionBy("piece.conv_id")
    divergence_turn = F.min("fork").over(pair_window)
    is_usable = (F.max("last_chosen").over(pair_window) >= divergence_turn) & (
        F.max("last_rejected").over(pair_window) >= divergence_turn
    )
    return segment_stats.select(
        "piece",
        divergence_turn.alias("fork"),
        F.coalesce(is_usable, F.lit(False)).alias("usable"),
    )
