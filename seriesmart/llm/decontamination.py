"""Detect and remove passages of a training corpus that also appear in a benchmark.

Each task splits its documents into shards, builds a word-level FM-index per shard, and runs a backward search for
every test phrase. Words are matched exactly using the shard's dictionary. The corpus is never copied, and is
shuffled only to join earlier matches when the benchmark requires multiple passes.
"""

from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.arrays import expand_counts, lists, to_struct_array, explode_lists
from seriesmart.llm.fm_index import FMIndex
from seriesmart.llm.tables import (
    ROW_KEY,
    expand_struct,
    with_range_buckets,
    pack_docs,
    bucket_totals,
    row_key,
    saved,
    unpack_docs,
    with_start_offsets,
)
from seriesmart.llm.text import LETTERS_AND_DIGITS, Words, text_udf
from seriesmart.sources.files import scratch_scope

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

SPANS_SCHEMA = "array<struct<start int, end int>>"
FINDINGS_SCHEMA = f"n_words long, n_hit long, spans {SPANS_SCHEMA}, found array<string>, clean_text string"

# Documents in the index are delimited by a symbol that appears in no phrase. Word ids start after it.
SEPARATOR, FIRST_WORD = 1, 2


class PhraseIndex(NamedTuple):
    """Distinct test phrases, encoded as rows of `vocabulary` indices padded with -1.

    Phrase i occurs in the benchmark items `item_ids[items[first_item[i]:first_item[i + 1]]]`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans`, `items`, `contaminated` and `clean_text` to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Test phrases are all
    word n-grams of length `window` in the benchmark's (`item_id`, `text`) rows; a shorter item is a single phrase.
    `spans` holds the merged matches as half-open (`start`, `end`) word offsets, `n_hit` counts the matched words,
    and `clean_text` has them removed. `items` holds the sorted, distinct ids of the matched items, as strings.

    Null or empty text has no words in either input, and a null `item_id` is reported as an empty string. Duplicate
    rows get identical results, an empty benchmark produces no matches, and an empty corpus returns no rows.

    The benchmark is sent to tasks in blocks of about `block_bytes`, each requiring one pass over the corpus.
    Only the matches are persisted between passes, and the final pass merges them with its own.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def search_block(block: DataFrame) -> Column:
        search_udf = text_udf(
            partial(_search_shard, _build_phrase_index(block.toArrow(), window)),
            FINDINGS_SCHEMA,
            shard_bytes,
        )
        return expand_struct(search_udf("doc.text", "spans"))

    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    empty_items = F.array().cast("array<string>")
    key_columns = row_key(docs) if earlier_blocks else []
    df = pack_docs(
        docs,
        *key_columns,
        F.array().cast(SPANS_SCHEMA).alias("spans"),
        empty_items.alias("items"),
    )
    if earlier_blocks:
        matches = _gathered(
            df.select(*ROW_KEY, search_block(block)) for block in earlier_blocks
        )
        df = df.drop("spans", "items").join(matches, ROW_KEY, "left")
    df = df.select("doc", "items", search_block(last_block))
    df = df.withColumn(
        "items", F.sort_array(F.array_union(F.coalesce("items", empty_items), "found"))
    )
    df = df.withColumns(
        {
            "contaminated": F.col("n_hit") > 0,
            "clean_text": F.coalesce("clean_text", "doc.text"),
        }
    )
    return unpack_docs(
        df, "n_words", "n_hit", "spans", "items", "contaminated", "clean_text"
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more blocks, each exceeding `block_bytes` by at most one item."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    )
    total_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 1), 0)").first()[
        0
    ]
    if total_bytes <= block_bytes:
        return [items]
    sized = items.selectExpr(
        "*",
        "octet_length(text) + 1L AS size",
        "crc32(item_id || text) AS place",
        "0 AS stream",
    )
    sized = with_range_buckets(sized, 1 << 32)
    with_offsets = saved(
        with_start_offsets(sized, bucket_totals(sized)).select(
            "item_id", "text", "start"
        )
    )
    block_starts = range(0, total_bytes, block_bytes)
    return [
        with_offsets.filter(F.col("start").between(start, start + block_bytes - 1))
        for start in block_starts
    ]


@scratch_scope(keep_last=True)
def _gathered(passes: Iterable[DataFrame]) -> DataFrame:
    """Aggregate the matched `spans` and `items` from all passes by `ROW_KEY`."""
    matches = [
        saved(pass_df.filter("n_hit > 0").select(*ROW_KEY, "spans", "found"))
        for pass_df in passes
    ]
    spans, items = (F.flatten(F.collect_set(name)) for name in ("spans", "found"))
    return saved(
        reduce(DataFrame.union, matches)
        .groupBy(*ROW_KEY)
        .agg(spans.alias("spans"), items.alias("items"))
    )


def _encode_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    words = Words.of(texts, LETTERS_AND_DIGITS)
    encoded = pc.ascii_lower(words.strings()).dictionary_encode()
    return words, encoded.dictionary, encoded.indices.to_numpy()


def _build_phrase_index(block: pa.Table, window: int) -> PhraseIndex:
    words, vocabulary, word_ids = _encode_words(block["text"].combine_chunks())
    items, offsets = expand_counts(
        np.maximum(words.counts - window + 1, words.counts > 0)
    )
    positions = (words.first[items] + offsets)[:, None] + np.arange(window)
    padded = np.where(
        positions < words.first[items + 1, None],
        word_ids[np.minimum(positions, len(word_ids) - 1)],
        -1,
    )
    unique_phrases, phrase_ids = np.unique(padded, axis=0, return_inverse=True)
    sort_order = np.argsort(phrase_ids)
    first_item = np.searchsorted(
        phrase_ids[sort_order], np.arange(len(unique_phrases) + 1)
    )
    return PhraseIndex(
        vocabulary,
        unique_phrases,
        first_item,
        items[sort_order],
        block["item_id"].combine_chunks(),
    )


def _search_shard(
    phrases: PhraseIndex, texts: pa.Array, earlier_spans: pa.ListArray
) -> pa.StructArray:
    words, dictionary, word_ids = _encode_words(texts)
    index = FMIndex(np.insert(word_ids + FIRST_WORD, words.first[1:], SEPARATOR))

    encoded_phrases = np.append(
        pc.index_in(phrases.vocabulary, dictionary).fill_null(-1).to_numpy(), 0
    )[phrases.words]
    candidates = np.flatnonzero((encoded_phrases >= 0).all(axis=1))
    lengths = (phrases.words[candidates] >= 0).sum(axis=1)
    matches, positions = index.occurrences(
        encoded_phrases[candidates] + FIRST_WORD, lengths
    )
    doc_indices = (
        np.searchsorted(
            words.first + np.arange(len(words.first)), positions, side="right"
        )
        - 1
    )
    starts = positions - doc_indices

    prev_spans, prev_docs = explode_lists(earlier_spans)
    prev_bounds = [
        words.first[prev_docs] + prev_spans.field(name).to_numpy()
        for name in ("start", "end")
    ]
    starts, ends = words.spans(
        np.append(starts, prev_bounds[0]),
        np.append(starts + lengths[matches], prev_bounds[1]),
    )
    span_docs = words.text_of(starts)
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_docs, ends - starts, len(texts)).astype(np.int64),
        spans=lists(
            to_struct_array(
                start=starts - words.first[span_docs], end=ends - words.first[span_docs]
            ),
            span_docs,
            len(texts),
        ),
        found=_items_by_document(phrases, candidates[matches], doc_indices, len(texts)),
        clean_text=words.without(starts, ends),
    )


def _items_by_document(
    phrases: PhraseIndex, phrase_ids: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> pa.ListArray:
    doc_indices, phrase_ids = np.divmod(
        np.unique(doc_indices * len(phrases.words) + phrase_ids), len(phrases.words)
    )
    matches, offsets = expand_counts(np.diff(phrases.first_item)[phrase_ids])
    items = phrases.items[phrases.first_item[phrase_ids[matches]] + offsets]
    doc_indices, items = np.divmod(
        np.unique(doc_indices[matches] * len(phrases.item_ids) + items),
        len(phrases.item_ids),
    )
    return lists(phrases.item_ids.take(items), doc_indices, n_docs)
