"""Detect and remove benchmark passages in training documents.

Each task builds an index per shard of its own partition and searches it for every word window
(n-gram) of the benchmark, so the corpus is never shuffled. The benchmark is streamed from shared
storage and does not need to fit in memory.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tunemart.llm.arrays import offsets_to_segment_ids, concat_ranges, find_true_runs
from tunemart.llm.files import SharedFolder
from tunemart.llm.fm_index import SEPARATOR, FMIndex
from tunemart.llm.tasks import map_texts, split_batches
from tunemart.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from tunemart.sources.scratch import create_scratch_folder

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep_columns: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with the (item_id, text) rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window`` consecutive words of an item, or the whole item if it is shorter. The
    result contains ``keep_columns``; ``n_words``; ``n_hit``, the number of words covered by a
    matching window; the distinct matching ``item_ids``, sorted as strings; the merged ``spans``
    to remove, in code points; and ``remainder``, the text with those spans removed, or null if
    nothing matched.

    Null texts have no words. An item with a null id still matches but is omitted from
    ``item_ids``. Duplicate rows get identical results, and a text longer than ``shard_bytes``
    just produces a larger shard. Increase ``shard_bytes`` for a large benchmark, since the
    benchmark is scanned once per shard.
    """
    schema = (
        "n_words long, n_hit long, item_ids array<string>, "
        "spans array<struct<start: long, end: long>>, remainder string"
    )
    return map_texts(
        docs, _build_searcher(benchmark, window), schema, keep_columns, shard_bytes
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Remove every benchmark passage from the ``text`` column of the documents.

    A document is dropped if all of its words match, or if joining the remaining text creates a
    new match, so the result contains no benchmark window. For modified texts, ``length_column``
    is set to the new character count. Clean rows, null and empty texts, duplicate rows and all
    other columns are preserved.
    """
    search = _build_searcher(benchmark, window)

    def clean_shard(texts):
        matches = search(texts)
        remainders = pa.array(matches["remainder"], pa.string())
        keep_mask = matches["n_hit"] == 0
        if not keep_mask.all():
            rechecked = search(remainders.drop_null())
            keep_mask[~keep_mask] = (rechecked["n_words"] > 0) & (
                rechecked["n_hit"] == 0
            )
        return {"remainder": remainders, "stays": keep_mask}

    packed_df = docs.select("text", struct("*").alias("document"))
    flagged_df = map_texts(
        packed_df,
        clean_shard,
        "remainder string, stays boolean",
        ["document"],
        SHARD_BYTES,
    )
    cleaned = col("document").withField("text", col("remainder"))
    if length_column:
        length = F.length("remainder").cast(docs.schema[length_column].dataType)
        cleaned = cleaned.withField(length_column, length)
    document = when(isnull("remainder"), col("document")).otherwise(cleaned)
    return (
        flagged_df.filter("stays")
        .select(document.alias("document"))
        .select("document.*")
    )


def _build_searcher(benchmark: DataFrame, window: int) -> Callable[[pa.Array], dict]:
    """Write the benchmark to shared storage and return a function that searches a shard for it."""
    spark = benchmark.sparkSession
    items_folder = SharedFolder.at(
        spark, f"{create_scratch_folder(spark, 'benchmark')}/items"
    )
    columns = (col(name).cast("string").alias(name) for name in ("item_id", "text"))
    benchmark.select(*columns).write.parquet(items_folder.uri)

    def search(texts):
        return _search_shard(
            _words(texts), split_batches(items_folder.parquet_batches(), "text"), window
        )

    return search


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NON_ALPHANUMERIC, lower=True)


def _search_shard(
    shard: TokenizedTexts, benchmark: Iterable[pa.RecordBatch], window: int
) -> dict:
    symbols = np.insert(shard.codes + 1, shard.bounds[1:], SEPARATOR)
    index = FMIndex(symbols)
    text_starts = shard.bounds + np.arange(len(shard.bounds))

    def get_text_ids(positions):
        return np.searchsorted(text_starts, positions, side="right") - 1

    match_mask = np.zeros(len(symbols), bool)
    item_ids_by_text = defaultdict(set)
    for items in benchmark:
        for positions, length, item_ids in _find_occurrences(
            index, shard, items, window
        ):
            match_mask[positions[:, None] + np.arange(length)] = True
            for text_id in set(get_text_ids(positions).tolist()):
                item_ids_by_text[text_id] |= item_ids

    # Separators never match, so a run of matched words cannot cross a text boundary.
    starts, ends = find_true_runs(match_mask)
    text_ids = get_text_ids(starts)
    spans = shard.spans(starts - text_ids, ends - text_ids - 1)
    return {
        "n_words": np.diff(shard.bounds),
        "n_hit": np.bincount(text_ids, ends - starts, len(spans)).astype(np.int64),
        "item_ids": [
            sorted(item_ids_by_text[row] - {None}) for row in range(len(spans))
        ],
        "spans": spans,
        "remainder": [
            _remove_spans(shard.text(row), row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ],
    }


def _find_occurrences(
    index: FMIndex, shard: TokenizedTexts, items: pa.RecordBatch, window: int
) -> Iterator[tuple[np.ndarray, int, set]]:
    """Yield the positions, length and item ids of each distinct window found in the shard."""
    item_words = _words(items["text"])
    shard_codes = (
        pc.index_in(item_words.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = shard_codes[item_words.codes] + 1
    item_rows = offsets_to_segment_ids(item_words.bounds)
    lengths = np.minimum(np.diff(item_words.bounds), window)[item_rows]
    # A window must end within its item and before the next word missing from the shard's vocabulary.
    word_indices = np.arange(len(symbols))
    oov_indices = np.append(np.flatnonzero(symbols == SEPARATOR), len(symbols))
    limits = np.minimum(
        item_words.bounds[item_rows + 1],
        oov_indices[np.searchsorted(oov_indices, word_indices)],
    )
    starts = np.flatnonzero(word_indices + lengths <= limits)

    item_ids = items["item_id"].to_pylist()
    matches = defaultdict(set)
    rows, counts = index.search(symbols, starts, lengths[starts])
    matched_windows = np.stack(
        [rows, counts, lengths[starts], item_rows[starts]], axis=1
    )[counts > 0]
    for row, count, length, item_row in matched_windows.tolist():
        matches[row, count, length].add(item_ids[item_row])
    if matches:
        rows, counts, lengths = np.array(list(matches)).T
        positions = np.split(
            index.locate(concat_ranges(rows, counts)), np.cumsum(counts)[:-1]
        )
        yield from zip(positions, lengths, matches.values())


def _remove_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
