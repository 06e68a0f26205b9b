"""Removal of passages that repeat within or across documents.

A window of 35 words is repeated when its word sequence also starts anywhere
else. Instead of comparing every window, short 15-word anchors are hashed only
at positions whose remainder modulo 21 is in a difference cover: whatever the
distance of two equal windows, one of the 21 anchors in the first and the
anchor at the same offset in the second both sit on covered positions. So every
repeated window holds a repeated anchor. Around those, the match is extended:
the full windows that hold a repeated anchor are hashed and looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, read_table
from marketlens.llm.words import WordSlice, window_hashes, word_slices

WINDOW_WORDS = 35
PERIOD = 21
# every remainder modulo 21 is a difference of two of these
COVER = (0, 1, 4, 14, 16)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1

_PLACES = "hash long, text_key long, start int"


def _places(words: WordSlice, keys: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    doc = words.doc_of_word()[at]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(hashes.view(np.int64)),
            pa.array(keys[words.first_row + doc]),
            pa.array((at - words.bounds[doc]).astype(np.int32)),
        ],
        ["hash", "text_key", "start"],
    )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for words in word_slices(batch.column("text")):
            at, hashes = window_hashes(words, ANCHOR_WORDS)
            relative = at - words.bounds[words.doc_of_word()[at]]
            covered = np.isin(relative % PERIOD, COVER)
            yield _places(words, keys, at[covered], hashes[covered])


def _spread(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Positions from ``before`` ahead of a marked one to ``after`` past it."""
    change = np.zeros(len(marks) + before + after + 2, np.int64)
    hit = np.flatnonzero(marks)
    np.add.at(change, hit, 1)
    np.add.at(change, hit + before + after + 1, -1)
    return np.cumsum(change)[before:before + len(marks)] > 0


def _marks(words: WordSlice, starts: pa.Array) -> np.ndarray:
    """Which words of the slice are named in the documents' position lists."""
    part = starts.slice(words.first_row, words.n_docs)
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    marks = np.zeros(len(words.hashes), bool)
    marks[part.flatten().to_numpy() + np.repeat(words.bounds[:-1], counts)] = True
    return marks


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full windows around repeated anchors."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for words in word_slices(batch.column("text")):
            near = _spread(_marks(words, batch.column("starts")), PERIOD - 1, 0)
            at, hashes = window_hashes(words, WINDOW_WORDS)
            yield _places(words, keys, at[near[at]], hashes[near[at]])


def _seen_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places whose hash also stands in the row before or after.

    Rows arrive sorted by hash; one row is held back between batches, so a
    hash shared by any number of places needs no memory.
    """
    held = None
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(3)]
        if len(columns[0]) == 0:
            continue
        if held is not None:
            columns = [np.r_[h, c] for h, c in zip(held[0], columns)]
        same = columns[0][1:] == columns[0][:-1]
        again = np.r_[held[1] if held is not None else False, same]
        again[:-1] |= same
        held = [c[-1:] for c in columns], bool(again[-1])
        out = np.flatnonzero(again[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(c[out]) for c in columns[1:]], ["text_key", "start"])
    if held is not None and held[1]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0][1:]], ["text_key", "start"])


def _repeated(texts: DataFrame, places: Callable, name: str) -> DataFrame:
    """Per text, the sorted starts of the ``places`` that occur more than once."""
    found = (
        texts.mapInArrow(places, _PLACES)
        .repartition("hash")
        .sortWithinPartitions("hash")
        .mapInArrow(_seen_again, "text_key long, start int")
    )
    return keep(found.groupBy("text_key").agg(F.collect_set("start").alias("starts")), name)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words that no repeated window covers with single spaces."""
    for batch in batches:
        for words in word_slices(batch.column("text")):
            covered = _spread(_marks(words, batch.column("starts")), 0, WINDOW_WORDS - 1)
            texts, removed = [], []
            for d in range(words.n_docs):
                low, high = words.bounds[d], words.bounds[d + 1]
                own = words.data[words.offsets[d]:words.offsets[d + 1]].tobytes().split()
                gone = covered[low:high]
                if gone.any():
                    own = [own[i] for i in np.flatnonzero(~gone)]
                texts.append(b" ".join(own))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(words.first_row, words.n_docs),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    pa.array(removed, pa.int64()),
                ],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, text, n_words, n_removed``.

    Every word covered by a 35-word window whose sequence also starts anywhere
    else (in the same document or another) is removed, every copy included;
    windows are judged on the input. ``text`` is the remaining words joined by
    one space, ``''`` if none or for a NULL text. Words are split at spaces and
    the characters 09-0D and otherwise unchanged. Repeated rows are copies of
    each other. A NULL ``doc_id`` is an id like others. Other columns of
    ``documents`` don't matter.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    anchors = _repeated(texts.select("text", "text_key"), _anchors, "passages_anchors")
    # texts without a repeated anchor have no repeated window
    likely = texts.select("text", "text_key").join(anchors, "text_key")
    windows = _repeated(likely, _windows, "passages_windows")
    return texts.join(windows, "text_key", "left").mapInArrow(
        _cut, "doc_id long, text string, n_words long, n_removed long"
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    left = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
