"""Token ids of a document collection in packed binary files.

Ids are packed by Simple-8b: each 64-bit word starts with a 4-bit selector
that says how many ids of how many bits fill the other 60. An id too wide for
the selectors' widths is escaped and has a word to itself. Words are grouped
in blocks of 1,024 ids with an offset each, so that many blocks are packed and
unpacked side by side.

A file holds the packed blocks, then a footer: per block its number of ids and
words, per document its id and number of tokens, and the footer's sizes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.files import new_file, open_file, read_range
from marketlens.llm.tables import keep, read_table
from marketlens.llm.word_cache import WordCache, ranges
from marketlens.llm.words import span_hashes, text_slices
from marketlens.session import new_run_folder

END_ID = 2
BLOCK_IDS = 1024
# blocks read and unpacked at once
READ_BLOCKS = 512

# ids per word and bits per id, by selector; the last is the escape
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

# words encoded in one text
JOINED_WORDS = 200

_ALPHANUMERIC = np.isin(np.arange(256), list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))

_CACHES: dict[str, WordCache] = {}


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words of ``ids`` and the number of words of each block."""
    blocks = -(-len(ids) // BLOCK_IDS)
    # one row per block; the zeros after its ids fit any width
    width = BLOCK_IDS + int(COUNTS[0])
    values = np.zeros((blocks, width), np.uint32)
    whole = len(ids) // BLOCK_IDS
    values[:whole, :BLOCK_IDS] = ids[:whole * BLOCK_IDS].reshape(whole, BLOCK_IDS)
    values[whole:, :len(ids) - whole * BLOCK_IDS] = ids[whole * BLOCK_IDS:]
    selector = np.full((blocks, BLOCK_IDS), len(COUNTS) - 1, np.uint8)
    # the selector with the most ids that all fit wins
    largest, count = values[:, :BLOCK_IDS], 1
    for s in range(len(COUNTS) - 2, -1, -1):
        while count < COUNTS[s]:
            largest = np.maximum(largest, values[:, count:count + BLOCK_IDS])
            count += 1
        fits = largest < (1 << int(WIDTHS[s]))
        if not fits.any():
            break
        selector[fits] = s
    # one word of every block per turn
    row, at, found = np.arange(blocks), np.zeros(blocks, np.int64), []
    size = np.minimum(BLOCK_IDS, len(ids) - row * BLOCK_IDS)
    while len(row):
        found.append(row * width + at)
        at = at + COUNTS[selector[row, at]]
        unfinished = at < size[row]
        row, at = row[unfinished], at[unfinished]
    begins = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    chosen = selector[begins // width, begins % width]
    words = chosen.astype(np.uint64) << np.uint64(60)
    flat = values.ravel()
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        packed = words[own]
        for k in range(COUNTS[s]):
            packed |= flat[begins[own] + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
        words[own] = packed
    return words, np.bincount(begins // width, minlength=blocks)


def unpack(words: np.ndarray, block_words: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    first = np.cumsum(block_words) - block_words
    id_start = np.cumsum(block_ids) - block_ids
    block = np.repeat(np.arange(len(block_words)), block_words)
    start = before - before[first][block] + id_start[block]
    end = (id_start + block_ids)[block]
    out = np.zeros(int(block_ids.sum()), np.uint32)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = own[start[own] + k < end[own]]
            out[start[inside] + k] = (words[inside] >> np.uint64(k * WIDTHS[s])) & mask
    return out


def _solid(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin, and which end, a character that is surely not white space."""
    printable = (data > 0x20) & (data < 0x7F)
    lead = (data >= 0xC3) & (data <= 0xDF)
    ends = printable.copy()
    ends[1:] |= lead[:-1]
    return printable | lead, ends


def _word_starts(data: np.ndarray, offsets: np.ndarray, added_tokens: list[bytes]) -> np.ndarray:
    """Where a text can be cut without changing its byte-level tokens.

    That is before a single space, and around a single line feed, between two
    characters that are surely not white space; and between a Latin letter or
    digit and a punctuation mark after it. Added tokens stay whole.
    """
    begins_solid, ends_solid = _solid(data)
    alone = np.zeros(len(data), bool)
    alone[1:-1] = ends_solid[:-2] & begins_solid[2:]
    cut = alone & ((data == 0x20) | (data == 0x0A))
    cut[1:] |= cut[:-1] & (data[:-1] == 0x0A)
    alphanumeric = _ALPHANUMERIC[data]
    letter = alphanumeric.copy()
    # U+00C0 to U+00FF are letters but for the signs of multiplication and division
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] |= letter[:-1] & ((data > 0x20) & (data < 0x7F) & ~alphanumeric)[1:]
    raw = data.tobytes()
    for token in added_tokens:
        at = raw.find(token)
        while at >= 0:
            cut[at + 1:at + len(token)] = False
            at = raw.find(token, at + 1)
    starts = offsets[:-1][np.diff(offsets) > 0]
    cut[starts] = True
    # the character before a text's first one belongs to another text
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes separate words, many in one call of the tokenizer.

    Words that neither begin nor end in doubtful white space are joined by line
    feeds, which the tokenizer never merges with them. The tokens' lengths in
    bytes then tell which belong to which word.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # a byte-level vocabulary writes every byte as one character
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # but added tokens as they stand in texts
        added = {number: token.content.encode() for number, token in tokenizer.get_added_tokens_decoder().items()}
        self.added_tokens = list(added.values())
        for number, token in added.items():
            self.token_bytes[number] = len(token)

    def encode(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``start .. start + length`` of ``data`` and the number of each."""
        begins_solid, ends_solid = _solid(data)
        second = np.minimum(starts + 1, len(data) - 1)
        spaced = (data[starts] == 0x20) & (lengths > 1) & begins_solid[second]
        joined = (begins_solid[starts] | spaced) & ends_solid[starts + lengths - 1]
        # every word's bytes, and a line feed after those that are joined
        sizes = lengths + joined
        ends = np.cumsum(sizes)
        begins = ends - sizes
        text = data[np.minimum(ranges(starts, sizes), len(data) - 1)]
        text[ends[joined] - 1] = 0x0A
        new_text = np.arange(len(starts)) % JOINED_WORDS == 0
        new_text |= ~joined
        new_text[1:] |= ~joined[:-1]
        bounds = np.r_[begins[new_text], len(text)].tolist()
        raw = text.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(bounds, bounds[1:])]
        found = [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        reached = np.r_[0, np.cumsum(self.token_bytes[ids])]
        first, last = np.searchsorted(reached, begins), np.searchsorted(reached, begins + lengths)
        return ids[ranges(first, last - first)], last - first


def tokenize_slice(
    encoder: WordEncoder, data: np.ndarray, offsets: np.ndarray, cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of consecutive texts and the bounds of each."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    starts = _word_starts(data, offsets, encoder.added_tokens)
    lengths = np.diff(np.r_[starts, len(data)])
    ids, counts = cache.encode(
        span_hashes(data, starts, lengths), lambda words: encoder.encode(data, starts[words], lengths[words])
    )
    return ids, np.r_[0, np.cumsum(counts)][np.searchsorted(starts, offsets)]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Tokenise ``text`` of all documents into files, in ascending order of ``doc_id``.

    Every document is its whole text's tokens (none for NULL or empty text)
    and the end id. As in the tokenizer's own encoding, a special token written
    out in a text becomes that token. Documents of equal id follow each other,
    NULL ids come first. Returns one row per file: ``part`` (their order),
    ``path``, ``n_docs``, ``n_tokens``. Other columns don't matter.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = documents.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(Tokenizer.from_str(definition.value))
        cache = _CACHES.setdefault(tokenizer_path, WordCache())
        part = TaskContext.get().partitionId()
        doc_ids, doc_tokens, block_words, block_ids = [], [], [], []
        with new_file(folder, f"tokens-{part:06d}") as (path, stream):
            for batch in batches:
                for row, data, offsets in text_slices(batch.column("text")):
                    ids, bounds = tokenize_slice(encoder, data, offsets, cache)
                    ids = np.insert(ids, bounds[1:], END_ID).astype(np.uint32)
                    words, per_block = pack(ids)
                    stream.write(words.astype("<u8").tobytes())
                    block_words.append(per_block)
                    block_ids.append(np.minimum(BLOCK_IDS, len(ids) - np.arange(len(per_block)) * BLOCK_IDS))
                    doc_ids.append(batch.column("doc_id").slice(row, len(offsets) - 1))
                    doc_tokens.append(np.diff(bounds) + 1)
            if not doc_ids:
                return
            names = pa.chunked_array(doc_ids).combine_chunks()
            tokens = np.concatenate(doc_tokens)
            footer = [
                np.concatenate(block_words), np.concatenate(block_ids), tokens,
                names.fill_null(0).to_numpy(), names.is_null().to_numpy(zero_copy_only=False),
            ]
            for values in footer:
                stream.write(values.astype("<i8").tobytes())
            stream.write(np.array([len(footer[0]), len(tokens)], "<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": path, "n_docs": len(tokens), "n_tokens": int(tokens.sum())}]
        )

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return keep(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "token_files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open_file(row["path"]) as file:
                blocks, docs = np.frombuffer(read_range(file, file.size() - 16, 16), "<i8")
                sizes = [blocks, blocks, docs, docs, docs]
                begin = file.size() - 16 - 8 * int(sum(sizes))
                footer = np.frombuffer(read_range(file, begin, 8 * int(sum(sizes))), "<i8")
                block_words, block_ids, tokens, names, missing = np.split(footer, np.cumsum(sizes)[:-1])
                offsets = np.r_[0, np.cumsum(block_words)] * 8
                ends, done, given = np.cumsum(tokens), 0, 0
                waiting = np.zeros(0, np.uint32)
                for low in range(0, int(blocks), READ_BLOCKS):
                    part = slice(low, low + READ_BLOCKS)
                    high = min(low + READ_BLOCKS, int(blocks))
                    words = np.frombuffer(read_range(file, int(offsets[low]), int(offsets[high] - offsets[low])), "<u8")
                    waiting = np.r_[waiting, unpack(words, block_words[part], block_ids[part])]
                    whole = int(np.searchsorted(ends, given + len(waiting), side="right"))
                    if whole == done:
                        continue
                    starts = ends[done:whole] - tokens[done:whole]
                    raw, at = waiting.astype("<u4").tobytes(), 4 * (starts - given)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names[done:whole], mask=missing[done:whole].astype(bool)),
                            pa.array(starts + row["first"]),
                            pa.array([raw[a:a + 4 * n] for a, n in zip(at, tokens[done:whole])], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )
                    waiting = waiting[int(ends[whole - 1]) - given:]
                    given, done = int(ends[whole - 1]), whole


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``files``.

    ``start`` is the number of ids of all documents before it, ``ids`` holds
    the document's ids as little-endian unsigned 32-bit integers.
    """
    # one row per file, so a single task orders them
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    # a set number of partitions isn't merged again, so every file has a task
    return placed.repartition(max(1, files.count())).mapInArrow(_read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe what they hold."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(documents, new_run_folder(spark, "token_files_data"), tokenizer)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
