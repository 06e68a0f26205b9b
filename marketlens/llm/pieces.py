"""SentencePiece encoding and decoding with a unigram model.

A text is normalised by marking blanks (U+2581, also put in front), and then
split into the vocabulary's pieces with the highest sum of log scores (Viterbi).
Candidate pieces come from a double-array trie over UTF-8 bytes, walked for all
positions of all words at once; a character without a piece falls back to its
bytes. Decoding joins the pieces and turns the marks back into blanks.

The vocabulary file is a public tokenizer's. Such files may hold ranks of
merges instead of log scores; Zipf's law then gives the scores by rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.word_cache import WordCache, ranges
from marketlens.llm.words import span_hashes, text_slices

MARK = "▁".encode()
ZIPF_SHIFT = 2.7
# how far a fallen-back character scores below the least likely piece
FALLBACK_PENALTY = 10.0

# a worker's known words, by vocabulary file
_CACHES: dict[str, WordCache] = {}


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and double-array trie.

    Node ``n`` has a child for byte ``b`` if ``check[base[n] + b] == n``, which
    is then the child; ``piece`` is the piece that ends at a node, or -1.
    """

    scores: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    byte_ids: np.ndarray
    output: np.ndarray
    output_bounds: np.ndarray

    @property
    def fallback_score(self) -> float:
        return float(self.scores[np.isfinite(self.scores)].min()) - FALLBACK_PENALTY


def _double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the trie of ``pieces`` level by level, siblings together."""
    size = 1 << 12
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0] = 0
    level = [(0, sorted(pieces), 0)]
    first_free = frontier = 1
    while level:
        below = []
        for node, words, depth in level:
            children: dict[int, list[bytes]] = {}
            for word in words:
                if len(word) == depth:
                    piece[node] = pieces[word]
                else:
                    children.setdefault(word[depth], []).append(word)
            if not children:
                continue
            codes = np.array(list(children))
            while first_free + 512 >= len(check) or frontier + 512 >= len(check):
                base, check, piece = (
                    np.concatenate([a, np.full(len(a), fill, np.int32)]) for a, fill in ((base, 0), (check, -1), (piece, -1))
                )
            if len(codes) == 1:
                # an only child takes the next gap
                while check[first_free] >= 0 or first_free <= codes[0]:
                    first_free += 1
                at = first_free - int(codes[0])
            else:
                at = max(1, frontier - int(codes[0]))
                while (check[at + codes] >= 0).any():
                    at += 1
                frontier = max(frontier, at + int(codes[0]) + 1)
            base[node] = at
            check[at + codes] = node
            below += [(at + code, inner, depth + 1) for code, inner in children.items()]
        level = below
    return base, check, piece


def build_model(pieces: list[tuple[str, float]], byte_ids: list[int]) -> PieceModel:
    """A model of ``(piece, log score)`` by id; ``-inf`` marks ids that never match text."""
    scores = np.array([score for _, score in pieces])
    texts = [text.encode() for text, _ in pieces]
    words = {text: i for i, text in enumerate(texts) if np.isfinite(scores[i]) and text}
    for text in words:
        if MARK in text.decode().lstrip(MARK.decode()).encode():
            raise ValueError(f"piece {text!r} crosses a word boundary")
    output = [text if np.isfinite(scores[i]) else b"" for i, text in enumerate(texts)]
    for value, i in enumerate(byte_ids):
        output[i] = bytes([value])
    base, check, piece = _double_array(words)
    bounds = np.r_[0, np.cumsum([len(text) for text in output])]
    return PieceModel(
        scores, base, check, piece, np.array(byte_ids, np.int32), np.frombuffer(b"".join(output), np.uint8), bounds
    )


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece vocabulary file with byte pieces."""
    source = sentencepiece.SentencePieceProcessor(model_file=path)
    size = source.get_piece_size()
    usable = [
        i for i in range(size)
        if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))
    ]
    scores = np.full(size, -np.inf)
    ranked = sorted(usable, key=lambda i: (-source.get_score(i), i))
    weights = 1 / (np.arange(len(ranked)) + ZIPF_SHIFT)
    scores[ranked] = np.log(weights / weights.sum())
    byte_ids = [source.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    return build_model([(source.id_to_piece(i), scores[i]) for i in range(size)], byte_ids)


def _marked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a mark in front of every text that isn't empty and in place of blanks."""
    sizes = np.where(data == 0x20, 3, 1)
    ends = np.r_[0, np.cumsum(sizes)]
    filled = np.diff(offsets) > 0
    shift = 3 * np.cumsum(filled)
    bounds = np.r_[0, ends[offsets[1:]] + shift]
    text = np.repeat(np.arange(len(filled)), np.diff(offsets))
    at = ends[:-1] + shift[text] if len(data) else np.zeros(0, np.int64)
    out = np.empty(int(bounds[-1]), np.uint8)
    out[at] = data
    marks = np.r_[at[data == 0x20], bounds[:-1][filled]]
    for k, value in enumerate(MARK):
        out[marks + k] = value
    return out, bounds


def _segments(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of stretches that no piece crosses: marks, then text without marks."""
    padded = np.r_[data, np.zeros(2, np.uint8)]
    mark = (padded[:-2] == MARK[0]) & (padded[1:-1] == MARK[1]) & (padded[2:] == MARK[2])
    begins = mark.copy()
    begins[3:] &= ~mark[:-3]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(begins)


def _viterbi(model: PieceModel, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of separate segments; returns ids and the number per segment."""
    size = len(data)
    relative = np.arange(size) - np.repeat(starts, lengths)
    stop = np.repeat(starts + lengths, lengths)
    character = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.r_[character, size])
    width = np.minimum(width, stop[character] - character)
    edges = []
    at, node, depth = character, np.zeros(len(character), np.int32), 0
    single = np.zeros(size, bool)
    wide = np.zeros(size, np.int64)
    wide[character] = width
    while len(at):
        child = model.base[node] + data[at + depth]
        valid = (model.check[child] == node) & (model.base[node] > 0)
        at, node, depth = at[valid], child[valid], depth + 1
        ends = model.piece[node] >= 0
        edges.append((at[ends], np.full(int(ends.sum()), depth), model.piece[node[ends]]))
        single[at[ends][wide[at[ends]] == depth]] = True
        more = at + depth < stop[at]
        at, node = at[more], node[more]
    alone = character[~single[character]]
    edges.append((alone, wide[alone], np.full(len(alone), -1)))
    begin, length, piece = (np.concatenate(part) for part in zip(*edges))
    score = np.where(piece >= 0, model.scores[piece], model.fallback_score)
    # edges of one length that end at one distance never collide; of equal paths
    # the one with the longest last piece wins
    end_at = relative[begin] + length
    order = np.lexsort((-length, end_at))
    begin, length, piece, score, end_at = (a[order] for a in (begin, length, piece, score, end_at))
    cuts = np.flatnonzero(np.r_[True, (np.diff(end_at) != 0) | (np.diff(length) != 0), True])
    # position p stands for the end of the byte before it; segments start at 0
    best = np.full(size + 1, -np.inf)
    chosen = np.full(size + 1, -1, np.int64)
    for low, high in zip(cuts[:-1], cuts[1:]):
        part = slice(low, high)
        source = begin[part]
        value = np.where(relative[source] == 0, 0.0, best[source]) + score[part]
        target = source + length[low]
        better = value > best[target]
        best[target[better]] = value[better]
        chosen[target[better]] = np.arange(low, high)[better]
    # walk back from every segment's end
    taken = np.zeros(len(begin), bool)
    here = starts + lengths
    while len(here):
        edge = chosen[here]
        taken[edge] = True
        here = begin[edge]
        here = here[relative[here] > 0]
    path = np.flatnonzero(taken)
    path = path[np.argsort(begin[path])]
    found, spans = piece[path], length[path]
    repeats = np.where(found >= 0, 1, spans)
    ids = np.repeat(found, repeats)
    fallen = ids < 0
    ids[fallen] = model.byte_ids[data[ranges(begin[path], np.where(found >= 0, 1, spans))[fallen]]]
    segment = np.searchsorted(starts, begin[path], side="right") - 1
    return ids.astype(np.int32), np.bincount(segment, weights=repeats, minlength=len(starts)).astype(np.int64)


def encode_slice(
    model: PieceModel, data: np.ndarray, offsets: np.ndarray, cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of consecutive texts and the bounds of each; equal words are split once."""
    marked, bounds = _marked(data, offsets)
    if not len(marked):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    starts = _segments(marked, bounds)
    lengths = np.diff(np.r_[starts, len(marked)])

    def split(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = lengths[words]
        return _viterbi(model, marked[ranges(starts[words], sizes)], np.cumsum(sizes) - sizes, sizes)

    out, counts = cache.encode(span_hashes(marked, starts, lengths), split)
    total = np.r_[0, np.cumsum(counts)]
    return out, total[np.searchsorted(starts, bounds)]


def decode_slice(model: PieceModel, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Texts of consecutive id lists: pieces joined, marks turned into blanks."""
    lengths = np.diff(model.output_bounds)[ids]
    joined = model.output[ranges(model.output_bounds[ids], lengths)].tobytes()
    ends = np.r_[0, np.cumsum(lengths)][bounds]
    texts = [joined[a:b].replace(MARK, b" ") for a, b in zip(ends[:-1], ends[1:])]
    return [text[1:] if text.startswith(b" ") else text for text in texts]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Every column of ``documents`` with ``piece_ids`` and ``round_trip``.

    ``piece_ids`` are the pieces of the whole ``text`` (none for a NULL or empty
    one); ``round_trip`` tells whether decoding them gives the text back, which
    fails only for texts that themselves hold the blank's mark U+2581. Columns
    of these two names are replaced. Every row is encoded on its own, so
    repeated rows and ids don't matter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_model(model_path))
    documents = documents.drop("piece_ids", "round_trip")
    schema = documents.withColumn("piece_ids", F.array().cast("array<int>")).withColumn("round_trip", F.lit(True)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        cache = _CACHES.setdefault(model_path, WordCache())
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                ids, bounds = encode_slice(model, data, offsets, cache)
                decoded = decode_slice(model, ids, bounds)
                whole = data.tobytes()
                same = [text == whole[a:b] for text, a, b in zip(decoded, offsets[:-1], offsets[1:])]
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                kept = [column.slice(row, len(same)) for column in batch.columns]
                yield pa.RecordBatch.from_arrays([*kept, lists, pa.array(same)], schema.names)

    return documents.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Every column of ``encoded`` with ``text``, put together from ``piece_ids``.

    A NULL list gives a NULL text, an empty one an empty text. NULL ids and ids that the
    vocabulary lacks are left out; bytes that form no character become U+FFFD. A column
    named ``text`` is replaced; repeated rows and other columns don't matter.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(load_model(model_path))
    encoded = encoded.drop("text")
    schema = encoded.withColumn("text", F.lit(None).cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            lists = batch.column("piece_ids")
            ids = lists.flatten().fill_null(-1).to_numpy()
            known = (ids >= 0) & (ids < len(model.output_bounds) - 1)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
            bounds = np.r_[0, np.cumsum(known)][np.r_[0, ends]]
            texts = [text.decode(errors="replace") for text in decode_slice(model, ids[known], bounds)]
            texts = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    return encoded.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table as piece ids of the public 32k vocabulary."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "round_trip")
