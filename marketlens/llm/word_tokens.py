"""Byte-pair encoding of lower-cased words, looked up in a shared automaton.

The tokenizer merges within words only, so a word has the same ids wherever it
stands. The collection's most frequent words are compiled into a minimal acyclic
automaton: words share the states of equal beginnings and endings, and the
numbers along a word's path add up to its place in the list of ids. Executors
get it as one file and map it into memory. A slice of texts walks it with all its
words at once. Words that it lacks are merged by the tokenizer, so the
automaton's size changes the speed but never the ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.files import new_file
from marketlens.llm.tables import keep, read_table
from marketlens.llm.word_cache import ranges
from marketlens.llm.words import text_slices
from marketlens.session import new_run_folder

# The automaton's size, which bounds what the driver and each machine hold.
LEXICON_WORDS = 1 << 15
LEXICON_CHARACTERS = 255
LONGEST_WORD = 40
# Merged words that a Python worker remembers.
REMEMBERED_WORDS = 1 << 17
# Ids that are decoded at once.
DECODED_IDS = 1 << 19

# The encoder of the job that a Python worker is at.
_ENCODERS: dict[str, TextEncoder] = {}

SPACE, LETTER, DIGIT, SIGN, UNKNOWN = range(5)
# What may follow an apostrophe to form a word of its own with it.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
# Up to here, normal form C changes nothing and lower case is set letter by letter.
_NEEDS_NORMALIZER = re.compile("[̀-\U0010ffff]")


@dataclass
class Lexicon:
    """A compiled word list.

    ``moves[state, symbol]`` is the next state (0: none) and the number of words
    passed over; ``moves[state, 0, 0]`` tells whether a word ends there. State 1
    is the start. ``ids[bounds[n]:bounds[n + 1]]`` are the ids of word ``n``.
    """

    characters: str
    longest: int
    moves: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def _minimal_states(words: list[str]) -> dict:
    """The start state of the smallest automaton that accepts the sorted ``words``.

    A state maps characters to states, and "" to True where a word ends. Once no
    further word can pass through a state, an equal one built before replaces it.
    """
    start: dict = {}
    known: dict = {}
    path = [start]

    def settle(depth: int, word: str) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            content = tuple((c, id(to) if c else to) for c, to in state.items())
            path[-1][word[len(path) - 1]] = known.setdefault(content, state)

    previous = ""
    for word in words:
        common = len(os.path.commonprefix([previous, word]))
        settle(common, previous)
        for character in word[common:]:
            path[-1][character] = {}
            path.append(path[-1][character])
        path[-1][""] = True
        previous = word
    settle(0, previous)
    return start


def compile_lexicon(words: list[str], merger: WordMerger) -> Lexicon:
    """Compile ``words`` with their ids."""
    words = sorted(set(words))
    characters = "".join(sorted(set("".join(words))))
    symbol = {c: n + 1 for n, c in enumerate(characters)}
    numbers: dict[int, int] = {}
    sizes: dict[int, int] = {}
    states = []

    def visit(state: dict) -> int:
        """Number of words that can follow from ``state``."""
        if id(state) not in sizes:
            sizes[id(state)] = sum(1 if c == "" else visit(to) for c, to in state.items())
            states.append(state)
            numbers[id(state)] = 0
        return sizes[id(state)]

    start = _minimal_states(words)
    visit(start)
    for n, state in enumerate(reversed(states)):
        numbers[id(state)] = n + 1
    moves = np.zeros((len(states) + 1, len(characters) + 1, 2), np.int32)
    for state in states:
        row, passed = moves[numbers[id(state)]], 0
        # "" sorts first: a word comes before its continuations
        for character, to in sorted(state.items(), key=lambda arc: arc[0]):
            if character == "":
                row[0, 0] = 1
                passed += 1
            else:
                row[symbol[character]] = numbers[id(to)], passed
                passed += sizes[id(to)]
    return Lexicon(characters, max(map(len, words), default=0), moves, *_joined(merger.merge(words)))


class WordMerger:
    """The tokenizer's merges alone, for words that are already cut out."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition) | {"normalizer": None, "added_tokens": [], "truncation": None, "padding": None}
        content["pre_tokenizer"] = {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False
        }
        self.tokenizer = Tokenizer.from_str(json.dumps(content))

    def merge(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        return [one.ids for one in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in order, and the bounds of each list."""
    bounds = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int32, int(bounds[-1])), bounds


class TextEncoder:
    """Encodes texts as the tokenizer does, many words at a time."""

    def __init__(self, definition: str, lexicon: Lexicon) -> None:
        self.merger = WordMerger(definition)
        self.lexicon = lexicon
        content = json.loads(definition)
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, self.added)) or '(?!)'})")
        # what cuts texts into words needs no vocabulary
        content["added_tokens"], content["model"] = [], {"type": "BPE", "vocab": {}, "merges": []}
        cutter = Tokenizer.from_str(json.dumps(content))
        self.normalize, self.split = cutter.normalizer.normalize_str, cutter.pre_tokenizer.pre_tokenize_str
        self.kind_of = np.full(0x110000, UNKNOWN, np.uint8)
        self.symbol_of = np.zeros(0x110000, np.int32)
        self.symbol_of[[ord(c) for c in lexicon.characters]] = np.arange(len(lexicon.characters)) + 1
        self.merged: dict[str, list[int]] = {}

    def _kinds(self, points: np.ndarray) -> np.ndarray:
        """Kind of each character, learned from the tokenizer when one is first met."""
        kinds = self.kind_of[points]
        for point in np.unique(points[kinds == UNKNOWN]).tolist():
            c = chr(point)
            joins = [kind for before, kind in (("a", LETTER), ("!", SIGN)) if self.split(before + c)[0][1] == (0, 2)]
            self.kind_of[point] = joins[0] if joins else DIGIT if self.split(c) else SPACE
        return self.kind_of[points]

    def _word_starts(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin, and which characters belong to words.

        A word is a run of letters, one digit, a run of other signs, or an
        apostrophe that begins a run of signs with a contraction after it.
        """
        kinds = self._kinds(points)
        begins = (kinds != SPACE) & ((kinds == DIGIT) | (np.r_[SPACE, kinds[:-1]] != kinds))
        marks = np.flatnonzero(begins & (points == ord("'")))
        following = np.r_[points, np.zeros(4, points.dtype)]
        for ending in CONTRACTIONS:
            fits = np.logical_and.reduce([following[marks + 1 + k] == ord(c) for k, c in enumerate(ending)])
            found, marks = marks[fits], marks[~fits]
            begins[found + 1] = False
            after = found + 1 + len(ending)
            after = after[after < len(points)]
            begins[after[kinds[after] == LETTER]] = True
        return np.flatnonzero(begins), kinds != SPACE

    def _look_up(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's number in the lexicon, or -1."""
        state, number = np.ones(len(starts), np.int64), np.zeros(len(starts), np.int64)
        state[lengths > self.lexicon.longest] = 0
        going = np.flatnonzero(state)
        for k in range(self.lexicon.longest):
            going = going[(lengths[going] > k) & (state[going] > 0)]
            step = self.lexicon.moves[state[going], symbols[starts[going] + k]]
            # symbol 0 stands for every character that no word has
            state[going] = np.where(symbols[starts[going] + k] > 0, step[:, 0], 0)
            number[going] += step[:, 1]
        ends = (state > 0) & (self.lexicon.moves[state, 0, 0] == 1)
        # the longer words of a shared path come after the word that ends on it
        return np.where(ends, number, -1)

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Ids of words that the lexicon lacks."""
        if len(self.merged) > REMEMBERED_WORDS:
            self.merged.clear()
        new = list({word for word in words if word not in self.merged})
        self.merged |= zip(new, self.merger.merge(new))
        return [self.merged[word] for word in words]

    def _around_added(self, text: str) -> np.ndarray:
        """Ids of a text with special tokens written out in it, which cut it before anything else."""
        parts = self.added_pattern.split(text)
        return np.concatenate([[self.added[part]] if part in self.added else self.encode([part])[0] for part in parts])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the bounds of each."""
        texts = [text or "" for text in texts]
        special = {n: self._around_added(t) for n, t in enumerate(texts) if self.added_pattern.search(t)}
        normal = [
            "" if n in special else self.normalize(t) if _NEEDS_NORMALIZER.search(t) else t.lower()
            for n, t in enumerate(texts)
        ]
        joined = "\n".join(normal)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts, inside = self._word_starts(points)
        # a word ends where the next one begins or at white space
        stops = np.flatnonzero(~np.r_[inside, False])
        lengths = np.minimum(np.r_[starts[1:], len(points)], stops[np.searchsorted(stops, starts)]) - starts
        number = self._look_up(self.symbol_of[points], starts, lengths)
        missing = np.flatnonzero(number < 0)
        merged, merged_bounds = _joined(
            self._merge([joined[a:a + n] for a, n in zip(starts[missing].tolist(), lengths[missing].tolist())])
        )
        known = self.lexicon
        first, counts = known.bounds[number], known.bounds[number + 1] - known.bounds[number]
        first[missing], counts[missing] = len(known.ids) + merged_bounds[:-1], np.diff(merged_bounds)
        ids = np.r_[known.ids, merged][ranges(first, counts)]
        text_starts = np.cumsum([0, *(len(t) + 1 for t in normal)])
        bounds = np.r_[0, np.cumsum(counts)][np.searchsorted(starts, text_starts)]
        for n in sorted(special, reverse=True):
            ids = np.insert(ids, bounds[n], special[n])
            bounds[n + 1:] += len(special[n])
        return ids.astype(np.int32), bounds


def frequent_words(documents: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, with the signs and digits of ASCII.

    At most ``limit`` words reach the driver: those from the least frequency on
    that leaves no more. Only words of the most frequent characters are taken.
    """
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count().where("count > 1")
    # a few hundred steps of frequency, however many words there are
    counts = keep(counts.withColumn("step", F.floor(F.log2("count") * 8)), "word_counts")
    least, total = None, 0
    for row in counts.groupBy("step").agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        total += row.n
        if total > limit:
            break
        least = row.step
    top = [row.word for row in counts.where(F.col("step") >= least).orderBy(F.desc("count"), "word").collect()]
    signs = [chr(n) for n in range(0x21, 0x7F) if not chr(n).isalpha()]
    characters = list(dict.fromkeys("".join(signs + top)))[:LEXICON_CHARACTERS]
    return signs + [word for word in top if set(word) <= set(characters)]


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids`` of every document: its whole ``text`` in the tokenizer's ids.

    NULL and empty texts have no ids. Special tokens written out in a text become
    their ids. Repeated rows are encoded each; other columns don't matter.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    lexicon = compile_lexicon(frequent_words(documents), WordMerger(definition))
    with new_file(new_run_folder(spark, "word_lexicon"), "moves") as (path, stream):
        np.save(stream, lexicon.moves)
    spark.sparkContext.addFile(path)
    file_name = path.rpartition("/")[2]
    lexicon.moves = None
    shared = spark.sparkContext.broadcast((definition, lexicon))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if file_name not in _ENCODERS:
            text, words = shared.value
            words.moves = np.load(SparkFiles.get(file_name), mmap_mode="r")
            _ENCODERS.clear()
            _ENCODERS[file_name] = TextEncoder(text, words)
        encoder = _ENCODERS[file_name]
        for batch in batches:
            for row, _, offsets in text_slices(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                ids, bounds = encoder.encode(part.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


class TextDecoder:
    """Joins the vocabulary's tokens by spaces, as a tokenizer without a decoder does."""

    def __init__(self, definition: str) -> None:
        vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            tokens[number] = b" " + token.encode()
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(token) for token in tokens])
        self.lengths = np.diff(np.r_[0, self.ends])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each run of ids between ``bounds``."""
        lengths = self.lengths[ids]
        starts = self.ends[ids] - lengths
        # no space before a text's first token
        first = bounds[:-1][np.diff(bounds) > 0]
        starts[first] += 1
        lengths[first] -= 1
        offsets = np.r_[0, np.cumsum(lengths)][bounds].astype(np.int32)
        text = self.data[ranges(starts, lengths)]
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(text))


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer makes of ``token_ids`` (NULL: none)."""
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = encoded.sparkSession.sparkContext.broadcast(source.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(definition.value)
        for batch in batches:
            lists = batch.column("token_ids")
            counts = lists.value_lengths().fill_null(0).to_numpy()
            ends, row = np.cumsum(counts), 0
            while row < len(ends):
                end = max(row + 1, int(np.searchsorted(ends, ends[row] - counts[row] + DECODED_IDS, side="right")))
                part = batch.slice(row, end - row)
                texts = decoder.decode(lists.slice(row, end - row).flatten().to_numpy(), np.r_[0, np.cumsum(counts[row:end])])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*batch.schema.names, "decoded"])
                row = end

    kept = encoded.drop("decoded")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(decode, f"{columns}, decoded string")


def document_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table and describe both results."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_texts(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
