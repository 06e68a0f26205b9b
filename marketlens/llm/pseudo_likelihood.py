"""Document scores from a masked, bidirectional window network.

Every word is predicted from the two words before and the two after it, while
it is hidden itself. The sum of these conditional log-probabilities is the
document's pseudo-likelihood: fluent text scores high, word salad low.

Words are hashed to 4,096 ids. The context's embeddings, scaled per position,
are added up and squashed; the word's id is then predicted in two steps, its
group of 64 and its place in the group. The id's probability is multiplied by
the word's share of all uses of its id, so that rare words don't score like
common ones. The words' uses are a table that grows with the vocabulary and is
joined in, never gathered.

The network starts from the ids' frequencies in the whole collection and is
trained in numpy on every word of all documents: every task trains its own copy
on its documents, and the copies are averaged, weighted by words, after each
pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, read_table
from marketlens.llm.words import word_slices

GROUPS = 64
WORD_IDS = GROUPS * GROUPS
# the first bits of a word's hash are its id
ID_SHIFT = 52
NOTHING = WORD_IDS
HIDDEN = 32
CONTEXT = (-2, -1, 1, 2)
PASSES = 2
BATCH = 512
LEARNING_RATE = 0.5

SHAPES = {
    "embedding": (WORD_IDS + 1, HIDDEN),
    "position": (len(CONTEXT), HIDDEN),
    # scores of the groups, then of the places in a group
    "output": (HIDDEN, 2 * GROUPS),
    "group_bias": (GROUPS,),
    "member_bias": (GROUPS, GROUPS),
}
_SIZES = {name: int(np.prod(shape)) for name, shape in SHAPES.items()}
PARAMETERS = sum(_SIZES.values())
CHUNK = 4096
_ONE_HOT = np.eye(GROUPS, dtype=np.float32)
# places of an id's embedding among all pairs of numbers
_PAIRS = np.arange((WORD_IDS + 1) * HIDDEN // 2).reshape(WORD_IDS + 1, -1)
_HALVES = np.repeat(np.eye(2, dtype=np.float32), GROUPS, axis=0)


class WindowNetwork:
    """Weights as views of one flat vector."""

    def __init__(self, flat: np.ndarray | None = None) -> None:
        if flat is None:
            rng = np.random.default_rng(7)
            flat = rng.normal(0, 0.1, PARAMETERS).astype(np.float32)
        self.flat = flat.astype(np.float32)
        at = 0
        for name, shape in SHAPES.items():
            setattr(self, name, self.flat[at:at + _SIZES[name]].reshape(shape))
            at += _SIZES[name]

    def start_from(self, counts: np.ndarray) -> None:
        """Make the words' frequencies the first guess, whatever the context."""
        chances = (counts + 0.5).reshape(GROUPS, GROUPS)
        self.group_bias[:] = np.log(chances.sum(axis=1) / chances.sum())
        self.member_bias[:] = np.log(chances / chances.sum(axis=1, keepdims=True))

    def _forward(self, context: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context's embeddings, their squashed sum, and exponential scores of groups and members."""
        around = np.take(self.embedding, context, axis=0)
        hidden = np.einsum("knh,kh->nh", around, self.position)
        np.tanh(hidden, out=hidden)
        scores = hidden @ self.output
        # for each group, the biases of all groups and of its own members
        biases = np.concatenate([np.broadcast_to(self.group_bias, (GROUPS, GROUPS)), self.member_bias], axis=1)
        scores += np.take(biases, group, axis=0)
        return around, hidden, np.exp(scores, out=scores)

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        group, member, row = target // GROUPS, target % GROUPS, np.arange(len(target))
        _, _, scores = self._forward(context, group)
        return np.log(scores[row, group] * scores[row, GROUPS + member] / (scores @ _HALVES).prod(axis=1))

    def train(self, context: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch."""
        group, member, row = target // GROUPS, target % GROUPS, np.arange(len(target))
        around, hidden, errors = self._forward(context, group)
        errors *= (1 / (errors @ _HALVES)) @ _HALVES.T
        errors[row, group] -= 1
        errors[row, GROUPS + member] -= 1
        step = np.float32(rate / len(target))
        back = (errors @ self.output.T) * (1 - hidden * hidden)
        # one product adds up the errors by hidden unit and by group
        slopes = step * (np.concatenate([hidden, np.take(_ONE_HOT, group, axis=0)], axis=1).T @ errors)
        self.output -= slopes[:HIDDEN]
        self.group_bias -= slopes[HIDDEN:, :GROUPS].sum(axis=0)
        self.member_bias -= slopes[HIDDEN:, GROUPS:]
        # an id's step is the mean over its own uses, damped for the rare ones
        times = np.bincount(context.ravel(), minlength=WORD_IDS + 1)
        rates = np.take(np.float32(rate) / (times + 16).astype(np.float32), context)
        steps = rates[:, :, None] * self.position[:, None]
        steps *= back
        self.position -= step * np.einsum("nh,knh->kh", back, around)
        # two numbers are subtracted at a time, as a complex one
        pairs = self.embedding.reshape(-1).view(np.complex64)
        np.subtract.at(pairs, np.take(_PAIRS, context, axis=0).ravel(), steps.ravel().view(np.complex64))


class LanguageModel(NamedTuple):
    """A trained network and how often every id and every word was used."""

    weights: np.ndarray
    id_uses: np.ndarray
    word_uses: DataFrame


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for words in word_slices(batch.column("text"), lower=True):
            known, places, uses = np.unique(words.hashes, return_inverse=True, return_counts=True)
            # common words come first, so most places are small numbers
            order = np.argsort(-uses, kind="stable")
            rank = np.empty(len(order), "<i4")
            rank[order] = np.arange(len(order))
            known, uses = known[order], uses[order]
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            binary = lambda values: pa.array([values.tobytes()], pa.binary())
            doc_ids = batch.column("doc_id").slice(words.first_row, words.n_docs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]), one(doc_ids), binary(words.bounds.astype("<i8")),
                    one(pa.array(known.view(np.int64))), one(pa.array(uses.astype(np.int64))),
                    binary((known >> np.uint64(ID_SHIFT)).astype("<u2")),
                    # lowest bytes of all places, then the next ones: the high ones, mostly 0, compress to nothing
                    binary(rank[places].view(np.uint8).reshape(-1, 4).T),
                ],
                ["slice", "doc_ids", "bounds", "words", "uses", "ids", "places"],
            )
            number += 1


def packed_words(documents: DataFrame) -> DataFrame:
    """The words of all documents, one row per slice of about 2 MB of text.

    ``words`` are a slice's distinct words, ``uses`` their numbers and ``ids`` their
    ids; ``places`` says which of them stands at each position, ``bounds`` where
    documents begin.
    """
    schema = (
        "slice long, doc_ids array<long>, bounds binary, words array<long>, uses array<long>, ids binary, places binary"
    )
    return keep(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack, schema), "lm_words")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each slice as a batch of one row, with its distinct words' ids, places and bounds."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            ids, places, bounds = (
                np.frombuffer(one.column(name)[0].as_py(), kind)
                for name, kind in (("ids", "<u2"), ("places", np.uint8), ("bounds", "<i8"))
            )
            places = np.ascontiguousarray(places.reshape(4, -1).T).view("<i4").ravel()
            yield one, ids.astype(np.int64), places, bounds


def _contexts(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Ids around every word; windows end at document edges."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    context = np.full((len(CONTEXT), len(ids)), NOTHING)
    for k, distance in enumerate(CONTEXT):
        at = np.arange(max(0, -distance), len(ids) - max(0, distance))
        at = at[doc[at] == doc[at + distance]]
        context[k, at] = ids[at + distance]
    return context


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted sums of the copies' chunks, one chunk in memory per key."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, words, weights in zip(*(column.to_pylist() for column in batch.columns)):
            part = np.r_[np.frombuffer(weights, np.float32).astype(np.float64), 1.0] * words
            sums[chunk] = sums[chunk] + part if chunk in sums else part
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int64()), pa.array([(s[:-1] / s[-1]).astype(np.float32).tobytes() for s in sums.values()], pa.binary())],
        ["chunk", "weights"],
    )


def train_on_words(packed: DataFrame) -> LanguageModel:
    """A model trained on every word of ``packed``; what is gathered has a fixed size."""
    used = packed.select(F.explode(F.arrays_zip("words", "uses")).alias("used")).select("used.*")
    # a word that isn't listed was used once or never, which counts the same
    word_uses = keep(
        used.groupBy(F.col("words").alias("word")).agg(F.sum("uses").alias("uses")).where(F.col("uses") > 1), "lm_word_uses"
    )
    id_uses = np.zeros(WORD_IDS)
    for row in used.groupBy(F.shiftrightunsigned("words", ID_SHIFT).alias("id")).agg(F.sum("uses").alias("uses")).collect():
        id_uses[row.id] = row.uses
    first = WindowNetwork()
    first.start_from(id_uses)
    weights = first.flat
    for number in range(PASSES):
        start = packed.sparkSession.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], start=start, rate=LEARNING_RATE / (1 + number)) -> Iterator[pa.RecordBatch]:
            network, seen = WindowNetwork(start.value.copy()), 0
            for _, known_ids, places, bounds in _unpacked(batches):
                ids = known_ids[places]
                context = _contexts(ids, bounds)
                targets = np.random.default_rng(seen).permutation(len(ids))
                for low in range(0, len(targets), BATCH):
                    at = targets[low:low + BATCH]
                    network.train(context[:, at], ids[at], rate)
                seen += len(targets)
            if seen:
                parts = [network.flat[at:at + CHUNK].tobytes() for at in range(0, PARAMETERS, CHUNK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(parts)), pa.int64()), pa.array([seen] * len(parts), pa.int64()), pa.array(parts, pa.binary())],
                    ["chunk", "words", "weights"],
                )

        copies = packed.select("ids", "places", "bounds").mapInArrow(train, "chunk long, words long, weights binary")
        merged = keep(copies.repartition("chunk").mapInArrow(_averaged, "chunk long, weights binary"), "lm_weights")
        found = merged.orderBy("chunk").collect()
        if found:
            weights = np.frombuffer(b"".join(row.weights for row in found), np.float32)
    return LanguageModel(weights, id_uses, word_uses)


def train_network(documents: DataFrame) -> LanguageModel:
    """A model trained on ``text`` of all ``documents``."""
    return train_on_words(packed_words(documents.select(F.lit(None).alias("doc_id"), "text")))


def score_words(packed: DataFrame, model: LanguageModel) -> DataFrame:
    """The scores of ``score_documents`` for documents whose words are packed."""
    shared = packed.sparkSession.sparkContext.broadcast((model.weights, model.id_uses))
    # a word comes once per slice, so common ones don't weigh on the join
    listed = packed.select("slice", F.posexplode("words").alias("at", "word"))
    known_uses = (
        listed.join(model.word_uses, "word")
        .groupBy("slice")
        .agg(F.collect_list(F.struct("at", "uses")).alias("found"))
        .select("slice", F.col("found.at").alias("known"), F.col("found.uses").alias("known_uses"))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, id_uses = shared.value
        network = WindowNetwork(weights)
        for one, known_ids, places, bounds in _unpacked(batches):
            uses = np.ones(len(known_ids))
            uses[one.column("known").flatten().to_numpy()] = one.column("known_uses").flatten().to_numpy()
            # one use of every id is set aside for words never seen
            share = np.log(uses / (id_uses[known_ids] + 1))
            ids = known_ids[places]
            context = _contexts(ids, bounds)
            total = np.zeros(len(ids) + 1)
            total[1:] = share[places]
            for low in range(0, len(ids), 2 * BATCH):
                part = slice(low, low + 2 * BATCH)
                total[1:][part] += network.log_probabilities(context[:, part], ids[part])
            sums = np.diff(np.cumsum(total)[bounds])
            counts = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    one.column("doc_ids").flatten(), pa.array(counts, pa.int64()), pa.array(sums),
                    pa.array(sums / np.maximum(counts, 1), mask=counts == 0),
                ],
                ["doc_id", "n_words", "log_likelihood", "mean_log_probability"],
            )

    # a slice of words used once has no row in known_uses
    rows = packed.drop("words", "uses").join(known_uses, "slice", "left")
    return keep(
        rows.mapInArrow(score, "doc_id long, n_words long, log_likelihood double, mean_log_probability double"), "lm_scores"
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_words, log_likelihood, mean_log_probability``.

    Every word of the whole ``text`` is predicted. A text without words (NULL,
    empty, blank) has a likelihood of 0 and a NULL mean. Repeated rows and NULL
    ids don't matter, nor do other columns.
    """
    return score_words(packed_words(documents), model)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole ``documents`` table and score every document of it."""
    packed = packed_words(read_table(spark, data_dir, "documents"))
    return score_words(packed, train_on_words(packed))
