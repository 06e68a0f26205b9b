"""Language identification with n-gram filters that name all languages at once.

A filter maps an n-gram to a bit mask with one bit per language that contains
it. It is a Bloom filter sliced by bits: every slot holds a mask, and the AND
of an n-gram's slots gives its languages, some of them false positives. A text
is decided by how many of its n-grams each language contains, corrected for
the share that the language's false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, read_table
from marketlens.llm.words import mix, text_slices

NGRAM_BYTES = 4
SLOTS = 1 << 18
# labelled texts that one language's filter is learned from, about
TRAINING_TEXTS = 4000
# a language contains an n-gram if it uses it at least half as often as the
# language that uses it most
MIN_RELATIVE_USE = 0.5
MIN_USES = 3
UNKNOWN = "und"
# texts of which no learned language explains this share are rejected, unless
# they are too short to tell
MIN_ACCEPTED_SCORE = 0.1
MIN_JUDGED_CHARACTERS = 40

# letters keep their (lower-case) byte, everything else is a word boundary
_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of folded bytes and the text each belongs to; blank runs count once."""
    folded = _FOLD[data]
    upper = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    folded[1:][upper] += 0x20
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    blank = folded == ord(" ")
    used = np.ones(len(folded), bool)
    used[1:] = ~(blank[1:] & blank[:-1] & (text[1:] == text[:-1]))
    folded, text = folded[used].astype(np.uint32), text[used]
    size = len(folded) - NGRAM_BYTES + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.zeros(size, np.uint32)
    for k in range(NGRAM_BYTES):
        grams = (grams << np.uint32(8)) | folded[k:k + size]
    inside = text[:size] == text[NGRAM_BYTES - 1:]
    return grams[inside].astype(np.uint64), text[:size][inside]


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix(grams)
    return (mixed & np.uint64(SLOTS - 1)).astype(np.int64), (mixed >> np.uint64(40)).astype(np.int64) & (SLOTS - 1)


@dataclass
class LanguageFilter:
    """``masks[w]`` holds the slots' bits of languages ``64 w`` to ``64 w + 63``."""

    languages: list[str]
    masks: np.ndarray

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of n-grams contained."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        grams, text = _ngrams(data, offsets)
        if not len(grams):
            return out
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        total = np.diff(bounds)
        one, two = _slots(grams)
        for word, slots in enumerate(self.masks):
            found = slots[one] & slots[two]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                hits = np.zeros(len(found) + 1, np.int64)
                np.cumsum((found >> np.uint64(bit)) & np.uint64(1), out=hits[1:])
                filled = np.mean((slots >> np.uint64(bit)) & np.uint64(1))
                false = filled * filled
                share = (hits[bounds[1:]] - hits[bounds[:-1]]) / np.maximum(total, 1)
                out[:, 64 * word + bit] = np.clip((share - false) / max(1 - false, 1e-9), 0, 1)
        return out


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("language").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            grams, text = _ngrams(data, offsets)
            keys, uses = np.unique(grams | (codes[row + text].astype(np.uint64) << np.uint64(32)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(uses)], ["key", "uses"])


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Learn a filter from ``text`` and ``lang`` of ``labelled``.

    Rows without text or language are ignored. Of each language, an even
    sample of about ``TRAINING_TEXTS`` different texts is used, whole.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((0, SLOTS), np.uint64))
    spark = labelled.sparkSession
    codes = spark.createDataFrame(
        [(name, code, min(1.0, TRAINING_TEXTS / sizes[name])) for code, name in enumerate(languages)],
        "lang string, language long, share double",
    )
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    sample = rows.join(F.broadcast(codes), "lang").where(drawn).select("text", "language")
    counts = keep(
        sample.mapInArrow(_count_ngrams, "key long, uses long").groupBy("key").agg(F.sum("uses").alias("uses"))
        .select(
            F.shiftright("key", 32).alias("language"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("ngram"), "uses"
        ),
        "languages_ngrams",
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rates = counts.join(F.broadcast(totals), "language").withColumn("rate", F.col("uses") / F.col("total"))
    most = rates.groupBy("ngram").agg(F.max("rate").alias("most"))
    contained = rates.join(most, "ngram").where(
        (F.col("uses") >= MIN_USES) & (F.col("rate") >= MIN_RELATIVE_USE * F.col("most"))
    )
    # at most one row per slot and language, whatever the size of the corpus
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    for batch in contained.select("language", "ngram").mapInArrow(_slot_rows, "language long, slot long").distinct().toArrow().to_batches():
        language, slot = batch.column("language").to_numpy(), batch.column("slot").to_numpy()
        np.bitwise_or.at(masks, (language // 64, slot), np.uint64(1) << (language % 64).astype(np.uint64))
    return LanguageFilter(languages, masks)


def _slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch.column("language")
        for slots in _slots(batch.column("ngram").to_numpy().astype(np.uint64)):
            yield pa.RecordBatch.from_arrays([language, pa.array(slots)], ["language", "slot"])


def identify_languages(documents: DataFrame, learned: LanguageFilter) -> DataFrame:
    """Every column of ``documents`` with ``lang_pred`` and ``lang_score``.

    Only ``text`` is looked at, whole. ``lang_pred`` is a learned language, on
    ties the first by name, or ``und`` if the text is NULL or has no letter or
    nothing was learned. ``lang_score`` (0 to 1) is the share of n-grams the
    language explains. Columns of these two names are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((learned.languages, learned.masks))
    documents = documents.drop("lang_pred", "lang_score")
    readable = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    schema = documents.withColumn("lang_pred", F.lit("")).withColumn("lang_score", F.lit(0.0)).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilter(*shared.value)
        for batch in batches:
            known = batch.column("_readable").to_numpy(zero_copy_only=False)
            names, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if model.languages:
                for row, data, offsets in text_slices(batch.column("text")):
                    shares = model.shares(data, offsets)
                    best = shares.argmax(axis=1)
                    part = slice(row, row + len(best))
                    names[part] = np.array(model.languages, object)[best]
                    scores[part] = shares[np.arange(len(best)), best]
            names[~known], scores[~known] = UNKNOWN, 0.0
            kept = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_readable"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)], schema.names)

    return documents.withColumn("_readable", readable).mapInArrow(predict, schema)


def accepted_languages(identified: DataFrame) -> DataFrame:
    """Rows whose text is in one of the learned languages."""
    explained = (F.col("lang_score") >= MIN_ACCEPTED_SCORE) | (F.length("text") < MIN_JUDGED_CHARACTERS)
    return identified.where((F.col("lang_pred") != UNKNOWN) & explained)


def held_out() -> F.Column:
    """A quarter of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, held-out ones marked."""
    documents = read_table(spark, data_dir, "documents")
    learned = learn_languages(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text", held_out().alias("held_out")), learned)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
