"""Benchmark questions inside documents, re-parameterised ones included.

Words are brought into a template: numbers, with their units, and names
(capitalised words inside a sentence) become one typed placeholder each, however
many words they have. As every word of a text in capitals looks like a name, a
second template of both sides leaves names as they are. Every window of an
item's template is hash-joined with every window of the documents, so any shared
run of five words is found. The benchmark's windows are the small side, which
Spark sends to the documents. Each match fixes where the whole item would lie in
the document. There the templates are compared word by word; where words were
put in or left out, the comparison goes on at the neighbouring place that other
windows point to. The slots must be consistent: equal values in the item stand
for equal values in the document. Spark's own expressions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, read_table

WINDOW_WORDS = 5
MIN_SHARE = 0.75
# a match needs so many words that aren't placeholders
MIN_LITERAL_WORDS = 5
# parts of one item may be shifted against each other by so many words
MAX_SHIFT = 5

# units of measure, currency and time
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s sec min h hr hrs ms day days week weeks month months "
    "year years hour hours minute minutes second seconds metre metres meter meters mile miles km/h mph "
    "gram grams kilogram kilograms litre litres liter liters percent % $ usd eur € £ dollar dollars euro euros "
    "cent cents degree degrees"
).split()

# a run is repeated with *+, which never goes back: plain * recurses for every
# word or number of the run and overflows the stack on runs of thousands
_NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*+"
_UNIT = "|".join(f"\\Q{unit}\\E" for unit in sorted(UNITS, key=len, reverse=True))
# what is rare comes first, so that most characters fail at once
_NAME = r"\x20(?<=[\p{L}\p{N},;]\x20)\p{Lu}\p{L}+(?:\x20\p{Lu}\p{L}+)*+"
_AMOUNT = f"{_NUMBER}(?:[\\x20\\x09-\\x0D]?(?:{_UNIT})(?![\\p{{L}}\\p{{N}}]))?"
_BLANKS = "\t\n\x0b\x0c\r"
_PUNCTUATION = ".,;:!?\"'()[]{}*"


def _words(text: Column) -> Column:
    """Words between blanks, without punctuation."""
    plain = F.translate(text, _BLANKS + _PUNCTUATION, " " * len(_BLANKS))
    return F.array_remove(F.split(plain, " "), "")


def template(text: Column, names: bool = True) -> Column:
    """The words of ``text`` with a placeholder for each number with its unit and, if wanted, each name."""
    named = F.regexp_replace(text, _NAME, " \u0001") if names else text
    return _words(F.regexp_replace(F.lower(named), _AMOUNT, "\u0002"))


def _joined(text: Column, pattern: str, before: str) -> Column:
    """``text`` with each match of ``pattern`` made a single word; \\u0004 stands for its blanks."""
    value = lambda found: F.translate(F.ltrim(found), " " + _BLANKS + ".,:", "\u0004" * 6 + "\u0005\u0006\u0007")
    return F.array_join(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda part, found: F.concat(part, F.coalesce(F.concat(F.lit(before), value(found)), F.lit(""))),
    ), "")


def _values(text: Column, names: bool) -> Column:
    """The words that stand at the places of ``template``, in lower case."""
    # the mark keeps a name after a number from being read as its unit
    named = _joined(text, _NAME, " \u000e") if names else text
    return _words(_joined(F.lower(named), _AMOUNT, ""))


def _inner_blanks(values: Column) -> Column:
    text = F.array_join(values, "")
    return F.length(text) - F.length(F.translate(text, "\u0004", ""))


def _hashes(words: Column) -> Column:
    """Each word's hash, so that a word is hashed once however many windows hold it."""
    return F.transform(words, lambda word: F.xxhash64(word))


def _templates(text: Column) -> Column:
    """One row for each of the two templates, with and without placeholders for names."""
    return F.explode(F.array(*(
        F.struct(F.lit(names).alias("names"), template(text, names).alias("words")) for names in (True, False)
    )))


def _windows(hashes: Column) -> Column:
    """A hash for every run of ``WINDOW_WORDS`` words, from the words' hashes."""
    count = F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0))
    runs = F.slice(hashes, 1, count)
    for shift in range(1, WINDOW_WORDS):
        runs = F.zip_with(runs, F.slice(hashes, shift + 1, count), lambda run, word: F.xxhash64(run, word))
    return runs


def _aligned() -> Column:
    """For every word of the item, its place in ``doc``: where it agrees, if anywhere, and near a shared window."""
    def place(word: Column, at: Column) -> Column:
        return F.array_min(F.transform("near", lambda other: F.struct(
            (~F.coalesce(F.get("doc", at + other["start"] - F.col("start") + MAX_SHIFT) == word, F.lit(False))).alias("differs"),
            F.greatest(other["low"] - at, at - other["high"], F.lit(0)).alias("gap"),
            F.abs(other["start"] - F.col("start")).alias("shift"),
            (at + other["start"] - F.col("start") + MAX_SHIFT).alias("at"),
        )))
    return F.transform("item", place)


def _match() -> dict[str, Column]:
    """Compare an item's template with the document's words at the places in ``aligned``."""
    pairs = F.transform(
        F.filter(F.arrays_zip("item", "item_words", "aligned"), lambda x: ~x["aligned"]["differs"] & x["item"].rlike("[\x01\x02]")),
        lambda x: F.struct(x["item_words"].alias("a"), F.get("doc_words", x["aligned"]["at"]).alias("b")),
    )
    number = lambda value: F.regexp_extract(value, "[0-9]+(?:[\x05-\x07/][0-9]+)*+", 0)
    # units may differ from place to place
    plain = lambda value: F.when(number(value) != "", number(value)).otherwise(value)
    values = F.transform(pairs, lambda x: F.struct(plain(x["a"]).alias("a"), plain(x["b"]).alias("b")))
    return {
        "matched": F.size(F.filter("aligned", lambda x: ~x["differs"])),
        "literal": F.size(F.filter(F.arrays_zip("item", "aligned"), lambda x: ~x["aligned"]["differs"] & ~x["item"].rlike("[\x01\x02]"))),
        "consistent": F.size(F.array_distinct(values)) == F.size(F.array_distinct(F.transform(values, lambda x: x["a"]))),
        "changed_slots": F.size(F.filter(pairs, lambda x: F.translate(x["a"], "\u0004", "") != F.translate(x["b"], "\u0004", ""))),
    }


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where items of ``benchmark`` stand in ``documents``, in part or re-parameterised.

    One row per document, item and place: ``doc_id, item_id, start, share,
    changed_slots, text_key``. ``start`` is the position, in words, at which the item
    begins (punctuation standing alone isn't a word), ``share`` the part of its words that agree as templates (0.75 at
    least), ``changed_slots`` how many numbers with their units, and names, differ.
    Of matches less than six words apart only the best is given.
    ``text_key`` tells apart different texts under one ``doc_id``.

    Items with fewer than five words, which say too little, are never found; NULL or empty texts match nothing. Repeated rows on either side
    give one row. NULL ids are ids like others. Other columns don't matter.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key")).where("text IS NOT NULL")
    items = keep(
        benchmark.where("text IS NOT NULL")
        .select("item_id", "text", _templates(F.col("text")).alias("template"))
        .select(
            "item_id", "template.names", F.col("template.words").alias("item"),
            F.when(F.col("template.names"), _values(F.col("text"), True)).otherwise(_values(F.col("text"), False)).alias("item_words"),
        )
        .where(F.size("item") >= WINDOW_WORDS)
        .distinct(),
        "leaks_items",
    ).withColumn("item_key", F.xxhash64("item_id", "item_words", "names"))
    wanted = items.select("item_key", "names", "item", F.posexplode(_windows(_hashes(F.col("item")))).alias("item_at", "window"))
    # placeholders alone say nothing: tables of numbers would match everywhere
    literal = F.exists(F.slice("item", F.col("item_at") + 1, WINDOW_WORDS), lambda word: ~word.rlike("[\x01\x02]"))
    wanted = wanted.where(literal).drop("item")

    words = texts.select("text_key", F.explode(F.array(*(
        F.struct(F.lit(names).alias("names"), _hashes(template(F.col("text"), names)).alias("hashes")) for names in (True, False)
    ))).alias("template"))
    windows = words.select("text_key", "template.names", F.posexplode(_windows(F.col("template.hashes"))).alias("doc_at", "window"))
    start = (F.col("doc_at") - F.col("item_at")).alias("start")
    places = (
        windows.join(wanted, ["window", "names"])
        .groupBy("text_key", "item_key", start)
        .agg(F.min("item_at").alias("low"), (F.max("item_at") + WINDOW_WORDS - 1).alias("high"))
    )
    around = Window.partitionBy("text_key", "item_key").orderBy("start").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    places = places.withColumn("near", F.collect_list(F.struct("start", "low", "high")).over(around))

    first = F.col("start") - MAX_SHIFT
    skipped = F.greatest(-first, F.lit(0))
    part = lambda words: F.concat(
        F.array_repeat(F.lit(None).cast("string"), skipped),
        F.slice(words, F.greatest(first, F.lit(0)) + 1, F.size("item") + 2 * MAX_SHIFT - skipped),
    )
    either = lambda make: F.when(F.col("names"), make(F.col("text"), True)).otherwise(make(F.col("text"), False))
    found = (
        texts.join(keep(places, "leaks_places"), "text_key")
        .join(items, "item_key")
        .select(
            "doc_id", "item_id", "text_key", "start", "low", "near", "item", "item_words",
            part(either(template)).alias("doc"), part(either(_values)).alias("doc_words"),
            _inner_blanks(F.slice(either(_values), 1, F.greatest("start", F.lit(0)))).alias("more_words"),
        )
    )
    # written first, so that no template is made anew for every word compared
    compared = keep(keep(found, "leaks_found_places").withColumn("aligned", _aligned()), "leaks_aligned")
    matches = (
        compared.select(
            "doc_id", "item_id", "text_key", "low", (F.col("start") + F.col("more_words")).alias("start"),
            F.size("item").alias("length"), *(c.alias(n) for n, c in _match().items()),
        )
        .where(F.col("consistent") & (F.col("literal") >= MIN_LITERAL_WORDS))
        .withColumn("share", F.col("matched") / F.col("length"))
        .where(F.col("share") >= MIN_SHARE)
    )
    # both templates, and the shifted parts of an item, can find the same place
    rank = F.struct("share", -F.col("low"), "changed_slots", -F.col("start"))
    close = Window.partitionBy("doc_id", "item_id", "text_key").orderBy("start").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    return (
        matches.withColumn("best", F.max(rank).over(close))
        .where(F.col("best") == rank)
        .select("doc_id", "item_id", "start", "share", "changed_slots", "text_key")
        .distinct()
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no item of ``benchmark``."""
    leaked = keep(benchmark_leaks(documents, benchmark).select(F.col("text_key").alias("_text_key")).distinct(), "leaks_found")
    rows = documents.withColumn("_text_key", F.xxhash64("doc_id", "text"))
    return rows.join(leaked, "_text_key", "left_anti").select(documents.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the whole ``benchmark`` table in the whole ``documents`` table."""
    found = benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_key")
