"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct 5-word shingles. Documents are signed
with minwise tokens, and several independent trees branch them by selected
tokens: similar sets agree on a token with a probability equal to their
similarity, so they tend to follow the same paths. A node that has become
small is compared exhaustively, on full sets; a larger one branches again.

Equal sets are one member throughout. A node whose members mostly stay together
when they branch, or that is still large after the last level, holds a dense group
of near copies: its members are compared in blocks that share a pivot. Members that
remain outside the node's main component are then compared with the others, but
only with those of a size at which a link is still possible: shingles that no other
member has are in no intersection, which rules most comparisons out at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import keep, read_table, whole_groups
from marketlens.llm.words import WordSlice, mix, window_hashes, word_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# minwise tokens per document, two bytes each
TOKENS = 64
# independent trees: a pair at the similarity limit is missed by all of them
# with a probability of 0.25**10, and more often if its tokens are very common
TREES = 10
LEVELS = 4
# nodes of up to this many members are compared exhaustively
NODE_MEMBERS = 64
# a node that keeps this share of its parent's members isn't branched again
DENSE_SHARE = 0.75
# pairs that agree on fewer tokens are at the limit with a chance below 1e-5
MIN_EQUAL_TOKENS = 32
# members whose set sizes differ by less than about 5 % are in one size class
SIZE_CLASSES = 20

_FACTORS = mix(np.arange(101, 101 + TOKENS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: WordSlice) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document of a slice.

    A document with fewer than five words has its whole sequence as its only
    shingle; one without words has the empty set.
    """
    positions, hashes = window_hashes(words, SHINGLE_WORDS)
    docs = words.doc_of_word()
    cuts = np.searchsorted(docs[positions], np.arange(words.n_docs + 1))
    sets = [np.unique(hashes[cuts[d]:cuts[d + 1]]) for d in range(words.n_docs)]
    lengths = np.diff(words.bounds)
    for length in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(lengths == length)
        if len(short):
            at, whole = window_hashes(words, length)
            found = whole[np.searchsorted(at, words.bounds[short])]
            for d, value in zip(short, mix(found + np.uint64(length))):
                sets[d] = np.array([value])
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set that doesn't depend on order."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(batch.column("text"), lower=True):
            sets = shingle_sets(words)
            sizes = np.array([len(s) for s in sets])
            tokens = np.zeros((len(sets), TOKENS), np.uint16)
            filled = np.flatnonzero(sizes)
            if len(filled):
                values = np.concatenate(sets)
                begins = np.r_[0, np.cumsum(sizes[filled])[:-1]]
                for t, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(values * factor, begins)
                    tokens[filled, t] = mix(least) & np.uint64(0xFFFF)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(words.first_row, words.n_docs),
                    batch.column("text_key").slice(words.first_row, words.n_docs),
                    pa.array(sizes, pa.int64()),
                    pa.array([set_key(s) for s in sets], pa.int64()),
                    pa.array([row.tobytes() for row in tokens], pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "tokens"],
            )


def _sized(members: DataFrame) -> DataFrame:
    """Members of the nodes that hold at least two, with the node's size and density."""
    sizes = members.groupBy("node").agg(F.count("*").alias("members"), F.max("parent_members").alias("before"))
    dense = F.col("members") >= DENSE_SHARE * F.col("before")
    return members.drop("parent_members").join(
        sizes.where("members > 1").select("node", "members", dense.alias("dense")), "node"
    )


def _token(position) -> F.Column:
    return F.substring("tokens", (position * 2 + 1).cast("int"), F.lit(2))


def _branch(parents: DataFrame, reps: DataFrame) -> DataFrame:
    """Send the members of large nodes down one or two selected tokens.

    A third of all nodes select a second token, so that a pair at the
    similarity limit shares one child on average.
    """
    picks = F.expr("CASE WHEN pmod(node, 3) = 0 THEN array(0, 1) ELSE array(0) END")
    chosen = parents.join(reps, "rep").select("rep", "tokens", "node", "members", F.explode(picks).alias("pick"))
    position = F.pmod(F.xxhash64("node", "pick"), F.lit(TOKENS))
    return chosen.select(
        F.xxhash64("node", "pick", _token(position)).alias("node"), "rep", F.col("members").alias("parent_members")
    ).dropDuplicates(["node", "rep"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split small nodes into groups of members that agree on enough tokens."""

    def split(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        reps = table["rep"].to_numpy()
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint16).reshape(-1, TOKENS)
        node = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        group = np.arange(len(reps))
        linked = []
        for step in range(1, int(np.diff(cuts).max())):
            left = np.flatnonzero(node[step:] == node[:-step])
            equal = (tokens[left] == tokens[left + step]).sum(axis=1)
            left = left[equal >= MIN_EQUAL_TOKENS]
            linked.append(np.stack([left, left + step]))
        pairs = np.concatenate(linked, axis=1) if linked else np.zeros((2, 0), np.int64)
        while pairs.size:
            low = np.minimum(group[pairs[0]], group[pairs[1]])
            before = group.copy()
            np.minimum.at(group, pairs[0], low)
            np.minimum.at(group, pairs[1], low)
            group = group[group]
            if (group == before).all():
                break
        inside = np.unique(pairs)
        names = np.zeros(len(reps), np.uint64)
        np.add.at(names, group[inside], mix(reps[inside].view(np.uint64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[group[inside]].view(np.int64)), pa.array(reps[inside])], ["bundle", "rep"]
        )

    yield from whole_groups(batches, "node", split)


def _links(sets: list[np.ndarray], known: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs that connect all of ``sets`` that similar pairs can connect.

    Sets with equal ``known`` labels are connected already and need no pair.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    width = 1 << 14
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [begin, begin + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[low:high], column[low:high] - begin] = 1
        common += block @ block.T
    union = sizes[:, None] + sizes[None, :] - common
    similar = (100 * common >= MIN_SIMILARITY_PERCENT * union) & (union > 0)
    root = np.unique(known, return_inverse=True)[1]
    forest = []
    for a, b in np.argwhere(np.triu(similar, 1)):
        if root[a] != root[b]:
            root[root == root[b]] = root[a]
            forest.append((int(a), int(b)))
    return forest


def _signed_sets(table: pa.Table) -> dict[int, np.ndarray]:
    """Shingle sets by row; an id that names several texts brings them all, but only the signed one counts."""
    sets = (s for words in word_slices(table["text"], lower=True) for s in shingle_sets(words))
    return {row: s for row, (s, key) in enumerate(zip(sets, table["set_key"].to_pylist())) if set_key(s) == key}


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bundle on their full shingle sets."""

    def compare(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sets = _signed_sets(table)
        reps, known = table["rep"].to_numpy(), table["known"].to_numpy()
        left, right = [], []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            rows = [i for i in range(begin, end) if i in sets]
            for a, b in _links([sets[i] for i in rows], known[rows]) if len(rows) > 1 else []:
                left.append(reps[rows[a]])
                right.append(reps[rows[b]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left", "right"]
        )

    yield from whole_groups(batches, "bundle", compare)


def _with_texts(bundles: DataFrame, reps: DataFrame, documents: DataFrame) -> DataFrame:
    """The members of each bundle together, with their texts."""
    texts = documents.select(F.col("doc_id").alias("rep"), "text")
    rows = bundles.join(reps.select("rep", "set_key"), "rep").join(texts, "rep")
    return rows.repartition("bundle").sortWithinPartitions("bundle")


def _confirmed_links(bundles: DataFrame, reps: DataFrame, documents: DataFrame) -> DataFrame:
    return keep(
        _with_texts(bundles, reps, documents).mapInArrow(_confirm, "left long, right long"), "near_dups_links"
    )


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(values))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the shingles of each bundle into its group's slices, by their hash."""

    def deal(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sets = _signed_sets(table)
        reps, groups, slices = (table[c].to_numpy() for c in ("rep", "main", "slices"))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            # repeated rows of a document count once
            own = {reps[i]: sets[i] for i in range(begin, end) if i in sets}
            shingles = np.concatenate(list(own.values())).view(np.int64)
            owners = np.repeat(np.array(list(own)), [len(s) for s in own.values()])
            places = mix(shingles) % np.uint64(slices[begin])
            order = np.argsort(places, kind="stable")
            used, lengths = np.unique(places, return_counts=True)
            names = mix(mix(groups[begin:begin + 1]) + used).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names), pa.array(np.full(len(used), table["bundle"][begin].as_py())),
                    _lists(shingles[order], lengths), _lists(owners[order], lengths),
                ],
                ["slice", "bundle", "shingles", "owners"],
            )

    yield from whole_groups(batches, "bundle", deal)


def _alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave the owners of those shingles that only one member of the group has."""

    def find(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        lists = table["shingles"].combine_chunks()
        bounds = np.r_[0, np.cumsum(np.diff(lists.offsets.to_numpy()))]
        shingles, owners = lists.flatten().to_numpy(), table["owners"].combine_chunks().flatten().to_numpy()
        single = np.zeros(len(shingles), bool)
        for begin, end in zip(bounds[cuts[:-1]], bounds[cuts[1:]]):
            first, times = np.unique(shingles[begin:end], return_index=True, return_counts=True)[1:]
            single[begin + first[times == 1]] = True
        left = np.diff(np.r_[0, np.cumsum(single)][bounds])
        yield pa.RecordBatch.from_arrays(
            [table["bundle"].combine_chunks(), _lists(owners[single], left)], ["bundle", "owners"]
        )

    yield from whole_groups(batches, "slice", find)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each member's own shingles over all slices."""

    def count(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for begin, end in zip(cuts[:-1], cuts[1:]):
            owners = table["owners"].slice(begin, end - begin).combine_chunks().flatten().to_numpy()
            reps, times = np.unique(owners, return_counts=True)
            bundle = np.full(len(reps), table["bundle"][begin].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(bundle), pa.array(reps), pa.array(times)], ["bundle", "rep", "alone"])

    yield from whole_groups(batches, "bundle", count)


def _own_shingles(members: DataFrame, reps: DataFrame, documents: DataFrame) -> DataFrame:
    """``bundle, rep, alone``: how many shingles of a member no other member of its group has.

    Shingles travel packed, one row per bundle and slice of the group's shingles.
    """
    return (
        _with_texts(members.select("bundle", "main", "rep", "slices"), reps, documents)
        .mapInArrow(_deal, "slice long, bundle long, shingles array<long>, owners array<long>")
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_alone, "bundle long, owners array<long>")
        .repartition("bundle")
        .sortWithinPartitions("bundle")
        .mapInArrow(_count, "bundle long, rep long, alone long")
    )


def _chunk(members: str) -> F.Column:
    """Deal a group's members, counted in a column, into chunks of about ``NODE_MEMBERS``."""
    return F.pmod(F.xxhash64("rep"), F.ceil(F.col(members) / NODE_MEMBERS))


def _blocks(dense: DataFrame) -> DataFrame:
    """Cut large nodes into blocks that all hold the node's pivot."""
    return dense.select("node", "rep", _chunk("members").alias("block"))


def _with_pivot(blocks: DataFrame) -> DataFrame:
    pivots = blocks.groupBy("node").agg(F.min("rep").alias("rep"))
    shared = blocks.select("node", "block").distinct().join(pivots, "node")
    return (
        blocks.unionByName(shared.select("node", "rep", "block"))
        .select(F.xxhash64("node", "block").alias("bundle"), "rep")
        .distinct()
    )


def _outsiders(blocks: DataFrame, found: DataFrame, reps: DataFrame, documents: DataFrame) -> DataFrame:
    """Bundles that compare members outside a node's main component with all they can be linked with.

    Nodes with the same main component hold much the same members in every
    tree, so they are one group here and each comparison is made once.
    """
    labelled = blocks.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "node", "rep", F.coalesce("component", "rep").alias("component")
    )
    main = (
        labelled.groupBy("node", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("node")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    )
    members = keep(
        labelled.join(main, "node").select("main", "rep", F.col("component").alias("known")).distinct(),
        "near_dups_members",
    )
    outside = F.col("known") != F.col("main")
    groups = members.groupBy("main").agg(F.count("*").alias("members"), F.count_if(outside).alias("outsiders"))
    members = members.join(groups.where("outsiders > 0"), "main").join(reps.select("rep", "size"), "rep").select(
        "main", "rep", "known", "size",
        F.floor(F.log("size") * SIZE_CLASSES).alias("class"),
        F.xxhash64("main", _chunk("members")).alias("bundle"),
        F.ceil(F.col("members") / NODE_MEMBERS).alias("slices"),
    )
    classes = members.groupBy("main", "class").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.count("*").alias("members")
    )
    # an intersection holds none of the member's own shingles, and no more than the other set
    shared = F.col("size") - F.coalesce("alone", F.lit(0))
    possible = (100 * shared >= MIN_SIMILARITY_PERCENT * (F.col("size") + F.col("least") - shared)) & (
        100 * F.col("most") >= MIN_SIMILARITY_PERCENT * F.col("size")
    )
    open_members = keep(
        members.where(outside)
        .join(_own_shingles(members, reps, documents), ["bundle", "rep"], "left")
        .drop("class")
        .join(classes, "main")
        .where(possible)
        .select("main", "class", "rep", "known"),
        "near_dups_open",
    )
    key = ["main", "class"]
    parts = open_members.join(open_members.groupBy(*key).agg(F.count("*").alias("outsiders")), key).select(
        *key, "rep", "known", _chunk("outsiders").alias("part")
    )
    placed = members.select(*key, "rep", "known").join(classes, key).select(
        *key, "rep", "known", _chunk("members").alias("block")
    )
    pairs = parts.select(*key, "part").distinct().join(placed.select(*key, "block").distinct(), key)
    bundle = F.xxhash64(*key, "part", "block").alias("bundle")
    return (
        pairs.join(parts, [*key, "part"])
        .select(bundle, "rep", "known")
        .unionByName(pairs.join(placed, [*key, "block"]).select(bundle, "rep", "known"))
        .distinct()
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id, kept, text_key``.

    Documents are linked when the similarity (intersection over union) of
    their shingle sets is at least 0.75; ``component_id`` is the smallest
    ``doc_id`` reachable by links and ``kept`` marks the document that has it.
    Every link made is exact; a pair close to the limit can be missed in rare
    cases, since the trees are drawn at random.

    Texts without words (NULL, empty, white space) are linked with nothing and
    kept. A row with NULL ``doc_id`` is kept, with a NULL component. Repeated
    rows get equal results; ``text_key``, a hash of the text, tells apart
    different texts under one id. Other columns of ``documents`` don't matter.
    """
    documents = documents.select("doc_id", "text")
    signed = keep(
        documents.withColumn("text_key", F.xxhash64("text")).mapInArrow(
            _sign, "doc_id long, text_key long, n_shingles long, set_key long, tokens binary"
        ),
        "near_dups_signed",
    )
    reps = keep(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.min_by("tokens", "doc_id").alias("tokens"), F.max("n_shingles").alias("size")),
        "near_dups_reps",
    )
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    roots = reps.select("rep", "tokens", trees)
    nodes = roots.select(
        F.xxhash64("tree", _token(F.col("tree"))).alias("node"), "rep", F.lit(None).cast("long").alias("parent_members")
    )
    compact, dense = [], []
    for level in range(LEVELS + 1):
        nodes = keep(_sized(nodes), "near_dups_nodes")
        compact.append(nodes.where(F.col("members") <= NODE_MEMBERS).select("node", "rep"))
        large = nodes.where(F.col("members") > NODE_MEMBERS)
        settled = F.lit(level == LEVELS) | F.coalesce("dense", F.lit(False))
        dense.append(large.where(settled).select("node", "rep", "members"))
        large = large.where(~settled)
        if large.isEmpty():
            break
        nodes = _branch(large, reps)
    small, dense = reduce(DataFrame.unionByName, compact), reduce(DataFrame.unionByName, dense)
    bundles = (
        small.join(reps.select("rep", "tokens"), "rep")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_alike, "bundle long, rep long")
        .distinct()
    )
    blocks = _blocks(dense)
    bundles = bundles.unionByName(_with_pivot(blocks)).withColumn("known", F.col("rep"))
    links = _confirmed_links(bundles, reps, documents)
    found = connected_components(links, "left", "right")
    rest = keep(_outsiders(blocks, found, reps, documents), "near_dups_outsiders")
    if not rest.isEmpty():
        links = links.unionByName(_confirmed_links(rest, reps, documents))
        found = connected_components(links, "left", "right")
    classes = reps.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("class_id")
    )
    linked = F.col("n_shingles") > 0
    component = F.when(linked & F.col("doc_id").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id"))
    return signed.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        "text_key",
    )


def one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group left.

    Of rows that repeat an id and its text, one stays. Texts without words and
    rows without an id all stay.
    """
    key = ["doc_id", "_text_key"]
    rows = documents.withColumn("_text_key", F.xxhash64("text"))
    judged = near_duplicates(documents).withColumnRenamed("text_key", "_text_key").where("doc_id IS NOT NULL")
    fates = keep(judged.groupBy(*key).agg(F.min("kept").alias("kept"), F.count("*").alias("copies")), "near_dups_fates")
    # the texts are sorted once, at every size of the table
    left = rows.hint("merge").join(fates.where("NOT kept").select(*key), key, "left_anti")
    if not fates.where("kept AND copies > 1").isEmpty():
        # rows without an id each have a number of their own
        number = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        left = left.withColumn("_number", number).dropDuplicates([*key, "_number"])
    return left.select(documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")
