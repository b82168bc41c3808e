"""Join texts whose sets of word n-grams are alike, and group them.

The n-grams of a text are hashed into groups. How many fall into each group makes
the text a point; the sum of the smaller coordinates of two points bounds how many
n-grams the texts can share. Points are held in R-trees, whose boxes rule out many
texts at once, and the pairs that survive are verified on the n-grams themselves.

One tree over a whole corpus would prune little: long texts with nothing in common
still have similar counts. The trees are therefore built over texts that have a
group in common as a whole. Two texts that are alike enough differ in fewer n-grams
than there are groups, so some groups are untouched: no link is lost.

Most members of a family of near copies are linked through one of them first. Only
texts that are still apart are then searched for further links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.tables import read_documents, staged, staged_in_portions
from lodestar.llm.words import hash_words, mix, segment_hashes, slices
from lodestar.session import shuffles_freed

#: Sizes of texts that are compared by the same groups differ by this factor at most.
BAND = 1.35
#: Groups beyond those that two linked texts can differ in, as a number and in hundredths of these. Empty groups are
#: alike in texts that have nothing in common; with enough others to find all partners by, they aren't needed.
SPARE_GROUPS, SPARE_PERCENT = 3, 15
#: Coordinates of a point: one for each n-gram up to this many, then one for every fourth, so that the bound is tight.
COORDINATES = 512
#: The lowest bits of a group's key hold the band of sizes.
_BAND_BITS = 7
#: Texts with a common group are compared in parts of so many at most.
PART = 2048
#: Of its groups, a text carries the keys of so many, the smallest, into each search.
CARRIED_KEYS = 16
#: Points in a leaf of an R-tree.
LEAF = 32


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams of words; a shorter text is one n-gram."""
    words = hash_words(texts, lower=True)
    first, last = words.bounds[:-1], words.bounds[1:]
    count = np.where(last - first >= size, last - first - size + 1, last > first)
    offsets = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first, count)
    hashes = segment_hashes(words.hashes, start, np.minimum(start + size, np.repeat(last, count)))
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _top(band: int) -> int:
    """The largest set in a band of sizes."""
    return math.ceil(BAND ** (band + 1)) - 1


def _bands(n: int, percent: int) -> list[int]:
    """The band of a set's size, and the next ones as far as a linked set can lie there."""
    band = int(math.log(n) / math.log(BAND))
    band += (_top(band) < n) - (band > 0 and _top(band - 1) >= n)
    bands = [band]
    while n * 100 >= (_top(bands[-1]) + 1) * percent:
        bands.append(bands[-1] + 1)
    return bands


def _sizes(size: int):
    """The digest and the size of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = ngram_sets(part.column("text"), size)
                found = {"digest": pa.array([_digest(s) for s in sets], pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64())}
                yield pa.record_batch({"id": part.column("id"), "row": part.column("row"), **found})

    return run


def _digest(grams: np.ndarray) -> int:
    return int(segment_hashes(grams, np.array([0]), np.array([len(grams)]))[0].astype(np.int64))


def _keys_of_band(grams: np.ndarray, band: int, percent: int) -> np.ndarray:
    """A key for each group of a set's n-grams; equal groups of two sets have equal keys."""
    # Linked sets of at most this size differ in so many n-grams at most.
    differ = (100 - percent) * 2 * _top(band) // (100 + percent)
    groups = differ + differ * SPARE_PERCENT // 100 + SPARE_GROUPS
    group = (mix(grams) % np.uint64(groups)).astype(np.int64)
    low, high = (
        np.bincount(group, (grams >> np.uint64(shift) & np.uint64(0xFFFFFF)).astype(float), groups).astype(np.uint64)
        for shift in (0, 24)
    )
    keys = mix(mix(low + mix(high)) + np.uint64(band << 32) + np.arange(groups, dtype=np.uint64))
    filled = np.bincount(group, minlength=groups) > 0
    if filled.sum() > differ:
        # Equal groups can't all be empty ones, so these needn't lead to partners.
        keys = keys[filled]
    # Pairs are verified later, so 48 bits of the digest do.
    return (keys >> np.uint64(16) << np.uint64(_BAND_BITS) | np.uint64(band)).astype(np.int64)


def _group_keys(size: int, percent: int):
    """The keys of all groups of each text, in every band where it may have partners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s for s in ngram_sets(part.column("text"), size) if len(s)]
                keys = [np.concatenate([_keys_of_band(s, band, percent) for band in _bands(len(s), percent)]) for s in sets]
                if keys:
                    digests = np.repeat(np.array([_digest(s) for s in sets]), [len(k) for k in keys])
                    yield pa.record_batch({"key": np.concatenate(keys), "digest": digests})

    return run


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, each once, those whose key another row has too.

    The first and the last row of a partition stay in any case: their partners
    may lie in the partition next to it.
    """
    key, digest, known = np.zeros(0, np.int64), np.zeros(0, np.int64), True
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.concatenate([key, batch.column("key").to_numpy()])
        digest = np.concatenate([digest, batch.column("digest").to_numpy()])
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])])
        key, digest = key[new], digest[new]
        same = key[1:] == key[:-1]
        shared = np.concatenate([[known], same]) | np.concatenate([same, [False]])
        # The last row waits for the one after it.
        known, done = shared[-1], np.flatnonzero(shared[:-1])
        yield pa.record_batch({"key": key[done], "digest": digest[done]})
        key, digest = key[-1:], digest[-1:]
    yield pa.record_batch({"key": key, "digest": digest})


def _points(size: int, percent: int):
    """One row for each set and band: how many of its n-grams fall into each coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for digest, grams in zip(part.column("digest").to_pylist(), ngram_sets(part.column("text"), size), strict=True):
                    for band in _bands(len(grams), percent):
                        sides = max(min(_top(band), COORDINATES), _top(band) // 4, 16)
                        side = (mix(grams) >> np.uint64(20)) % np.uint64(sides)
                        point = np.bincount(side.astype(np.int64), minlength=sides).astype(np.uint8)
                        rows.append((digest, band, len(grams), point.tobytes()))
                names = ["digest", "band", "n", "point"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                columns = zip(*rows, strict=True) if rows else ([] for _ in names)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


class RTree:
    """Points packed into leaves by size and place, each leaf with the largest value of every coordinate."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        widest = np.argsort(points.std(axis=0))[::-1][:2]
        self.order = np.lexsort((*points[:, widest].T, sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(self.points, starts, axis=0)
        self.least = self.sizes[starts]

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The points whose summed minima with this one leave a link possible."""

        def possible(others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            shared = np.minimum(others, point).sum(axis=1, dtype=np.int64)
            return np.flatnonzero(shared * (100 + percent) >= percent * (sizes + size))

        leaves = possible(self.corners, self.least)
        at = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[at < len(self.points)]
        return self.order[at[possible(self.points[at], self.sizes[at])]]


def _bounded(percent: int):
    """The pairs of texts whose points leave a link possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (batch.column(c).to_pylist() for c in ("point", "other_point"))
                low = np.minimum(*(np.frombuffer(b"".join(p), dtype=np.uint8) for p in (one, other)))
                starts = np.cumsum([0, *map(len, one[:-1])])
                shared = np.add.reduceat(low, starts, dtype=np.int64)
                total = batch.column("n").to_numpy() + batch.column("other_n").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(shared * (100 + percent) >= percent * total))

    return run


def _pairs_of_block(block: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    digest, size, group, part = (block.column(c).to_numpy() for c in ("digest", "n", "root", "part"))
    points = np.frombuffer(b"".join(block.column("point").to_pylist()), dtype=np.uint8).reshape(len(digest), -1)
    parts = np.unique(part)
    if len(parts) == 1:
        # Texts of the largest group only meet the others.
        names, counts = np.unique(group, return_counts=True)
        asked, among = np.flatnonzero(group != names[counts.argmax()]), np.arange(len(digest))
    else:
        asked, among = np.flatnonzero(part == parts[0]), np.flatnonzero(part == parts[1])
    tree = RTree(points[among], size[among])
    # A pair with more groups in common is left to the one of the smallest key, as far as both texts carry it.
    smaller = block.column("smallest").combine_chunks()
    owner = np.repeat(np.arange(len(digest)), np.diff(smaller.offsets.to_numpy()))
    smaller = smaller.flatten().to_numpy()
    before = smaller < block.column("key")[0].as_py()
    owner, smaller = owner[before], smaller[before]
    left, right = [], []
    for q in asked:
        found = among[tree.search(points[q], size[q], percent)]
        found = found[group[found] != group[q]]
        if len(found):
            found = np.setdiff1d(found, owner[np.isin(smaller, smaller[owner == q])])
        left.append(np.full(len(found), digest[q]))
        right.append(digest[found])
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _possible_pairs(percent: int):
    """Search every block; the rows of a block follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def search(rows: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
            rows = rows.combine_chunks()
            key, parts = rows.column("key").to_numpy(), rows.column("parts").to_numpy()
            edges = np.flatnonzero((key[1:] != key[:-1]) | (parts[1:] != parts[:-1])) + 1
            edges = np.concatenate([[0], edges, [len(key)] if last else []]).astype(np.int64)
            found = [_pairs_of_block(rows.slice(a, b - a), percent) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > 1]
            left, right = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
            pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)]), axis=1)
            return pa.record_batch({"a": pairs[0], "b": pairs[1]}), rows.slice(edges[-1])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            done, rest = search(table if rest is None else pa.concat_tables([rest, table]), last=False)
            yield done
        if rest is not None and rest.num_rows:
            yield search(rest, last=True)[0]

    return run


def _verify(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "one"):
                one, other = ngram_sets(part.column("one"), size), ngram_sets(part.column("other"), size)
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)])
                total = np.array([len(x) + len(y) for x, y in zip(one, other, strict=True)])
                linked = pa.array(100 * shared >= percent * (total - shared))
                yield part.select(["a", "b"]).filter(linked)

    return run


def _linked(docs: DataFrame, own: DataFrame, size: int, percent: int) -> DataFrame:
    """The components of linked sets, as ``node`` and ``root``: digests of sets that have a link.

    docs: id, text and row, a hash of both. own: the digest of each row's set.
    """
    # Ranges of keys and digests cut even a key that a third of all texts have into even partitions.
    keys = docs.mapInArrow(_group_keys(size, percent), "key long, digest long")
    keys = keys.repartitionByRange("key", "digest").sortWithinPartitions("key", "digest")
    members = staged(keys.mapInArrow(_shared_keys, "key long, digest long"))
    band = F.col("key").bitwiseAND(F.lit((1 << _BAND_BITS) - 1)).cast("int")
    everyone = F.bit_xor(F.xxhash64("digest")).alias("everyone")
    blocks = members.groupBy("key").agg(F.count("*").alias("n"), F.min("digest").alias("hub"), everyone).where("n > 1")
    # Near copies have many groups in common with nobody else. One of these leads to all the same pairs.
    blocks = blocks.groupBy(band.alias("band"), "n", "hub", "everyone").agg(F.min("key").alias("key"))
    blocks = blocks.select("key", "band", "hub", F.ceil(F.col("n") / PART).cast("int").alias("cuts"))
    members = staged(members.join(blocks, "key"))

    # One text for each set that has a possible partner.
    wanted = members.select("digest").distinct()
    sets = staged(own.groupBy("digest").agg(F.min("row").alias("row")).join(wanted, "digest", "left_semi"))
    # Rows with one digest here are copies of one row, so they are in the same portion.
    texts = staged_in_portions(
        docs.select("row", "text"), "row", lambda part: part.join(sets, "row").dropDuplicates(["digest"]).select("digest", "text")
    )
    points = staged(texts.mapInArrow(_points(size, percent), "digest long, band int, n long, point binary"))

    def verified(pairs: DataFrame) -> DataFrame:
        one, other = (texts.select(F.col("digest").alias(x), F.col("text").alias(y)) for x, y in (("a", "one"), ("b", "other")))
        return pairs.distinct().join(one, "a").join(other, "b").mapInArrow(_verify(size, percent), "a long, b long")

    # Each text is compared once with every text that comes first in one of its groups.
    pairs = members.where("digest != hub").select("band", F.col("hub").alias("a"), F.col("digest").alias("b")).distinct()
    others = points.select("band", F.col("digest").alias("b"), F.col("n").alias("other_n"), F.col("point").alias("other_point"))
    pairs = pairs.join(points.withColumnRenamed("digest", "a"), ["band", "a"]).join(others, ["band", "b"])
    first = staged(verified(pairs.mapInArrow(_bounded(percent), "a long, b long")))

    # Texts that are still apart search the trees of their groups.
    rows = members.join(connected_components(first), F.col("digest") == F.col("node"), "left")
    rows = rows.select("key", "digest", "band", "cuts", F.coalesce("root", "digest").alias("root"))
    apart = rows.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
    rows = staged(rows.join(apart.select("key"), "key", "left_semi"))
    smallest = F.slice(F.sort_array(F.collect_list("key")), 1, CARRIED_KEYS).alias("smallest")
    rows = rows.join(points.join(rows.groupBy("digest", "band").agg(smallest), ["digest", "band"]), ["digest", "band"])
    # A large block is cut into parts; every two of them meet in a task of their own.
    part = F.pmod(F.xxhash64("digest"), F.col("cuts")).cast("int")
    rows = rows.withColumn("part", part).select("*", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("with"))
    both = F.least("part", "with") * F.lit(1 << 31).cast("long") + F.greatest("part", "with")
    rows = rows.select("key", both.alias("parts"), "part", "digest", "n", "root", "point", "smallest")
    rows = rows.repartition("key", "parts").sortWithinPartitions("key", "parts")
    more = verified(rows.mapInArrow(_possible_pairs(percent), "a long, b long"))
    return connected_components(first.union(more))


def group_similar(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts that are linked by the Jaccard coefficient of their sets of word n-grams.

    size: words in an n-gram, A-Z in lower case. percent: least coefficient of a link,
    in hundredths. Returns one row for each input row: the id, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest id that links lead to, its own
    included. Every link counts. A text shorter than an n-gram is one n-gram as a
    whole. Null and empty texts have an empty set and are linked with nothing. Rows
    that repeat have equal sets and are linked. A null id is no component's smallest.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    id_type = docs.schema["id"].dataType.simpleString()
    with shuffles_freed(documents.sparkSession):
        own = staged(docs.mapInArrow(_sizes(size), f"id {id_type}, row long, digest long, n long"))
        groups = _linked(docs, own, size, percent)

    rooted = own.where("n > 0").groupBy("digest").agg(F.min("id").alias("least")).join(groups, F.col("digest") == F.col("node"), "left")
    rooted = rooted.select("digest", "least", F.coalesce("root", "digest").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(smallest, "root").select("digest", "component")
    result = own.drop("row").join(named, "digest", "left")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component"))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def ngram_jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document among those that share nine tenths of their three-word shingles."""
    return group_similar(read_documents(spark, sf_dir), size=3, percent=90)
