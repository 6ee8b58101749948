"""Near-duplicate texts by weighted MinHash.

A text is the multiset of its five-word shingles. BagMinHash draws, for every shingle, points of Poisson
processes over dyadic intervals of its count; each register of the signature keeps its earliest point,
so two texts agree in a register with the probability of their weighted Jaccard similarity. Texts that
share a band of registers become candidates, and their multisets are then compared in full.

Equal texts are one class from the start and enter the search once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from carecadence.llm.tables import discard, staged, text_slices

SHINGLE = 5
SIMILARITY = 0.8
# At a similarity of 0.8 a pair shares no band with a probability of 1 in 200,000; at 0.4 it shares one
# with a probability of 1 in 6.
BANDS, BAND = 40, 6
REGISTERS = BANDS * BAND
# Texts are compared all with all in blocks of so many bytes of shingles. A short text counts as SHORT bytes,
# which bounds the number of texts in a block.
BLOCK = 1 << 20
SHORT = 4 << 10
COLUMNS = 4096  # shingles looked at together


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (a multiply and xor-shift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Bags:
    """Shingle multisets of several texts: for each, distinct shingle numbers in order, and counts. A
    text of fewer than five words is one shingle of all its words; one without words has none."""

    def __init__(self, texts: list[list[str]]):
        numbers: dict[str, int] = {}
        words, sizes = [], []
        for own in texts:
            sizes.append(len(own))
            words += [numbers.get(w) or numbers.setdefault(w, _word_number(w)) for w in own]
        count = np.array(sizes, dtype=np.int64)
        codes = np.append(np.array(words, dtype=np.uint64), np.zeros(SHINGLE, dtype=np.uint64))
        begins = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(texts)), count)
        place = np.arange(len(owner)) - begins[owner]
        hashed = np.zeros(len(owner), dtype=np.uint64)
        for i in range(SHINGLE):
            inside = place + i < count[owner]
            hashed = _mix(hashed + np.where(inside, codes[i : i + len(owner)], np.uint64(i)) + np.uint64(i + 1))
        kept = (place == 0) | (place + SHINGLE <= count[owner])
        owner, hashed = owner[kept], hashed[kept]
        order = np.lexsort((hashed, owner))
        owner, hashed = owner[order], hashed[order]
        first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])][: len(owner)])
        self.size = len(texts)
        self.text, self.shingle = owner[first], hashed[first]
        self.weight = np.diff(np.append(first, len(owner)))

    def signatures(self) -> np.ndarray:
        """A row of registers per text; equal registers mean that the same point came first. Texts
        without shingles get zeros."""
        registers = np.full(self.size * REGISTERS, np.inf)
        latest = np.full(self.size, np.inf)  # beyond it no point of a text matters
        latest[np.bincount(self.text, minlength=self.size) == 0] = 0
        # Process k of a shingle covers the weights from 2**(k-1) to 2**k (process 0: up to 1), at a rate of
        # its width. Points at weights the text doesn't reach belong to other texts only.
        levels = np.ceil(np.log2(np.maximum(self.weight, 1))).astype(np.int64) + 1
        item = np.repeat(np.arange(len(levels)), levels)
        level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
        low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
        width = np.maximum(low, 1.0)
        text, weight = self.text[item], self.weight[item]
        seed = _mix(self.shingle[item] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        time = np.zeros(len(item))
        while len(seed):
            seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(seed)) / width
            drawn = _mix(seed ^ np.uint64(0xD1B54A32D192ED03))
            reached = low + width * _uniform(_mix(drawn)) < weight
            cell = text * REGISTERS + (drawn % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(registers, cell[reached], time[reached])
            latest = np.minimum(latest, registers.reshape(self.size, -1).max(axis=1))
            going = time < latest[text]
            seed, time, text, weight, low, width = (a[going] for a in (seed, time, text, weight, low, width))
        found = np.where(np.isinf(registers), 0, registers)
        return found.view(np.uint64).reshape(self.size, REGISTERS)


def _word_number(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")) or 1


SKETCH = StructType(
    [StructField("same", BinaryType()), StructField("bands", ArrayType(LongType())), StructField("bag", BinaryType())]
)


@F.arrow_udf(SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    """For each text: a digest of its words, a number per band and its multiset of shingles (sorted 32-bit
    numbers, repeated by count). All null for a text without words."""
    same, bands, bags = [], [], []
    for piece in text_slices(texts, 1 << 20):
        words = [(t or "").split() for t in piece.to_pylist()]
        bag = Bags(words)
        signs = bag.signatures().reshape(-1, BANDS, BAND)
        band = np.zeros(signs.shape[:2], dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND):
            band = _mix(band + signs[:, :, i])
        ends = np.searchsorted(bag.text, np.arange(bag.size + 1))
        for i, (own, row) in enumerate(zip(words, band.view(np.int64), strict=True)):
            at = slice(ends[i], ends[i + 1])
            shingles = np.sort((bag.shingle[at] >> np.uint64(32)).astype(np.uint32).repeat(bag.weight[at]))
            same.append(hashlib.blake2b(" ".join(own).encode(), digest_size=16).digest() if own else None)
            bands.append(row if own else None)
            bags.append(shingles.tobytes() if own else None)
    columns = [pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bags, pa.binary())]
    return pa.StructArray.from_arrays(columns, names=SKETCH.names)


def similarity(one: bytes, other: bytes) -> float:
    """Weighted Jaccard similarity of two stored bags (sorted shingles, repeated by count)."""
    a, b = np.frombuffer(one, dtype=np.uint32), np.frombuffer(other, dtype=np.uint32)
    both = np.concatenate((a, b))
    order = np.argsort(both, kind="stable")
    from_a = order < len(a)
    both = both[order]
    begin = np.flatnonzero(np.r_[True, both[1:] != both[:-1]])
    in_a = np.add.reduceat(from_a.astype(np.int64), begin)
    total = np.diff(np.append(begin, len(both)))
    shared = int(np.minimum(in_a, total - in_a).sum())
    return shared / (len(both) - shared)


def _similar(one: Column, other: Column) -> Column:
    @F.arrow_udf(DoubleType())
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones, others, strict=True)
        return pa.array([similarity(a.as_buffer(), b.as_buffer()) for a, b in pairs], pa.float64())

    return compare.asNondeterministic()(one, other)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the graph is linked to: node, root. Alternates between linking
    a node's larger and its smaller neighbours to its smallest one until nothing changes; every link is
    kept as a row, no neighbourhood is gathered."""
    pairs = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        linked, pairs = pairs, staged(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        discard(linked)
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose multisets are similar enough."""
    one = bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a"))
    other = bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b"))
    compared = pairs.join(one, "a").join(other, "b").withColumn("similarity", _similar("bag_a", "bag_b"))
    return compared.filter(F.col("similarity") >= SIMILARITY).select("a", "b")


def _shared(bags: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles, counted as often as both hold them, each of the ``left`` bags shares with each of
    the ``right`` ones."""
    sizes = np.array([len(bag) for bag in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    code = np.concatenate(bags).astype(np.uint64)
    # The second copy of a shingle in a bag is a shingle of its own, and so on.
    begin = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])])
    copy = np.arange(len(code)) - np.repeat(begin, np.diff(np.append(begin, len(code))))
    _, column, count = np.unique((code << np.uint64(32)) | copy.astype(np.uint64), return_inverse=True, return_counts=True)
    several = count > 1
    kept = several[column]
    owner, column = owner[kept], (np.cumsum(several) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)))
    for start in range(0, int(several.sum()), COLUMNS):
        now = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        held = np.zeros((len(bags), COLUMNS), dtype=np.float32)
        held[owner[now], column[now] - start] = 1
        total += held[left] @ held[right].T
    return total


def _block_links(texts: pa.Table) -> pa.Table:
    """Compare the texts of one block with those of another, or with each other if there is only one. Of the
    links found, returns those that join classes."""
    ids, label, block = (texts[name].to_numpy().copy() for name in ("id", "root", "block"))
    bags = [np.frombuffer(bag.as_buffer(), dtype=np.uint32) for bag in texts["bag"]]
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    links = []
    if label.min() < label.max():
        size = np.array([len(bag) for bag in bags])
        shared = _shared(bags, left, right)
        similar = shared / (size[left][:, None] + size[right] - shared) >= SIMILARITY
        for one, row in zip(left, similar, strict=True):
            others = right[row]
            classes, at = np.unique(label[others], return_index=True)
            for found, other in zip(classes, others[at], strict=True):
                if found != label[one]:
                    links.append((ids[one], ids[other]))
                    label[label == found] = label[one]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _classes(texts: DataFrame, bags: DataFrame) -> DataFrame:
    """Classes of distinct texts (id, size, bands): node, root for each text linked to another.

    Texts with a band in common are a bucket; buckets with the same texts are one. First each text is
    compared with the smallest id of its buckets, which joins most groups of copies at the cost of one
    comparison per text. Then all texts that share a bucket and are still in different classes are compared.
    """
    buckets = staged(texts.select("id", "size", F.explode("bands").alias("band")))
    content = [F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"x{i}") for i in range(2))]
    shared = buckets.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), *content).filter("low < high")
    shared = shared.groupBy("low", "high", "n", "x0", "x1").agg(F.min("band").alias("band"))
    members = staged(buckets.join(shared.select("band", "low"), "band"))
    discard(buckets)

    centres = members.filter("id = low").select("band", F.col("size").alias("low_size"))
    close = F.least("size", "low_size") >= SIMILARITY * F.greatest("size", "low_size")
    pairs = members.filter("id > low").join(centres, "band").filter(close)
    links = staged(_verified(pairs.select(F.col("low").alias("a"), F.col("id").alias("b")).distinct(), bags))
    known = components(links)
    grouped = _grouped(members.filter("id > low").drop("low"), known)
    discard(members, known)
    further = staged(_compared(grouped, bags))
    discard(grouped)
    found = components(links.unionAll(further))
    discard(links, further)
    return found


def _grouped(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with the root of the class each is in so far."""
    known = roots.select(F.col("node").alias("id"), F.col("root").alias("known"))
    return staged(members.join(known, "id", "left").select("id", "size", "band", F.coalesce("known", "id").alias("root")))


def _compared(now: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (a, b) between texts (id, size, band, root) of a bucket that are in different classes so far.

    The class with the smallest id, mostly the largest, is not compared with itself. The others are cut into
    blocks, and so is that class; each block of the others meets every block.
    """
    several = now.groupBy("band").agg(F.min("root").alias("first"), F.max("root").alias("last")).filter("first < last")
    now = now.join(several.select("band", "first"), "band").withColumn("other", F.col("root") != F.col("first")).drop("first")
    weight = F.greatest("size", F.lit(SHORT))
    cut = [F.ceil(F.sum(F.when(F.col("other") == which, weight)) / BLOCK).alias(name) for which, name in ((True, "n"), (False, "m"))]
    now = now.join(now.groupBy("band").agg(*cut), "band")
    # Blocks of the others are numbered from 0 to n - 1, those of the first class from n on.
    drawn = F.xxhash64("id")
    block = F.when(F.col("other"), F.pmod(drawn, "n")).otherwise(F.col("n") + F.pmod(drawn, "m"))
    meets = F.sequence(F.lit(0).cast("long"), F.col("n") - 1 + F.when(F.col("other"), F.col("m")).otherwise(0))
    placed = now.select("id", "root", "band", block.alias("block"), meets.alias("meets")).join(bags, "id")
    met = placed.withColumn("met", F.explode("meets")).select(
        "id", "root", "block", "bag", "band", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("two")
    )
    return met.groupBy("band", "one", "two").applyInArrow(_block_links, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and class_id, the smallest key of the class, for each row.

    Words are parted by white space and count as written. Two texts are linked if the weighted Jaccard
    similarity of their shingles is 0.8 or more; a class is what links connect. Texts with the same words
    are always one class; each text that is null or has no words is its own. Rows with one key are
    taken as one document; rows without a key are left out. An empty table gives an empty result. Other
    columns are ignored.
    """
    sketched = docs.select(F.col(key).cast("long").alias("id"), _sketch.asNondeterministic()(text).alias("sketch"))
    rows = staged(sketched.filter("id IS NOT NULL").select("id", "sketch.*"))
    firsts = staged(rows.filter("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id")))
    texts = rows.select("id", "same", F.octet_length("bag").alias("size"), "bands").join(firsts, ["same", "id"], "left_semi")
    roots = _classes(texts, rows.select("id", "bag")).withColumnRenamed("node", "first")
    found = firsts.withColumnRenamed("id", "first").join(roots, "first", "left")
    found = found.select("same", F.coalesce("root", "first").alias("class_id"))
    return rows.select("id", "same").join(found, "same", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id")
    )
