"""Removal of passages that an earlier document holds, by blockwise suffix sorting.

A byte goes if a 50-byte string around it also starts in a document with a smaller id. To find such
strings the suffixes of all texts are sorted by their first 50 bytes, with bounded memory:

* A difference cover picks 6 of every 31 positions so that any two equal 50-byte strings have a picked
  position at the same place. The 20-byte blocks there are named and compared first. Suffixes without
  a repeated block can't match and are left out.
* Neighbouring strings whose smallest 20-byte block is the same form a stretch, about 16 strings long. Equal
  strings have equal blocks, so they stand in stretches with the same block. Whole stretches are compared
  next. That settles all strings of a stretch which an earlier document holds too, and of one whose block
  occurs in no other stretch.
* The remaining suffixes are sorted one bucket after the other, never all at once. Suffixes are ordered
  by 64-bit names of their first 50 bytes instead of byte by byte, so a long tie costs one comparison.

Texts travel in chunks of neighbouring ids. A chunk asks about each stretch or string once, however often
it occurs there, and an answer is one or two bits: whether an earlier chunk holds it, and for a stretch
whether others share its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.llm.tables import discard, staged

LENGTH = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs between two of them
BLOCK = LENGTH - PERIOD + 1
CHUNK_BYTES = 1 << 20
PART_KEYS = 2 << 20  # names sorted by one task at a time
STRETCH = 16  # strings in a usual stretch
CROWD = 4  # stretches with one block that a chunk names apart
BUCKET_SHARE = 3  # about a third of all strings, at most, is sorted at a time
CACHED = 1 << 14  # positions named at a time
QUESTIONS = "part long, chunk long, names binary"

_BYTES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = np.random.default_rng(2025).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sliced(function: Callable, values: np.ndarray, reach: int) -> np.ndarray:
    """``function`` over pieces that fit into a processor's cache. Each result needs ``reach`` more values."""
    out = np.empty(max(0, len(values) - reach), dtype=np.uint64)
    for begin in range(0, len(out), CACHED):
        piece = values[begin : begin + CACHED + reach]
        out[begin : begin + CACHED] = function(piece)
    return out


def _names(body: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes from each position on."""
    return _sliced(lambda piece: _names_of_piece(piece, length), body, length - 1)


def _names_of_piece(body: np.ndarray, length: int) -> np.ndarray:
    """Names built from names of 1, 2, 4, ... bytes."""
    size = len(body) - length + 1
    power, name, done, total = 1, _BYTES[body], 0, np.zeros(size, dtype=np.uint64)
    for factor in _FACTORS:
        if length & power:
            total *= factor
            total += name[done : done + size]
            total ^= total >> np.uint64(31)
            done += power
        if done == length:
            break
        longer = name[:-power] * factor
        longer += name[power:]
        longer ^= longer >> np.uint64(29)
        name, power = longer, 2 * power
    total *= _FACTORS[0]
    total ^= total >> np.uint64(32)
    return total


def _pack(names: np.ndarray) -> bytes:
    """Sorted names as differences, bytes of equal weight together, which compresses."""
    return np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: memoryview) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


class Chunk:
    """Whole texts of neighbouring ids, joined."""

    def __init__(self, sizes: np.ndarray, body: memoryview):
        self.sizes = sizes
        self.body = np.frombuffer(body, dtype=np.uint8)
        self.begins = np.cumsum(sizes) - sizes

    def starts(self) -> np.ndarray:
        """Positions of all strings that fit into their text."""
        fits = np.zeros(len(self.body) + 1, dtype=np.int8)
        room = self.sizes >= LENGTH
        fits[self.begins[room]] += 1
        fits[(self.begins + self.sizes - LENGTH + 1)[room]] -= 1
        return np.flatnonzero(np.cumsum(fits[:-1], dtype=np.int8))

    def cover_blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cover's blocks, and their names."""
        chosen = np.zeros(PERIOD, dtype=bool)
        chosen[list(COVER)] = True
        picked = np.flatnonzero(np.tile(chosen, int(self.sizes.max(initial=0)) // PERIOD + 1))
        counts = np.searchsorted(picked, np.maximum(self.sizes - BLOCK + 1, 0)).tolist()
        at = np.concatenate([picked[:0], *(begin + picked[:n] for begin, n in zip(self.begins, counts, strict=True))])
        return at, _names(self.body, BLOCK)[at]

    def candidates(self, blocks: np.ndarray) -> np.ndarray:
        """Whether a string from each position on holds one of the repeated ``blocks``."""
        marks = np.zeros(len(self.body) + PERIOD + 1, dtype=np.int32)
        marks[blocks + 1] = 1
        count = np.cumsum(marks)
        near = count[PERIOD : PERIOD + len(self.body)] > count[: len(self.body)]
        fits = self.starts()
        found = np.zeros(len(self.body), dtype=bool)
        found[fits] = near[fits]
        return found

    def text_at(self, at: np.ndarray) -> np.ndarray:
        """The text that each position lies in."""
        return np.searchsorted(self.begins, at, side="right") - 1

    def strings(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, text and name of the candidate strings, by name and then by text."""
        at = np.flatnonzero(candidates)
        name = _string_names(_names(self.body, BLOCK))[at] if len(at) else np.zeros(0, dtype=np.uint64)
        order = np.argsort(name, kind="stable")
        at = at[order]
        return at, self.text_at(at), name[order]


def _string_names(blocks: np.ndarray) -> np.ndarray:
    """Names of the 50-byte strings from each position on, from the names of three blocks that cover them."""
    return _sliced(_string_names_of_piece, blocks, LENGTH - BLOCK)


def _string_names_of_piece(blocks: np.ndarray) -> np.ndarray:
    size = len(blocks) - LENGTH + BLOCK
    name = blocks[:size] * _FACTORS[1]
    for begin in (BLOCK, LENGTH - BLOCK):
        name += blocks[begin : begin + size]
        name ^= name >> np.uint64(31)
        name *= _FACTORS[2]
    name ^= name >> np.uint64(32)
    return name


def _least(blocks: np.ndarray) -> np.ndarray:
    """The smallest name of a block in the string from each position on."""
    for shift in (1, 2, 4, 8, PERIOD - 16):
        blocks = np.minimum(blocks[:-shift], blocks[shift:])
    return blocks


class Stretches:
    """The stretches of a chunk's candidate strings, by the name of their block, then by their own, then by text.

    ``at`` holds the strings' positions; ``size``, ``order`` lead from there to the stretches. ``run`` is the
    number of each stretch's question; ``blocks`` and ``wholes`` are the questions. Where many stretches share a
    block (``crowded``), they are one question and their strings are compared one by one.
    """

    def __init__(self, chunk: Chunk, candidates: np.ndarray):
        self.at = np.flatnonzero(candidates)
        block = _names(chunk.body, BLOCK)
        string = _string_names(block)[self.at]
        least = _sliced(_least, block, PERIOD - 1)[self.at]
        begin = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(self.at) != 1)][: len(self.at)])
        self.size = np.diff(np.append(begin, len(self.at)))
        # The sum depends on each string's place in the stretch.
        string += (np.arange(len(self.at)) - np.repeat(begin, self.size)).astype(np.uint64) * _FACTORS[3]
        string ^= string >> np.uint64(31)
        string *= _FACTORS[4]
        string ^= string >> np.uint64(32)
        whole = np.add.reduceat(string, begin) if len(begin) else string
        # Least names are small; multiplied, they spread over all parts.
        least = least[begin] * _FACTORS[5]
        least ^= least >> np.uint64(32)
        self.order = np.lexsort((whole, least))
        least, whole = least[self.order], whole[self.order]
        self.text = chunk.text_at(self.at[begin])[self.order]
        new_block = _first(least)
        first = new_block | _first(whole)
        group = np.cumsum(new_block) - 1
        self.crowded = (np.bincount(group[first]) > CROWD)[group] if len(group) else new_block
        first = new_block | first & ~self.crowded
        self.run = np.cumsum(first) - 1
        self.first = np.flatnonzero(first)
        self.blocks, self.wholes = least[first], np.where(self.crowded, np.uint64(0), whole)[first]

    def strings(self, chosen: np.ndarray, length: int) -> bytes:
        """One bit for each of ``length`` positions: whether a string of a chosen stretch starts there."""
        marks = np.zeros(length, dtype=bool)
        by_place = np.empty(len(chosen), dtype=bool)
        by_place[self.order] = chosen
        marks[self.at] = np.repeat(by_place, self.size)
        return np.packbits(marks).tobytes()


def _first(names: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal names."""
    return np.r_[True, names[1:] != names[:-1]][: len(names)]


def _part(names: np.ndarray, parts: int) -> np.ndarray:
    """The part of all possible names that each falls in; parts keep the order of names."""
    return ((names >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _questions(names: np.ndarray, parts: int, among: range) -> Iterator[tuple[int, bytes]]:
    """The sorted distinct ``names``, cut by part."""
    own = _part(names, parts)
    found, start = np.unique(own, return_index=True)
    for part, a, b in zip(found.tolist(), start, [*start[1:], len(names)][: len(start)], strict=True):
        if part in among:
            yield part, _pack(names[a:b])


def _answers(names: np.ndarray, parts: int, answers: list[dict] | None) -> np.ndarray:
    """The bits answered for the sorted distinct ``names``; unanswered parts hold none."""
    bits = np.zeros(len(names), dtype=bool)
    if answers:
        own = _part(names, parts)
        for answer in answers:
            a, b = np.searchsorted(own, [answer["part"], answer["part"] + 1])
            bits[a:b] = np.unpackbits(np.frombuffer(answer["bits"], dtype=np.uint8), count=b - a)
    return bits


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a task's texts, sorted by id, to chunks. Texts with one id stay together."""
    ids: list[int | None] = []
    texts: list[bytes] = []
    held = 0

    def chunk() -> pa.RecordBatch:
        first = -(2**63) if ids[0] is None else ids[0]
        sizes = [len(t) for t in texts]
        columns = [pa.array([first]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([b"".join(texts)], pa.binary())], names=["chunk", "ids", "sizes", "body"])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if held >= CHUNK_BYTES and key != ids[-1]:
                yield chunk()
                ids, texts, held = [], [], 0
            ids.append(key)
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            held += len(texts[-1])
    if ids:
        yield chunk()


def _each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Chunk]]:
    for batch in batches:
        names = [n for n in batch.schema.names if n not in ("sizes", "body")]
        for i in range(batch.num_rows):
            sizes = batch.column("sizes")[i].values.to_numpy(zero_copy_only=False)
            yield {n: batch.column(n)[i] for n in names}, Chunk(sizes, batch.column("body")[i].as_buffer())


def _ask(names_of: Callable, parts: int, among: range) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _each_chunk(batches):
            names = names_of(row, chunk)
            if len(among) < parts:
                own = _part(names, parts)
                names = names[(own >= among.start) & (own < among.stop)]
            names = np.sort(names)
            asked = list(_questions(names[_first(names)], parts, among))
            if asked:
                part, names = zip(*asked, strict=True)
                columns = [pa.array(part, pa.int64()), pa.array([row["chunk"].as_py()] * len(part)), pa.array(names, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "chunk", "names"])

    return ask


def _answer(either: bool) -> Callable:
    """Sort one part's names of all chunks. Tell each chunk which of its names an earlier chunk holds or,
    with ``either``, any other chunk."""

    def answer(part: pa.Table) -> pa.Table:
        chunks = part["chunk"].to_numpy()
        by_chunk = np.argsort(chunks, kind="stable").tolist()
        asked = part["names"]
        sizes = [len(asked[i].as_buffer()) // 8 for i in by_chunk]
        names = np.empty(sum(sizes), dtype=np.uint64)
        at = 0
        for i, size in zip(by_chunk, sizes, strict=True):
            names[at : at + size] = _unpack(asked[i].as_buffer())
            at += size
        order = np.argsort(names, kind="stable")
        names = names[order]
        same = names[1:] == names[:-1]
        del names
        held = np.zeros(len(order), dtype=bool)
        held[order[1:][same]] = True
        if either:
            held[order[:-1][same]] = True
        bits, at = [], 0
        for size in sizes:
            mine = held[at : at + size]
            bits.append(np.packbits(mine).tobytes() if mine.any() else None)
            at += size
        told = pa.table({"chunk": chunks[by_chunk], "part": part["part"], "bits": pa.array(bits, pa.binary())})
        return told.filter(pc.is_valid(told["bits"]))

    return answer


def _ask_stretches(parts: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _each_chunk(batches):
            asked = Stretches(chunk, _bits(row, "candidates", chunk))
            own = _part(asked.blocks, parts)
            found, start = np.unique(own, return_index=True)
            stop = np.append(start[1:], len(own))
            if len(found):
                names = [_pack(asked.blocks[a:b]) for a, b in zip(start, stop, strict=True)]
                wholes = [asked.wholes[a:b].tobytes() for a, b in zip(start, stop, strict=True)]
                columns = [pa.array(found.astype(np.int64)), pa.array([row["chunk"].as_py()] * len(found))]
                columns += [pa.array(names, pa.binary()), pa.array(wholes, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "chunk", "names", "wholes"])

    return ask


def _answer_stretches(part: pa.Table) -> pa.Table:
    """Sort one part's stretches of all chunks. Tell each chunk which of them an earlier chunk holds, and
    which share their block with a different one."""
    part = part.sort_by("chunk")
    sizes = [len(w.as_buffer()) // 8 for w in part["wholes"]]
    blocks = np.concatenate([_unpack(n.as_buffer()) for n in part["names"]])
    wholes = np.concatenate([np.frombuffer(w.as_buffer(), dtype=np.uint64) for w in part["wholes"]])
    order = np.lexsort((wholes, blocks))
    blocks, wholes = blocks[order], wholes[order]
    new_block = _first(blocks)
    first = new_block | _first(wholes)
    group = np.cumsum(new_block) - 1
    held, mixed = np.empty(len(order), dtype=bool), np.empty(len(order), dtype=bool)
    held[order] = ~first
    mixed[order] = (np.bincount(group[first]) > 1)[group]
    bits, at = [], 0
    for size in sizes:
        own = slice(at, at + size)
        told = held[own].any() or mixed[own].any()
        bits.append(np.packbits(np.r_[held[own], mixed[own]]).tobytes() if told else None)
        at += size
    told = pa.table({"chunk": part["chunk"], "part": part["part"], "bits": pa.array(bits, pa.binary())})
    return told.filter(pc.is_valid(told["bits"]))


def _replies(asked: DataFrame, answer: Callable) -> DataFrame:
    return staged(asked.groupBy("part").applyInArrow(answer, "chunk long, part long, bits binary"))


def _joined(chunks: DataFrame, replies: DataFrame) -> DataFrame:
    """Chunks with all their answers, which are fewer bits than the chunk has bytes."""
    told = replies.groupBy("chunk").agg(F.collect_list(F.struct("part", "bits")).alias("answers"))
    return chunks.join(told, "chunk", "left")


def _bits(row: dict, column: str, chunk: Chunk) -> np.ndarray:
    """One of the chunk's columns that hold a bit for each byte."""
    return np.unpackbits(np.frombuffer(row[column].as_buffer(), dtype=np.uint8), count=len(chunk.body)).view(bool)


def _block_names(row: dict, chunk: Chunk) -> np.ndarray:
    return chunk.cover_blocks()[1]


def _string_names_asked(row: dict, chunk: Chunk) -> np.ndarray:
    return chunk.strings(_bits(row, "candidates", chunk))[2]


def _with(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = batch.select(["chunk", "ids", "sizes", "body"])
    return pa.RecordBatch.from_arrays([*kept.columns, *columns.values()], names=[*kept.schema.names, *columns])


def _marked(parts: int) -> Callable:
    """Mark the strings that hold a repeated block."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for row, chunk in _each_chunk([batch]):
                at, names = chunk.cover_blocks()
                distinct, inverse, count = np.unique(names, return_inverse=True, return_counts=True)
                repeated = (count > 1) | _answers(distinct, parts, row["answers"].as_py())
                candidates = chunk.candidates(at[repeated[inverse]])
                found.append(np.packbits(candidates).tobytes())
                counts.append(int(candidates.sum()))
            yield _with(batch, {"candidates": pa.array(found, pa.binary()), "strings": pa.array(counts, pa.int64())})

    return mark


def _settled(parts: int) -> Callable:
    """Mark the strings that go with their whole stretch, and leave as candidates those to be compared singly."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone, open_, counts = [], [], []
            for row, chunk in _each_chunk([batch]):
                asked = Stretches(chunk, _bits(row, "candidates", chunk))
                held, mixed = np.zeros(len(asked.blocks), dtype=bool), np.zeros(len(asked.blocks), dtype=bool)
                own = _part(asked.blocks, parts)
                for answer in row["answers"].as_py() or ():
                    a, b = np.searchsorted(own, [answer["part"], answer["part"] + 1])
                    bits = np.unpackbits(np.frombuffer(answer["bits"], dtype=np.uint8), count=2 * (b - a)).view(bool)
                    held[a:b], mixed[a:b] = bits[: b - a], bits[b - a :]
                rank = _ranks(row)[asked.text]
                earlier = (held[asked.run] | (rank > rank[asked.first][asked.run])) & ~asked.crowded
                single = ~earlier & (mixed[asked.run] | asked.crowded)
                gone.append(asked.strings(earlier, len(chunk.body)))
                open_.append(asked.strings(single, len(chunk.body)))
                counts.append(int(asked.size[asked.order][single].sum()))
            marks = {"gone": pa.array(gone, pa.binary()), "candidates": pa.array(open_, pa.binary())}
            yield _with(batch, marks | {"strings": pa.array(counts, pa.int64())})

    return settle


def _ranks(row: dict) -> np.ndarray:
    """The place of each text in the order of ids. Rows with one id are no earlier than each other."""
    keys = row["ids"].values.to_pylist()
    return np.cumsum([0, *(a != b for a, b in zip(keys[1:], keys, strict=False))])


def _cut(parts: int, with_text: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _each_chunk(batches):
            ids = row["ids"].values
            at, text, names = chunk.strings(_bits(row, "candidates", chunk))
            first = _first(names)
            run = np.cumsum(first) - 1
            earlier = _answers(names[first], parts, row["answers"].as_py())[run]
            rank = _ranks(row)[text]
            gone = np.r_[at[earlier | (rank > rank[first][run])], np.flatnonzero(_bits(row, "gone", chunk))]
            edges = np.zeros(len(chunk.body) + 1, dtype=np.int32)
            edges[gone] += 1
            edges[gone + LENGTH] -= 1
            removed = np.cumsum(edges[:-1]) > 0
            rows = []
            for begin, size in zip(chunk.begins.tolist(), chunk.sizes.tolist(), strict=True):
                own = removed[begin : begin + size]
                kept = chunk.body[begin : begin + size][~own].tobytes()
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                rows.append((size, int(own.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = [pa.array(c, pa.string() if i == 3 else pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))]
            names_out = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([ids, *columns][: 5 + with_text], names=names_out[: 5 + with_text])

    return cut


def _strings(chunks: DataFrame) -> int:
    return chunks.agg(F.sum("strings")).first()[0] or 0


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """For each row: ``key``, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and, unless switched
    off, kept (the remaining bytes, which may begin or end within a character).

    Strings are judged on the texts as given. A null text is empty; texts under 50 bytes stay whole. Rows
    with one key are one document: they don't remove each other's text. Rows without a key come before all
    others, as one document. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    chunks = staged(ordered.mapInArrow(_chunks, "chunk long, ids array<long>, sizes array<long>, body binary"))
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0

    texts = "chunk long, ids array<long>, sizes array<long>, body binary"
    parts = max(1, size * len(COVER) // PERIOD // PART_KEYS)
    asked = chunks.mapInArrow(_ask(_block_names, parts, range(parts)), QUESTIONS)
    replies = _replies(asked, _answer(either=True))
    marked = staged(_joined(chunks, replies).mapInArrow(_marked(parts), f"{texts}, candidates binary, strings long"))
    discard(chunks, replies)

    parts = 1 + _strings(marked) // STRETCH // PART_KEYS
    asked = marked.mapInArrow(_ask_stretches(parts), f"{QUESTIONS}, wholes binary")
    replies = _replies(asked, _answer_stretches)
    schema = f"{texts}, gone binary, candidates binary, strings long"
    settled = staged(_joined(marked, replies).mapInArrow(_settled(parts), schema))
    discard(marked, replies)

    left = _strings(settled)
    buckets = 1 + BUCKET_SHARE * left // max(1, size)
    step = 1 + left // PART_KEYS // buckets
    parts = buckets * step
    replies = None
    for first in range(0, parts, step):
        asked = settled.mapInArrow(_ask(_string_names_asked, parts, range(first, first + step)), QUESTIONS)
        bucket = _replies(asked, _answer(either=False))
        replies = bucket if replies is None else replies.unionAll(bucket)
    out = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    return _joined(settled, replies).mapInArrow(_cut(parts, with_text), out).withColumnRenamed("id", key)
