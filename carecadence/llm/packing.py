"""Packing of tokenised texts into training sequences of a fixed length.

Each text is cut into full sequences and a remainder. The remainders of a group of texts are then dealt
over as few sequences as can hold them by multiway differencing (Karmarkar and Karp): partial
packings are merged, the two most uneven ones first, the fullest sequences of one with the emptiest
of the other, so that all end up almost equally full. Where the fullest would overflow, the group
gets one sequence more.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carecadence.llm.bpe import library_encoding
from carecadence.llm.tables import staged, text_slices

SEQUENCE = 2048
END_OF_TEXT = 1
# A longer remainder is cut in three: smaller items fill sequences more evenly.
PIECE = 1024
# Remainders are dealt in groups of about this many tokens: enough sequences for little padding.
GROUP_TOKENS = 1 << 19
MOST_TASKS = 10_000  # that deal groups


def balanced(sizes: list[int], parts: int) -> list[list[int]]:
    """Deal items over ``parts`` parts of almost equal total by largest differencing. Returns the item
    numbers of each part; equal differences are merged in item order.

    A partial packing lists its non-empty parts only, fullest first, as (total, items).
    """
    if parts == 1:
        return [list(range(len(sizes)))]
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        # Fullest parts of one packing meet emptiest of the other. Empty ones come first; only where too few
        # are empty do filled parts meet.
        shared = max(0, len(one) + len(other) - parts)
        alone, free = len(one) - shared, len(other) - shared
        met = [(a + b, x + y) for (a, x), (b, y) in zip(one[alone:], reversed(other[free:]), strict=True)]
        merged = sorted(one[:alone] + met + other[:free], key=lambda part: -part[0])
        least = merged[-1][0] if len(merged) == parts else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    return [items for _, items in heap[0][2]] if heap else []


def deal(sizes: list[int], capacity: int = SEQUENCE) -> list[list[int]]:
    """The fewest near-equal parts, none above ``capacity``."""
    parts = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balanced(sizes, parts)
        if all(sum(sizes[i] for i in part) <= capacity for part in dealt):
            return dealt
        parts += 1


def _ids(text: str, path: str) -> np.ndarray:
    """Ids of a text. The faster encoder gives up on very long runs of white space; the tokenizers library takes
    those texts and gives the same ids."""
    try:
        return library_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_exact_encoder(path).encode(text, add_special_tokens=False).ids)


@cache
def _exact_encoder(path: str) -> Tokenizer:
    encoder = Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def _pieces(path: str, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column(0), 0
            for texts in text_slices(batch.column(1)):
                rows: list[tuple] = []
                for i, text in enumerate(texts.to_pylist(), at):
                    ids = np.append(_ids(text or "", path), END_OF_TEXT).astype("<u4")
                    full = len(ids) // SEQUENCE * SEQUENCE
                    rest = len(ids) - full
                    thirds = [full, full + rest // 3, full + 2 * rest // 3] if rest > PIECE else [full] if rest else []
                    cuts = [*range(0, full, SEQUENCE), *thirds, len(ids)]
                    for start, end in pairwise(cuts):
                        piece = ids[start:end].tobytes()
                        rows.append((i, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if with_ids else None))
                at += len(texts)
                row, start, length, crc, total, held = zip(*rows, strict=True)
                columns = [keys.take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns, names = [*columns, pa.array(held, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def _deal_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("piece").reset_index(drop=True)
    sequence = np.zeros(len(group), dtype=np.int64)
    offset = np.zeros(len(group), dtype=np.int64)
    pieces, lengths = group["piece"].to_numpy(), group["length"].to_numpy()
    for part in deal(lengths.tolist()):
        items = np.sort(np.array(part))
        sequence[items] = pieces[items[0]]
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return pd.DataFrame({"piece": pieces, "sequence_id": sequence, "offset": offset})


def packed(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Pieces of all texts and their places in sequences of at most 2048 tokens: doc_id, start (tokens of
    the text before the piece), length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence,
    without gaps) and, unless switched off, ids (little-endian 32-bit).

    Each text ends with token 1; a null or empty text is that token alone. Every row is a text of its
    own, also with a repeated or null id. An empty table gives no pieces. Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + (", ids binary" if with_ids else "")
    cut = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    # Stored, so that the number of a piece never changes.
    pieces = staged(
        cut.mapInArrow(_pieces(tokenizer_path, with_ids), schema).withColumn("piece", F.monotonically_increasing_id())
    )
    short = pieces.filter(F.col("length") < SEQUENCE).select("piece", "length")
    tokens = short.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / GROUP_TOKENS))
    grouped = short.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    # A stated number of partitions: groups are small but take long, and would else be put into one task.
    grouped = grouped.repartition(min(groups, MOST_TASKS), "group")
    dealt = grouped.groupBy("group").applyInPandas(_deal_group, "piece long, sequence_id long, offset long")
    full = pieces.filter(F.col("length") == SEQUENCE)
    columns = [c for c in pieces.columns if c not in ("piece", "ids")]
    tail = ["ids"] if with_ids else []
    return full.select(*columns, F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *tail).unionAll(
        pieces.filter(F.col("length") < SEQUENCE).join(dealt, "piece").select(*columns, "sequence_id", "offset", *tail)
    )
