"""Toxicity of texts by compression distance.

Text compresses better the more of it a compressor has seen. Two zstandard dictionaries are trained, one on
toxic and one on ordinary text, and each window of a text (a word with the spaces around it) is compressed with
both. Where the toxic dictionary saves enough, the window is a hit; the number of hits gives the
probability that the text is toxic. How much is enough, and what a number of hits means, is calibrated on
labelled texts that the dictionaries did not see.

A dictionary holds the words that most texts of its kind hold, those a matching text needs most at
its near end. Insults are found in other forms too, since any long enough part of a word can match. Characters are
compressed as two bytes each, so that a match saves clearly more than it costs to write.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SAMPLE = 4000  # labelled texts of each kind that are expected to be learned from, at most
WIDESPREAD = 0.02  # share of toxic texts that hold a word of the toxic dictionary
MORE_OFTEN = 3  # times as often as ordinary ones
WORDS = 150_000  # of ordinary text; its dictionary is cut at CHARACTERS
CHARACTERS = 1_000_000
SAVINGS = np.arange(0.2, 0.6, 0.05)  # tried as the least saving of a hit, as a share of the compressed window
HITS = 8  # more hits count as this many
REMEMBERED = 4 << 20  # characters of windows whose savings a process keeps; when full, the memory starts anew

WINDOW = re.compile(r"[^\W\d_]{1,32}")


def windows(text: str | None) -> list[str]:
    """Words in lower case; longer ones are cut every 32 letters."""
    return WINDOW.findall((text or "").lower())


def _dictionary(words: list[str]) -> str:
    """As many of the ``words``, most widespread first, as fit; the first ones end up nearest to the text."""
    whole = " ".join(words)[:CHARACTERS].split(" ")
    return f" {' '.join(reversed(whole))} "


def _compressor(dictionary: str) -> zstandard.ZstdCompressor:
    found = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2, window_log=22, hash_log=18, chain_log=18, search_log=8, min_match=6, target_length=64,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary.encode("utf-16-le"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=found)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=found)


class Distance:
    """Savings of windows under the toxic dictionary against the ordinary one."""

    def __init__(self, toxic: str, ordinary: str):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.memory: dict[str, float] = {}
        self.held = 0

    def saving(self, word: str) -> float:
        """How much shorter the window is with the toxic dictionary, as a share of its length with the ordinary
        one; 0 if that is under the least saving of a hit."""
        saving = self.memory.get(word)
        if saving is None:
            if self.held > REMEMBERED:
                self.memory.clear()
                self.held = 0
            window = f" {word} ".encode("utf-16-le")
            short = len(self.toxic.compress(window))
            saving = 0.0
            # No dictionary makes a window longer than it is uncompressed, so most need only one compression.
            if short <= (1 - SAVINGS[0]) * (len(window) + 4):
                saving = 1 - short / len(self.ordinary.compress(window))
            self.memory[word] = saving
            self.held += len(word) + 50
        return saving

    def savings(self, text: str | None) -> np.ndarray:
        found = [self.saving(word) for word in windows(text)]
        return np.array(found)


@dataclass
class Model:
    """Dictionaries, the least saving of a hit and, for each number of hits, the probability of a toxic text."""

    toxic: str
    ordinary: str
    least: float
    probabilities: list[float]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary texts of each half a word occurs, counted per batch. An empty word counts
    the texts."""
    for batch in batches:
        found: Counter[tuple] = Counter()
        for text, toxic, half in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            found.update((word, toxic, half) for word in {"", *windows(text)})
        word, toxic, half = zip(*found, strict=True) if found else ((), (), ())
        columns = [pa.array(word, pa.string()), pa.array(toxic, pa.int32()), pa.array(half, pa.int32()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "half", "texts"])


def _dictionaries(counts: dict[str, tuple[int, int]]) -> tuple[str, str]:
    """The toxic and the ordinary dictionary from the number of toxic and of ordinary texts that hold each word."""
    toxic_texts, ordinary_texts = counts[""]
    least = max(3, WIDESPREAD * toxic_texts)
    marked, plain = [], []
    for word, (toxic, ordinary) in counts.items():
        if word and toxic >= least and toxic / toxic_texts > MORE_OFTEN * (ordinary + 1) / (ordinary_texts + 1):
            marked.append((-toxic, word))
        elif word and ordinary:
            plain.append((-ordinary, word))
    return _dictionary([word for _, word in sorted(marked)]), _dictionary([word for _, word in sorted(plain)])


def _hits(distances: Callable[[], list[Distance]]) -> Callable:
    """For each text of a half, its hits at every saving under the dictionaries of the other half, counted per
    batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other = distances()
        for batch in batches:
            found: Counter[tuple] = Counter()
            for text, toxic, half in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                savings = other[1 - half].savings(text)
                found.update((i, min(HITS, int((savings >= least).sum())), toxic) for i, least in enumerate(SAVINGS))
            level, hits, toxic = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(x, pa.int32()) for x in (level, hits, toxic)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.int64())], names=["level", "hits", "toxic", "texts"])

    return count


def _calibrated(rows: list[tuple[int, int, int, int]]) -> tuple[float, list[float]]:
    """The saving at which hits tell toxic texts best, and the share of toxic texts for each number of hits. More
    hits never mean a lower share."""
    table = np.zeros((len(SAVINGS), HITS + 1, 2))
    for level, hits, toxic, texts in rows:
        table[level, hits, toxic] = texts
    best, found = np.inf, (float(SAVINGS[-1]), [0.0] * (HITS + 1))
    for least, counts in zip(SAVINGS, table, strict=True):
        # Neighbouring numbers of hits are pooled as long as the higher one has the lower share.
        pools: list[list] = []
        for i, (ordinary, toxic) in enumerate(counts):
            pools.append([toxic + 0.01, ordinary + toxic + 0.02 + 0.01 * (not i), 1])
            while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
                higher = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], higher, strict=True)]
        shares = np.repeat([toxic / texts for toxic, texts, _ in pools], [size for *_, size in pools])
        surprise = -(counts[:, 1] * np.log(shares) + counts[:, 0] * np.log(1 - shares)).sum()
        if surprise < best:
            best, found = surprise, (float(least), shares.tolist())
    return found


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model | None:
    """Learn from the texts that ``labels`` calls toxic (1) or not (0) by their key; other labels are ignored, and so
    are keys without a text. None if a kind is missing.

    Where more than ``SAMPLE`` keys of a kind are labelled, those with the lowest hashes, about that many, are
    learned from. Each of two halves is calibrated with the dictionaries of the other; the final ones come
    from both.
    """
    known = labels.filter(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(toxic).cast("int").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return None
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    share = F.when(F.col("toxic") == 1, SAMPLE / sizes[1]).otherwise(SAMPLE / sizes[0])
    chosen = known.filter(drawn < share * (1 << 30)).select(F.col(key).alias("key"), "toxic", (drawn % 2).cast("int").alias("half"))
    # Two kinds of about SAMPLE keys at most, so they go to every task and no text moves.
    sample = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key")
    sample = sample.select("text", "toxic", "half")

    counted = sample.mapInArrow(_word_counts, "word string, toxic int, half int, texts long").groupBy("word")
    of = {f"t{half}{kind}": F.sum(F.when((F.col("half") == half) & (F.col("toxic") == kind), F.col("texts")).otherwise(0)) for half in (0, 1) for kind in (1, 0)}
    counted = counted.agg(*(total.alias(name) for name, total in of.items()), F.sum("texts").alias("texts"))
    words = counted.orderBy(F.desc("texts"), "word").limit(WORDS).drop("texts").collect()
    halves = [_dictionaries({row[0]: (row[1 + 2 * half], row[2 + 2 * half]) for row in words}) for half in (0, 1)]
    final = _dictionaries({row[0]: (row[1] + row[3], row[2] + row[4]) for row in words})

    hits = sample.mapInArrow(_hits(lambda: [Distance(*pair) for pair in halves]), "level int, hits int, toxic int, texts long")
    return Model(*final, *_calibrated(hits.groupBy("level", "hits", "toxic").agg(F.sum("texts")).collect()))


def probability(model: Model | None, text: Column | str = "text") -> Column:
    """Probability that each whole text is toxic. A null text is empty; one without words has no hits. Without a
    model it is 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf(DoubleType())
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distance = Distance(model.toxic, model.ordinary)
        for batch in texts:
            found = [min(HITS, int((distance.savings(text.as_py()) >= model.least).sum())) for text in batch]
            yield pa.array([model.probabilities[hits] for hits in found], pa.float64())

    return judge.asNondeterministic()(text)
