"""Language identification of whole, possibly mixed-language texts.

Each word is scored per language by its letter triples, learned from labelled texts. Only languages
written in the word's script compete. A Viterbi pass then labels the words of a text so that the
scores and a penalty for each change of language balance: a stray foreign-looking word stays in its
surroundings, a foreign passage becomes a span of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from carecadence.llm.tables import SLICE_BYTES, text_slices

# Labelled texts learned from, per language; more than this many are thinned by a hash of their id.
TEXTS_PER_LANGUAGE = 2000
UNKNOWN = "und"
SWITCH_PENALTY = 12.0  # in units of log probability
OUTSIDE_SCRIPT = -30.0
CELLS = 1 << 16

# First code points of the blocks of each script (Unicode block ranges); letters elsewhere are "other".
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}

_tables: list[np.ndarray] = []


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and its script; built once per process."""
    if not _tables:
        letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
        script = np.full(0x110000, len(SCRIPTS), dtype=np.int8)
        for i, blocks in enumerate(SCRIPTS.values()):
            for first, last in blocks:
                script[first : last + 1] = i
        _tables.extend((letter, script))
    return _tables[0], _tables[1]


def _lower(text: str) -> str:
    """Lower case with as many characters as ``text``."""
    lowered = text.lower()
    if len(lowered) == len(text):
        return lowered
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


@dataclass
class Words:
    """The words (runs of letters) of several texts, in order."""

    text: np.ndarray  # index of each word's text
    start: np.ndarray  # in characters, within its text
    length: np.ndarray
    script: np.ndarray
    first: np.ndarray  # of each word, among all letters
    cells: np.ndarray  # of each letter: a number for it and its neighbours, modulo CELLS


def words_of(texts: list[str]) -> Words:
    letter, script = _letters()
    joined = " ".join(map(_lower, texts)) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    begins = np.cumsum(sizes) - sizes
    is_letter = letter[codes]
    at = np.flatnonzero(is_letter)
    padded = np.zeros(len(codes) + 2, dtype=np.uint32)
    padded[1:-1] = np.where(is_letter, codes, 0)
    mixed = (
        padded[at] * np.uint32(0x9E3779B1)
        ^ padded[at + 1] * np.uint32(0x85EBCA6B)
        ^ padded[at + 2] * np.uint32(0xC2B2AE35)
    )
    first = np.flatnonzero(padded[at] == 0)
    starts = at[first]
    text = np.searchsorted(begins, starts, side="right") - 1
    return Words(
        text=text,
        start=starts - begins[text],
        length=np.diff(np.append(first, len(at))),
        script=script[codes[starts]],
        first=first,
        cells=(mixed >> np.uint32(16)).astype(np.int64),
    )


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # languages x CELLS: log probabilities of letter triples
    fits: np.ndarray  # languages x scripts: 0, or OUTSIDE_SCRIPT

    def spans(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of ``texts`` and the language number of each."""
        words = words_of(texts)
        if not len(words.text):
            return words, np.zeros(0, dtype=np.int64)
        scores = np.stack([np.add.reduceat(own[words.cells], words.first) for own in self.scores])
        return words, _viterbi(scores + self.fits[:, words.script], words.text)


def _viterbi(scores: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Best language of each word, given a row of scores per language. All texts advance together, a
    word at a time, so the t-th words of all texts are kept side by side, those of the longest texts
    first."""
    _, first, count = np.unique(text, return_index=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    going = np.searchsorted(-count, -np.arange(1, int(count[0]) + 1), side="right")  # with a t-th word
    ends = np.cumsum(going)
    step = np.repeat(np.arange(len(going)), going)
    words = first[np.arange(len(step)) - (ends - going)[step]] + step
    best = scores[:, words]  # of all labellings up to a word that end in each language
    jump = np.empty(len(words), dtype=best.dtype)  # what a change of language after it leaves
    for a, n, b in zip((ends - going)[:-1], going[1:], ends[:-1], strict=True):
        so_far = best[:, a : a + n]
        np.subtract(so_far.max(axis=0), SWITCH_PENALTY, out=jump[a : a + n])
        best[:, b : b + n] += np.maximum(so_far, jump[a : a + n])
    label = np.empty(len(words), dtype=np.int64)
    current = np.zeros(0, dtype=np.int64)
    for a, b in zip((ends - going)[::-1], ends[::-1], strict=True):
        n = len(current)
        leaves = np.flatnonzero(best[current, np.arange(a, a + n)] < jump[a : a + n])
        if len(leaves):
            current[leaves] = best[:, a + leaves].argmax(axis=0)
        if b - a > n:
            current = np.append(current, best[:, a + n : b].argmax(axis=0))
        label[a:b] = current
    in_order = np.empty_like(label)
    in_order[words] = label
    return in_order


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Model:
    """Learn from the rows whose text and language are not null, whole texts each."""
    labelled = docs.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key, text).alias("draw")
    ).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, CELLS)), np.zeros((0, len(SCRIPTS) + 1)))
    numbers = {name: i for i, name in enumerate(languages)}
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, TEXTS_PER_LANGUAGE / sizes[name]))))
    drawn = labelled.filter(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * shares[F.col("lang")])

    def count(batches):
        cells = np.zeros((len(languages), CELLS + len(SCRIPTS) + 1), dtype=np.int64)
        for batch in batches:
            names = batch.column("lang").to_pylist()
            at = 0
            for piece in text_slices(batch.column("text")):
                words = words_of(piece.to_pylist())
                own = np.array([numbers[x] for x in names[at : at + len(piece)]])[words.text]
                at += len(piece)
                for i in np.unique(own):
                    mine = own == i
                    cells[i, :CELLS] += np.bincount(words.cells[np.repeat(mine, words.length)], minlength=CELLS)
                    cells[i, CELLS:] += np.bincount(words.script[mine], minlength=len(SCRIPTS) + 1)
        i, cell = np.nonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(cell), pa.array(cells[i, cell])], names=["lang", "cell", "n"])

    counted = drawn.select("text", "lang").mapInArrow(count, "lang long, cell long, n long")
    total = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros((CELLS + len(SCRIPTS) + 1, len(languages)))
    cells[total["cell"], total["lang"]] = total["n"]
    seen, scripts = cells[:CELLS] + 0.5, cells[CELLS:]
    usual = scripts >= 0.05 * scripts.sum(axis=0)
    fits = np.where(usual | ~usual.any(axis=1, keepdims=True), 0.0, OUTSIDE_SCRIPT)
    scores = np.log(seen / seen.sum(axis=0))
    return Model(languages, scores.T.astype(np.float32, order="C"), fits.T.astype(np.float32, order="C"))


RESULT = StructType(
    [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField(
            "spans",
            ArrayType(
                StructType([StructField("lang", StringType()), StructField("start", LongType()), StructField("end", LongType())])
            ),
        ),
    ]
)
_ARROW_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def predictor(model: Model, text: Column | str = "text") -> Column:
    """A struct column: ``lang_pred``, the language of most letters; ``score``, its share of the
    letters; ``spans``, the stretches of one language (characters from ``start`` up to ``end``).

    A text that is null or has no letter, and every text where no language was learned, is ``und``
    with score 0 and no spans. Of equal shares the language first in the alphabet counts.
    """

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        names, shares, spans = [], [], []
        limit = SLICE_BYTES // (1 + len(model.languages) // 8)
        for piece in text_slices(texts, limit):
            n = len(piece)
            if not model.languages:
                names, shares, spans = names + [UNKNOWN] * n, shares + [0.0] * n, spans + [[] for _ in range(n)]
                continue
            words, label = model.spans([t or "" for t in piece.to_pylist()])
            letters = np.zeros((n, len(model.languages)))
            np.add.at(letters, (words.text, label), words.length)
            total = letters.sum(axis=1)
            top = letters.argmax(axis=1)
            names += [model.languages[i] if t else UNKNOWN for i, t in zip(top, total, strict=True)]
            shares += (letters.max(axis=1) / np.maximum(total, 1)).tolist()
            own: list[list[dict]] = [[] for _ in range(n)]
            if len(label):
                opens = np.flatnonzero(np.r_[True, (np.diff(words.text) != 0) | (np.diff(label) != 0)])
                closes = np.r_[opens[1:], len(label)] - 1
                for a, b in zip(opens.tolist(), closes.tolist(), strict=True):
                    own[words.text[a]].append(
                        {"lang": model.languages[label[a]], "start": words.start[a], "end": words.start[b] + words.length[b]}
                    )
            spans += own
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, _ARROW_SPANS)],
            names=["lang_pred", "score", "spans"],
        )

    return predict.asNondeterministic()(text)


def held_out(key: Column | str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, is never learned from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))
