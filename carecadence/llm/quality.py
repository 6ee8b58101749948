"""Quality filter by weak supervision.

Simple rules look at each text and vote "good", "bad" or abstain. Nobody labels texts: an
expectation-maximisation run over the votes of the whole corpus learns how each rule votes on good
and on bad texts, and a text's posterior probability of being good decides, instead of a demand that
every rule pass.

The learning needs only how often each combination of votes occurs, at most 3 ** len(RULES) counts,
whatever the number of texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carecadence.llm.tables import staged

SPACES = " \t\n\v\f\r"  # what parts words, and what bytes.split() parts them at
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STATS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct", "n_letters", "n_upper",
]

# Belief that a text is good before any rule has voted, and that a vote is right before any vote is
# counted.
GOOD_SHARE = 0.6
ACCURACY = 0.9
PRIOR = math.log(GOOD_SHARE / (1 - GOOD_SHARE))

GOOD, BAD, ABSTAIN = 1, -1, 0


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words lying in a window of ``window`` words (a power of two) that occurs twice or more.
    ``ids`` numbers the words, equal words alike. Windows are compared exactly, by numbering ever
    longer windows."""
    if len(ids) <= window:
        return 0
    span = 1
    while span < window:
        top = int(ids.max()) + 1
        if top > 3_000_000_000:  # its square would not fit 63 bits
            ranked = np.sort(ids)
            if (ranked[1:] != ranked[:-1]).all():
                return 0  # no shorter window repeats, so no longer one does
            ids = np.unique(ids, return_inverse=True)[1]
            top = int(ids.max()) + 1
        ids = ids[:-span] * top + ids[span:]
        span *= 2
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(ids) + window, dtype=np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The figures named in ``STATS`` for one whole text; a null text has no words."""
    if not text:
        return (0,) * len(STATS)
    encoded = text.encode("utf-8", "replace")
    words = encoded.split()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    seen = np.bincount(np.frombuffer(encoded, dtype=np.uint8), minlength=256)
    upper = int(seen[ord("A") : ord("Z") + 1].sum())
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        len(lines),
        len(numbers),
        # Beyond ASCII, the first bytes of characters, from the block of accented letters on.
        upper + int(seen[ord("a") : ord("z") + 1].sum() + seen[0xC3:].sum()),
        upper,
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATS]))
def _stats(texts: pa.Array) -> pa.Array:
    figures = np.array([text_stats(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(STATS))
    return pa.StructArray.from_arrays([pa.array(column) for column in figures.T], names=STATS)


def _vote(bad: Column, good: Column | bool = False) -> Column:
    return F.when(bad, BAD).when(F.lit(good), GOOD).otherwise(ABSTAIN)


def rules(s: Column) -> dict[str, Column]:
    """Votes of each rule on the figures in struct ``s``. Most rules know one kind of junk and
    abstain where they don't find it: its absence says little."""
    words, chars, lines = (F.greatest(s[c], F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    length = s["word_chars"] / words
    prose = (s["n_words"] >= 5 * MIN_WORDS) & (s["n_letters"] > 0.9 * chars) & (s["n_symbols"] <= 0.02 * words)
    return {
        "symbols": _vote(s["n_symbols"] > 0.2 * words),
        "shouting": _vote(s["n_upper"] > 0.5 * s["n_letters"]),
        "same_lines": _vote((s["n_dup_lines"] > 2) & (s["n_dup_lines"] > 0.3 * lines)),
        "repeats": _vote(100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * words),
        "vocabulary": _vote(s["n_distinct"] < 2 * F.sqrt(words)),
        "word_length": _vote((length < 2) | (length > 15)),
        "prose": _vote(s["n_letters"] < 0.6 * chars, prose),
        "too_short": _vote(s["n_words"] < MIN_WORDS),
    }


def learn(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weight of each rule's votes: the log-odds that a vote is right.

    votes: distinct vote combinations, one per row; counts: texts with each. Each round weighs the
    votes by the accuracies so far, which gives every combination a probability of being good, and
    then counts how often each rule agrees with it. Half of an accuracy is the belief ``ACCURACY``:
    where only one rule votes, the votes themselves can't tell how good it is.
    """
    accuracy = np.full(votes.shape[1], ACCURACY)
    voted = np.maximum(counts @ (votes != ABSTAIN), 1)
    for _ in range(rounds):
        total = PRIOR + votes @ np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-total))
        agreed = np.where(votes == GOOD, good[:, None], 1 - good[:, None]) * (votes != ABSTAIN)
        accuracy = np.clip((counts @ agreed / voted + ACCURACY) / 2, 0.55, 0.99)
    return np.log(accuracy / (1 - accuracy))


def with_quality(docs: DataFrame, text: str = "text", into: str = "quality", keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``into``: the figures of ``text_stats``, ``base_failed`` (too
    few words, or too many in repeated windows), ``posterior`` (probability of being good) and
    ``kept``.

    Every row counts, repeated rows as often as they occur. A null or empty text has no words and
    fails. A column already named ``into`` is replaced; all others pass
    through, the text only with ``keep_text``. An empty table gives
    an empty table. The texts are read once: rows and figures are stored before the votes are
    counted.
    """
    measured = docs.withColumn(into, _stats.asNondeterministic()(text))
    held = staged(measured if keep_text else measured.drop(text))
    s = F.col(into)
    votes = rules(s)
    counted = held.select(*(v.alias(f"v{i}") for i, v in enumerate(votes.values())))
    rows = counted.groupBy(*counted.columns).count().collect()
    table = np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, len(votes) + 1)
    total = F.lit(PRIOR)
    for weight, vote in zip(learn(table[:, :-1], table[:, -1]), votes.values(), strict=True):
        total += float(weight) * vote
    posterior = 1 / (1 + F.exp(-total))
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    return held.withColumn(
        into,
        s.withField("base_failed", failed)
        .withField("posterior", posterior)
        .withField("kept", ~failed & (posterior >= 0.5)),
    )
