"""Byte-pair encoding and decoding with a given tokenizer file.

The encoder is exact yet never merges pairs. It takes the longest token that starts a word, goes on
with the longest that may follow, and backs up where no continuation holds. Two tokens may stand side
by side only if the merge rules would not have joined across their border, which a walk down both
tokens' merge histories decides. Longest tokens come from an Aho-Corasick automaton's trie.
Decoding joins slices of one byte string that holds all tokens, found through a table of offsets.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

# Pairs of tokens, and letters in stretches of text, that a process remembers; when full, the memory starts anew.
REMEMBERED = 300_000
REMEMBERED_LETTERS = 32 << 20
STRETCH_COST = 100  # letters that a remembered stretch counts for besides its own
SPACE_RUN = regex.compile(r" \s")
SPACE_BEFORE_WORD = regex.compile(r"(?= \S)")


def _printable_bytes() -> dict[str, int]:
    """The characters in which byte-level vocabularies spell bytes: printable Latin-1 characters stand
    for themselves, the other bytes, in order, for the characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """A byte-level BPE tokenizer read from a ``tokenizers`` JSON file, special tokens' strings in a
    text included. Supports lower-casing vocabularies with an end-of-word mark and plain byte-level
    ones; anything else in the file is refused."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        known = {None: None, "Sequence": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
        normalizer = spec["normalizer"] or {}
        kind = normalizer.get("type")
        if model["type"] != "BPE" or kind not in known or normalizer.get("normalizers") != known[kind]:
            raise ValueError(f"{path}: not a kind of tokenizer that is supported")
        self.lowers = kind is not None
        splits = spec["pre_tokenizer"].get("pretokenizers", [])
        pattern = splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_WORDS
        self.words = regex.compile(pattern)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._read_vocabulary(model)
        # A decoder turns the bytes back into text; without one, tokens are joined as they are spelled,
        # with a space between.
        self.spelled = spec["decoder"] is None
        self._offset_table(model["vocab"])
        self.memory: dict[str, bytes] = {}
        self.remembered = 0
        self.reach = max(map(len, self.text_of))

    def _read_vocabulary(self, model: dict) -> None:
        """Number the symbols: 0 to 255 for bytes, 256 on for bytes that end a word; tokens are strings
        of such characters."""
        byte_of = _printable_bytes()

        def symbols(token: str) -> str:
            ends = bool(self.suffix) and token.endswith(self.suffix)
            body = token[: len(token) - len(self.suffix)] if ends else token
            coded = [byte_of[c] for c in body]
            if ends:
                coded[-1] += 256
            return "".join(map(chr, coded))

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        vocabulary = model["vocab"]
        # Ranks follow the merges, single symbols first.
        singles = [t for t in vocabulary if len(symbols(t)) == 1]
        self.id_of_rank = [vocabulary[t] for t in singles]
        rank = {t: i for i, t in enumerate(singles)}
        self.halves = [(i, i) for i in range(len(singles))]
        self.joined: dict[tuple[int, int], int] = {}
        for left, right in merges:
            token = left + right if not self.suffix or not left.endswith(self.suffix) else None
            if token is None or token in rank:
                raise ValueError("a merge rule makes no new token")
            pair = rank[left], rank[right]
            self.joined[pair] = rank[token] = len(self.halves)
            self.halves.append(pair)
            self.id_of_rank.append(vocabulary[token])
        self.text_of = [""] * len(rank)
        self.trie = ahocorasick.Automaton()
        coded = {symbols(t): r for t, r in rank.items()}
        for text, r in coded.items():
            self.text_of[r] = text
            self.trie.add_word(text, r)
        self.trie.make_automaton()
        self.pairs: dict[int, bool] = {}
        # The next shorter token that starts a token.
        self.shorter = [next((coded[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in coded), -1) for t in self.text_of]

    def _offset_table(self, vocabulary: dict[str, int]) -> None:
        byte_of = _printable_bytes()
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in vocabulary.items():
            pieces[i] = token.encode() if self.spelled else bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        if self.spelled:
            pieces = [p + b" " for p in pieces]
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.table = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging would leave this border alone: undo the later of the two tokens' merges, again
        and again, and see whether a rule that came before it joins what then meets."""
        limit = len(self.halves)
        while True:
            made = self.joined.get((left, right))
            if made is not None and made < limit:
                return False
            if left > right:
                limit, left = left, self.halves[left][1]
                if left == limit:
                    limit = right + 1
                    right, before = self.halves[right][0], right
                    if right == before:
                        return True
            else:
                limit = right + 1
                right, before = self.halves[right][0], right
                if right == before:
                    limit, left = left, self.halves[left][1]
                    if left == limit:
                        return True

    def _longest(self, text: str, at: int) -> int:
        """The longest token that starts at ``at``; -1 at the end."""
        if at == len(text):
            return -1
        n = self.trie.longest_prefix(text[at : at + self.reach])
        while n and text[at : at + n] not in self.trie:
            n -= 1
        return self.trie.get(text[at : at + n])

    def _fits(self, left: int, right: int) -> bool:
        """``may_follow`` from the table of pairs met so far."""
        pair = left * len(self.halves) + right
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            fits = self.pairs[pair] = self.may_follow(left, right)
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, which the merge rules never cross."""
        coded = word.encode("utf-8")
        text = coded.decode("latin-1")
        if self.suffix:
            text = text[:-1] + chr(coded[-1] + 256)
        longest = [token for _, token in self.trie.iter_long(text)]
        for i in range(1, len(longest)):
            if not self._fits(longest[i - 1], longest[i]):
                longest = self._search(text, longest[:i], longest[i])
                break
        return [self.id_of_rank[t] for t in longest]

    def _search(self, text: str, tokens: list[int], token: int) -> list[int]:
        """Tokens of a word whose longest tokens fit together up to ``tokens``, but not with ``token``."""
        dead = bytearray(len(text) + 1)
        at = sum(len(self.text_of[t]) for t in tokens)
        while token >= 0:
            while True:
                end = at + len(self.text_of[token])
                if not dead[end] and (not tokens or self._fits(tokens[-1], token)):
                    tokens.append(token)
                    at, token = end, self._longest(text, end)
                    break
                token = self.shorter[token]
                if token < 0:
                    dead[at] = 1
                    token = tokens.pop()
                    at -= len(self.text_of[token])
        return tokens

    def _recall(self, stretch: str) -> bytes:
        """Ids of a stretch of text that no word reaches out of."""
        ids = self.memory.get(stretch)
        if ids is None:
            if self.remembered >= REMEMBERED_LETTERS:
                self.memory.clear()
                self.remembered = 0
            self.remembered += STRETCH_COST + 4 * len(stretch)
            found = array("I")
            for word in self.words.findall(stretch):
                found.extend(self.encode_word(word))
            ids = self.memory[stretch] = found.tobytes()
        return ids

    def _stretches(self, text: str) -> list[str]:
        """Cut a text at spaces where words end in any case."""
        if self.lowers:
            text = unicodedata.normalize("NFC", text)
            # Letter by letter, a final sigma is like any other.
            text = "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()
            return text.replace("\n", " ").split(" ")
        if SPACE_RUN.search(text):
            return SPACE_BEFORE_WORD.split(text)
        first, *others = text.split(" ")
        return [first, *(" " + s for s in others)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        parts = self.parts.split(text) if any(s in text for s in self.special) else [text]
        coded: list[bytes] = []
        for part in parts:
            if part in self.special:
                coded.append(array("I", [self.special[part]]).tobytes())
                continue
            stretches = self._stretches(part)
            get, recall = self.memory.get, self._recall
            coded += [get(s) or recall(s) for s in stretches]
        return np.frombuffer(b"".join(coded), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return ""
        where = np.repeat(self.begins[ids] - (ends - sizes), sizes) + np.arange(ends[-1])
        text = self.table[where].tobytes().decode("utf-8", "replace")
        return text[:-1] if self.spelled else text


# Words of plain byte-level vocabularies: contractions, runs of letters, digits or signs with the space
# before them, and white space.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and process."""
    return Tokenizer(path)


def encoded(text: Column | str, path: str) -> Column:
    """Ids of each whole text as little-endian 32-bit numbers; a null text is empty."""

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        model = tokenizer(path)
        return pa.array([model.encode(t.as_py() or "").tobytes() for t in texts], pa.binary())

    return encode.asNondeterministic()(text)


def decoded(ids: Column | str, path: str) -> Column:
    """The text of ids as ``encoded`` returns them, special tokens included."""

    @F.arrow_udf(StringType())
    def decode(batch: pa.Array) -> pa.Array:
        model = tokenizer(path)
        return pa.array([model.decode(np.frombuffer(i.as_buffer(), dtype="<u4")) for i in batch], pa.string())

    return decode.asNondeterministic()(ids)


def encoded_and_decoded(text: Column | str, path: str) -> Column:
    """``ids`` as ``encoded`` returns them and the ``text`` that they decode to, as one struct. One Python
    process does both, so a task holds the vocabulary and its batch of texts once."""

    @F.arrow_udf(StructType().add("ids", BinaryType()).add("text", StringType()))
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        model = tokenizer(path)
        coded, plain = [], []
        for t in texts:
            ids = model.encode(t.as_py() or "")
            coded.append(ids.tobytes())
            plain.append(model.decode(ids))
        return pa.StructArray.from_arrays([pa.array(coded, pa.binary()), pa.array(plain, pa.string())], ["ids", "text"])

    return encode_and_decode.asNondeterministic()(text)


@cache
def library_encoding(path: str) -> tiktoken.Encoding:
    """The tiktoken library's encoder for a plain byte-level tokenizer file: the same ids, faster, where
    no decoding or lower-casing is asked for."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["normalizer"] or spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path}: not a plain byte-level tokenizer")
    byte_of = _printable_bytes()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
