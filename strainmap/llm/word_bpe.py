"""Byte-pair encoding with word ends, and decoding, over whole texts.

A tokenizer file in the ``tokenizers`` JSON format gives vocabulary and merges.
Short words are encoded together: one row per word holds its parts and, beside
them, the merge rank of every adjacent pair.  Each step finds the smallest rank
of every row, deletes the boundary there and refreshes the two ranks next to
it.  Words above :data:`SHORT` bytes keep their pairs in a heap instead, so that
a text without any space stays affordable.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from strainmap.llm.text_columns import batch_column, in_groups

#: Longest word, in bytes, that is encoded in the rank matrix.
SHORT = 48
#: Encoded words a task remembers before it starts afresh.
REMEMBERED = 400_000
NO_RANK = np.int32(2**31 - 1)
#: From this character on, Unicode versions differ on letters and composition, and the tokenizers library decides.
UNSETTLED = "\u0250"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file's content.

    Texts are composed (NFC), lower-cased and cut at white space; the file's split
    pattern cuts the rest.  Strings of special tokens in a text become their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.numbers = [str(i) for i in range(size)]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.plain_split = regex.compile(pattern).findall
        self.full_split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.unsettled = re.compile(f"[{UNSETTLED}-\U0010ffff]").search
        self.normalise = Sequence([NFC(), Lowercase()]).normalize_str
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts, :data:`NO_RANK` for pairs that never merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def pieces(self, text: str) -> list[str]:
        """White-space separated pieces of a normalised text; special tokens stand apart, after a space."""
        if self.specials and self.specials.search(text):
            return [p for part in self.specials.split(text)
                    for p in ([" " + part] if part in self.special else self.pieces_of(part))]
        return self.pieces_of(text)

    def pieces_of(self, text: str) -> list[str]:
        if self.unsettled(text):
            text = self.normalise(text)
        else:
            text = unicodedata.normalize("NFC", text).lower()
        if regex.search("[\x1c-\x1f]", text):  # white space to str.split(), but not to Unicode
            return regex.split(r"\s+", text)
        return text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cut = [self.pieces(text) for text in texts]
        self.learn({p for pieces in cut for p in pieces})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in cut]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't known yet; a word is a piece that the split pattern leaves whole."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        words: set[str] = set()
        mixed: dict[str, list[str]] = {}
        for p in pieces.difference(self.known):
            if p[:1] == " ":
                self.known[p] = np.int32(self.special[p[1:]]).tobytes()
            elif not p.isascii() and self.unsettled(p):
                mixed[p] = [w for w, _ in self.full_split(p)]
            elif p.isalpha():
                words.add(p)
            else:
                mixed[p] = self.plain_split(p)
        words.update(w for found in mixed.values() for w in found)
        self.encode_words(sorted(words.difference(self.known), key=len))
        for p, found in mixed.items():
            self.known[p] = b"".join([self.known[w] for w in found])

    def encode_words(self, words: list[str]) -> None:
        """Encode words, which come in order of their length so that each matrix is narrow."""
        for start in range(0, len(words), 4096):
            short, raw = [], []
            for w in words[start:start + 4096]:
                if len(b := w.encode()) <= SHORT:
                    short.append(w)
                    raw.append(b)
                else:
                    self.known[w] = self.encode_long(b)
            if short:
                parts, lengths = self.merge_rows(raw)
                all_ids, step = parts.tobytes(), parts.shape[1] * 4
                ends = (np.arange(len(short)) * step + 4 * lengths).tolist()
                self.known.update(zip(short, [all_ids[k * step:e] for k, e in enumerate(ends)], strict=True))

    def merge_rows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Parts of each word after all merges, one row each, and how many there are."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        raw = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width)
        parts = self.inner[raw]
        rows = np.arange(len(words))
        parts[rows, lengths - 1] = self.last[raw[rows, lengths - 1]]
        ranks = np.full((len(words), width + 1), NO_RANK)  # ranks[:, j]: parts j - 1 and j; both edges never merge
        ranks[:, 1:width] = self.rank(parts[:, :-1], parts[:, 1:])
        ranks[np.arange(width + 1) >= lengths[:, None]] = NO_RANK
        done, left = np.zeros_like(parts), lengths.copy()
        spots = np.arange(width + 1)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            merging = best != NO_RANK
            if not merging.all():
                done[rows[~merging]] = parts[~merging]
                rows, parts, ranks, at, best = (x[merging] for x in (rows, parts, ranks, at, best))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            parts[here, at - 1] = self.made[best]
            # delete the boundary: what stands behind it moves one place to the left
            take = np.minimum(spots + (spots >= at[:, None]), width)
            ranks = np.take_along_axis(ranks, take, 1)
            parts = np.take_along_axis(parts, np.minimum(take[:, :width], width - 1), 1)
            left[rows] -= 1
            n = left[rows]
            before = np.flatnonzero(at >= 2)
            ranks[before, at[before] - 1] = self.rank(parts[before, at[before] - 2], parts[before, at[before] - 1])
            after = np.flatnonzero(at < n)
            ranks[after, at[after]] = self.rank(parts[after, at[after] - 1], parts[after, at[after]])
        return done, left

    def encode_long(self, word: bytes) -> bytes:
        """The same merges with a heap of ranks over a linked list of parts."""
        parts = self.inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self.last[word[-1]]
        ranks = self.rank(parts[:-1], parts[1:])
        heap = [(r, i) for i, r in enumerate(ranks.tolist()) if r != NO_RANK]
        heapq.heapify(heap)
        ids: list[int] = parts.tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        now = [*ranks.tolist(), int(NO_RANK)]
        while heap:
            r, i = heapq.heappop(heap)
            if now[i] != r:
                continue
            gone = after[i]
            ids[i], now[gone], after[i] = int(self.made[r]), -1, after[gone]
            ids[gone] = -1
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0:
                    now[a] = int(self.rank(np.int32(ids[a]), np.int32(ids[b]))) if b >= 0 else int(NO_RANK)
                    if now[a] != NO_RANK:
                        heapq.heappush(heap, (now[a], a))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings of the ids, joined by spaces: the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def read_definition(path: str) -> str:
    """Content of a tokenizer file; it travels with the tasks, so that only the driver needs the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text as ``into array<int>``.

    ``tokenizer`` is a file's path.  A null or empty text has no ids.  A column that
    is already called ``into`` is replaced; all others stay as they are.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def make():
        bpe = WordBpe(definition.value)

        def apply(texts):
            ids = [x for group in in_groups(texts) for x in bpe.encode(group)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.array([], np.int32)]))
        return apply

    return docs.withColumn(into, batch_column(F.col(text), make, "array<int>"))


def decode_ids(rows: DataFrame, tokenizer: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the text of each id list as ``into string``; a null list gives null."""
    definition = rows.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def make():
        bpe = WordBpe(definition.value)
        return lambda lists: pa.array([None if x is None else bpe.decode(x) for x in lists.to_pylist()], pa.string())

    return rows.withColumn(into, batch_column(F.col(ids), make, "string"))


def token_digests(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "digests") -> DataFrame:
    """``docs`` with a struct ``into``: number of ids, and digests of the ids and of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by spaces, ``decoded_sha256`` the
    decoded text in UTF-8.  Encoding and decoding share one pass, so that the ids,
    which take more room than the texts, never leave the task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def make():
        bpe = WordBpe(definition.value)

        def apply(texts):
            n, encoded, decoded = [], [], []
            for group in in_groups(texts):
                for ids in bpe.encode(group):
                    listed = ids.tolist()
                    n.append(len(listed))
                    encoded.append(sha256(" ".join(map(bpe.numbers.__getitem__, listed)).encode()).hexdigest())
                    decoded.append(sha256(bpe.decode(listed).encode()).hexdigest())
            return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(encoded, pa.string()),
                                               pa.array(decoded, pa.string())],
                                              ["n_tokens", "ids_sha256", "decoded_sha256"])
        return apply

    return docs.withColumn(into, batch_column(
        F.col(text), make, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"))
