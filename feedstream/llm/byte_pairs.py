"""Encode texts with a byte-level BPE vocabulary, and decode them again.

The words that a batch of a partition brings for the first time are laid end to end
as one row of symbols. An index maps every pair of neighbours that the vocabulary
merges to all its places. The lowest rank in use is merged at all its places at once,
and only the lists of the pairs around those places change. Known words are looked up.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from feedstream.llm.rows import ROW, field, packed, store, unpacked

VOCABULARY = "byte_bpe_50k.json"

# How byte-level vocabularies of this family cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# No piece reaches over a space that stands before something visible, so texts are cut there into words.
WORD_START = regex.compile(r"(?= \S)", regex.V1)
WIDE_SPACE = re.compile(r" (?!\S)")

WORDS_KNOWN = 1 << 17
TEXT_AT_ONCE = 1 << 22
END, GONE = -1, -2


def _alphabet() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def _is_new(character: str) -> bool:
    """Whether this Python's Unicode tables do not know a character: libraries may class it differently."""
    return unicodedata.category(character) == "Cn"


class BytePairs:
    """A vocabulary in the JSON form of the tokenizers library: byte-level pieces, ranked merges, added tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        cutter, vocabulary = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
        if cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level vocabularies without prefix space and normalizer can be used")
        alphabet = _alphabet()
        self.single = [vocabulary[letter] for letter in alphabet]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in spec["model"]["merges"]]
        self.merges = [(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in merges]
        keys = np.array([left << 32 | right for left, right, _ in self.merges] + [np.iinfo(np.int64).max])
        self.rank_of = np.argsort(keys)
        self.pairs = keys[self.rank_of]
        byte_of = {letter: byte for byte, letter in enumerate(alphabet)}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, number in vocabulary.items():
            self.bytes_of[number] = bytes(byte_of[letter] for letter in token)
        for token, number in self.added.items():
            self.bytes_of[number] = token.encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.known: dict[str, bytes] = {}

    def _indexed(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Ranks of the pairs of ``left`` and ``right`` that can merge, each with its places in their order."""
        pairs = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.pairs, pairs)
        merging = self.pairs[found] == pairs
        ranks, places = self.rank_of[found[merging]], places[merging]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        yield from zip(ranks[starts].tolist(), np.split(places, starts[1:]) if len(starts) > 1 else [places])

    def _merged(self, pieces: list[str]) -> list[bytes]:
        """Token ids of every piece, from one index of pairs over all of them."""
        data = b"".join([piece.encode("utf-8", "replace") + b"\xff" for piece in pieces])  # no UTF-8 byte is 0xFF
        alphabet = np.array(self.single, np.int32)
        alphabet[0xFF] = END
        symbols = np.append(np.int32(END), alphabet[np.frombuffer(data, np.uint8)])
        before, after = np.arange(len(symbols)) - 1, np.arange(len(symbols)) + 1
        index = {rank: [places] for rank, places in self._indexed(symbols[:-1], symbols[1:], before[1:])}
        active = list(index)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, whole = self.merges[rank]
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            places = places[(symbols[places] == left) & (symbols[after[places]] == right)]
            if left == right:
                places = _apart(places, after[places])
            if not len(places):
                continue
            taken = after[places]
            following = after[taken]
            symbols[places], symbols[taken] = whole, GONE
            after[places], before[following] = following, places
            starts = np.concatenate((before[places], places))
            for new, where in self._indexed(symbols[starts], symbols[after[starts]], starts):
                if new in index:
                    index[new].append(where)
                else:
                    index[new] = [where]
                    heapq.heappush(active, new)
        symbols = symbols[symbols != GONE]
        ends = np.flatnonzero(symbols == END) * 4
        data = symbols.astype("<u4").tobytes()
        return [data[a + 4:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def _learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known."""
        if len(self.known) > WORDS_KNOWN:
            self.known.clear()
        words = words.difference(self.known)
        cut = {}
        odd = any(map(_is_new, set().union(*words)))
        for word in words:
            if (word[:1] == " " or word[:1].isalpha()) and word[1:].isalpha():
                cut[word] = [word]
            elif odd and any(map(_is_new, word)):
                spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(word)
                cut[word] = [word[start:end] for _, (start, end) in spans]
            else:
                cut[word] = PIECES.findall(word)
        pieces = list({piece for parts in cut.values() for piece in parts}.difference(self.known))
        known = self.known
        known.update(zip(pieces, self._merged(pieces)))
        known.update((word, b"".join([known[piece] for piece in parts])) for word, parts in cut.items() if len(parts) != 1)

    def encode(self, texts: Iterable[str | None], marks: bool = True) -> list[bytes]:
        """Ids of every text as little-endian 32-bit numbers; ``marks``: added tokens count where they are written out."""
        result, some, size = [], [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= TEXT_AT_ONCE:
                result += self._encoded(some, marks)
                some, size = [], 0
        return result + self._encoded(some, marks)

    def _encoded(self, texts: list[str], marks: bool) -> list[bytes]:
        texts = [self.marks.split(text) if marks and self.marks else [text] for text in texts]
        words = set()
        for parts in texts:
            words.update(*map(words_of, parts[::2]))
        self._learn(words)
        known = self.known.__getitem__
        result = []
        for parts in texts:
            ids = b"".join(map(known, words_of(parts[0])))
            for mark, part in zip(parts[1::2], parts[2::2]):
                ids += self.added[mark].to_bytes(4, "little") + b"".join(map(known, words_of(part)))
            result.append(ids)
        return result

    def decode(self, ids: bytes) -> str:
        """The text of such ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join([self.bytes_of[number] for number in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def words_of(text: str) -> list[str]:
    """A text cut before every space that stands before something visible."""
    if WIDE_SPACE.search(text):
        return WORD_START.split(text)
    first, *others = text.split(" ")
    return [first] + [" " + word for word in others]


def _apart(places: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Places of a doubled symbol that can merge together: in an unbroken run, every other one from the left."""
    if len(places) < 2:
        return places
    number = np.arange(len(places))
    begins = np.append(True, taken[:-1] != places[1:])
    return places[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]


@cache
def byte_pairs(definition: str) -> BytePairs:
    """One vocabulary per Python worker, which keeps the words that it knows from task to task."""
    return BytePairs(definition)


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, vocabulary: str, text_col: str = "text", marks: bool = True) -> DataFrame:
    """Add ``token_ids``, the ids of each text as little-endian unsigned 32-bit numbers, and ``n_tokens``.

    ``vocabulary`` is the path of a vocabulary file on the driver. Null and empty texts have no tokens. With ``marks``,
    tokens such as an end-of-text mark are recognised where a text spells them; without, they are ordinary text.
    Every row is encoded by itself, so the order and repetition of rows never matter.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(definition.value)
        for batch in texts:
            yield pd.Series(pairs.encode(batch, marks), dtype=object)

    rows = packed(docs).withColumn("token_ids", F.pandas_udf(encode, "binary")(field(text_col)))
    return unpacked(rows.withColumn("n_tokens", token_count(F.col("token_ids"))), "token_ids", "n_tokens")


def decoded(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the ids in ``ids_col``; null ids give an empty text."""
    definition = tokens.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(definition.value)
        for batch in ids:
            yield pd.Series([pairs.decode(row or b"") for row in batch], dtype=object)

    rows = packed(tokens).withColumn("decoded", F.pandas_udf(decode, "string")(field(ids_col)))
    return unpacked(rows.select(ROW, "decoded"), "decoded")


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def token_report(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document: their number, a digest of the ids, and a digest of the text decoded from them.

    The ids are stored in between, so a task runs one Python worker at a time and not one for each direction.
    """
    vocabulary = vocabulary or default_file(VOCABULARY)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    tokens = spark.read.parquet(store(encoded(docs, vocabulary).select("doc_id", "n_tokens", "token_ids"), "token-ids"))
    return decoded(tokens, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def default_file(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
