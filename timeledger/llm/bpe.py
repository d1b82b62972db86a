"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Repeatedly merging the best pair rewrites a word many times. But the encoding
of a prefix has exactly one last token, and what stands before that token is the
encoding of the shorter prefix. So one pass over the word suffices: at each
position an automaton over the vocabulary names the tokens that end there, and
the one that may follow the last token of the prefix before it is stored. Walking
back over the stored tokens gives the ids, the same as merging would.

The vocabulary file is a ``tokenizers`` JSON file of the word-end BPE kind (lower
case, white space dropped, ``</w>`` at word ends). It is read on the driver and
sent to the executors, about 2 MB.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from timeledger.llm.tables import read_table

WORD_END = "</w>"
END = "\n"  # stands for the word end inside the automaton; no byte is written as it
NEVER = 1 << 60
CACHED_WORDS = 100_000  # per worker process, and as many older ones: about 40 MB
KNOWN_PAIRS = 250_000  # about 30 MB
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


class Remembered(dict):
    """Values by key, computed when first asked for. Of the older half, only what is asked for again is kept."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordBpe:
    """Encoder of one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.n_tokens = max([*self.ids.values(), *self.special.values()]) + 1
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split)
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(names)})") if names else None
        self.letters = dict(enumerate(byte_letters()))
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made = self.ids[left + right]
            self.rank[self.ids[left], self.ids[right]] = rank
            self.parts.setdefault(made, (rank, self.ids[left], self.ids[right]))
        self.matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            body = token.removesuffix(WORD_END)
            self.matches.add_word(body + END if body != token else body, (len(body), i))
        self.matches.make_automaton()
        self.fits: dict[int, bool] = {}  # by left * number of tokens + right
        self.known = Remembered(self.chunk_ids)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging would leave these two neighbours apart.

        Only the right edge of the left token and the left edge of the right one
        can meet. Both edges grow in the order of their merges; the tokens fit if at
        no time the two edges form a pair that is merged before either grows on.
        """
        return self._stays_apart(self.edge(left, 2), self.edge(right, 1))

    @lru_cache(maxsize=None)
    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of a token from its single letter up, each with the rank that ends it."""
        steps, ends = [], NEVER
        while True:
            steps.append((token, ends))
            if token not in self.parts:
                return steps[::-1]
            ends, token = self.parts[token][0], self.parts[token][side]

    def _stays_apart(self, lefts: list[tuple[int, int]], rights: list[tuple[int, int]]) -> bool:
        i = j = 0
        while True:
            (left, left_ends), (right, right_ends) = lefts[i], rights[j]
            meets = self.rank.get((left, right), NEVER)
            # Of equal pairs the one further left is merged first.
            if meets < left_ends and meets <= right_ends and meets < NEVER:
                return False
            if left_ends == right_ends == NEVER:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, its bytes written as letters."""
        size, fits, count = len(word), self.fits, self.n_tokens
        last: list[int | None] = [None] * (size + 1)  # the token that ends each prefix
        starts = [0] * (size + 1)  # where that token starts
        for at, (length, token) in self.matches.iter(word + END):
            if at == size - 1:
                continue  # the last letter of a word carries the word end
            end = at + 1 if at < size else size
            if last[end] is not None:
                continue
            start = end - length
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = before * count + token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= KNOWN_PAIRS:
                        fits.clear()
                    fit = fits[pair] = self.may_follow(before, token)
                if not fit:
                    continue
            last[end], starts[end] = token, start
        ids, at = [], size
        while at > 0:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids of a text without white space, as 32-bit integers."""
        if not chunk.isalpha():
            pieces = self.pieces.findall(chunk)
            if len(pieces) != 1:
                return b"".join(map(self.known.__getitem__, pieces))
            chunk = pieces[0]
        word = chunk if chunk.isascii() and chunk.isprintable() else chunk.encode().decode("latin-1").translate(self.letters)
        return array("i", self.encode_word(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; names of special tokens inside it become those tokens."""
        if self.marks and any(name in text for name in self.special):
            parts = self.marks.split(text)
            return b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self.encode_plain(p)
                            for i, p in enumerate(parts))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Each character is lower-cased on its own: a sigma at a word's end stays a plain one.
        text = text.replace("Σ", "σ").lower()
        # No piece spans white space. Python also splits at four separators that are not white space here.
        chunks = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=2)
def encoder(content: str) -> WordBpe:
    """One encoder per worker process and vocabulary."""
    return WordBpe(content)


def load_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file; by default the word BPE file in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_text(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, array<int>; null and empty texts have none. Whole texts, of any length."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoder(shared.value)
        rows = [bpe.encode(t) if t else b"" for t in (s.as_py() for s in texts)]
        offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int64).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(rows), np.int32), pa.int32())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return encode(text)


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """Text of an id column as the vocabulary file's own decoding gives it: the tokens joined by one space.

    Word ends stay visible as ``</w>`` and special tokens are kept. Null ids give
    null, no ids the empty text. Looking tokens up needs no Python: as a Python function it
    would get a second copy of the encoding function to feed it.
    """
    spec = json.loads(vocabulary)
    texts = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    tokens = F.split(F.lit("\n".join(texts.get(i, "") for i in range(max(texts) + 1))), "\n")
    return F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " ")


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add column ``ids`` with the token ids of ``text``. A column of that name is replaced."""
    return docs.withColumn("ids", encode_text(F.col(text), vocabulary))


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Round trip of every document: number of tokens, digests of its ids and of the text decoded from them."""
    vocabulary = load_vocabulary(vocabulary_path)
    encoded = encode_documents(read_table(spark, folder, "documents", "doc_id", "text"), vocabulary)
    return encoded.select("doc_id", "ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
