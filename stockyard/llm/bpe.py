"""Encode texts with a public byte-pair vocabulary whose words end in a marker, and decode token ids.

All different words of a slice are merged together: their symbols lie in one flat numpy array, and each round
merges the lowest-ranked pair of every word. Ranks come from a binary search over the sorted keys of all pairs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.texts import text_slices, with_rows
from stockyard.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Pieces of text whose ids a task remembers; beyond this number it starts afresh, so memory stays bounded.
REMEMBERED_PIECES = 150_000
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Stands before special tokens, to tell them from ordinary pieces, which never hold a capital letter of ASCII.
MARK = "S"
# So many words are merged together: their arrays fit a core's cache.
MERGED_WORDS = 8192
# Above every merge rank.
UNMERGED = 1 << 30


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def folded(text: str) -> str:
    """The text in composed form and lower case, with no white space but that of ASCII."""
    if text.isascii():
        return text.lower()
    # A capital sigma becomes the same small letter wherever it stands.
    return WIDE_SPACE.sub(" ", unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())


class Vocabulary:
    """Tokens and merge ranks of a vocabulary file, and the words encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        ids = {**model["vocab"], **self.special}
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            self.tokens[number] = token
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[x] for x in byte_letters()])
        self.final = np.array([ids[x + end] for x in byte_letters()])
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        keys = np.array([ids[a] * len(self.tokens) + ids[b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs])
        # Ranks of all pairs of bytes, inside a word and at its end.
        left, right = np.divmod(np.arange(1 << 16), 256)
        self.byte_ranks, self.last_ranks = (self.key_ranks(self.inner[left] * len(self.tokens) + x[right])
                                            for x in (self.inner, self.final))
        self.word = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {MARK + x: i for i, x in enumerate(self.special)}
        self.ids = np.array([*self.special.values()], dtype=np.int32)
        self.starts = np.arange(len(self.special) + 1)

    def prepared(self, text: str) -> str:
        """The folded text; special tokens in it stand alone and carry a mark."""
        if "<|" not in text:
            return folded(text)
        return " ".join(MARK + x if x in self.special else folded(x) for x in self.split.split(text))

    def key_ranks(self, keys: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of symbols; UNMERGED for pairs that don't merge."""
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], UNMERGED)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids begin."""
        coded = [x.encode("utf-8", "replace") for x in words]
        sizes = np.array([len(x) for x in coded])
        # A last symbol of no word stands behind the others, so that each has a neighbour.
        data = np.frombuffer(b"".join(coded) + b" ", dtype=np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(words) + 1), np.append(sizes, 1))
        ranks = np.full(len(data), UNMERGED)
        ranks[:-1] = self.byte_ranks[data[:-1].astype(np.int32) << 8 | data[1:]]
        ranks[last[sizes > 1] - 1] = self.last_ranks[data[last[sizes > 1] - 1].astype(np.int32) << 8 | data[last[sizes > 1]]]
        ranks[last] = UNMERGED
        finished, owners = [], []
        while len(symbols) > 1:
            # Rank first, then position: the leftmost pair of the lowest rank.
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), first)
            active = best < UNMERGED << 32
            done = np.repeat(~active, np.diff(np.append(first, len(owner))))
            done[-1] = False
            finished.append(symbols[done])
            owners.append(owner[done])
            chosen = best[active]
            at = chosen & 0xFFFFFFFF
            symbols[at] = self.merged[chosen >> 32]
            done[at + 1] = True
            at = (np.cumsum(~done) - 1)[at]
            symbols, owner, ranks = symbols[~done], owner[~done], ranks[~done]
            # Only pairs with a merged symbol have changed.
            if len(at):
                at = np.concatenate([at, at[at > 0] - 1])
                ranks[at] = UNMERGED
                at = at[owner[at] == owner[at + 1]]
                ranks[at] = self.key_ranks(symbols[at] * len(self.tokens) + symbols[at + 1])
        symbols, owner = np.concatenate(finished), np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return symbols[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(words) + 1))

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces; each may hold several words, which are merged apart."""
        words = self.word.findall(" ".join(pieces))
        sizes, held = np.cumsum([0, *map(len, pieces)]), np.cumsum([0, *map(len, words)])
        ends = np.searchsorted(held, sizes)
        if held[-1] != sizes[-1]:  # the pattern leaves characters out
            found = [self.word.findall(x) for x in pieces]
            words, ends = [x for own in found for x in own], np.cumsum([0, *map(len, found)])
        merged = [self.merge(words[i:i + MERGED_WORDS]) for i in range(0, len(words), MERGED_WORDS)]
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *(x for x, _ in merged)])
        starts = np.cumsum(np.concatenate([[0], *(np.diff(x) for _, x in merged)]))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[ends[1:]]])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin."""
        pieces = pc.ascii_split_whitespace(pa.array([self.prepared(x or "") for x in texts], pa.string()))
        found = pieces.values.dictionary_encode()
        different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        if new := [x for x in different if x not in self.known]:
            self.learn(new)
        codes = np.array([self.known[x] for x in different], dtype=np.int64)[found.indices.to_numpy()]
        starts = self.starts[codes]
        sizes = self.starts[codes + 1] - starts
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[pieces.offsets.to_numpy()]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, one row per input row.

    Text is put in composed form and lower case, and white space separates words and is dropped. The names of
    special tokens inside a text become those tokens. A NULL or empty text has no ids; a NULL id stays NULL.
    ``path`` must be readable by all tasks.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, offsets = vocabulary(path).encode(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))],
                names=["doc_id", "ids"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(with_rows(encode), "doc_id bigint, ids array<int>"))


def decode_tokens(encoded: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the tokens' own strings joined by spaces, as these vocabularies decode.

    NULL or no ids give an empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary(path).tokens.__getitem__
        for batch in batches:
            # One text at a time: the ids of a whole batch would be large as Python numbers.
            texts = [" ".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else "" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return (encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
            .mapInArrow(with_rows(decode), "doc_id bigint, ids array<int>, text string"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of its token ids and of the text they decode to.

    Two runs, or two versions of the encoder, can be compared by these digests without keeping the tokens.
    """
    path = vocabulary_path()
    decoded = decode_tokens(encode_texts(read_table(spark, root, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
