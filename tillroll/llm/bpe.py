"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

A byte-level vocabulary never merges across word borders, so a word's ids do not depend on where it
stands. Each task splits its texts into words, keeps a bounded table of the distinct ones with their
ids, and puts the ids back by position. Nothing is shuffled or written, and texts are split in pieces,
so neither the size of the data nor that of a text needs more memory for words.

Decoding looks up each id's piece of text in the vocabulary, whose size does not grow with the data.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.session import ship_package
from tillroll.sources.tables import read_table

#: The word borders of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Outside these old blocks, the Unicode tables of two libraries may class a character differently.
OTHER_SCRIPTS = regex.compile(r"[^\u0000-՗Ḁ-῿‐-⁞₠-₿ぁ-ゖ゠-ヿ"
                              r"一-龥가-힣]")
#: Characters that are split at a time, pieces that are encoded together, and characters from which on texts are handed on.
PIECE_CHARS, PIECES, BLOCK_CHARS = 1 << 18, 32, 1 << 22
#: Distinct words from which on a task starts its table anew.
TABLE_WORDS = 1 << 18


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file of the tokenizers library, checked to be byte-level BPE."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    kind = json.loads(text)
    split = kind["pre_tokenizer"] or {}
    if (kind["model"]["type"], split.get("type"), split.get("use_regex"), split.get("add_prefix_space"),
            kind["normalizer"]) != ("BPE", "ByteLevel", True, False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return text


def load_tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Splitter:
    """Cuts texts into words; the vocabulary's special tokens are words of their own."""

    def __init__(self, vocabulary: str):
        tokenizer = load_tokenizer(vocabulary)
        self.borders = tokenizer.pre_tokenizer
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def split(self, piece: str) -> list[str]:
        if OTHER_SCRIPTS.search(piece):
            return [piece[a:b] for _, (a, b) in self.borders.pre_tokenize_str(piece)]
        return WORDS.findall(piece)

    def pieces(self, text: str, chars: int) -> Iterator[list[str]]:
        """The words of a text without special tokens, those of about ``chars`` characters at a time.

        What follows a piece can change its last two words (an apostrophe and the letter after it
        may begin one word), so these are split again with the next piece.
        """
        start, size = 0, chars
        while start < len(text):
            words = self.split(text[start:start + size])
            if start + size < len(text):
                if len(words) < 3:
                    size *= 2
                    continue
                del words[-2:]
            yield words
            start, size = start + sum(map(len, words)), chars

    def words(self, text: str, chars: int = PIECE_CHARS) -> Iterator[list[str]]:
        start = 0
        for mark in chain(self.special.finditer(text), [None]):
            yield from self.pieces(text[start:mark.start() if mark else None], chars)
            if mark:
                yield [mark[0]]
                start = mark.end()


class WordTable:
    """The ids of the distinct words met so far, as bytes of 32-bit integers."""

    def __init__(self, vocabulary: str, most: int = TABLE_WORDS):
        self.tokenizer, self.splitter = load_tokenizer(vocabulary), Splitter(vocabulary)
        self.most, self.ids = most, {}

    def add(self, words: set[str]) -> None:
        if len(self.ids) > self.most:
            self.ids.clear()
        new = list(words - self.ids.keys())
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.ids.update(zip(new, (array("i", e.ids).tobytes() for e in encoded)))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        found = [[] for _ in texts]
        pieces = ((ids, words) for ids, text in zip(found, texts) for words in self.splitter.words(text))
        for some in batched(pieces, PIECES):
            self.add(set().union(*(words for _, words in some)))
            for ids, words in some:
                ids.append(b"".join(map(self.ids.__getitem__, words)))
        ends = np.cumsum([0] + [sum(map(len, ids)) // 4 for ids in found])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(chain.from_iterable(found)), dtype=np.int32)))


def encode_rows(vocabulary: str, block_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that turns rows of (doc_id, text) into rows of (doc_id, ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(vocabulary)
        for batch in batches:
            start, texts, chars = 0, [], 0
            for text in batch.column(1):
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars >= block_chars or start + len(texts) == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), table.encode(texts)],
                                                     ["doc_id", "ids"])
                    start, texts, chars = start + len(texts), [], 0

    return run


def pieces_of(vocabulary: str) -> list[bytes]:
    """The bytes of each id. The vocabulary writes bytes as printable characters: those that are
    printable in Latin-1 as themselves, the others in order by the characters from 256 on."""
    letters = sorted(map(ord, ByteLevel.alphabet()))
    other = sorted(set(range(256)) - set(letters))
    byte_of = {chr(c): c for c in letters if c < 256} | dict(zip(map(chr, (c for c in letters if c > 255)), other))
    tokens = Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        pieces[i] = bytes(byte_of[c] for c in token)
    return pieces


def decode_ids(ids_column: str, vocabulary: str) -> Column:
    """The text of a column of id arrays. Bytes that are no UTF-8 become replacement characters."""
    pieces = F.split(F.lit(",".join(p.hex() for p in pieces_of(vocabulary))), ",")
    joined = F.array_join(F.transform(ids_column, lambda i: F.get(pieces, i)), "")
    return F.make_valid_utf8(F.unhex(joined).cast("string"))


def encode_documents(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id and ids of every whole text. Null and empty texts have no ids; repeated rows stay."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(encode_rows(read_vocabulary(vocabulary_path), block_chars), f"doc_id {id_type}, ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``."""
    return encoded.withColumn("text", decode_ids("ids", read_vocabulary(vocabulary_path)))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of each text's ids (joined by commas) and of the decoded text."""
    decoded = decode_documents(encode_documents(docs, vocabulary_path), vocabulary_path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` encoded with a byte-level vocabulary of 50,000 merges, and decoded again."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_file())
