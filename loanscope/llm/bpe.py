"""Exact byte-pair encoding in linear time, and decoding by an offset table.

An Aho-Corasick automaton finds every vocabulary token inside a piece of text.
The encoder takes the longest one at each place, as long as it can stand next
to the token before it, and steps back where it cannot go on.  Two tokens can
stand together if merging their joined text yields just these two; a sequence
whose neighbours all pass is the one that the merge rules produce.

Tokenizer files are those of the ``tokenizers`` library (JSON).
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.slices import text_slices
from loanscope.sources import read_table

#: Stands for the end-of-word suffix inside keys; other characters are bytes.
WORD_END = "Ā"
#: The split pattern of byte-level tokenizers whose file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The split pattern of word-level tokenizers; none of its pieces holds white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Python's ``split`` takes these control characters for white space, Unicode does not.
NOT_SPACES = "\x1c\x1d\x1e\x1f"
#: Distinct words and pieces whose tokens a worker remembers, up to this length, and pairs of tokens in its
#: compatibility table.
REMEMBERED_WORDS, REMEMBERED_PIECES, REMEMBERED_CHARS = 1 << 17, 1 << 15, 64
REMEMBERED_PAIRS = 1 << 18
#: Characters split into words at a time.
CHUNK = 1 << 20
SPACE = regex.compile(r"\s")


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies show printable bytes as themselves and the others as characters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def _parts(step: dict | None, inner: str) -> list[dict]:
    return [] if step is None else step.get(inner, [step])


class Encoder:
    """Texts to token ids, for one tokenizer file."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model, known = spec["model"], byte_of_symbol()
        normal = _parts(spec["normalizer"], "normalizers")
        kinds = {x["type"] for x in normal}
        if model["type"] != "BPE" or kinds - {"NFC", "Lowercase", "Replace"}:
            raise ValueError("only byte-level BPE with NFC, Replace and Lowercase is supported")
        self.nfc, self.lower = "NFC" in kinds, "Lowercase" in kinds
        self.replaced = [(regex.compile(x["pattern"]["Regex"]), x["content"]) for x in normal if x["type"] == "Replace"]
        patterns = [x["pattern"]["Regex"] for x in _parts(spec["pre_tokenizer"], "pretokenizers") if x["type"] == "Split"]
        self.pieces = regex.compile(patterns[0] if patterns else BYTE_LEVEL_PATTERN).findall
        # Where white space only separates pieces, each word can be encoded by itself.
        self.by_words = patterns == [WORD_PATTERN] and all(x["pattern"]["Regex"] == r"\s+" for x in normal if x["type"] == "Replace")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.end = WORD_END if self.suffix else ""

        def key(token: str) -> str:
            ended = bool(self.suffix) and token.endswith(self.suffix) and token != self.suffix
            return "".join(chr(known[c]) for c in (token[:-len(self.suffix)] if ended else token)) + self.end * ended

        self.ids = {key(token): i for token, i in model["vocab"].items()}
        self.keys = {i: k for k, i in self.ids.items()}
        self.sizes, self.shorter = [0] * (max(self.keys) + 1), [-1] * (max(self.keys) + 1)
        for k, i in self.ids.items():
            self.sizes[i] = len(k)
            self.shorter[i] = next((self.ids[k[:n]] for n in range(len(k) - 1, 0, -1) if k[:n] in self.ids), -1)
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.ranks = {(key(a), key(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.found = ahocorasick.Automaton()
        for k, i in self.ids.items():
            self.found.add_word(k, (len(k), i))
        self.found.make_automaton()
        self.compatible = lru_cache(REMEMBERED_PAIRS)(self._compatible)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        marked = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.specials = regex.compile(f"({marked})") if marked else None
        self.known_piece = lru_cache(REMEMBERED_PIECES)(self._encode_piece)
        self.known_word = lru_cache(REMEMBERED_WORDS)(self._encode_word)

    def merge(self, key: str) -> list[str]:
        """Apply the merge rules one by one; for short keys only."""
        parts = list(key)
        if parts[-1] == WORD_END:
            parts[-2:] = [parts[-2] + WORD_END]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: int, token: int) -> bool:
        """Whether ``token`` can follow ``left`` (-1: nothing)."""
        both = [self.keys[i] for i in (left, token) if i >= 0]
        return self.merge("".join(both)) == both

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        key = piece.encode().decode("latin-1") + self.end
        end, sizes, shorter, compatible = len(key), self.sizes, self.shorter, self.compatible
        longest = [-1] * (end + 1)
        for last, (size, token) in self.found.iter(key):
            longest[last + 1 - size] = token  # longer tokens end later
        out: list[int] = []
        at, left, token, closed = 0, -1, longest[0], bytearray(end + 1)
        while at < end:
            while token >= 0 and (closed[at + sizes[token]] or not compatible(left, token)):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += sizes[token]
                left, token = token, longest[at]
            else:
                closed[at] = 1  # only one sequence leads here, so no other way can succeed
                last = out.pop()
                at -= sizes[last]
                left, token = out[-1] if out else -1, shorter[last]
        return tuple(out)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        return self.known_piece(piece) if len(piece) <= REMEMBERED_CHARS else self._encode_piece(piece)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.encode_piece, self.pieces(word))))

    def encode_words(self, text: str) -> Iterator[tuple[int, ...]]:
        """Tokens of each word, a stretch of the text at a time."""
        start = 0
        while start < len(text):
            border = SPACE.search(text, start + CHUNK)
            end = border.start() if border else len(text)
            words = text[start:end].split()
            start = end
            if len(max(words, key=len, default="")) <= REMEMBERED_CHARS:
                yield from map(self.known_word, words)
            else:
                yield from (self.known_word(x) if len(x) <= REMEMBERED_CHARS else self._encode_word(x) for x in words)

    def encode(self, text: str) -> array:
        """Token ids of a text; special strings give their special tokens."""
        out = array("i")
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                out.append(self.special[part])
                continue
            if self.nfc and not part.isascii():
                part = unicodedata.normalize("NFC", part)
            by_words = self.by_words and not any(x in part for x in NOT_SPACES)
            if not by_words:
                for pattern, content in self.replaced:
                    part = pattern.sub(content, part)
            if self.lower:  # letter by letter: a capital sigma never becomes a final one
                part = part.replace("Σ", "σ").lower()
            if by_words:
                out.extend(chain.from_iterable(self.encode_words(part)))
            else:
                out.extend(chain.from_iterable(map(self.encode_piece, self.pieces(part))))
        return out


class Decoder:
    """Token ids to text: all token texts in one table, addressed by offset and size."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        known, special = byte_of_symbol(), {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = {i: token for token, i in (spec["model"]["vocab"] | special).items()}
        # Without a decoder the library joins the tokens' names by spaces; else their bytes.
        self.joined = b" " if spec["decoder"] is None else b""
        shown = [names.get(i, "") for i in range(max(names) + 1)]
        shown = [x.encode() if self.joined or x in special else bytes(map(known.__getitem__, x)) for x in shown]
        self.sizes = np.array([len(x) + len(self.joined) for x in shown], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.frombuffer(b"".join(x + self.joined for x in shown), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids, in UTF-8."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        text = self.table[places].tobytes()
        return text[:-1] if self.joined else text.decode("utf-8", "replace").encode()


@lru_cache(2)
def encoder(spec: str) -> Encoder:
    """The encoder of a tokenizer file's content; a worker builds it once."""
    return Encoder(spec)


@lru_cache(2)
def decoder(spec: str) -> Decoder:
    """The decoder of a tokenizer file's content; a worker builds it once."""
    return Decoder(spec)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, key: str, spec: str, text: str = "text") -> DataFrame:
    """One row per input row: ``key`` and ``ids`` (array of int).  ``spec`` is the content of a tokenizer file, which
    travels with the tasks.  Null texts count as empty; empty texts have no tokens."""
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in text_slices(batches):
            each = [np.array(own.encode(x or ""), np.int32) for x in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, each)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(each))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["row", "ids"])

    rows = df.select(F.col(key).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row {kind}, ids array<int>").withColumnRenamed("row", key)


def decode_ids(df: DataFrame, key: str, spec: str, ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and the ``decoded`` text.  Null ids count as none."""
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = decoder(shared.value)
        for batch in text_slices(batches):
            column = batch.column(1)
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().fill_null(0))
            texts = [own.decode(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), column, pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["row", "ids", "decoded"])

    rows = df.select(F.col(key).alias("row"), F.col(ids).alias("ids"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(decode, f"row {kind}, ids array<int>, decoded string").withColumnRenamed("row", key)


def encoding_digests(df: DataFrame, key: str, spec: str, text: str = "text") -> DataFrame:
    """Encode texts, decode them again, and give both as digests."""
    both = decode_ids(encode_texts(df, key, spec, text), key, spec)
    return both.select(key, F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 49k word vocabulary and decoded again."""
    spec = read_spec(tokenizer_file("word_bpe_49k.json"))
    return encoding_digests(read_table(spark, folder, "documents"), "doc_id", spec)
