"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

The encoding of a word ends in one certain token, and what precedes that token is the
encoding of a shorter prefix. So each prefix needs only its last token. The distinct
words of a batch form a trie; a depth-first walk carries the last tokens along, and a
prefix that many words share is encoded once.

Supported are vocabularies with word-end marks: lower-cased text, white space dropped.
"""

from __future__ import annotations

import json
import struct
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rowkeep.llm.words import small_batches

# A task remembers the words of its earlier batches, about 200 bytes each. When there are
# this many, they make room for new ones, but those met again in the meantime stay.
CACHED_WORDS = 100_000

# Scripts in which letters were added to Unicode lately; left to the tokenizer library.
NEWER_LETTERS = regex.compile("[^\x00-\u052f\u1e00-\u1fff\u2010-\u2064\u20a0-\u20bf\u2190-\u23ff\u2500-\u2bff\u3000-\u30ff\u4e00-\u9fef\uac00-\ud7a3\U0001f300-\U0001f64f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


# Letters by which the possible last tokens of a text are looked up.
TAIL = 4

LETTERS = dict(enumerate(byte_letters()))
BYTES = {ord(letter): chr(byte) for byte, letter in LETTERS.items()}


class WordEncoder:
    """Encodes single words by walking a trie of last-token states."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in self.ids.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right = self.ids[a], self.ids[b]
            self.merge_rank[left, right] = rank
            self.made_from.setdefault(self.ids[a + b], (rank, left, right))
        # Lengths of the tokens that are longer than a tail, by their last letters and end mark.
        self.longer: dict[str, set[int]] = {}
        for token in self.ids:
            body = token.removesuffix(self.end)
            if len(body) > TAIL:
                self.longer.setdefault(body[-TAIL:] + token[len(body) :], set()).add(len(body))
        self.endings = lru_cache(1 << 18)(self._endings)
        self.stays_apart = lru_cache(1 << 19)(self._stays_apart)

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are never merged across their border.

        Merges are undone from the latest to the first. While two parts touch at the
        border, a merge of theirs that ranks before the next one to happen would have
        been made. Of equal merges the left one is made first.
        """
        before = sys.maxsize
        while True:
            if self.merge_rank.get((left, right), sys.maxsize) < before:
                return False
            a, b = self.made_from.get(left), self.made_from.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                before, left = a[0], a[2]
            else:
                before, right = b[0] + 1, b[1]

    def _endings(self, tail: str, end: str) -> list[tuple[int, int | None]]:
        """Length and id of the tokens that can end a text with this tail, the longest first.

        The id is None where letters before the tail decide.
        """
        longer = sorted(self.longer.get(tail + end, ()), reverse=True) if len(tail) == TAIL else []
        known = [(n, self.ids.get(tail[-n:] + end)) for n in range(len(tail), 0, -1)]
        return [(n, None) for n in longer] + [(n, token) for n, token in known if token is not None]

    def _last_token(self, word: str, to: int, end: str, last: list[int]) -> int:
        """The token that ends the encoding of ``word[:to] + end``; last[i] ends that of word[:i]."""
        for length, token in self.endings(word[max(0, to - TAIL) : to], end):
            at = to - length
            if at < 0 or token is None and (token := self.ids.get(word[at:to] + end)) is None:
                continue
            if at == 0 or self.stays_apart(last[at], token):
                return token
        raise ValueError(f"the vocabulary has no token for {word[to - 1] + end!r}")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with its token ids, walking their trie depth first."""
        path, last = "", [-1]
        for word in sorted(set(words)):
            shared, body = 0, len(word) - 1  # the last letter carries the word's end
            while shared < len(path) and shared < body and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for to in range(len(last), body + 1):
                last.append(self._last_token(word, to, "", last))
            path = word[:body]
            tokens, to, end = [], body + 1, self.end
            token = self._last_token(word, to, end, last)
            while True:
                tokens.append(token)
                to -= len(self.tokens[token]) - len(end)
                if to <= 0:
                    break
                token, end = last[to], ""
            tokens.reverse()
            yield word, tokens


class TextEncoder:
    """Encodes and decodes texts with a tokenizer file's content.

    No token reaches beyond a word, so words are encoded once and remembered.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.encoder = WordEncoder(parsed["model"])
        if not self.encoder.end or parsed["model"].get("unk_token"):
            raise ValueError("only vocabularies with word-end marks and all bytes are supported")
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in parsed["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        library = Tokenizer.from_str(spec)  # its own copy of the vocabulary is not kept
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        texts = self.encoder.tokens | {t["id"]: t["content"] for t in parsed["added_tokens"]}
        self.texts = pa.array([texts.get(i, "") for i in range(max(texts) + 1)])
        self.forget()

    def forget(self) -> None:
        """Free what is remembered of earlier texts; the vocabulary stays."""
        self.known: dict[str, bytes] = dict(self.special)
        self.earlier: dict[str, bytes] = {}
        self.encoder.endings.cache_clear()
        self.encoder.stays_apart.cache_clear()

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens are words of their own."""
        if any(mark in text for mark in self.special):
            return [w for part in self.marks.split(text) for w in ([part] if part in self.special else self.split(part))]
        if text.isascii():
            return self.words.findall(text.lower())
        if NEWER_LETTERS.search(text):  # Unicode versions differ on these
            spelled = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))
            return [w.translate(BYTES).encode("latin-1").decode() for w, _ in spelled]
        # Lower case goes letter by letter, so that a final sigma stays plain.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def learn(self, words: set[str]) -> None:
        """Encode new words by one walk over their trie."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.earlier = dict(self.special), self.known
        new = {}
        for word in words - self.known.keys():
            if found := self.earlier.get(word):
                self.known[word] = found
            else:  # in the vocabulary's letters
                new[word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(LETTERS)] = word
        for spelled, tokens in self.encoder.encode(new):
            self.known[new[spelled]] = struct.pack(f"<{len(tokens)}I", *tokens)

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        split = [self.split(t) if t else [] for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode_batch(self, ids: list[bytes]) -> pa.Array:
        """The texts of each list of tokens, a space between them."""
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        tokens = self.texts.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), " ")


@lru_cache(2)
def _encoder(spec: str) -> TextEncoder:
    return TextEncoder(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", decode: bool = True) -> DataFrame:
    """Encode every whole text and, unless told not to, decode it again.

    Adds ``token_ids`` (binary, little-endian unsigned 32-bit integers), ``n_tokens`` and
    ``decoded`` (the tokens' texts, a space between them). They replace columns of those
    names. A null or empty text has no tokens. All other columns and all rows stay.

    The file is read where the job is started; executors get its content.
    """
    spark = docs.sparkSession
    small_batches(spark, 1024)  # words of more texts share more of the trie
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    kept = docs.drop("token_ids", "n_tokens", "decoded")
    added = [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()), T.StructField("decoded", T.StringType())]
    schema = T.StructType([*kept.schema.fields, *added[: 3 if decode else 2]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            ids = encoder.encode_batch(batch.column(batch.schema.get_field_index(text)).to_pylist())
            found = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            if decode:
                found.append(encoder.decode_batch(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=schema.names)
        # The worker process goes on to other jobs, which need the memory.
        encoder.forget()
        pa.default_memory_pool().release_unused()

    return kept.mapInArrow(run, schema)
