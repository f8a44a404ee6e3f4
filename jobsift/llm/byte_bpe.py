"""Byte-pair encoding and decoding with a given vocabulary.

A word's symbols form a doubly linked list.  A priority queue holds the merge
rank of every adjacent pair; the lowest rank is merged first, the leftmost of
equals.  A merge changes the pairs around it, so an entry taken from the queue
is stale, and skipped, when the pair at its place has another rank by then.
Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.chunked_text import ChunkedTokenizer
from jobsift.llm.frames import map_values, read, with_text

#: How byte-level vocabularies split a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A queue entry is rank * PLACES + place; a word's bytes must have fewer places.
PLACES = 1 << 40
#: Chunks of text whose ids a worker remembers, about 100 MB.
KNOWN_CHUNKS = 300_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary strings."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge ranks and token strings of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        ids = model["vocab"]
        characters = byte_characters()
        byte_of = {c: b for b, c in characters.items()}
        self.byte_ids = [ids[characters[b]] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        special = data["added_tokens"][0]
        self.special, self.special_id = special["content"], special["id"]
        self.strings = [b""] * (max(*ids.values(), self.special_id) + 1)
        for token, i in ids.items():
            self.strings[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.strings[self.special_id] = self.special.encode()
        self.split = regex.compile(SPLIT)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word after all merges."""
        symbols = [self.byte_ids[b] for b in word]
        end = len(symbols)
        if end < 2:
            return symbols
        following = list(range(1, end + 1))
        preceding = list(range(-1, end - 1))
        merges = self.merges
        queue = [
            found[0] * PLACES + place
            for place, pair in enumerate(zip(symbols, symbols[1:]))
            if (found := merges.get(pair))
        ]
        heapify(queue)
        while queue:
            rank, place = divmod(heappop(queue), PLACES)
            right = following[place]
            if right >= end or symbols[place] < 0:
                continue  # stale: merged into its left neighbour, or last by now
            found = merges.get((symbols[place], symbols[right]))
            if found is None or found[0] != rank:
                continue  # stale: another pair stands here
            symbols[place] = found[1]
            symbols[right] = -1
            after = following[place] = following[right]
            if after < end:
                preceding[after] = place
                if found := merges.get((symbols[place], symbols[after])):
                    heappush(queue, found[0] * PLACES + place)
            before = preceding[place]
            if before >= 0 and (found := merges.get((symbols[before], symbols[place]))):
                heappush(queue, found[0] * PLACES + before)
        return [s for s in symbols if s >= 0]

    def tokenize(self, text: str) -> list[int]:
        """Ids of a text that holds no special token."""
        return [i for word in self.split.findall(text) for i in self.merge(word.encode("utf-8", "replace"))]

    def decode(self, ids: array) -> str:
        """The text of a list of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


#: Tokenizers of this worker process by vocabulary file, so that later tasks find their chunks known.
_LOADED: dict[str, tuple[Vocabulary, ChunkedTokenizer]] = {}


def load(path: str) -> tuple[Vocabulary, ChunkedTokenizer]:
    if path not in _LOADED:
        vocabulary = Vocabulary(path)
        chunks = ChunkedTokenizer(vocabulary.tokenize, vocabulary.special, vocabulary.special_id, limit=KNOWN_CHUNKS)
        _LOADED[path] = vocabulary, chunks
    return _LOADED[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with ``ids``, their texts' token ids, and ``decoded``, the text the ids give back.

    Null and empty texts have no ids and decode to an empty text.
    """

    def make():
        known, chunks = load(vocabulary)

        def compute(texts):
            for value in texts:
                ids = array("I", chunks.encode(value))
                yield ids, known.decode(ids)

        return compute

    return map_values(docs, text, make, "ids array<int>, decoded string", keep)


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every row of ``documents``."""
    vocabulary = default_vocabulary()

    def make():
        known, chunks = load(vocabulary)

        def compute(texts):
            for value in texts:
                packed = chunks.encode(value)
                decoded = known.decode(array("I", packed))
                yield len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

        return compute

    docs = read(spark, tables_dir, "documents")
    return map_values(docs, "text", make, "n_tokens long, ids_sha256 string, decoded_sha256 string", ["doc_id"])
