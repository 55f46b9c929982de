"""Byte-level BPE encoding and decoding with a queue of merge ranks.

Pre-tokens of a whole batch are encoded together. Their bytes stand in one
linked list with borders between pre-tokens. Each pair of neighbours that the
vocabulary can merge waits in the bucket of its merge rank, and a hierarchical
bitmap (one bit per rank, one summary bit per 64 ranks) finds the lowest rank
that has a bucket by find-first-set. Entries whose neighbours have changed
since are stale and skipped. A merge costs the same however long its pre-token
is, so very long ones take time in proportion to their length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tablewright.llm.text_arrays import slices

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


class RankQueue:
    """Buckets of list positions by merge rank, over a two-level bitmap."""

    def __init__(self, n_ranks: int):
        self.words = [0] * (n_ranks // 64 + 1)
        self.summary = 0
        self.buckets: dict[int, list[int]] = {}

    def add(self, rank: int, positions: list[int]) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.extend(positions)
            return
        self.buckets[rank] = positions
        self.words[rank >> 6] |= 1 << (rank & 63)
        self.summary |= 1 << (rank >> 6)

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank and its positions from left to right, or None."""
        if not self.summary:
            return None
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = (word << 6) + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        return rank, sorted(self.buckets.pop(rank))


class Codec:
    """A rank vocabulary with its merge table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.size + right] = rank
        self.byte_pairs = np.array([[self.pairs.get(int(a) * self.size + int(b), -1) for b in self.byte_ids]
                                    for a in self.byte_ids], np.int64)
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known_pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (little-endian 32-bit) of each pre-token."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        if n == 0:
            return [b""] * len(pieces)
        starts = np.cumsum([0] + [len(p) for p in pieces])
        # Rank of the pair that begins at each position; -1 at the end of a pre-token and where nothing merges.
        first_ranks = np.append(self.byte_pairs[data[:-1], data[1:]], -1)
        first_ranks[starts[1:][starts[1:] > 0] - 1] = -1
        queue = RankQueue(self.size)
        order = np.argsort(first_ranks, kind="stable")
        order = order[np.searchsorted(first_ranks[order], 0):]
        by_rank = first_ranks[order]
        cuts = np.flatnonzero(np.diff(by_rank)) + 1
        for part in np.split(order, cuts) if len(order) else []:
            queue.add(int(first_ranks[part[0]]), part.tolist())

        # Linked list with a border between pre-tokens: neighbour -1 means none.
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[starts[1:][starts[1:] > 0] - 1] = -1
        before[starts[:-1][starts[:-1] < n]] = -1
        ids, ranks = self.byte_ids[data].tolist(), first_ranks.tolist()
        after, before = after.tolist(), before.tolist()
        merge_rank, size = self.pairs.get, self.size
        while (entry := queue.pop()) is not None:
            rank, positions = entry
            for done, at in enumerate(positions, 1):
                if ranks[at] != rank:
                    continue    # stale: a neighbour has changed since
                gone = after[at]
                follow = after[gone]
                ids[at], ids[gone], ranks[gone] = rank, -1, -1
                after[at] = follow
                lowest = rank
                if follow >= 0:
                    before[follow] = at
                    ranks[at] = new = merge_rank(rank * size + ids[follow], -1)
                    if new >= 0:
                        queue.add(new, [at])
                        lowest = min(lowest, new)
                else:
                    ranks[at] = -1
                ahead = before[at]
                if ahead >= 0:
                    ranks[ahead] = new = merge_rank(ids[ahead] * size + rank, -1)
                    if new >= 0:
                        queue.add(new, [ahead])
                        lowest = min(lowest, new)
                if lowest < rank and done < len(positions):
                    queue.add(rank, positions[done:])    # the lower rank goes first
                    break
        tokens = np.array(ids, np.int64)
        kept = np.flatnonzero(tokens >= 0)
        joined = tokens[kept].astype("<u4").tobytes()
        ends = (4 * np.searchsorted(kept, starts)).tolist()
        return [joined[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        return self.encode_batch([text])[0]

    def _encode_split(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts by their matches of the split pattern, learning new pre-tokens together."""
        split = [_pattern().findall(text) for text in texts]
        if len(self.known_pieces) > CACHED_WORDS:
            self.known_pieces.clear()
        new = list(set().union(*split).difference(self.known_pieces))
        self.known_pieces.update(zip(new, self.encode_pieces([p.encode("utf-8") for p in new])))
        return [b"".join([self.known_pieces[p] for p in parts]) for parts in split]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers.

        No match of the split pattern spans the place before a space that
        follows or precedes a character other than white space. So texts are
        cut at spaces, and each stretch is encoded once per worker, together
        with the space before it, and remembered. A text that has a space next
        to other white space is split as a whole.
        """
        cut = [text.split(" ") for text in texts]
        firsts = self._encode_split([words[0] for words in cut])
        rests = [words[1:] for words in cut]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*rests).difference(self.known))
        for word, ids in zip(new, self._encode_split([" " + word for word in new])):
            self.known[word] = None if not word or word[0].isspace() else ids
        out = []
        for text, first, words in zip(texts, firsts, rests):
            parts = list(map(self.known.__getitem__, words))
            out.append(self._encode_split([text])[0] if None in parts else first + b"".join(parts))
        return out

    def decode(self, ids: bytes) -> bytes:
        """Bytes that the token ids stand for."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        lengths = self.token_lengths[tokens]
        ends = np.cumsum(lengths)
        if not len(tokens):
            return b""
        shift = np.repeat(self.token_starts[tokens] - (ends - lengths), lengths)
        return self.token_bytes[shift + np.arange(int(ends[-1]))].tobytes()


@lru_cache(maxsize=1)
def _pattern():
    return regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=2)
def load_codec(rank_file: str) -> Codec:
    """The codec of a rank file: one line per token, base64 bytes and rank."""
    with open(rank_file, "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, rank_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return counts and digests of both.

    NULL texts count as empty. ``with_ids`` adds the ids (little-endian
    32-bit) and the decoded bytes themselves.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in slices(batches, "text"):
            encoded = codec.encode_batch([t or "" for t in batch.column("text").to_pylist()])
            decoded = [codec.decode(ids) for ids in encoded]
            columns = {"doc_id": batch.column("doc_id"),
                       "n_tokens": pa.array([len(i) // 4 for i in encoded], pa.int64()),
                       "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in encoded], pa.string()),
                       "decoded_sha256": pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string())}
            if with_ids:
                columns |= {"ids": pa.array(encoded, pa.binary()), "decoded": pa.array(decoded, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, schema + (", ids binary, decoded binary" if with_ids else ""))
