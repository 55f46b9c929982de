"""Packing documents into fixed-length token sequences with few gaps.

Documents become token ids, followed by one separator id. A document longer
than a sequence is cut into full pieces and a rest; nothing else is cut.

Pieces are dealt over partitions of bounded size and each partition is packed
by best-fit decreasing. A dual-feasible-function lower bound tells how few
sequences the partition's pieces could need. A partition that meets its bound
passes on only its emptiest sequence; one that misses it passes on as many of
its emptiest sequences as hold the room it wasted. The pieces passed on meet
those of other partitions, and best-fit decreasing runs again on them, until
they fit one partition or a round brings no further gain. Every piece is packed.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.storage import stored
from tablewright.llm.text_arrays import slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
CACHED_WORDS = 800_000
ENCODED_BYTES = 4 << 20    # text encoded at once: words that repeat in it are looked up once
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level vocabularies write every byte as a visible character: those that are not visible in Latin-1 as 256 and up.
_HIDDEN = [*range(33), *range(127, 161), 173]
_VISIBLE = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def _latin(word: str) -> bool:
    """Whether a word has only Latin letters, which no normal form changes and no split pattern parts."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


class WordEncoder:
    """Encodes texts through a tokenizer, each stretch between white space once per worker.

    For tokenizers that drop white space and never join text across it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        # A character that forms a token of its own tells apart the stretches of one call.
        self.mark = "\x01"
        ids = self._ids(self.mark)
        self.mark_id = ids[0] if len(ids) == 1 else None
        # A byte-level model can take plain words itself, which saves most of the time of a whole call.
        self.direct = all(self._word_ids(w) == self._ids(w).tobytes() for w in ("a", "weatherproof", "grün", "àíœß"))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _word_ids(self, word: str) -> bytes:
        """Ids of a lower-case word of Latin letters, straight from the tokenizer's model."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_VISIBLE)
        ids = [token.id for token in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each stretch; new ones are remembered.

        Capitals and marks at the end do not change how a word is cut, so its
        forms that differ in them are encoded and kept once.
        """
        known, others = self.known, []
        found = list(map(known.get, words))
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            bare = word.rstrip(MARKS)
            stem = bare.lower()
            if not self.direct or not _latin(stem):
                others.append(i)
                continue
            ids = known.get(stem)
            if ids is None:
                ids = known[stem] = self._word_ids(stem)
            if len(bare) < len(word):
                tail = word[len(bare):]
                if tail not in known:
                    known[tail] = self._ids(tail).tobytes()
                ids += known[tail]
            found[i] = ids
        self._encode_new([words[i] for i in others])
        for i in others:
            found[i] = known[words[i]]
        return found

    def _encode_new(self, words: list[str]) -> None:
        plain = [w for w in words if self.mark not in w] if self.mark_id is not None else []
        for start in range(0, len(plain), 1000):
            part = plain[start:start + 1000]
            ids = self._ids(f" {self.mark} ".join(part))
            marks = np.flatnonzero(ids == self.mark_id)
            if len(marks) != len(part) - 1:
                raise ValueError("the tokenizer joins text across white space")
            data = ids.tobytes()
            begins = [0, *(4 * marks + 4).tolist()]
            self.known.update(zip(part, [data[a:b] for a, b in zip(begins, [*(4 * marks).tolist(), len(data)])]))
        for word in words if self.mark_id is None else (w for w in words if self.mark in w):
            self.known[word] = self._ids(word).tobytes()

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers. NULL is empty."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        cut = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        ids = self._look_up(distinct)
        # Arrow lays the ids of all words one after another; a text's ids end where those of its last word do.
        begins = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        table = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids),
                                                 [None, pa.py_buffer(begins), pa.py_buffer(b"".join(ids))])
        _, offsets, laid = table.take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum(pc.list_value_length(cut).to_numpy())].tolist()
        return [laid[a:b].to_pybytes() for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, length: int = 4096, separator: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens per document; ``with_ids`` adds the ids themselves (binary).

    NULL and empty texts give one piece that holds only the separator.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in slices(batches, "text", ENCODED_BYTES):
            rows = []
            encoded = word_encoder(path).encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            keep = 6 if with_ids else 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:keep], types)], names[:keep])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + (", ids binary" if with_ids else ""))


def lower_bound(lengths: np.ndarray, room: int) -> int:
    """Least number of bins of size ``room`` that the lengths need, by dual feasible functions.

    For each t up to half the room, lengths above ``room - t`` count as whole
    bins, those below t as nothing and the others as they are; the sum over
    ``room`` bounds the bins from below for every t.
    """
    counts = np.bincount(lengths, minlength=room + 1)
    number = np.concatenate([[0], np.cumsum(counts)])
    total = np.concatenate([[0], np.cumsum(counts * np.arange(room + 1))])
    t = np.arange(room // 2 + 1)
    whole = number[-1] - number[room - t + 1]
    between = total[room - t + 1] - total[t]
    return int(np.max(whole + -(-between // room)))


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the room left in each bin.

    Longest first, each goes to the fullest bin that still has room; bins
    stand in stacks by room left, and one bitmap tells which stacks hold any.
    """
    stacks: list[list[int]] = [[] for _ in range(room + 1)]
    held = 0
    left: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = held >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            b = stacks[gap].pop()
            if not stacks[gap]:
                held ^= 1 << gap
        else:
            gap, b = room, len(left)
            left.append(room)
        bins[i], offsets[i] = b, room - gap
        left[b] = gap - size
        if left[b]:
            if not stacks[left[b]]:
                held |= 1 << left[b]
            stacks[left[b]].append(b)
    return bins, offsets, np.array(left, np.int64)


def _passed_on(left: np.ndarray, missed: int, room: int) -> np.ndarray:
    """The emptiest bins, enough to hold the room of ``missed`` bins and one more."""
    order = np.argsort(-left, kind="stable")
    enough = int(np.searchsorted(np.cumsum(left[order]), (missed + 1) * room)) + 1 if missed else 1
    return order[:enough]


def pack_pieces(pieces: DataFrame, room: int = 4096, partition_rows: int = 100_000, rounds: int = 6) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose ``length`` is from 1 to ``room``.

    A partition packs about ``partition_rows`` pieces. ``rounds`` bounds how
    often pieces are exchanged; the last round keeps all that it packs.
    """
    table = stored(pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("piece_row"),
                                 F.col("length").cast("long").alias("size"),
                                 F.monotonically_increasing_id().alias("number")), "pieces")
    waiting, settled = table.select("number", "size"), []
    for turn in range(rounds):
        parts = max(1, -(-waiting.count() // partition_rows))
        last = turn == rounds - 1 or parts == 1

        def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["size"].to_numpy(np.int64)
            bins, offsets, left = best_fit_decreasing(lengths, room)
            final = np.ones(len(left), bool)
            if not last:
                final[_passed_on(left, len(left) - lower_bound(lengths, room), room)] = False
            return pd.DataFrame({"number": group["number"], "size": lengths, "final": final[bins],
                                 "sequence_id": (turn << 56) + (int(key[0]) << 28) + bins, "offset": offsets})

        part = F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(parts)).alias("part")
        packed = stored(waiting.select("number", "size", part).groupBy("part").applyInPandas(
            pack, "number long, size long, final boolean, sequence_id long, offset long"), "packed")
        settled.append(packed.where("final").select("number", "sequence_id", "offset"))
        waiting = packed.where("not final").select("number", "size")
        if last:
            break
    places = settled[0]
    for more in settled[1:]:
        places = places.unionAll(more)
    return table.join(places, "number").select("piece_row.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 4096, separator: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its place in a sequence.

    Sorting the rows of a sequence by ``offset`` and joining their ids
    (``with_ids=True``) gives the training sequence.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, length, separator, with_ids), length)
