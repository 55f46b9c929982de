"""Licence notices in texts, found through a positional index of rare words.

Every notice template is a sequence of words. A licence word's weight is its
inverse frequency over the templates. A text's words are looked up in the
licence vocabulary; where one of a template's rarest words stands, its postings
give the place at which the template would begin, and the other template words
are compared at their relative positions. A notice counts where the matching
words carry most of the template's weight and its mandatory key phrase stands
there word for word.

Short phrases (``PHRASES``) are templates that must match in full, at every place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.text_arrays import FOLDED_VALUES, byte_class, prefix_sums, slices, stretch_hashes, utf8, words

# Phrases reported at every place, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual licence notices: label, words of the notice, and the phrase that must stand in it.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "released into the public domain under cc0 1 0", "cc0"),
]

# Word characters: digits, letters and every byte of a non-ASCII character.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LEAST_COVERAGE = 0.75
RARE_WORDS = 3
MATCHES = "array<struct<label: string, phrase: boolean, first_word: bigint, n_words: int, coverage: double>>"


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    starts, ends, _ = words(data, np.array([0, len(data)]), WORD_BYTES)
    return stretch_hashes(prefix_sums(data, FOLDED_VALUES), starts, ends)


class NoticeIndex:
    """Templates, the licence vocabulary with weights, and each template's rarest words."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str, str]]):
        entries = [(label, text, text, True) for text, label in phrases.items()]
        entries += [(label, text, key, False) for label, text, key in notices]
        hashed = [_word_hashes(text) for _, text, _, _ in entries]
        self.vocabulary, counts = np.unique(np.concatenate([np.unique(h) for h in hashed]), return_counts=True)
        weights = np.log(1 + len(entries) / counts)
        self.templates = []
        for (label, text, key, phrase), hashes in zip(entries, hashed):
            ids = np.searchsorted(self.vocabulary, hashes)
            key_words = key.split(" ")
            key_at = next(i for i in range(len(ids)) if text.split(" ")[i:i + len(key_words)] == key_words)
            rare = np.argsort(-weights[ids], kind="stable")[:1 if phrase else RARE_WORDS]
            self.templates.append((label, phrase, ids, weights[ids] / weights[ids].sum(), rare,
                                   slice(key_at, key_at + len(key_words))))

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Words per text, and matches (text, first word, label, phrase, number of words, coverage)."""
        starts, ends, owner = words(data, offsets, WORD_BYTES)
        n_words = np.bincount(owner, minlength=len(offsets) - 1)
        first = np.cumsum(n_words) - n_words
        hashes = stretch_hashes(prefix_sums(data, FOLDED_VALUES), starts, ends)
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids[self.vocabulary[ids] != hashes] = -1
        hits = np.flatnonzero(ids >= 0)
        order = np.argsort(ids[hits], kind="stable")
        places, bounds = hits[order], np.searchsorted(ids[hits][order], np.arange(len(self.vocabulary) + 1))
        found = []
        for label, phrase, template, weights, rare, key in self.templates:
            at = np.unique(np.concatenate([places[bounds[template[r]]:bounds[template[r] + 1]] - r for r in rare]))
            # The template must lie inside one text.
            at = at[(at >= 0) & (at + len(template) <= len(ids))]
            at = at[owner[at] == owner[at + len(template) - 1]]
            same = ids[at[:, None] + np.arange(len(template))] == template
            coverage = same @ weights
            good = same[:, key].all(axis=1) & (same.all(axis=1) if phrase else coverage >= LEAST_COVERAGE)
            for place, share in zip(at[good].tolist(), coverage[good].tolist()):
                text = int(owner[place])
                found.append((text, place - int(first[text]), label, phrase, len(template), min(1.0, share)))
        return n_words, sorted(found)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per document: its number of words and every licence phrase and notice in it, by place.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. NULL texts count as empty.
    """
    chosen = (PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(*chosen)
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()),
                                   ("n_words", pa.int32()), ("coverage", pa.float64())]))
        for batch in slices(batches, "text"):
            n_words, found = index.scan(*utf8(batch.column("text")))
            matches: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text, first_word, label, phrase, length, share in found:
                matches[text].append({"label": label, "phrase": phrase, "first_word": first_word, "n_words": length,
                                      "coverage": share})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                              pa.array(matches, kind)], ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, matches {MATCHES}")


def license_summary(scanned: DataFrame) -> DataFrame:
    """Counts, labels and a score per document from :func:`scan_licenses`."""
    phrases = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    places = F.transform(phrases, lambda m: m["first_word"])
    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("score"))
