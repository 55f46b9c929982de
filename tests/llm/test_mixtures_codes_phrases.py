"""Packing by source, vector codes and phrases against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import collocations, mixture_packing, vector_codes

ODD_TEXTS = [None, "", " \t ", "One", "x" * 3000, "été. " * 900]


def documents(spark, rows):
    """Rows of (text, lang, source), with extra columns whose names also occur inside the jobs."""
    return spark.createDataFrame([(i, *row, 1, "p", 2) for i, row in enumerate(rows)], (
        "doc_id long, text string, lang string, source string, queue int, place string, start long")).repartition(5)


def prose(seed: int, n: int, letters: str = "aeioustrnl") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(1, 3))) for _ in range(n))


@pytest.mark.parametrize("most_queues", [1000, 4])    # with 4, small sources share a queue
def test_mixture_holds_every_token_once_and_follows_the_shares(spark, most_queues):
    r = random.Random(4)
    sources = ["big"] * 60 + ["a", "b", None] * 15 + ["tiny"]
    rows = [(prose(i, r.choice([3, 300, 900])), "en", s) for i, s in enumerate(sources)]
    rows += [(text, "en", "a") for text in ODD_TEXTS] + [(prose(999, 20000), "en", "b")]
    length, quantum = 256, 32
    docs = documents(spark, rows)
    pieces = mixture_packing.pack_mixture(docs, length=length, quantum=quantum, most_queues=most_queues,
                                          with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        found[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, (text, *_) in enumerate(rows):
        parts = sorted(found[i], key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist() == ids
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    total = sum(p.length for p in pieces)
    assert len(sequences) == -(-total // length)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
    if most_queues == 1000:
        share = {s: sum(p.length for p in pieces if rows[p.doc_id][2] == s) / total for s in ("big", "a", "b", None)}
        order, given = sorted(sequences), Counter()
        for n, sequence in enumerate(order[:-3], 1):
            for p in sequences[sequence]:
                given[rows[p.doc_id][2]] += p.length
            assert all(abs(given[s] - n * length * share[s]) < 5 * quantum for s in share)


def test_mixture_follows_given_shares_until_a_source_runs_out(spark):
    docs = documents(spark, [(prose(i, 400), "en", "ab"[i % 2]) for i in range(60)])
    pieces = mixture_packing.pack_mixture(docs, {"a": 0.75, "b": 0.25}, length=512, quantum=64).collect()
    first = [p for p in pieces if p.sequence_id < 20]
    assert sum(p.length for p in first if p.doc_id % 2 == 0) / (20 * 512) == pytest.approx(0.75, abs=0.02)
    assert len({p.sequence_id for p in pieces}) == -(-sum(p.length for p in pieces) // 512)
    assert mixture_packing.pack_mixture(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixture_packing.pack_mixture(docs, length=100, quantum=64)


def lloyd(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Plain k-means over each part of the integer vectors, with Python integers."""
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    codes, errors, books = defaultdict(str), Counter(), []
    for part in range(parts):
        cut = {i: v[part * width:(part + 1) * width] for i, v in whole.items()}
        book = [cut[i] for i in sorted(cut)[:entries]]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v)[1]].append(v)
            book = [[sum(c) // len(members[k]) for c in zip(*members[k])] if members[k] else e
                    for k, e in enumerate(book)]
        for i, v in cut.items():
            error, code = nearest(v)
            codes[i] += f"{code:02x}"
            errors[i] += error
        books += [x for e in book for x in e]
    return codes, errors, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


@pytest.mark.parametrize("n, entries, spread", [(700, 40, 0.02), (300, 256, 0.5), (5, 8, 1.0), (90, 30, 0.0)])
def test_vector_codes_match_plain_k_means(spark, n, entries, spread):
    r = np.random.default_rng(n)
    centres = r.normal(size=(9, 12))
    vectors = {3 * i: (centres[i % 9] + spread * r.normal(size=12)).tolist() for i in range(n)}
    labels = {i: [None, 1, 2][i % 3] if n > 5 else None for i in vectors}
    labels = {i: label if i % 2 else None for i, label in labels.items()}
    odd = [(-1, None), (-2, []), (-3, [None] * 12), (-4, [float("nan")] + [0.0] * 11), (-5, [float("inf")] * 12),
           (-6, [1.0] * 8)]
    rows = [(i, v, labels[i], "extra") for i, v in vectors.items()] + [(i, v, 1, "extra") for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error string").repartition(3)
    coded = vector_codes.code_report(*vector_codes.compress_vectors(table, entries=entries))
    codes, errors, digest = lloyd(vectors, 4, entries, 4)
    by_label = Counter()
    for i, error in errors.items():
        by_label[labels[i]] += error
    assert coded.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert Counter(map(tuple, coded.collect())) == Counter(
        (i, codes[i], errors[i], by_label[labels[i]], digest) for i in vectors)


def test_vector_codes_of_empty_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, 7), (1, [0.5] * 4, 7), (None, [0.25] * 4, 7)],
                                  "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(table)
    mean = (512 + 512 + 256) // 3
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [
        (0, "00000000", 4 * (256 - mean) ** 2), *[(1, "00000000", 4 * (512 - mean) ** 2)] * 2]
    assert books.shape == (4, 1, 1)
    assert vector_codes.code_report(*vector_codes.compress_vectors(table.where("label = 0"))).count() == 0


def mined(rows, longest, min_count, top):
    """Phrases by their definition: every count from the texts, every longer phrase compared."""
    counts, totals = Counter(), Counter()
    for text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *found[i:i + size]) for i in range(len(found) - size + 1))
    frequent = [p for p, a in counts.items() if a >= min_count and len(p) > 2]
    result = defaultdict(list)
    for phrase in frequent:
        lang, found, a = phrase[0], phrase[1:], counts[phrase]
        if any(len(o) > len(phrase) and o[0] == lang and counts[o] >= a
               and any(o[i:i + len(found)] == found for i in range(1, len(o))) for o in frequent):
            continue
        cuts = [(counts[lang, *found[:k]], counts[lang, *found[k:]]) for k in range(1, len(found))]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        result[lang].append((-score, -a, " ".join(found).encode(), left, right))
    return {(lang, rank, p.decode(), -a, x, y, totals[lang], -score) for lang, rows in result.items()
            for rank, (score, a, p, x, y) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("chunk", [collocations.CHUNK, 500])
def test_phrases_match_their_definition(spark, chunk, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    r = random.Random(8)
    common = ["new york city", "of the", "Of\tThe  people", "é à ü", "a a a a a a", "\x1c　x y z w v u"]
    rows = [(" ".join(r.choice([*common, prose(i * 50 + j, 4, "abc"), "end.", "end\nof", "stop,the"]) for j in range(60)),
             r.choice(["en", "en", "fr", None, "und"]), "s") for i in range(60)]
    # Two long words that many hashes made of sums of powers cannot tell apart.
    words = ["".join("ab"[bin(i).count("1") + flip & 1] for i in range(2048)) for flip in (0, 1)]
    rows += [(text, "en", "s") for text in [*ODD_TEXTS, *[f"{w} {w}. " * 6 for w in words]]]
    docs = documents(spark, rows)
    got = collocations.collocations(docs, longest=4, min_count=9, top=50).collect()
    assert {tuple(row) for row in got} == mined(rows, 4, 9, 50) and len(got) > 60


def test_phrases_of_an_empty_table_and_large_products(spark):
    docs = documents(spark, [("ab cd " * 3, "en", "s")])
    assert collocations.collocations(docs.limit(0)).count() == 0
    huge = 10 ** 15
    value = spark.sql(f"SELECT (1000 * CAST({huge} AS DECIMAL(16)) * CAST({huge} AS DECIMAL(18)))"
                      f" div (CAST({huge - 1} AS DECIMAL(18)) * CAST({huge - 7} AS DECIMAL(18))) AS score").first().score
    assert value == 1000 * huge * huge // ((huge - 1) * (huge - 7))
