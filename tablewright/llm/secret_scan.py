"""Secrets in texts: known forms by pattern, and random strings by character Markov models.

Everything runs as DataFrame expressions. Three patterns find assignments
(``password = ...``), access keys and long hexadecimal strings. Two first-order
Markov models over characters, one of random strings and one of ordinary
identifiers, then judge every other long string: where the log-likelihood ratio
favours the random model by ``LEAST_RATIO``, it is reported as well.

The models are trained from samples that the patterns label: values of pattern
matches are random, and long words of letters alone are ordinary. At most
``sample`` different strings of each label are used, chosen by hash, however
often each occurs; counts per pair of characters, a table of fixed size, are all
that leaves the cluster.

Characters that a sample lacks keep a fixed chance, whatever the sample's size.
Marks such as ``-`` and ``_`` weigh nothing: the ordinary sample cannot hold
them, though ruler lines, paths and names do.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
# Pattern per kind, in reporting order. Values of assignments shorter than 8 characters are dropped after matching.
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
LEAST_VALUE = 8

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"\b[A-Za-z][a-z]{7,}\b"
LEAST_RATIO = 10.0
BACKING = 20    # pairs that the general frequency of a character counts for
# Share of each model that gives all characters the same chance. Random strings may use any letter or digit.
EVEN_RANDOM, EVEN_ORDINARY = 0.1, 0.01
SPANS = "array<struct<start: bigint, order: int, kind: string, end: bigint, value: string>>"
GAPS = "array<struct<start: bigint, end: bigint>>"
BLOCK = 256     # array elements that are gathered at a time
PIECE = 1024    # characters


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though lambdas inside ``body`` use it for every element."""
    return F.transform(F.array(value), body)[0]


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], made: str) -> Column:
    """Carry a number, 0 at first, over an array: ``step`` takes it with an item and gives the next one and an array.

    Returns these arrays (of type ``made``) as one. An array grows by copying, so items are taken in blocks: the
    time stays close to linear however many there are.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")),
                         lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))

    def add_item(done: Column, item: Column) -> Column:
        number, out = step(done["number"], item)
        return F.struct(number.cast("long").alias("number"), F.concat(done["out"], out.cast(made)).alias("out"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["number"].alias("number"), F.array().cast(made).alias("out"))
        return F.aggregate(block, start, add_item, lambda last: F.struct(
            last["number"].alias("number"), F.concat(done["blocks"], F.array(last["out"])).alias("blocks")))

    return F.aggregate(blocks, F.struct(F.lit(0).cast("long").alias("number"),
                                        F.array().cast(f"array<{made}>").alias("blocks")),
                       add_block, lambda done: F.flatten(done["blocks"]))


def _spans(text: Column, pattern: str, kind: str, order: int) -> Column:
    """Leftmost matches that do not overlap, with their places in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What stands before each match gives its place.
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def place(at: Column, step: Column) -> tuple[Column, Column]:
        start = at + step["gap"]
        end = start + F.length(step["value"])
        return end, F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                                     end.alias("end"), step["value"].alias("value")))

    return F.when(F.regexp_like(text, F.lit(pattern)), _let(steps, lambda s: _running(s, place, SPANS))) \
        .otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Array of the pattern matches in a text, by start and then kind."""
    kinds = [_spans(text, pattern, kind, order) for order, (kind, pattern) in enumerate(PATTERNS.items())]
    kinds[0] = F.filter(kinds[0], lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= LEAST_VALUE)
    return F.array_sort(F.concat(*kinds))


def _pair_numbers(value: Column) -> Column:
    """Number in the ratio table of each pair of neighbouring characters; the last character has NULL."""
    def number(character: Column) -> Column:
        return F.call_function("instr", F.lit(ALPHABET), character)
    characters = F.split(value, "")
    return F.zip_with(characters, F.slice(characters, F.lit(2), F.length(value)),
                      lambda first, second: (number(first) - 1) * len(ALPHABET) + number(second))


def train_ratios(docs: DataFrame, text_col: str = "text", sample: int = 20_000) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of neighbouring characters.

    Without any samples every ratio is 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.concat(*[F.transform(F.regexp_extract_all(text, F.lit(p), F.lit(2 if k == "assign" else 0)), lambda v: v)
                       for k, p in PATTERNS.items()])
    random = docs.select(F.explode(F.filter(spans, lambda v: F.length(v) >= 16)).alias("value"))
    ordinary = docs.select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))).alias("value"))
    size = len(ALPHABET)
    models = []
    for values, even in ((random, EVEN_RANDOM), (ordinary, EVEN_ORDINARY)):
        chosen = values.distinct().orderBy(F.xxhash64("value"), "value").limit(sample)
        pairs = chosen.select(F.explode(_pair_numbers(F.col("value"))).alias("pair"))
        counts = dict(pairs.where(F.col("pair").between(1, size * size)).groupBy("pair").count().collect())
        models.append(_log_chances([counts.get(i + 1, 0) for i in range(size * size)], even))
    return [a - b if ALPHABET[i % size].isalnum() else 0.0 for i, (a, b) in enumerate(zip(*models))]


def _log_chances(counts: list[int], even: float) -> list[float]:
    """Log chance of each character after each other one; rare pairs lean on how common the second character is.

    ``even`` is the share of the chance that all characters have alike.
    """
    size = len(ALPHABET)
    total = sum(counts)
    common = [sum(counts[second::size]) / total if total else 1 / size for second in range(size)]
    rows = [sum(counts[first * size:(first + 1) * size]) for first in range(size)]
    return [math.log((1 - even) * (n + BACKING * common[i % size]) / (rows[i // size] + BACKING) + even / size)
            for i, n in enumerate(counts)]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Long strings that the model of random strings explains better."""
    table = F.array(*[F.lit(round(r, 4)) for r in ratios])

    def ratio(value: Column) -> Column:
        return F.aggregate(_pair_numbers(value), F.lit(0.0),
                           lambda total, pair: total + F.coalesce(F.get(table, pair - 1), F.lit(0.0)))

    candidates = _spans(text, CANDIDATE, "random", len(PATTERNS))
    return F.filter(candidates, lambda s: ratio(s["value"]) >= LEAST_RATIO)


def _without_overlaps(spans: Column) -> Column:
    """Spans in order of places, without the random strings that a pattern match overlaps."""
    def random(span: Column) -> Column:
        return span["order"] == len(PATTERNS)

    def keep(covered: Column, span: Column) -> tuple[Column, Column]:    # ``covered``: where matches so far end
        return (F.when(random(span), covered).otherwise(F.greatest(covered, span["end"])),
                F.when(random(span) & (span["start"] < covered), F.array().cast(SPANS)).otherwise(F.array(span)))

    # Random strings never overlap each other, so a span that begins inside one is a match.
    free = F.filter(spans, lambda s, i: ~random(s) | F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True)))
    return _let(free, lambda f: _running(f, keep, SPANS))


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, text_col: str = "text",
                 into: str = "secrets") -> DataFrame:
    """Add an array column of secrets: kind, start and end in characters (end exclusive) and value.

    Pattern matches come first in the order of places; random strings that
    overlap none of them are added. NULL texts count as empty. ``ratios`` come
    from :func:`train_ratios`, by default over the same documents.
    """
    ratios = train_ratios(docs, text_col) if ratios is None else ratios
    text = F.coalesce(F.col(text_col), F.lit(""))
    both = F.struct(pattern_spans(text).alias("base"), random_spans(text, ratios).alias("random"))
    spans = _let(both, lambda b: F.when(F.size(b["random"]) == 0, b["base"]).otherwise(
        _let(F.array_sort(F.concat(b["base"], b["random"])), _without_overlaps)))
    return docs.withColumn(into, spans)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_summary(found: DataFrame, spans_col: str = "secrets") -> DataFrame:
    """Counts per pattern, a digest of the pattern matches, and all spans, per document."""
    spans = F.col(spans_col)

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in PATTERNS]
    base = spans_text(F.filter(spans, lambda s: s["kind"].isin(*PATTERNS)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans_text(spans).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; columns and their order stay. NULL texts stay NULL."""
    into = reduce(lambda name, _: name + "_" if name in docs.columns else name, docs.columns, "secrets")
    found = find_secrets(docs, text_col=text_col, into=into)
    text = F.col(text_col)

    def gap(at: Column, span: Column) -> tuple[Column, Column]:
        # Overlapping spans count as one: a span that begins inside masked text only moves its end.
        before = F.array(F.struct(at.alias("start"), span["start"].alias("end")))
        return F.greatest(at, span["end"]), F.when(span["start"] < at, F.array().cast(GAPS)).otherwise(before)

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PIECE).cast("int")
        near = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), (start % PIECE + 1).cast("int"), (end - start).cast("int"))

    # The text is cut into pieces once, so that no gap is looked up from the start of the text.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    end = F.struct(F.array_max(F.transform(F.col(into), lambda s: s["end"])).alias("start"),
                   F.length(text).cast("long").alias("end"))
    gaps = F.concat(_running(F.col(into), gap, GAPS), F.array(end).cast(GAPS))
    masked = _let(pieces, lambda p: F.array_join(F.transform(gaps, lambda g: between(p, g["start"], g["end"])), mask))
    clean = F.when(F.size(into) > 0, masked).otherwise(text)
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
