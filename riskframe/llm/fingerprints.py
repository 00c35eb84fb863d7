"""Document fingerprints from locally consistent parsing.

A text is cut into phrases where its own neighbourhood says so: runs of one
symbol are joined, deterministic coin tossing turns neighbouring symbols into a
handful of labels that still differ, and every local maximum of the labels
starts a phrase.  Each phrase gets a name that depends on its content only, and
the names are parsed again.  Equal passages therefore get the same phrases
inside, wherever they stand.  A fingerprint keeps the smallest phrase name of
each of 128 classes, so two fingerprints show how many phrases two texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textarrays import mix, text_slices
from riskframe.session import ship_with_tasks

# Phrases are about three times as long on each level: about 30 bytes on the third.
LEVELS = 3
CLASSES = 128
EMPTY = 0xFFFF  # no phrase of the text falls into the class
_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _toss(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """2 * (lowest bit in which a symbol differs from the one before it) + that bit.

    Neighbours that differ get labels that differ.  The first symbol of a text
    is compared with its own complement in bit 0, so texts do not influence each other.
    """
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[firsts] = symbols[firsts] ^ symbols.dtype.type(1)
    differ = symbols ^ before
    lowest = differ & (~differ + symbols.dtype.type(1))
    bit = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (bit * np.uint8(2) + ((symbols & lowest) != 0)).astype(np.uint8)


def parse_level(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of texts laid end to end, and the texts' bounds among them."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    firsts = np.unique(bounds[:-1][np.diff(bounds) > 0])
    new = np.ones(n, bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[firsts] = True
    at = np.flatnonzero(new)
    runs, lengths = symbols[at], np.diff(at, append=n)
    firsts, bounds = np.searchsorted(at, firsts), np.searchsorted(at, bounds)

    labels = runs
    for _ in range(3 if runs.dtype == np.uint8 else 4):  # until six labels are left
        labels = _toss(labels, firsts)
    after = np.zeros_like(labels)
    after[:-1] = labels[1:]
    after[firsts[1:] - 1] = 0
    cuts = labels > after
    cuts[1:] &= labels[1:] > labels[:-1]
    cuts[firsts] = True

    starts = np.flatnonzero(cuts)
    offset = np.arange(len(runs)) - np.repeat(starts, np.diff(starts, append=len(runs)))
    values = mix(runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + lengths.astype(np.uint64))
    names = mix(np.add.reduceat(values * _WEIGHTS[offset], starts))
    return names, np.searchsorted(starts, bounds)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """One fingerprint per text: 128 four-digit hex numbers.  Null texts are empty ones."""
    out: list[str] = []
    for _, data, bounds in text_slices(texts):
        symbols = data
        for _ in range(LEVELS):
            symbols, bounds = parse_level(symbols, bounds)
        n = len(bounds) - 1
        least = np.full(n * CLASSES, EMPTY, np.uint32)
        texts_of = np.repeat(np.arange(n), np.diff(bounds))
        kinds = (symbols >> np.uint64(57)).astype(np.int64)
        np.minimum.at(least, texts_of * CLASSES + kinds, ((symbols & np.uint64(0xFFFFFF)) % np.uint64(EMPTY)).astype(np.uint32))
        digits = least.astype(">u2").tobytes().hex()
        size = CLASSES * 4
        out.extend(digits[i * size : (i + 1) * size] for i in range(n))
    return out


def fingerprint_columns(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``{"text": "fingerprint"}``.

    Whole texts are parsed; equal texts get equal fingerprints, and a text that
    stands several times in a batch of rows is parsed once.  Null and empty
    texts share the fingerprint of a text without phrases.  All other columns stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                every = pa.concat_arrays([batch.column(i).fill_null("") for i in places]).dictionary_encode()
                prints = pa.array(fingerprint_texts(every.dictionary), pa.string()).take(every.indices)
                columns = batch.columns
                for k, i in enumerate(places):
                    columns[i] = prints.slice(k * batch.num_rows, batch.num_rows)
                yield pa.record_batch(columns, names=names)

    places = [df.columns.index(c) for c in texts]
    names = [texts.get(c, c) for c in df.columns]
    kinds = ["string" if i in places else f.dataType.simpleString() for i, f in enumerate(df.schema.fields)]
    ship_with_tasks()
    return df.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))


def compare_fingerprints(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal names among the classes that either text uses; 1 for two texts without phrases."""
    x, y = (np.frombuffer(bytes.fromhex("".join(s)), ">u2").reshape(len(s), CLASSES) for s in (a, b))
    used = (x != EMPTY) | (y != EMPTY)
    n = used.sum(axis=1)
    return pd.Series(np.where(n, ((x == y) & used).sum(axis=1) / np.maximum(n, 1), 1.0), index=a.index)


def likeness(a: str, b: str) -> Column:
    """Estimated share of phrases, from 0 to 1, that the texts of two fingerprint columns have in common."""

    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return compare_fingerprints(x, y)

    ship_with_tasks()
    return F.pandas_udf(compare, "double")(F.col(a), F.col(b))


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited forms of them, with their likeness.

    Takes doc_id, text, edited, next_text.  ``near_edited`` compares a text with
    its edited form, ``near_next`` with the unrelated text beside it.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    source = docs.select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "text", "edited", "next_text"
    )
    prints = fingerprint_columns(source, {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": "next_fingerprint"})
    return prints.withColumns(
        {"near_edited": likeness("fingerprint", "edited_fingerprint"), "near_next": likeness("fingerprint", "next_fingerprint")}
    ).drop("next_fingerprint")
