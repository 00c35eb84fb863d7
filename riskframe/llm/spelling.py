"""Groups the spelling variants of a corpus: each word's most frequent neighbour, and where that leads.

Two words are near if one inserted, deleted or replaced character makes one of the other.
To find near words without comparing all:

1. Letters are hashed to eight symbols, so a word becomes a reduced word.  Near words have
   reduced words that are equal or themselves one edit apart.
2. Every reduced word's neighbourhood of one edit is generated as 64-bit keys and
   joined with the reduced vocabulary.  Each pair of reduced words is met from one side: the longer
   word reaches the shorter by a deletion, and of two equally long ones the one with the larger symbol
   at the place of the difference reaches the other, so insertions need no keys of their own.
3. The original words of each match are compared; most others never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textarrays import mix
from riskframe.session import materialize, ship_with_tasks

WORD = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
# Words whose keys are generated together have at most this many letters in all.
LETTERS_AT_ONCE = 1 << 17


def words_of(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """(doc_id, word): every run of Latin letters of a text, A to Z in lower case; shorter runs are left out."""
    runs = F.filter(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.length(w) >= min_length)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def reduced_keys(words: np.ndarray, neighbours: bool) -> tuple[np.ndarray, np.ndarray]:
    """(keys, rows) for equally long words, given as rows of code points: the keys of the reduced words
    themselves, followed by those of their neighbours if asked for.  No word gets a key twice.

    A key is the sum of each symbol (1 to 8) times a power of an odd base; it changes in one term
    when one symbol does.
    """
    n, length = words.shape
    powers = np.full(length, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    symbols = mix(words.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
    upto = np.cumsum(symbols * powers, axis=1, dtype=np.uint64)
    whole = upto[:, -1:]
    keys, rows = [whole[:, 0]], [np.arange(n)]
    if neighbours:
        before = upto - symbols * powers
        first_of_run = np.ones((n, length), bool)
        first_of_run[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
        row, at = np.nonzero(first_of_run)
        keys.append((before + (whole - upto) * _INVERSE)[row, at])
        rows.append(row)
        for symbol in range(1, SYMBOLS):
            row, at = np.nonzero(symbols > symbol)
            keys.append(whole[row, 0] + (np.uint64(symbol) - symbols[row, at]) * powers[at])
            rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _with_keys(neighbours: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch["id"].to_numpy(), [w.as_py().encode("utf-32-le") for w in batch["word"]]
            lengths = np.array([len(p) // 4 for p in points])
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                step = max(1, LETTERS_AT_ONCE // length)
                for part in (same[i : i + step] for i in range(0, len(same), step)):
                    letters = np.frombuffer(b"".join(points[i] for i in part), np.uint32).reshape(len(part), length)
                    keys, rows = reduced_keys(letters, neighbours)
                    own = pa.array(np.arange(len(keys)) < len(part))
                    yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(ids[part[rows]]), own], names=["key", "id", "own"])

    return generate


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of (word, n, id) that are one edit apart, in both directions."""
    ship_with_tasks()
    schema = "key long, id long, own boolean"
    given = vocabulary.select("id", "word")
    reached = given.mapInArrow(_with_keys(True), schema)
    reduced = given.mapInArrow(_with_keys(False), schema).select("key", F.col("id").alias("other"))
    pairs = reached.join(reduced, "key").where("IF(own, id < other, id != other)").select("id", "other")
    left = vocabulary.select("id", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = vocabulary.select(F.col("id").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = pairs.join(left, "id").join(right, "other").where(F.levenshtein("a", "b", 1) == 1)
    ways = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return near.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow (word, form) to the end, twice as far with each pass.

    A form is more frequent than its word, so there are no circles.
    """
    found = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = materialize(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: word, form, root, n, n_near (near words) and form_n.

    ``words`` has one row per occurrence, in the column word; other columns are ignored.
    Words shorter than ``min_length`` or rarer than ``min_count`` are left out, and so are
    nulls.  A word's form is its most frequent near word (of equally frequent ones the first in code-point
    order) if that occurs at least ``ratio`` times as often, else null.  The root is reached by
    going from form to form; a word without a form is its own.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its word")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = materialize(counted.withColumn("id", F.xxhash64("word")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = vocabulary.drop("id").join(near, "word", "left")
    is_form = -F.col("best.less") >= F.col("n") * ratio
    judged = materialize(
        judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    rooted = judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
