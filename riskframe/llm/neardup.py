"""Near-duplicate documents by improved consistent weighted sampling.

A text is a weighted set of five-word shingles: occurrences times inverse
document frequency, so boilerplate counts less.  Consistent weighted sampling
draws shingles such that two texts draw the same one with a probability equal to
their weighted Jaccard similarity.  Texts that agree in all draws of a band
become candidates, the exact similarity decides, and linked texts form a class.
Candidates of one class need no comparison; all others get one.

Document frequencies come from a count sketch of fixed size over all distinct texts:
its error is a fixed share of the corpus at any size, and boilerplate stands out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import may_be_in, merged_array
from riskframe.llm.textarrays import WordHasher, mix, ngram_hashes, row_runs, text_slices, within
from riskframe.session import materialize, ship_with_tasks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Texts at the threshold agree in some band of three draws with a probability above 99.9 %.
BANDS, DRAWS = 10, 3

# Texts of a bucket are compared in blocks of about this many bytes.
BLOCK_BYTES = 1 << 19

COUNTERS = 1 << 20
# A rare shingle weighs at most this many times one that every text has.  Weights without a bound grow with
# the corpus, and the few words edited in a copy would come to outweigh all that it shares with its large group.
MAX_WEIGHT_RATIO = 2
_ID_BITS = np.uint64(40)
_ID_MASK = np.uint64((1 << 40) - 1)


class Shingles:
    """Weighted shingle sets of text slices."""

    def __init__(self) -> None:
        self.hasher = WordHasher()

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, shingle id, occurrences), sorted by text and id.

        A text of one to four words is one shingle.
        """
        words = self.hasher.words(data, offsets)
        at, texts = within(words.bounds, SHINGLE_WORDS)
        ids = ngram_hashes(words.hashes, SHINGLE_WORDS)[at]
        counts = np.diff(words.bounds)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        if len(short):
            own = [ngram_hashes(words.hashes[words.bounds[t] : words.bounds[t + 1]], int(counts[t]))[0] for t in short]
            texts, ids = np.concatenate((texts, short)), np.concatenate((ids, np.array(own, np.uint64)))
        keys = (texts.astype(np.uint64) << _ID_BITS) | (ids >> (np.uint64(64) - _ID_BITS))
        keys.sort()
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        return (keys[first] >> _ID_BITS).astype(np.int64), keys[first] & _ID_MASK, np.diff(first, append=len(keys))


def _counter(ids: np.ndarray) -> np.ndarray:
    return (mix(ids) & np.uint64(COUNTERS - 1)).astype(np.int64)


def distinct_texts(texts: DataFrame) -> DataFrame:
    """Every text of a one-column DataFrame once; only texts that occur more than once are sent anywhere."""
    hashed = texts.select(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), "text")
    repeated = materialize(hashed.groupBy("a", "b").count().where("count > 1").select("a"), "repeated-texts")
    open_rows = may_be_in(repeated)(F.col("a"))
    return hashed.where(~open_rows).union(hashed.where(open_rows).dropDuplicates(["a", "b"])).select("text")


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Logarithmic inverse document frequency per counter, from every distinct text of a one-column DataFrame.

    It depends on the share of texts that have a shingle, not on their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        shingles, counts = Shingles(), np.zeros(COUNTERS + 64, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for _, data, offsets in text_slices(batch.column(0)):
                counts += np.bincount(_counter(shingles.of(data, offsets)[1]), minlength=len(counts))
        return counts

    merged = merged_array(distinct_texts(texts), count, np.add)
    if merged is None:
        return np.ones(COUNTERS, np.float32)
    counts, n = merged[:COUNTERS], merged[-1]
    # What every counter gets from the many rare shingles is background.
    frequency = np.maximum(counts - np.median(counts), 0)
    return np.minimum(np.log(2 + n / (1 + frequency)), MAX_WEIGHT_RATIO * np.log(3)).astype(np.float32)


class Sampler:
    """Consistent weighted draws.

    The three random numbers that a draw needs for a shingle are read from tables, at a place
    that depends on shingle and draw; shingles at the same place are told apart by further hash bits.
    """

    PLACE_BITS = np.uint64(14)

    def __init__(self) -> None:
        random = np.random.default_rng(20)
        n = 1 << int(self.PLACE_BITS)
        self.r = random.gamma(2, 1, n).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, n)).astype(np.float32)
        self.beta = random.random(n, np.float32)
        self.factors = mix(np.arange(1, BANDS * DRAWS + 1, dtype=np.uint64)) | np.uint64(1)

    def bands(self, texts: np.ndarray, ids: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """An n x BANDS table of hashes of each text's draws; texts without a shingle have zeros."""
        out = np.zeros((n, BANDS), np.uint64)
        if not len(ids):
            return out
        starts = np.flatnonzero(np.concatenate(([True], texts[1:] != texts[:-1])))
        log_w, spread = np.log(weights), mix(ids + np.uint64(1))
        drawn = np.zeros((len(starts), BANDS), np.uint64)
        for k, factor in enumerate(self.factors):
            hashed = spread * factor
            place = (hashed >> (np.uint64(64) - self.PLACE_BITS)).astype(np.int32)
            r, beta = self.r[place], self.beta[place]
            t = np.floor(log_w / r + beta)
            rank = self.log_c[place] - r * (t - beta + 1)
            # Order floats as unsigned integers, to find the least rank and its shingle in one pass.
            bits = rank.view(np.int32)
            ordered = (bits ^ ((bits >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64) + (1 << 31)
            who = ((hashed >> np.uint64(18)) ^ (t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1))) & np.uint64(0xFFFFFFFF)
            least = np.minimum.reduceat((ordered.astype(np.uint64) << np.uint64(32)) | who, starts)
            band = k // DRAWS
            drawn[:, band] = mix(drawn[:, band] * np.uint64(31) + (least & np.uint64(0xFFFFFFFF)) + np.uint64(1))
        out[texts[starts]] = drawn
        return out


def signatures(docs: DataFrame, idf: Broadcast) -> DataFrame:
    """(id, a, b, bands) for (id, text): a 128-bit hash of the text, and its bands (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sampler, weight = Shingles(), Sampler(), idf.value
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(3)):
                n = len(offsets) - 1
                texts, ids, times = shingles.of(data, offsets)
                bands = sampler.bands(texts, ids, times.astype(np.float32) * weight[_counter(ids)], n)
                empty = np.bincount(texts, minlength=n) == 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()), mask=pa.array(empty))
                yield pa.record_batch([*(c.slice(first, n) for c in batch.columns[:3]), lists], names=["id", "a", "b", "bands"])

    ship_with_tasks()
    source = docs.select("id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), "text")
    return source.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, a long, b long, bands array<long>")


def bucket_members(distinct: DataFrame) -> DataFrame:
    """(id, band, hash, leaders) for each text that shares a band; takes (id, times, bands), times counting equal texts.

    The leaders (company, leader) of a bucket are its most and its least central
    text and a drawn one.  A text is central if many rows share its
    buckets (its company), and among equals the one with most copies.  An original is, so its edited
    copies meet it although they may be unlike each other; texts at a group's edge meet all others.
    """
    members = distinct.where("id IS NOT NULL").select("id", "times", F.posexplode("bands").alias("band", "hash"))
    sizes = members.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("texts"), F.sum("times").alias("rows")).where("texts > 1")
    members = materialize(members.join(sizes, ["band", "hash"]).select("id", "times", "band", "hash", "rows"), "bucket-members")
    central = members.groupBy("id").agg(F.sum("rows").alias("company"), F.max("times").alias("copies"))
    rank = F.struct("company", "copies", F.xxhash64("id").alias("tie"), "id")
    drawn = F.struct(F.xxhash64("band", "id").alias("order"), "company", "id")
    found = [F.struct(x["company"].alias("company"), x["id"].alias("leader")) for x in (F.max(rank), F.min(rank), F.min(drawn))]
    leaders = members.join(central, "id").groupBy("band", "hash").agg(F.array_distinct(F.array(*found)).alias("leaders"))
    return members.join(leaders, ["band", "hash"]).select("id", "band", "hash", "leaders")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs (id, leader, company) of texts and the leaders of their buckets; they grow with the number of texts, not with its square."""
    return members.select("id", F.inline("leaders")).where("id != leader").select("id", "leader", "company").distinct()


def _unordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "leader").alias("u"), F.greatest("id", "leader").alias("v")).distinct()


def weighted_similarity(pairs: DataFrame, idf: Broadcast) -> DataFrame:
    """(u, v, similarity) for (u, v, text_u, text_v): weighted Jaccard of the whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, weight = Shingles(), idf.value
        for whole in batches:
            sizes = [pc.binary_length(c).to_numpy() for c in whole.columns[2:]]
            for first, last in row_runs(np.append(0, np.cumsum(np.add(*sizes, dtype=np.int64)))):
                batch = whole.slice(first, last - first)
                n, sides = batch.num_rows, []
                for column in batch.columns[2:]:
                    (_, data, offsets), = text_slices(column, 1 << 62)
                    texts, ids, times = shingles.of(data, offsets)
                    sides.append((texts, (texts.astype(np.uint64) << _ID_BITS) | ids, times * weight[_counter(ids)].astype(np.float64)))
                (tu, ku, wu), (tv, kv, wv) = sides
                _, i, j = np.intersect1d(ku, kv, assume_unique=True, return_indices=True)
                shared = np.bincount(tu[i], np.minimum(wu[i], wv[j]), n)
                total = np.bincount(tu, wu, n) + np.bincount(tv, wv, n) - shared
                yield pa.record_batch([*batch.columns[:2], pa.array(shared / np.maximum(total, 1e-9))], names=["u", "v", "similarity"])

    ship_with_tasks()
    kind = pairs.schema["u"].dataType.simpleString()
    return pairs.select("u", "v", "text_u", "text_v").mapInArrow(run, f"u {kind}, v {kind}, similarity double")


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every id in links (u, v): the smallest id that it hangs together with.

    Alternates two steps until nothing changes: larger neighbours of a node move
    to its smallest neighbour, then smaller ones do.  Each step is a grouped
    minimum and a join, so a node may have any number of links.
    """
    links = materialize(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = materialize(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        links = materialize(small.distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("id"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
        state = now


def similar_pairs(pairs: DataFrame, texts: DataFrame, idf: Broadcast) -> DataFrame:
    """The pairs (u, v) whose whole texts, from (id, text), are similar enough."""
    pairs = materialize(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    key = F.xxhash64("id")
    needed = materialize(texts.where(may_be_in(wanted.select(key))(key)).join(wanted, "id", "left_semi"), "pair-texts")
    # Texts grow with the corpus, so they are never broadcast.
    side = lambda c: needed.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")).hint("merge")
    compared = weighted_similarity(pairs.join(side("u"), "u").join(side("v"), "v"), idf)
    return compared.where(F.col("similarity") >= MIN_SIMILARITY).select("u", "v")


def links_between_classes(members: DataFrame, roots: DataFrame, texts: DataFrame, idf: Broadcast) -> DataFrame:
    """Pairs (u, v) of similar texts that share a bucket but no class, when all texts were compared with their leaders.

    Takes the buckets whose other texts are of several classes.  A large class
    of a bucket is dealt into blocks of its own, small ones share blocks, and every two
    blocks that may hold different classes meet in one group.
    """
    bucket = ["band", "hash"]
    others = members.where(~F.array_contains("leaders.leader", F.col("id"))).select("id", *bucket)
    others = materialize(others.join(roots, "id", "left").select("id", *bucket, F.coalesce("root", "id").alias("root")), "bucket-others")
    mixed = others.groupBy(*bucket).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select(*bucket, "low")
    others = materialize(others.join(mixed, bucket), "open-buckets")
    wanted = others.select("id").distinct()
    key = F.xxhash64("id")
    needed = materialize(texts.where(may_be_in(wanted.select(key))(key)).join(wanted, "id", "left_semi"), "open-texts")
    others = others.join(needed.groupBy("id").agg(F.max(F.octet_length("text")).alias("bytes")), "id")

    classes = others.groupBy(*bucket, "root").agg(F.sum("bytes").alias("n"))
    large = F.col("n") > BLOCK_BYTES
    small = classes.groupBy(*bucket).agg(F.sum(F.when(~large, F.col("n"))).alias("n_small"))
    blocks = F.ceil(F.when(large, F.col("n")).otherwise(F.col("n_small")) / BLOCK_BYTES)
    block = F.struct(large.alias("large"), F.when(large, F.col("root")).otherwise(F.col("low")).alias("owner"), F.pmod(F.xxhash64("id"), blocks).alias("part"))
    placed = others.join(classes.join(small, bucket), [*bucket, "root"]).select("id", "root", *bucket, block.alias("block"))
    placed = materialize(placed, "text-blocks")

    first = placed.select(*bucket, F.col("block").alias("first")).distinct()
    meetings = first.join(first.withColumnRenamed("first", "second"), bucket).where(
        "first <= second AND NOT (first.large AND second.large AND first.owner = second.owner)")
    meetings = meetings.select(*bucket, F.xxhash64(*bucket, "first", "second").alias("meeting"), F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))

    kind = placed.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        shingles, weight = Shingles(), idf.value
        (_, data, offsets), = text_slices(group["text"].combine_chunks(), 1 << 62)
        owners, ids, times = shingles.of(data, offsets)
        weights = times * weight[_counter(ids)].astype(np.float64)
        n = group.num_rows
        total, bounds = np.bincount(owners, weights, n), np.searchsorted(owners, np.arange(n + 1))
        names, places = np.unique(ids, return_inverse=True)
        root = group["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        own, u, v = np.zeros(len(names)), [], []
        # One text of each pair is outside the largest class.
        for i in np.flatnonzero(root != np.bincount(root).argmax()):
            mine = slice(bounds[i], bounds[i + 1])
            own[places[mine]] = weights[mine]
            shared = np.bincount(owners, np.minimum(own[places], weights), n)
            own[places[mine]] = 0
            like = np.flatnonzero((root != root[i]) & (shared >= MIN_SIMILARITY * np.maximum(total + total[i] - shared, 1e-9)))
            u += [i] * len(like)
            v += like.tolist()
        found = group["id"].combine_chunks()
        return pa.table({"u": found.take(pa.array(u, pa.int64())), "v": found.take(pa.array(v, pa.int64()))})

    ship_with_tasks()
    met = placed.join(meetings, [*bucket, "block"]).select("id", "root", "meeting").join(needed.hint("merge"), "id")
    return met.groupBy("meeting").applyInArrow(compare, f"u {kind}, v {kind}")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and class_id, the smallest id among its near-duplicates.

    Equal texts share a class, and so do texts linked by a similarity of at
    least 0.8, directly or through others.  Null texts are empty ones; texts
    without words have equal texts as their only duplicates.  Rows that share an
    id share a class; a row without an id joins the class of its equal texts, or has none.

    Each text is first compared with its most central candidate.  That links most
    groups, and of the other pairs only those between different classes are compared:
    first with the other leaders of its buckets, then with all that is left in them.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    idf = spark.sparkContext.broadcast(inverse_frequencies(texts.select("text")))  # COUNTERS numbers at any size
    signed = materialize(signatures(texts, idf), "signatures")
    distinct = materialize(signed.groupBy("a", "b").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("times"), F.first("bands").alias("bands")), "distinct-texts")

    members = materialize(bucket_members(distinct), "buckets")
    pairs = materialize(leader_pairs(members), "candidates")
    central = materialize(_unordered(pairs.groupBy("id").agg(F.max(F.struct("company", "leader"))["leader"].alias("leader"))), "central-pairs")
    roots = connected(similar_pairs(central, texts, idf))

    rest = _unordered(pairs).join(central, ["u", "v"], "left_anti")
    for end in ("u", "v"):
        rest = rest.join(roots.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    apart = rest.where(F.coalesce("root_u", "u") != F.coalesce("root_v", "v")).select("u", "v")
    links = roots.where("id != root").select(F.col("id").alias("u"), F.col("root").alias("v"))
    roots = connected(links.union(similar_pairs(apart, texts, idf)))
    links = roots.where("id != root").select(F.col("id").alias("u"), F.col("root").alias("v"))
    roots = connected(links.union(links_between_classes(members, roots, texts, idf)))

    classes = distinct.join(roots, "id", "left").select("a", "b", F.coalesce("root", "id").alias("class_id"))
    return signed.join(classes, ["a", "b"]).select(F.col("id").alias(id_col), "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class stays, the one with the smallest id; its columns stay as they were.

    Only rows whose id goes or occurs more than once are sent to a join; the others stay where they are.
    """
    classes = materialize(near_duplicate_classes(docs, id_col, text_col), "classes")
    others = classes.where(F.col(id_col) != F.col("class_id")).select(id_col).distinct()
    repeated = classes.groupBy(id_col).count().where("count > 1").select(id_col)
    key = F.xxhash64(id_col)
    open_rows = may_be_in(others.union(repeated).select(key))(key)
    checked = docs.where(open_rows).join(others, id_col, "left_anti").dropDuplicates([id_col, text_col])
    return docs.where(~open_rows).unionByName(checked)
