"""Language identification of web pages by Bayesian evidence fusion.

Four kinds of evidence about a page's language are combined: the likelihood of
its visible text under per-language byte-trigram models, the language its markup
declares, the suffix of its address, and what other pages of its host are
written in.  The text models count every labelled document.  How far a
declaration can be trusted, and which languages a suffix or host holds, is
learnt from the pages themselves by grouped sums of their text posteriors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textarrays import text_slices
from riskframe.session import materialize, ship_with_tasks

BUCKETS = 1 << 14
# Neighbouring trigrams are not independent: a text counts as at most this many of them.
MAX_EVIDENCE = 60
# Pages that a suffix's (a host's) prior weighs against the pages seen under it.
PRIOR_PAGES = 5.0

# A comment, script or style sheet that is never closed hides the rest of the page, as in browsers.
# No alternative reads on past a place where it has failed before, so the time grows with the page alone.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^<>]*>", re.S | re.I)
_DECLARED = r"(?i)<html[^<>]*\slang\s*=\s*[\"']?([a-z]+)"


def _fold_table() -> np.ndarray:
    """ASCII letters in lower case, other ASCII as spaces, all other bytes as they are."""
    codes = np.arange(256, dtype=np.uint32)
    lower = np.where((codes >= 0x41) & (codes <= 0x5A), codes + 0x20, codes)
    return np.where((lower < 0x80) & ((lower < 0x61) | (lower > 0x7A)), 0x20, lower).astype(np.uint32)


def trigram_buckets(data: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Hash bucket of the three bytes starting at each position; shorter by two than ``data``."""
    b = fold[data]
    joined = b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(18)


def fit_text_models(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per trigram bucket, from all labelled texts.

    Rows without a language are left out.  Each task sends one count per language
    and bucket at most, and so does the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold, counts = _fold_table(), {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, data, offsets in text_slices(batch.column(0)):
                buckets = trigram_buckets(data, fold) if len(data) > 2 else np.zeros(0, np.uint32)
                of = langs[first : first + len(offsets) - 1]
                names, codes = np.unique(of.astype(str), return_inverse=True)
                spread = np.repeat(codes, np.diff(offsets))[: len(buckets)]
                table = np.bincount(spread * BUCKETS + buckets, minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
                for name, row in zip(names.tolist(), table, strict=True):
                    counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.record_batch([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())],
                                  names=["lang", "bucket", "n"])

    ship_with_tasks()
    rows = (
        labelled.where(F.col(lang_col).isNotNull()).select(text_col, F.col(lang_col).cast("string"))
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs = sorted(set(rows["lang"].to_pylist()))
    if not langs:
        raise ValueError("no labelled text to learn languages from")
    counts = np.ones((len(langs), BUCKETS))
    np.add.at(counts, (np.searchsorted(langs, rows["lang"].to_pylist()), rows["bucket"].to_numpy()), rows["n"].to_numpy())
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(pages: DataFrame, models: np.ndarray, id_col: str, html_col: str) -> DataFrame:
    """id, url evidence columns, and the log-likelihood of each page's visible text per language."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = _fold_table()
        for batch in batches:
            texts = pa.array([_HIDDEN.sub(" ", h) if h else "" for h in batch.column(3).to_pylist()], pa.string())
            parts = []
            for _, data, offsets in text_slices(texts):
                sums = np.zeros((len(models), len(data) + 1))
                if len(data) > 2:
                    np.cumsum(models[:, trigram_buckets(data, fold)], axis=1, out=sums[:, 1:-2])
                ends = np.maximum(offsets[1:] - 2, offsets[:-1])
                n = ends - offsets[:-1]
                total = sums[:, ends] - sums[:, offsets[:-1]]
                parts.append((total * np.minimum(1, MAX_EVIDENCE / np.maximum(n, 1))).T)
            flat = np.concatenate(parts) if parts else np.zeros((0, len(models)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(models), pa.int32()), pa.array(flat.ravel(), pa.float64()))
            yield pa.record_batch([*batch.columns[:3], lists], names=["id", "host", "declared", "text"])

    ship_with_tasks()
    host = F.coalesce(F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))), F.lit(""))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), _DECLARED, 1))
    source = pages.select(F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"), F.col(html_col).alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, host string, declared string, text array<double>")


def _softmax(scores: list[Column]) -> Column:
    """Probabilities in proportion to the exponentials of the given columns, as an array."""
    parts = F.array(*scores)
    shifted = F.transform(F.array(parts), lambda a: F.transform(a, lambda x: F.exp(x - F.array_max(a))))[0]
    return F.transform(F.array(shifted), lambda a: F.transform(a, lambda x: x / F.aggregate(a, F.lit(0.0), lambda s, y: s + y)))[0]


def identify_languages(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The most probable language of every page, with its probability.

    ``pages`` has an id, url and html; ``labelled`` has text and lang.  Returns
    the id, host, declared (language in the markup, empty without one),
    text_language (by the text alone), language, probability.  A page's own text
    is taken out of its host's counts; in the sums of its address suffix and of
    the languages that markup declares it counts as one page among all.  Null
    or empty pages are judged by host, suffix and declaration; repeated rows are
    judged one by one.  Raises ValueError when ``labelled`` has no usable row.
    """
    langs, models = fit_text_models(labelled)
    each = range(len(langs))
    known = F.when(F.col("declared").isin(langs), F.col("declared")).when(F.col("declared") == "", F.lit("")).otherwise(F.lit("?"))
    scored = text_evidence(pages, models, id_col, html_col).withColumn("claim", known)
    own = _softmax([F.col("text")[i] for i in each])
    scored = materialize(scored.withColumn("own", own), "page-evidence")
    sums = [F.sum(F.col("own")[i]).alias(f"n{i}") for i in each]

    # Counts per host, then per suffix, then of all pages: each level smooths the one below.
    hosts = scored.groupBy("host").agg(*sums, F.count(F.lit(1)).alias("pages")).withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in each], F.sum("pages").alias("suffix_pages"))
    everywhere = scored.agg(*[F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0)) for i in each], F.count(F.lit(1))).first()
    overall = [(everywhere[i] + 1) / (everywhere[len(langs)] + len(langs)) for i in each]
    priors = hosts.join(suffixes, "suffix").select(
        "host", "pages", *[f"n{i}" for i in each],
        *[((F.col(f"s{i}") + PRIOR_PAGES * overall[i]) / (F.col("suffix_pages") + PRIOR_PAGES)).alias(f"p{i}") for i in each],
    )
    # At most one row per known language and two more.
    claims = scored.groupBy("claim").agg(*[F.sum(F.col("own")[i]).alias(f"c{i}") for i in each], F.count(F.lit(1)).alias("claims"))

    def total(i: int) -> Column:
        host = (F.greatest(F.col(f"n{i}") - F.col("own")[i], F.lit(0.0)) + PRIOR_PAGES * F.col(f"p{i}")) / (F.col("pages") - 1 + PRIOR_PAGES)
        share = F.col("claims") / F.lit(max(everywhere[len(langs)], 1))
        claim = F.when(F.col("claim") == "", 1.0).otherwise((F.col(f"c{i}") + share) / F.lit(everywhere[i] + 1))
        return F.col("text")[i] + F.log(host) + F.log(claim)

    best = F.array_position("posterior", F.array_max("posterior")).cast("int")
    names = F.array(*map(F.lit, langs))
    return (
        scored.join(priors, "host").join(F.broadcast(claims), "claim")
        .withColumn("posterior", _softmax([total(i) for i in each]))
        .select(
            F.col("id").alias(id_col), "host", "declared",
            F.element_at(names, F.array_position("own", F.array_max("own")).cast("int")).alias("text_language"),
            F.element_at(names, best).alias("language"),
            F.array_max("posterior").alias("probability"),
        )
    )
