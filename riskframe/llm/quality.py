"""Text quality rules: fixed rules for broken texts, and robust multivariate outliers.

Four statistics of each text are compared with what is usual for its language
and source.  Centre and spread come from a minimum-covariance-determinant fit,
which looks at the most central three quarters of a group only, so junk does not
widen the bounds that are to catch it.  Everything runs as built-in column
expressions and grouped aggregations; what is kept per group is one small row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

_SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5

# Statistics are taken as if every text had this many usual words more: those of short texts scatter
# widely by chance, which must not count against them.
PAD_WORDS, PAD_CHARS = 50, 5
# Share of a group that the covariance is fitted on.
CENTRAL_SHARE = 0.75
CONCENTRATION_STEPS = 3
# Tasks that may share the rows of one source while they meet its bounds.
SOURCE_PARTS = 32
# A source with this many texts counts as much as its whole language in its bounds, and a language
# as much as all texts; with fewer it counts less, with more it counts more.
BORROWED_TEXTS = 100
# Squared distance, in units in which four independent normal statistics have a median of 3.357.
# Their chance to exceed it is below one in a hundred billion, so usual texts stay.
MAX_DISTANCE = 60.0
_CHI2_MEDIAN = 3.357
FEATURES = ("length", "word_size", "variety", "symbols")
# Spread that is added to every statistic, so that groups of like texts do not reject small differences.
_FLOOR = 0.01


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in windows of five words found twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(
        F.slice(h, F.lit(1), F.size(h) - REPEAT_WORDS + 1), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, REPEAT_WORDS)])
    )

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, x, i: F.coalesce(F.get(a, i)["h"] == x["h"], F.lit(False))
        places = _let(ordered, lambda a: F.filter(a, lambda x, i: same(a, x, i - 1) | same(a, x, i + 1)))
        starts = F.array_sort(F.transform(places, lambda x: x["i"]))
        covered = lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS))), F.lit(0), lambda a, b: a + b
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(starts, covered))

    return F.when(F.size(words) > REPEAT_WORDS, _let(_let(hashes, windows), count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Counts of one text and the four statistics that outliers are judged by, as a struct.

    A null text is an empty one.  A word is a run of anything but white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(words: Column) -> Column:
        n = F.size(words)
        chars = F.length(F.regexp_replace(text, _SPACES, ""))
        symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", ""))
        distinct = F.size(F.array_distinct(words))
        padded = n + F.lit(PAD_WORDS).cast("double")
        return F.struct(
            n.cast("long").alias("n_words"), chars.cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
            _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.log(padded).alias("length"), F.log((chars + PAD_WORDS * PAD_CHARS) / padded).alias("word_size"),
            (F.log((distinct + PAD_WORDS).cast("double")) / F.log(padded)).alias("variety"),
            F.log1p(symbols / padded).alias("symbols"),
        )

    return _let(words, of)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``stats`` and ``base_failed`` (too few words, or too many of them in repeated passages)."""
    failed = (F.col("stats.n_words") < MIN_WORDS) | (100 * F.col("stats.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("stats.n_words"))
    return docs.withColumn("stats", text_statistics(F.col(text_col))).withColumn("base_failed", failed)


def _distance(prefix: str = "") -> Column:
    """Squared Mahalanobis distance by forward substitution with the group's Cholesky factor."""
    z: list[Column] = []
    for i, f in enumerate(FEATURES):
        rest = F.col(f"stats.{f}") - F.col(f"{prefix}m{i}")
        for k in range(i):
            rest = rest - F.col(f"{prefix}l{i}{k}") * z[k]
        z.append(rest / F.col(f"{prefix}l{i}{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


_N = len(FEATURES)
_PAIRS = [(i, k) for i in range(_N) for k in range(i + 1)]


def _factored(groups: DataFrame) -> DataFrame:
    """Put the Cholesky factor in the place of each group's covariance."""
    for i, k in _PAIRS:  # row by row, as each entry needs those before it
        rest = F.col(f"c{i}{k}")
        for j in range(k):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"l{k}{j}")
        groups = groups.withColumn(f"l{i}{k}", F.sqrt(F.greatest(rest, F.lit(_FLOOR**2))) if i == k else rest / F.col(f"l{k}{k}"))
    return groups.drop(*[f"c{i}{k}" for i, k in _PAIRS])


def _fit(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance per group."""
    x = [F.col(f"stats.{f}") for f in FEATURES]
    return _factored(rows.groupBy("group").agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(_N)],
        *[(F.coalesce(F.covar_pop(x[i], x[k]), F.lit(0.0)) + (_FLOOR**2 if i == k else 0.0)).alias(f"c{i}{k}") for i, k in _PAIRS],
    ))


def _shrunk(groups: DataFrame, own: str, wider: str, n: str, to: str) -> DataFrame:
    """Add the struct ``to``: centre and covariance of ``own``, drawn towards those of ``wider`` the more the fewer texts it has.

    They are those of a mixture of both, so the way from one centre to the other
    counts as usual spread: a source in a style of its own is not far from itself.
    """
    share = F.col(n) / (F.col(n) + BORROWED_TEXTS)
    away = [F.col(f"{own}.m{i}") - F.col(f"{wider}.m{i}") for i in range(_N)]
    mixed = F.struct(
        *[(F.col(f"{wider}.m{i}") + share * away[i]).alias(f"m{i}") for i in range(_N)],
        *[(share * F.col(f"{own}.c{i}{k}") + (1 - share) * F.col(f"{wider}.c{i}{k}") + share * (1 - share) * away[i] * away[k]).alias(f"c{i}{k}")
          for i, k in _PAIRS],
    )
    return groups.withColumn(to, F.when(F.col(own).isNull(), F.col(wider)).otherwise(mixed))


def _group_key(lang: str | None, source: str | None) -> Column:
    part = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0")) if c else F.lit("\1")
    return F.concat_ws("\2", part(lang), part(source))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows to the one row of their group.

    Whole languages and the whole corpus are few, and their many rows stay where
    they are.  A source's rows are dealt over ``SOURCE_PARTS`` copies of its row,
    so that a large source does not meet in one task.
    """
    wide = F.col("group").endswith("\2\1")
    dealt = rows.where(~wide).withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(SOURCE_PARTS)).cast("int"))
    copies = groups.where(~wide).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    near = dealt.join(copies, ["group", "part"]).drop("part")
    return rows.where(wide).join(F.broadcast(groups.where(wide)), "group").unionByName(near)


def fit_outlier_bounds(stats: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Robust centre and spread for every (language, source), with support from the language and from all texts: one row each.

    ``stats`` has the two columns, stats and base_failed; failed texts are left
    out of the fit.  It is read several times, so hand over a written table.
    Null languages and sources are groups of their own.
    """
    both, lang, all_ = _group_key(lang_col, source_col), _group_key(lang_col, None), _group_key(None, None)
    counts = stats.groupBy(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).agg(F.count_if(~F.col("base_failed")).alias("n"))
    langs = counts.groupBy(_group_key("lang", None).alias("lang_key")).agg(F.sum("n").alias("n_lang"))
    groups = counts.select(_group_key("lang", "source").alias("key"), _group_key("lang", None).alias("lang_key"), "n").join(langs, "lang_key")
    # A text takes part in its own group, its language and the whole.
    rows = stats.where(~F.col("base_failed")).select("stats", F.explode(F.array(both, lang, all_)).alias("group"))

    # Start from medians and quartile ranges, which no minority of junk can move far.
    quartiles = [F.percentile_approx(F.col(f"stats.{f}"), [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, f in enumerate(FEATURES)]
    bounds = rows.groupBy("group").agg(*quartiles).select(
        "group",
        *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(_N)],
        *[(F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(_FLOOR)) if i == k else F.lit(0.0)).alias(f"l{i}{k}")
          for i, k in _PAIRS],
    )
    for _ in range(CONCENTRATION_STEPS):
        bounds = materialize(bounds, "quality-bounds")
        measured = _with_group(rows, bounds).select("group", "stats", _distance().alias("distance"))
        central = measured.groupBy("group").agg(F.percentile_approx("distance", CENTRAL_SHARE, 1000).alias("limit"))
        bounds = _fit(_with_group(measured, central).where(F.col("distance") <= F.col("limit")))
    bounds = materialize(bounds, "quality-bounds")
    # The central part looks narrower than the whole: scale distances to the median they should have.
    scale = _with_group(rows, bounds).groupBy("group").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / _CHI2_MEDIAN, F.lit(1e-3)).alias("scale")
    )
    covariance = lambda i, k: sum((F.col(f"l{i}{j}") * F.col(f"l{k}{j}") for j in range(k + 1)), F.lit(0.0)) * F.col("scale")
    fits = materialize(bounds.join(scale, "group").select(
        "group", F.struct(*[F.col(f"m{i}") for i in range(_N)], *[covariance(i, k).alias(f"c{i}{k}") for i, k in _PAIRS]).alias("fit")), "quality-fits")
    found = groups.join(fits.select(F.col("group").alias("key"), F.col("fit").alias("own")), "key", "left")
    found = found.join(fits.select(F.col("group").alias("lang_key"), F.col("fit").alias("of_lang")), "lang_key", "left")
    found = found.crossJoin(F.broadcast(fits.where(F.col("group") == all_).select(F.col("fit").alias("of_all"))))  # one row
    found = _shrunk(_shrunk(found, "of_lang", "of_all", "n_lang", "wider"), "own", "wider", "n", "bounds")
    return materialize(_factored(found.select("key", "bounds.*")), "quality-model")


def judge(docs: DataFrame, bounds: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add ``distance`` and ``kept`` to rows that have stats and base_failed.

    A text goes if it failed the fixed rules or lies too far from its group's
    centre; where no text at all is usable, the rules alone judge.
    """
    model = bounds.select(F.struct(*[F.col(c) for c in bounds.columns if c != "key"]).alias("_bounds"), F.col("key").alias("_key"))
    return (
        docs.withColumn("_key", _group_key(lang_col, source_col)).join(model, "_key", "left")
        .withColumn("distance", _distance("_bounds."))
        # One comparison: Spark would check base_failed before the join too, and compute all statistics twice for it.
        .withColumn("kept", F.greatest(F.coalesce("distance", F.lit(0.0)), F.col("base_failed").cast("double") * 1e9) <= MAX_DISTANCE)
        .drop("_bounds", "_key")
    )


def _slim(docs: DataFrame) -> DataFrame:
    """Statistics of every row without its text, written once."""
    return materialize(with_statistics(docs).drop("text"), "quality-statistics")


def quality_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, rule failures and verdict for every row of (id, text, lang, source)."""
    stats = _slim(docs.select(id_col, "text", "lang", "source"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(stats, fit_outlier_bounds(stats)).select(id_col, *[F.col(f"stats.{c}") for c in counts], "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were.

    Statistics are computed again in the last pass, which costs less than
    sending every text through a join on its id.
    """
    bounds = fit_outlier_bounds(_slim(docs.select("text", "lang", "source")))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "text", "lang", "source")
    return judge(with_statistics(rows), bounds).where("kept").select("row.*")
