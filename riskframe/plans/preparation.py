"""From the wide applicant table to a complete, standardised numeric matrix.

A :class:`Preparation` holds everything fitted from data: the keys of each
map column, the levels of each string column, and each feature's median,
mean and standard deviation.  It is fitted by a handful of aggregations whose
results are bounded by the number of features, never by the number of rows,
and it is applied by a single ``select`` of built-in expressions, so
transforming any number of rows is one narrow, code-generated stage.

Fitting on all rows gives the model matrix; fitting on training rows only and
applying the result to test rows gives a matrix without leakage; storing the
fitted preparation lets later applications be scored without refitting.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.expressions import finite_or_null, null_double
from riskframe.operators.aggregates import means_and_deviations
from riskframe.operators.order_stats import approx_medians, exact_medians
from riskframe.session import materialize

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# DAYS_EMPLOYED holds this value when the applicant has no employment record.
EMPLOYMENT_SENTINEL = 365243
SENTINEL_COLUMN = "DAYS_EMPLOYED"
# Map columns of the applicant table and the prefix of the features they spread into.
MAP_PREFIXES = {
    "CREDIT_ACTIVE_COUNTS": "CREDIT_ACTIVE",
    "CREDIT_TYPE_COUNTS": "CREDIT_TYPE",
    "STATUS_SHARES": "STATUS",
}
NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than the key and the label, in table order."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in (KEY, LABEL)
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def map_keys(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted keys seen in any row of each map column, from one distinct job."""
    return keys_and_levels(df, cols, [])[0]


def keys_and_levels(
    df: DataFrame, maps: list[str], strings: list[str]
) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """Sorted map keys of each map column and sorted non-null levels of each string column.

    One distinct job over (column, value) pairs: partial aggregation collapses
    repeats before the shuffle, so the driver receives one row per distinct
    key or level, however many rows the table has.
    """
    if not maps and not strings:
        return {}, {}

    def tagged_keys(c: str) -> Column:
        name = F.lit(c)
        keys = F.coalesce(F.map_keys(c), F.array().cast("array<string>"))
        return F.transform(keys, lambda k: F.struct(name.alias("c"), k.alias("v")))

    def tagged_level(c: str) -> Column:
        return F.array(F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")))

    parts = [tagged_keys(c) for c in maps] + [tagged_level(c) for c in strings]
    entries = F.explode(F.flatten(F.array(*parts)))
    rows = (
        df.select(entries.alias("e"))
        .select("e.c", "e.v")
        .where(F.col("v").isNotNull())
        .distinct()
        .collect()
    )
    found: dict[str, list[str]] = {c: [] for c in maps + strings}
    for r in rows:
        found[r["c"]].append(r["v"])
    return (
        {c: sorted(found[c]) for c in maps},
        {c: sorted(found[c]) for c in strings},
    )


def map_entry(col: str, key: str) -> Column:
    """The map's value for ``key``: 0 when the map lacks it, NULL when the map is NULL or the value is not finite.

    Values are cleaned inside the map, so that each key is looked up once, not once per test of its value.
    """
    values = F.transform_values(col, lambda _, v: finite_or_null(v))
    return F.coalesce(values[F.lit(key)], F.when(~F.map_contains_key(col, F.lit(key)), 0.0))


def map_feature_name(col: str, key: str) -> str:
    return f"{MAP_PREFIXES.get(col, col)}_{key}"


def cleaned(name: str, value: Column) -> Column:
    """Non-finite values and the employment sentinel become NULL."""
    x = finite_or_null(value)
    if name == SENTINEL_COLUMN:
        x = F.when(x == float(EMPLOYMENT_SENTINEL), null_double()).otherwise(x)
    return x


@dataclass
class Preparation:
    """Everything fitted from data that turns applicant rows into a matrix."""

    numeric: list[tuple[str, str, str | None]] = field(default_factory=list)
    """(feature name, source column, map key or None) for each numeric feature."""
    levels: dict[str, list[str]] = field(default_factory=dict)
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    features: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        d = json.loads(text)
        d["numeric"] = [tuple(x) for x in d["numeric"]]
        return cls(**d)

    def divisor(self, name: str) -> float:
        s = self.stds[name]
        return s if s != 0 else 1.0

    # ----------------------------------------------------------------- columns

    def _raw_numeric(self) -> list[tuple[str, Column]]:
        out = []
        for name, src, key in self.numeric:
            out.append((name, map_entry(src, key) if key is not None else cleaned(name, F.col(src).cast("double"))))
        return out

    def _indicators(self) -> list[tuple[str, Column]]:
        out = []
        for c, levels in self.levels.items():
            # A level spelled "nan" has the name of the missing-value indicator and shares it.
            for v in levels:
                if v != "nan":
                    out.append((f"{c}_{v}", F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)))
            out.append((f"{c}_nan", F.when(F.coalesce(F.col(c), F.lit("nan")) == "nan", 1.0).otherwise(0.0)))
        return out

    def candidate_columns(self) -> list[tuple[str, Column]]:
        """Every feature before filling and scaling, in matrix order."""
        return self._raw_numeric() + self._indicators()

    def transform(self, df: DataFrame, keep: list[str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
        """``KEY``, ``TARGET`` (when present), ``carry`` and one column ``f<i>`` per feature.

        Columns are positional because level text may hold any character; the
        names are ``self.features`` (or ``keep``, a subset in matrix order).
        """
        wanted = self.features if keep is None else keep
        wanted_set = set(wanted)
        exprs = {}
        for name, col in self.candidate_columns():
            if name not in wanted_set:
                continue
            filled = col
            if name in self.medians:
                filled = F.coalesce(col, F.lit(self.medians[name]))
            if self.stds[name] == 0:
                exprs[name] = F.lit(0.0)
            else:
                exprs[name] = (filled - F.lit(self.means[name])) / F.lit(self.stds[name])
        ordered = [exprs[n].alias(f"f{i}") for i, n in enumerate(wanted)]
        head = [F.col(KEY)] + ([F.col(LABEL)] if LABEL in df.columns else []) + [F.col(c) for c in carry]
        return df.select(*head, *ordered)


def features_map(wide: DataFrame, names: list[str], keep_cols: list[str]) -> DataFrame:
    """Fold the positional feature columns into one ``FEATURES`` map column."""
    if not names:
        m = F.create_map().cast("map<string,double>")
    else:
        m = F.map_from_arrays(
            F.array(*[F.lit(n) for n in names]),
            F.array(*[F.col(f"f{i}") for i in range(len(names))]),
        )
    return wide.select(*keep_cols, m.alias("FEATURES"))


def reject_null_labels(df: DataFrame) -> None:
    if LABEL in df.columns and df.where(F.col(LABEL).isNull()).limit(1).count() > 0:
        raise ValueError("TARGET is null in some rows; labels must be complete")


def fit_preparation(df: DataFrame) -> Preparation:
    """Fit keys, levels, medians, means and deviations on the rows of ``df``.

    One distinct job finds the map keys and string levels.  The cleaned
    numeric features (map entries spread, non-finite values and the
    employment sentinel nulled) are then computed once and kept on the
    executors for the passes that need them: exact medians of every numeric
    feature, and one pass for the means and population deviations of the
    filled features.  Features without any value are dropped.
    """
    maps = map_columns(df)
    strings = string_columns(df)
    keys, levels = keys_and_levels(df, maps, strings)
    numeric: list[tuple[str, str, str | None]] = []
    for f in df.schema.fields:
        if f.name in (KEY, LABEL):
            continue
        if isinstance(f.dataType, T.MapType):
            numeric += [(map_feature_name(f.name, k), f.name, k) for k in keys.get(f.name, [])]
        elif isinstance(f.dataType, NUMERIC_TYPES):
            numeric.append((f.name, f.name, None))
    prep = Preparation(numeric=numeric, levels=levels)

    raw = prep._raw_numeric()
    slots = [f"__num{i}" for i in range(len(raw))]
    base = df.select(*[c.alias(s) for (_, c), s in zip(raw, slots)], *strings)
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        meds = exact_medians(base, slots)
        prep.medians = {name: m for (name, _), s in zip(raw, slots) if (m := meds[s][1]) is not None}
        prep.numeric = [t for t in prep.numeric if t[0] in prep.medians]
        candidates = [
            (name, F.coalesce(F.col(s), F.lit(prep.medians[name])))
            for (name, _), s in zip(raw, slots)
            if name in prep.medians
        ] + prep._indicators()
        if candidates:
            filled = base.select(*[x.alias(f"c{i}") for i, (_, x) in enumerate(candidates)])
            means, stds = means_and_deviations(filled, [f"c{i}" for i in range(len(candidates))])
            prep.means = {n: means[i] for i, (n, _) in enumerate(candidates)}
            prep.stds = {n: stds[i] for i, (n, _) in enumerate(candidates)}
        prep.features = [n for n, _ in candidates]
    finally:
        base.unpersist()
    return prep


def model_matrix(applicants: DataFrame) -> tuple[DataFrame, Preparation]:
    """Standardised matrix fitted on all rows: (SK_ID_CURR, TARGET, FEATURES), and its fit."""
    reject_null_labels(applicants)
    prep = fit_preparation(applicants)
    wide = prep.transform(applicants)
    return features_map(wide, prep.features, [KEY, LABEL]), prep


def with_split(applicants: DataFrame, split: DataFrame) -> DataFrame:
    """The applicants that ``split`` names, with their part of it."""
    # The split's files are small for its rows, so the planner would send all of them to every task.
    return applicants.join(split.select(KEY, "split").hint("merge"), KEY, "inner")


def train_fitted_matrix(applicants: DataFrame, split: DataFrame) -> tuple[DataFrame, Preparation]:
    """Matrix with every statistic fitted on the training rows only.

    ``split`` holds (SK_ID_CURR, split); test rows are transformed with the
    training statistics, so they cannot influence any training value.  The
    joined rows are written once, as fitting reads them twice and the matrix again.
    """
    reject_null_labels(applicants)
    rows = materialize(with_split(applicants, split), "split-applicants")
    prep = fit_preparation(rows.where(F.col("split") == "train").drop("split"))
    wide = prep.transform(rows, carry=("split",))
    return features_map(wide, prep.features, [KEY, LABEL, "split"]), prep


# ------------------------------------------------------------ application-level reports

def _application_numeric(application: DataFrame) -> tuple[DataFrame, list[str]]:
    cols = numeric_columns(application)
    clean = application.select(*[cleaned(c, F.col(c).cast("double")).alias(c) for c in cols])
    return clean, cols


def median_fill_values(spark: SparkSession, application: DataFrame) -> DataFrame:
    """Exact median and count of each numeric application column, missing values excluded."""
    clean, cols = _application_numeric(application)
    meds = exact_medians(clean, cols)
    return spark.createDataFrame(
        [(c, meds[c][0], meds[c][1]) for c in cols],
        "column_name string, non_null bigint, median double",
    )


def approx_median_fill_values(
    spark: SparkSession, application: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median within a rank error of ``1/accuracy``, from one aggregation."""
    clean, cols = _application_numeric(application)
    meds = approx_medians(clean, cols, accuracy)
    return spark.createDataFrame(
        [(c, meds[c][0], meds[c][1]) for c in cols],
        "column_name string, non_null bigint, median double",
    )


def scaling_statistics(spark: SparkSession, application: DataFrame) -> DataFrame:
    """Mean and population deviation of each numeric column after median filling."""
    clean, cols = _application_numeric(application)
    meds = exact_medians(clean, cols)
    kept = [c for c in cols if meds[c][1] is not None]
    if not kept:
        return spark.createDataFrame([], "column_name string, mean double, std double, divisor double")
    filled = clean.select(*[F.coalesce(F.col(c), F.lit(meds[c][1])).alias(c) for c in kept])
    means, stds = means_and_deviations(filled, kept)
    rows = [(c, means[i], stds[i], stds[i] if stds[i] != 0 else 1.0) for i, c in enumerate(kept)]
    return spark.createDataFrame(rows, "column_name string, mean double, std double, divisor double")


def categorical_levels(application: DataFrame) -> DataFrame:
    """Every (string column, level) with its row count, plus a null level per column."""
    cols = string_columns(application)
    schema = "column_name string, level string, indicator string, rows bigint"
    if not cols:
        return application.sparkSession.createDataFrame([], schema)
    pairs = application.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])).alias("p")
    ).select("p.column_name", "p.level")
    counts = pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    null_levels = application.sparkSession.createDataFrame(
        [(c, None, 0) for c in cols], "column_name string, level string, rows bigint"
    )
    both = counts.unionByName(null_levels).groupBy("column_name", "level").agg(F.sum("rows").cast("bigint").alias("rows"))
    return both.select(
        "column_name",
        "level",
        F.concat(F.col("column_name"), F.lit("_"), F.coalesce(F.col("level"), F.lit("nan"))).alias("indicator"),
        "rows",
    )


def target_class_balance(application: DataFrame) -> DataFrame:
    """Applications per label value with their share and rank, largest class first."""
    counts = application.groupBy(LABEL).agg(F.count(F.lit(1)).alias("applications"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("applications").desc(), F.col(LABEL).asc())
    return counts.select(
        F.col(LABEL).cast("int").alias(LABEL),
        "applications",
        (F.col("applications") / F.sum("applications").over(everything)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def feature_quality_report(applicants: DataFrame) -> DataFrame:
    """Missing, NaN, infinite and sentinel counts of every numeric feature before cleaning.

    One aggregation computes all counts; map columns are profiled per key, a
    key absent from a map counting as neither missing nor infinite.
    """
    keys = map_keys(applicants, map_columns(applicants))
    entries: list[tuple[str, Column, Column]] = []
    for f in applicants.schema.fields:
        if f.name in (KEY, LABEL):
            continue
        if isinstance(f.dataType, T.MapType):
            for k in keys.get(f.name, []):
                m = F.col(f.name)
                present = F.map_contains_key(m, F.lit(k))
                value = F.when(present, m[F.lit(k)].cast("double"))
                is_null = m.isNull() | (present & m[F.lit(k)].isNull())
                entries.append((map_feature_name(f.name, k), value, is_null))
        elif isinstance(f.dataType, NUMERIC_TYPES):
            x = F.col(f.name).cast("double")
            entries.append((f.name, x, x.isNull()))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (name, x, is_null) in enumerate(entries):
        sentinel = (
            F.count_if(x == float(EMPLOYMENT_SENTINEL)) if name == SENTINEL_COLUMN else F.lit(0).cast("bigint")
        )
        aggs += [
            F.count_if(is_null).alias(f"n{i}"),
            F.count_if(F.isnan(x)).alias(f"a{i}"),
            F.count_if(x == float("inf")).alias(f"p{i}"),
            F.count_if(x == float("-inf")).alias(f"q{i}"),
            sentinel.alias(f"s{i}"),
        ]
    wide = applicants.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col("rows").alias("rows"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"a{i}").alias("nans"),
                    F.col(f"p{i}").alias("pos_inf"),
                    F.col(f"q{i}").alias("neg_inf"),
                    F.col(f"s{i}").cast("bigint").alias("sentinels"),
                )
                for i, (name, _, _) in enumerate(entries)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")
