"""Per-applicant features rolled up from the credit-history tables.

Each history table is aggregated once, by one ``groupBy(key).agg(...)`` that
holds every statistic the table contributes.  Spark's partial aggregation
combines rows on each executor before the shuffle, so an applicant holding a
large share of all rows costs one small buffer per task, not one huge group.
The per-applicant results are hash-partitioned on ``SK_ID_CURR`` by their
aggregation, so the final left joins onto ``application`` reuse that layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import (
    days_early,
    days_late,
    difference,
    flag_above,
    nan_to_null,
    ratio,
)
from riskframe.operators.aggregates import (
    MAX_INLINE_LEVELS,
    count_map_from_columns,
    distinct_levels,
    grouped_count_map,
    level_count_columns,
    share_columns,
)

KEY = "SK_ID_CURR"


# --------------------------------------------------------------------------- instalments

def installment_payment_terms(installments: DataFrame) -> DataFrame:
    """Every instalment row with its payment ratio, shortfall and days late or early.

    ``PAYMENT_PERCENTAGE`` is paid over due (a fraction), ``PAYMENT_DIFFERENCE``
    due minus paid (positive means underpaid), and ``DAYS_PAST_DUE`` and
    ``DAYS_BEFORE_DUE`` are the clamped day differences, 0 when a day is missing.
    """
    return installments.select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
        "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
        ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERCENTAGE"),
        difference("AMT_INSTALMENT", "AMT_PAYMENT").alias("PAYMENT_DIFFERENCE"),
        days_late("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT").alias("DAYS_PAST_DUE"),
        days_early("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT").alias("DAYS_BEFORE_DUE"),
    )


INSTALLMENT_SPEC = {
    "DAYS_PAST_DUE": ["MAX", "MEAN", "SUM"],
    "DAYS_BEFORE_DUE": ["MAX", "MEAN", "SUM"],
    "PAYMENT_PERCENTAGE": ["MAX", "MEAN", "VAR"],
    "PAYMENT_DIFFERENCE": ["MAX", "MEAN", "VAR"],
}

INSTALLMENT_COLUMNS = ["SK_ID_CURR", "INSTALLMENT_NUM_INSTALMENT_VERSION_NUNIQUE"] + [
    f"INSTALLMENT_{c}_{fn}" for c, fns in INSTALLMENT_SPEC.items() for fn in fns
]


def _spec_aggregate(col: str, fn: str):
    c = F.col(col)
    if fn == "MAX":
        return nan_to_null(F.max(c))
    if fn == "MEAN":
        return nan_to_null(F.avg(c))
    if fn == "SUM":
        return F.coalesce(F.sum(c), F.lit(0.0))
    if fn == "VAR":
        return nan_to_null(F.var_samp(c))
    raise ValueError(fn)


def aggregate_by_spec(spec: dict[str, list[str]], prefix: str):
    """One aggregate per (column, function) of ``spec``, named ``<prefix>_<col>_<FN>``."""
    return [
        _spec_aggregate(c, fn).alias(f"{prefix}_{c}_{fn}") for c, fns in spec.items() for fn in fns
    ]


def installment_features(installments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Thirteen repayment features per applicant (and per value of the ``by`` columns), from one aggregation."""
    terms = installment_rows(installments, by)
    return terms.where(F.col(KEY).isNotNull()).groupBy(KEY, *by).agg(
        F.count_distinct("NUM_INSTALMENT_VERSION").alias("INSTALLMENT_NUM_INSTALMENT_VERSION_NUNIQUE"),
        *aggregate_by_spec(INSTALLMENT_SPEC, "INSTALLMENT"),
    )


def installment_partials(installments: DataFrame) -> DataFrame:
    """Counts, sums, maxima and squared deviations per (applicant, instalment version), which can be merged later."""
    each = {c: F.col(c) for c in INSTALLMENT_SPEC}
    return installment_rows(installments).where(F.col(KEY).isNotNull()).groupBy(KEY, "NUM_INSTALMENT_VERSION").agg(
        *[F.count(x).alias(f"{c}_N") for c, x in each.items()],
        *[F.sum(x).alias(f"{c}_SUM") for c, x in each.items()],
        *[F.max(x).alias(f"{c}_MAX") for c, x in each.items()],
        *[(F.var_pop(x) * F.count(x)).alias(f"{c}_M2") for c, x in each.items()],
    )


def merge_installment_partials(partials: DataFrame) -> DataFrame:
    """The thirteen features from any number of partial rows per applicant."""
    everything = Window.partitionBy(KEY)
    per = lambda total, n: F.when(n > 0, total / n)
    moved = partials.withColumns({
        f"{c}_M2": F.col(f"{c}_M2") + F.col(f"{c}_N") * F.pow(
            per(F.col(f"{c}_SUM"), F.col(f"{c}_N")) - per(F.sum(f"{c}_SUM").over(everything), F.sum(f"{c}_N").over(everything)), F.lit(2.0))
        for c, fns in INSTALLMENT_SPEC.items() if "VAR" in fns
    })
    merged = {
        "MAX": lambda c: nan_to_null(F.max(f"{c}_MAX")),
        "MEAN": lambda c: nan_to_null(per(F.sum(f"{c}_SUM"), F.sum(f"{c}_N"))),
        "SUM": lambda c: F.coalesce(F.sum(f"{c}_SUM"), F.lit(0.0)),
        "VAR": lambda c: nan_to_null(per(F.sum(f"{c}_M2"), F.sum(f"{c}_N") - 1)),
    }
    return moved.groupBy(KEY).agg(
        F.count_distinct("NUM_INSTALMENT_VERSION").alias("INSTALLMENT_NUM_INSTALMENT_VERSION_NUNIQUE"),
        *[merged[fn](c).alias(f"INSTALLMENT_{c}_{fn}") for c, fns in INSTALLMENT_SPEC.items() for fn in fns],
    )


def installment_features_windowed(installments: DataFrame, months: tuple[int, ...] = (3, 6, 12, 24)) -> DataFrame:
    """The thirteen features over the instalments due in the last N months of 30 days, for each N.

    Windows overlap: a recent instalment counts in all of them.  Older rows are
    dropped by the scan's filter, before any row is repeated for its windows.
    """
    due = F.col("DAYS_INSTALMENT")
    windows = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: due >= m * -30)
    recent = installments.where(due.between(-30 * max(months), 0))
    return installment_features(recent.withColumn("MONTHS", F.explode(windows)), by=("MONTHS",))


def installment_rows(installments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The derived columns the thirteen features are aggregated from."""
    return installments.select(
        "SK_ID_CURR",
        *by,
        "NUM_INSTALMENT_VERSION",
        ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERCENTAGE"),
        difference("AMT_INSTALMENT", "AMT_PAYMENT").alias("PAYMENT_DIFFERENCE"),
        days_late("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT").alias("DAYS_PAST_DUE"),
        days_early("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT").alias("DAYS_BEFORE_DUE"),
    )


# --------------------------------------------------------------------------- account months

def pos_cash_features(pos_cash: DataFrame) -> DataFrame:
    """Distinct accounts, months past due, total and worst days past due per applicant."""
    rows = pos_cash.where(F.col(KEY).isNotNull())
    return rows.groupBy(KEY).agg(
        F.count_distinct("SK_ID_PREV").alias("PREVIOUS_ACCOUNTS"),
        F.sum(flag_above("SK_DPD_DEF")).cast("bigint").alias("TIMES_PAST_DUE"),
        F.coalesce(F.sum("SK_DPD_DEF"), F.lit(0)).cast("bigint").alias("TOTAL_DPD"),
        F.max("SK_DPD_DEF").cast("bigint").alias("MAX_DPD"),
    )


def credit_card_features(credit_card: DataFrame) -> DataFrame:
    """Card delinquency, mean receivable and receivable times past-due months per applicant."""
    rows = credit_card.where(F.col(KEY).isNotNull())
    agg = rows.groupBy(KEY).agg(
        F.count_distinct("SK_ID_PREV").alias("PREVIOUS_ACCOUNTS_CREDIT"),
        F.sum(flag_above("SK_DPD_DEF")).cast("bigint").alias("TIMES_PAST_DUE_CREDIT"),
        F.coalesce(F.sum("SK_DPD_DEF"), F.lit(0)).cast("bigint").alias("TOTAL_DPD_CREDIT"),
        F.max("SK_DPD_DEF").cast("bigint").alias("MAX_DPD_CREDIT"),
        nan_to_null(F.avg("AMT_TOTAL_RECEIVABLE")).alias("AVG_AMT_TOT_RECEIVABLE"),
    )
    return agg.withColumn(
        "AVG_TOT_REC_PAST_DUE_INTERR",
        F.col("AVG_AMT_TOT_RECEIVABLE") * F.col("TIMES_PAST_DUE_CREDIT").cast("double"),
    )


def account_partials(months: DataFrame, amounts: tuple[str, ...] = ()) -> DataFrame:
    """Past-due counts and sums, and sums of the ``amounts``, per (applicant, account), which can be merged later."""
    return months.where(F.col(KEY).isNotNull()).groupBy(KEY, "SK_ID_PREV").agg(
        F.sum(flag_above("SK_DPD_DEF")).alias("TIMES"), F.sum("SK_DPD_DEF").alias("TOTAL"), F.max("SK_DPD_DEF").alias("MAX"),
        *[F.count(c).alias(f"{c}_N") for c in amounts], *[F.sum(c).alias(f"{c}_SUM") for c in amounts],
    )


def _merged_accounts(suffix: str = "") -> list[Column]:
    return [
        F.count_distinct("SK_ID_PREV").alias(f"PREVIOUS_ACCOUNTS{suffix}"),
        F.sum("TIMES").cast("bigint").alias(f"TIMES_PAST_DUE{suffix}"),
        F.coalesce(F.sum("TOTAL"), F.lit(0)).cast("bigint").alias(f"TOTAL_DPD{suffix}"),
        F.max("MAX").cast("bigint").alias(f"MAX_DPD{suffix}"),
    ]


def merge_pos_cash_partials(partials: DataFrame) -> DataFrame:
    """The point-of-sale features from any number of partial rows per account."""
    return partials.groupBy(KEY).agg(*_merged_accounts())


def merge_credit_card_partials(partials: DataFrame) -> DataFrame:
    """The card features from any number of partial rows per account."""
    n = F.sum("AMT_TOTAL_RECEIVABLE_N")
    mean = nan_to_null(F.when(n > 0, F.sum("AMT_TOTAL_RECEIVABLE_SUM") / n))
    return partials.groupBy(KEY).agg(*_merged_accounts("_CREDIT"), mean.alias("AVG_AMT_TOT_RECEIVABLE")).withColumn(
        "AVG_TOT_REC_PAST_DUE_INTERR", F.col("AVG_AMT_TOT_RECEIVABLE") * F.col("TIMES_PAST_DUE_CREDIT").cast("double")
    )


# --------------------------------------------------------------------------- earlier applications

PREVIOUS_GROUPS = {"PREVIOUS_STATUS": "NAME_CONTRACT_STATUS", "PREVIOUS_YIELD": "NAME_YIELD_GROUP"}
PREVIOUS_AMOUNTS = ["AMT_APPLICATION", "AMT_CREDIT"]


def previous_application_features(previous: DataFrame) -> DataFrame:
    """Earlier applications per applicant: their number, and counts and amounts by status and yield group.

    Rows are summed per (applicant, status, yield group) first; both groups of
    maps are then built from these few rows.  A null status or yield group has no map entry.
    """
    measures = ["COUNTS", *PREVIOUS_AMOUNTS]
    cells = previous.where(F.col(KEY).isNotNull()).groupBy(KEY, *PREVIOUS_GROUPS.values()).agg(
        F.count(F.lit(1)).alias("COUNTS"), *[F.sum(F.nanvl(c, F.lit(None).cast("double"))).alias(c) for c in PREVIOUS_AMOUNTS]
    )
    parts = []
    for prefix, value in PREVIOUS_GROUPS.items():
        sums = cells.groupBy(KEY, value).agg(*[F.sum(m).alias(m) for m in measures])
        entry = {m: F.col(m) if m == "COUNTS" else nan_to_null(F.coalesce(m, F.lit(0.0))) for m in measures}
        maps = [
            F.map_from_entries(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value), entry[m])))).alias(f"{prefix}_{m}")
            for m in measures
        ]
        total = [] if parts else [F.sum("COUNTS").alias("PREVIOUS_APPLICATION_CNT")]
        parts.append(sums.groupBy(KEY).agg(*total, *maps))
    return parts[0].join(parts[1], KEY)


# --------------------------------------------------------------------------- bureau

BUREAU_MEAN = [
    "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM",
    "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE", "AMT_ANNUITY",
]
BUREAU_SUM = ["AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE"]
BUREAU_EXTREMES = ["DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "AMT_CREDIT_MAX_OVERDUE"]
BUREAU_CATEGORIES = ["CREDIT_ACTIVE", "CREDIT_TYPE"]


def bureau_summary(bureau: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Loan count, means, sums, extremes and per-state and per-type counts per applicant.

    The counts per ``CREDIT_ACTIVE`` and ``CREDIT_TYPE`` value come out as maps
    holding only the values the applicant has; the map is NULL when all of the
    applicant's values are NULL.
    """
    rows = bureau.where(F.col(KEY).isNotNull())
    levels = levels if levels is not None else distinct_levels(rows, BUREAU_CATEGORIES)
    inline = [c for c in BUREAU_CATEGORIES if len(levels.get(c, [])) <= MAX_INLINE_LEVELS]
    aggs = [F.count("SK_ID_BUREAU").alias("SK_ID_BUREAU_CNT")]
    aggs += [nan_to_null(F.avg(c)).alias(f"{c}_mean") for c in BUREAU_MEAN]
    aggs += [F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_sum") for c in BUREAU_SUM]
    aggs += [F.max(c).alias(f"{c}_max") for c in BUREAU_EXTREMES]
    aggs += [F.min(c).alias(f"{c}_min") for c in BUREAU_EXTREMES]
    for c in inline:
        aggs += [F.count(c).alias(f"__n_{c}")] + level_count_columns(c, levels[c], f"__{c}_")
    agg = rows.groupBy(KEY).agg(*aggs)
    fixed = [KEY, "SK_ID_BUREAU_CNT"] + [f"{c}_mean" for c in BUREAU_MEAN]
    fixed += [f"{c}_sum" for c in BUREAU_SUM]
    fixed += [f"{c}_max" for c in BUREAU_EXTREMES] + [f"{c}_min" for c in BUREAU_EXTREMES]
    out = agg.select(
        *fixed,
        *[
            count_map_from_columns(c, levels[c], f"__{c}_", f"__n_{c}").alias(f"{c}_COUNTS")
            for c in inline
        ],
    )
    for c in BUREAU_CATEGORIES:
        if c not in inline:
            out = out.join(grouped_count_map(rows, KEY, c, f"{c}_COUNTS"), KEY, "left")
    return out.select(*fixed, *[f"{c}_COUNTS" for c in BUREAU_CATEGORIES])


def status_levels(bureau_balance: DataFrame) -> list[str]:
    """Every monthly status value that occurs in ``bureau_balance``."""
    return distinct_levels(bureau_balance, ["STATUS"])["STATUS"]


def _loan_status_columns(bureau_balance: DataFrame, levels: list[str]) -> DataFrame:
    """Per loan with a non-null status: month count and one share column per status."""
    per_loan = bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.count("MONTHS_BALANCE").alias("MONTHS_CNT"),
        F.count("STATUS").alias("__n_status"),
        *level_count_columns("STATUS", levels, "__s_"),
    )
    shares = share_columns(levels, "__s_", "MONTHS_CNT")
    return per_loan.where(F.col("__n_status") > 0).select(
        "SK_ID_BUREAU", "MONTHS_CNT", *[s.alias(f"__share_{i}") for i, s in enumerate(shares)]
    )


def _share_map(levels: list[str]):
    if not levels:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(
        F.array(*[F.lit(v) for v in levels]),
        F.array(*[F.col(f"__share_{i}") for i in range(len(levels))]),
    )


def loan_status_shares(bureau_balance: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """For each outside loan, the share of its reported months in each status.

    The divisor is the loan's count of months with a non-null ``MONTHS_BALANCE``;
    shares therefore need not sum to 1.  Loans with only NULL statuses have no row.
    """
    levels = levels if levels is not None else status_levels(bureau_balance)
    loans = _loan_status_columns(bureau_balance, levels)
    return loans.select("SK_ID_BUREAU", "MONTHS_CNT", _share_map(levels).alias("STATUS_SHARES"))


def loan_status_transitions(bureau_balance: DataFrame) -> DataFrame:
    """How often loans go from one monthly status to another in the next month, and the share of each way on.

    A month without a row breaks the chain.  Repeated rows count once; several
    statuses in one month each pair with each status of the next.
    """
    months = (
        bureau_balance.dropna(subset=["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"])
        .groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.collect_set("STATUS").alias("statuses"))
    )
    after = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    follows = F.lead("MONTHS_BALANCE").over(after) == F.col("MONTHS_BALANCE") + 1
    steps = months.withColumn("next", F.when(follows, F.lead("statuses").over(after))).where("next IS NOT NULL")
    pairs = steps.select("next", F.explode("statuses").alias("from_status")).select("from_status", F.explode("next").alias("to_status"))
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))


def level_share_map(per_loan: DataFrame, bureau: DataFrame, levels: list[str]) -> DataFrame:
    """Per applicant, the mean over matched loans of each status share, as a map.

    ``per_loan`` holds SK_ID_BUREAU, MONTHS_CNT and one count column
    ``__s_<i>`` per status level.  Every bureau row of a loan matches again,
    as repeated rows count each time; copies of a bureau row are first
    collapsed into one (applicant, loan, copies) row, so a loan repeated many
    times adds one row to the join, and the mean weights it by its copies.
    """
    shares = share_columns(levels, "__s_", "MONTHS_CNT")
    loans = per_loan.select("SK_ID_BUREAU", *[s.alias(f"__share_{i}") for i, s in enumerate(shares)])
    links = (
        bureau.where(F.col(KEY).isNotNull() & F.col("SK_ID_BUREAU").isNotNull())
        .groupBy(KEY, "SK_ID_BUREAU")
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    joined = links.join(loans.hint("merge"), "SK_ID_BUREAU", "inner")
    weight = F.col("__copies").cast("double")
    per_applicant = joined.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__loans"),  # an aggregate there is also without any level
        *[
            (
                F.sum(F.col(f"__share_{i}") * weight)
                / F.sum(F.when(F.col(f"__share_{i}").isNotNull(), weight))
            ).alias(f"__share_{i}")
            for i in range(len(levels))
        ]
    )
    return per_applicant.select(KEY, _share_map(levels).alias("STATUS_SHARES"))


def bureau_status_profile(
    bureau: DataFrame, bureau_balance: DataFrame, levels: list[str] | None = None
) -> DataFrame:
    """Per applicant, the mean over their outside loans of each status share.

    Shares are computed per loan first and then averaged per applicant, so
    months are never pooled across loans.
    """
    levels = levels if levels is not None else status_levels(bureau_balance)
    per_loan = bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.count("MONTHS_BALANCE").alias("MONTHS_CNT"),
        F.count("STATUS").alias("__n_status"),
        *level_count_columns("STATUS", levels, "__s_"),
    ).where(F.col("__n_status") > 0)
    return level_share_map(per_loan, bureau, levels)


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """The bureau summary with each applicant's mean status shares attached (NULL if none)."""
    summary = bureau_summary(bureau)
    profile = bureau_status_profile(bureau, bureau_balance)
    return summary.join(profile.hint("merge"), KEY, "left")


# --------------------------------------------------------------------------- applicant table

def applicant_features(tables: dict[str, DataFrame]) -> DataFrame:
    """Every application row with its bureau, instalment, POS-cash and card features.

    Applicants without history keep NULL features (they are filled with medians
    later, never with zeros).
    """
    app = tables["application"]
    parts = [
        bureau_features(tables["bureau"], tables["bureau_balance"]),
        installment_features(tables["installments_payments"]),
        pos_cash_features(tables["pos_cash_balance"]),
        credit_card_features(tables["credit_card_balance"]),
    ]
    out = app
    for p in parts:
        # Features look small to the planner, which would send those of all applicants to every task.
        out = out.join(p.hint("merge"), KEY, "left")
    return out
