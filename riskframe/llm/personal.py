"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs as built-in column expressions.  Patterns are written so that
the regular-expression engine needs one pass: a match starts where its run of
characters starts, or where the match before it ended (``\\G``).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits end in a valid Luhn check digit."""
    doubled = F.transform(
        F.split(F.reverse(_digits(match)), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def mod97(match: Column) -> Column:
    """Whether an account number leaves 1 when its first four characters go last and it is divided by 97."""
    compact = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = lambda c: F.ascii(c) - F.when(c.between("0", "9"), 48).otherwise(55)
    rest = F.aggregate(
        F.split(turned, ""), F.lit(0), lambda r, c: (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    )
    return rest == 1


def _octets(match: Column) -> Column:
    return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


def _phone_digits(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _always(match: Column) -> Column:
    return F.lit(True)


# Characters of an account number after its country code and two check digits.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FK FI FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "AO CV GW LY MZ PT ST",
    22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}


def _iban_pattern() -> str:
    """An account number ends after the length its country gives it, whatever follows."""
    forms = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, countries in IBAN_LENGTHS.items()]
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})\b"


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float  # of a valid match by itself
    context: str  # words that raise the score when they stand shortly before


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.9, "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.7, "ip|address|host|server|login"),
    # The whole run of digits counts, so a longer number that holds a valid one is no card.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone_digits, 0.8, "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), mod97, 0.9, "iban|account|bank|konto|cuenta"),
    # Without a checksum, a number in this form counts only where the text says what it is.
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _always, 0.3, "ssn|social security|national id|insurance"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
_FOUND = "array<struct<start:int,end:int,match:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point offsets.

    The text between matches gives each match's place; texts without a match are not split.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))).cast(_FOUND)
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), seen["found"]).otherwise(F.concat(seen["found"], found)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda seen: seen["found"])).otherwise(F.array().cast(_FOUND))


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a text column, sorted by start, then kind.

    An array of (start, rank, end, kind, score): code points, end exclusive;
    rank is the kind's place in ``KINDS``.  A null or empty text has none.
    """

    def of(rank: int, kind: Kind) -> Column:
        def judged(m: Column) -> Column:
            before = F.lower(F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT_CHARS))))
            score = F.lit(kind.score) + F.when(before.rlike(rf"\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(0.0)
            return F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
                F.least(score, F.lit(1.0)).alias("score"),
            )

        valid = F.filter(_matches(text, kind.pattern), lambda m: kind.valid(m["match"]))
        return F.filter(F.transform(valid, judged), lambda s: s["score"] >= MIN_SCORE)

    return F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(KINDS)]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts of e-mail, IP, card and phone numbers, a digest of these spans, and all spans.

    Null and empty texts have no span; repeated rows are reported each.
    """
    found = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(id_col, personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_col, *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put ``[KIND]`` in the place of every span of personal data; all other columns and rows stay.

    Where spans overlap, the first names them all.  Texts without a span, null ones included, stay as they are.
    """
    text = F.col(text_col)

    def add(done: Column, span: Column) -> Column:
        parts = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        new = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.when(new, F.concat(done["parts"], parts)).otherwise(done["parts"]).alias("parts")
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    spans = "_personal_spans"
    cleaned = F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)
    return docs.withColumn(spans, personal_spans(text)).withColumn(text_col, cleaned).drop(spans)
