"""License scan, personal data and quality rules against plain re-computations of the same definitions."""

import hashlib
import re
from collections import Counter

import pytest

from riskframe.llm import licenses, personal, quality

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Texts made up for the tests; the personal data in them is invented.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "Released under the MIT License.", "under the MIT\n\nLicense under the mit license, CC-BY-NC",
    "under the license mit", "Apache License, Version 2.0 (Apache License Version 2)", "é under the mit licenseé", "cc by nc cc by nc",
    "cc by", "x" * 50_000, "Under The MIT License " * 500,
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_phrases(text):
    words, found = WORD.findall(lower(text)), []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), found


def test_license_phrases_match_plain_search(docs):
    got = {r.doc_id: r for r in licenses.license_report(docs(list(enumerate(ODD_TEXTS)))).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        n, found = plain_phrases(text)
        r, starts = got[i], [s for s, _ in found]
        assert (r.n_words, r.n_base) == (n, len(found)), text
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_license_passage_survives_an_edit_and_needs_most_words(docs):
    passage = licenses.PASSAGES["mit"].split()
    edited = passage[:20] + ["really"] + passage[20:]
    rows = [(1, "intro " + " ".join(edited) + " end"), (2, " ".join(passage[:12])), (3, " ".join(reversed(passage)))]
    got = {r.doc_id: r.labels for r in licenses.license_report(docs(rows)).collect()}
    assert got == {1: "mit", 2: "", 3: ""}


def test_license_notices_that_are_alike_get_one_label_each(docs):
    labels = list(licenses.PASSAGES)
    rows = [(i, f"About us. {licenses.PASSAGES[label]}. See there.") for i, label in enumerate(labels)]
    rows.append((100, licenses.PASSAGES["cc-by-sa"] + " . " + "other words " * 5 + licenses.PASSAGES["cc-by"]))
    got = {r.doc_id: r.labels for r in licenses.license_report(docs(rows)).collect()}
    assert got == dict(enumerate(labels)) | {100: "cc-by,cc-by-sa"}


def test_license_words_count_in_the_order_of_the_template():
    assert licenses.longest_in_order([3, 4, 5, 7, 8], [0, 1, 2, 3, 4]) == (5, 3, 10)
    assert licenses.longest_in_order([3, 4, 5, 6], [2, 3, 0, 1])[0] == 2
    assert licenses.longest_in_order([], []) == (0, 0, 0)


def test_license_scan_of_no_rows(docs):
    assert licenses.license_report(docs([])).count() == 0


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_personal(text):
    text, out = text or "", []
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    for rank, (kind, pattern, valid) in enumerate(kinds):
        out += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if valid(m[0])]
    return [s for _, _, s in sorted(out)]


# Invented addresses and numbers, valid and not.
PERSONAL_TEXTS = [
    None, "", "mail a.b+c@x-y.example.org now", "a@b.c%d@e.f g@h", "@@a@b..c a@b.c.d.", "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.1", "1.2.3 4.5.6.7",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "4111  1111 1111 1111", "94111 1111 1111 1111 2222 3333", "é😀 +49 (151) 234-5678 9 tel",
    "+1+2345678901 +12 345", "0" * 40, "000000000000", "1 " * 30_000, "a" * 40_000, "x@" * 5_000, "a@b.co " * 300,
    "378282246310005 or 3782 822463 10005.", "+4111111111111111", "10.0.0.1 4012888888881881 10.0.0.1",
]


def test_personal_data_matches_plain_search(docs):
    got = {r.doc_id: r for r in personal.personal_data_report(docs(list(enumerate(PERSONAL_TEXTS)))).collect()}
    for i, text in enumerate(PERSONAL_TEXTS):
        spans = plain_personal(text)
        counts = Counter(s.split(":")[0] for s in spans)
        r = got[i]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (text or "")[:60]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [counts[k] for k in personal.BASE_KINDS]
        assert set(spans) <= set(r.spans.split(",")) | {""}


def test_checksums_and_context_decide_further_kinds(docs):
    rows = [(1, "iban DE89 3704 0044 0532 0130 00"), (2, "iban DE89 3704 0044 0532 0130 01"), (3, "ssn 078-05-1120"), (4, "part 078-05-1120")]
    got = {r.doc_id: r.spans for r in personal.personal_data_report(docs(rows)).collect()}
    assert got == {1: "iban:5:32", 2: "", 3: "national_id:4:15", 4: ""}


def test_account_numbers_end_before_capitals_and_digits(docs):
    # Numbers that banks print as examples; nobody's accounts.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " Please pay", " BIC COBADEFF", " 2024", " A", ", B"]
    rows = [(i, number + end) for i, (number, end) in enumerate((n, e) for n in numbers for e in after)]
    got = {r.doc_id: r.text for r in personal.redact(docs(rows)).collect()}
    assert got == {i: "[IBAN]" + after[i % len(after)] for i, _ in rows}


def test_redaction_keeps_everything_else(docs):
    source = docs([(1, "é a@b.co, +49 151 2345678!"), (2, None), (None, "plain"), (2, "")])
    got = personal.redact(source)
    assert got.columns == source.columns
    assert sorted((r.text or "-") for r in got.collect()) == sorted(["é [EMAIL], [PHONE]!", "-", "plain", "-"])


def plain_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 10 or 100 * len(covered) > 20 * n)


QUALITY_TEXTS = [
    None, "", "\n \t\n", "a b c d e", "a b c d e f", "a b c d e a b c d e", "a " * 12, "## $x | <b>\n\n## $x | <b>\n", " lead\x0b and\x0c trail \r\n",
    " ".join(map(str, range(3000))) + " 7 8 9 10 11 12", "x y  z 😀", "one two three four five six\n" * 40, "a b a b a b a b a b a b",
]


def test_quality_counts_match_plain_ones(docs):
    got = {r.doc_id: r for r in quality.quality_report(docs(list(enumerate(QUALITY_TEXTS)))).collect()}
    for i, text in enumerate(QUALITY_TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_quality(text), (text or "")[:60]
        assert not (r.base_failed and r.kept)


@pytest.fixture(scope="module")
def mixed_quality(docs):
    """Made-up prose of two sources, and a few texts of one huge word each ten."""
    rows = []
    for i in range(600):
        n = 40 + (i * 37) % 90
        rows.append((i, " ".join("w" * (2 + (i + j * j) % 7) + str((i * j) % 61) for j in range(n)), "en", f"s{i % 2}"))
    junk = [(1000 + i, " ".join("z" * 400 + str(j) for j in range(60)), "en", "s0") for i in range(5)]
    return docs([*rows, *junk, (2000, "ten words of a language that has only this one text", None, None)])


def test_outliers_go_and_usual_texts_stay(mixed_quality):
    rows = quality.quality_report(mixed_quality).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert all(r.kept != r.base_failed for r in rows if r.doc_id < 600) and sum(kept.values()) > 550
    assert not any(kept[1000 + i] for i in range(5))
    good = quality.keep_good(mixed_quality)
    assert good.columns == mixed_quality.columns
    assert {r.doc_id for r in good.collect()} == {i for i, k in kept.items() if k}


def test_a_small_source_in_another_style_stays_beside_a_large_one(docs):
    # Made-up prose of a large source, tables of small ones, and junk in the large one.
    prose = lambda i, n: " ".join("w" * (2 + (i + j * j) % 7) + str((i * j) % 61) for j in range(n))
    table = lambda i, n: "\n".join(f"| {i * j % 997} | $ {j * 7 + i} | {'abcdefgh'[j % 8]}{j} |" for j in range(n))
    rows = [(i, prose(i, 40 + (i * 37) % 90), "en", "large") for i in range(600)]
    rows += [(1000 + i, table(i, 15 + (i * 7) % 20), "en", "tables") for i in range(40)]
    rows += [(2000 + i, " ".join("z" * 400 + str(j) for j in range(60)), "en", "large") for i in range(5)]
    rows += [(3000, " ".join("z" * 400 + str(j) for j in range(60)), "en", "single")]
    got = {r.doc_id: r for r in quality.quality_report(docs(rows)).collect()}
    assert all(got[1000 + i].kept for i in range(40) if not got[1000 + i].base_failed)
    assert sum(not got[1000 + i].base_failed for i in range(40)) > 30
    assert not any(got[i].kept for i in (*range(2000, 2005), 3000))


def test_quality_and_personal_data_of_no_rows(docs):
    assert quality.quality_report(docs([])).count() == 0
    assert personal.personal_data_report(docs([])).count() == 0
