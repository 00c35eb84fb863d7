"""Spelling variants against a comparison of all pairs of words."""

import random

from riskframe.llm.spelling import spelling_variants, words_of


def distance_is_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts):
    near = {w: [x for x in counts if distance_is_one(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def occurrences(spark, counts):
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "word string, n int")


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcé😀z", k=rng.randint(6, 9)))
        counts[word] = rng.randint(5, 200)
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("abcé😀z")
            edited = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            if len(edited) >= 6:
                counts.setdefault(edited, rng.randint(5, 30))
    got = spelling_variants(occurrences(spark, counts))
    assert {tuple(r) for r in got.collect()} == brute(counts)


def test_chain_of_forms_short_rare_and_very_long_words(spark):
    chain = {"parlament": 5, "parliament": 25, "parliaments": 125, "parliamentss": 625}
    long = "ab" * 3000
    counts = chain | {long: 5, long + "a": 30}
    extra = {"short": 50, "rarely": 4}
    got = {tuple(r) for r in spelling_variants(occurrences(spark, counts | extra)).collect()}
    assert got == brute(counts)
    assert ("parlament", "parliament", "parliamentss", 5, 1, 25) in got


def test_words_of_texts(spark, docs):
    frame = docs([(1, "Größe STRASSE, straße-Übermut x"), (2, None), (3, ""), (1, "Übermut")])
    got = sorted(tuple(r) for r in words_of(frame).collect())
    assert got == [(1, "strasse"), (1, "straße"), (1, "Übermut"), (1, "Übermut")]
    assert spelling_variants(words_of(frame.limit(0))).count() == 0
