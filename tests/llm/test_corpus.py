"""Fingerprints, near-duplicates and mixtures."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from riskframe.llm import fingerprints, mixing, neardup


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_equal_passages_get_equal_phrases_at_any_offset():
    rng = random.Random(1)
    passage = prose(rng, 400)
    names = []
    for text in (passage, "zz " + passage, prose(rng, 50) + passage + prose(rng, 9)):
        (_, symbols, bounds), = fingerprints.text_slices(pa.array([text]))
        for _ in range(fingerprints.LEVELS):
            symbols, bounds = fingerprints.parse_level(symbols, bounds)
        names.append(set(symbols.tolist()))
    for other in names[1:]:
        assert len(names[0] & other) >= 0.95 * len(names[0])


def test_fingerprints_depend_on_the_text_alone():
    rng = random.Random(2)
    texts = ["", None, "a", "aaaa" * 5000, "ab", "é", prose(rng, 300), "\n", "", "aaaa" * 5000, prose(rng, 3)]
    together = fingerprints.fingerprint_texts(pa.array(texts))
    assert together == [fingerprints.fingerprint_texts(pa.array([t], pa.string()))[0] for t in texts]
    assert together[0] == together[1] == together[8] and together[3] == together[9]
    assert len({together[i] for i in (0, 2, 3, 4, 5, 6, 7, 10)}) == 8


def test_edit_report(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        text, other = prose(rng, 300), prose(rng, 300)
        cut = len(text) - len(text) // 3
        rows.append((i, text, text[:cut] + other[: len(text) - cut], other))
    rows += [(100, None, None, None), (101, "", "x", "y")]
    source = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")
    got = {r.doc_id: r for r in fingerprints.edit_report(source).collect()}
    near = [got[i].near_edited for i in range(40)]
    assert 0.4 < sum(near) / 40 < 0.6 and max(got[i].near_next for i in range(40)) < 0.15
    assert got[100].near_edited == 1 and got[100].n_chars == 0
    assert fingerprints.edit_report(source.limit(0)).count() == 0


def similarity(a, b):
    grams = lambda t: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)}
    return len(grams(a) & grams(b)) / len(grams(a) | grams(b))


@pytest.fixture(scope="module")
def copies(docs):
    """Made-up texts: families of near copies, exact copies, and texts that share only a common opening."""
    rng = random.Random(4)
    opening = prose(rng, 30)
    texts, family = {}, {}
    for f in range(30):
        base = (opening + " " + prose(rng, 200)).split()
        for k in range(1 + f % 5):
            words = list(base)
            if k:
                words[rng.randrange(40, len(words))] = "edited"
            i = len(texts)
            texts[i], family[i] = " ".join(words), f
    rows = [(i, t) for i, t in texts.items()] + [(500 + i, texts[i]) for i in range(10)]
    rows += [(900, None), (901, ""), (902, "one two"), (903, "One, two!"), (904, "..."), (None, texts[0]), (3, texts[3])]
    return docs(rows), texts, family


def test_near_duplicate_classes_match_all_pairs(copies):
    source, texts, family = copies
    rows = neardup.near_duplicate_classes(source).collect()
    assert len(rows) == source.count()
    got = {r.doc_id: r.class_id for r in rows if r.doc_id is not None}
    first = {}
    for i in texts:
        first.setdefault(family[i], i)
        assert got[i] == first[family[i]]
        assert i == first[family[i]] or similarity(texts[i], texts[first[family[i]]]) > 0.8
    assert all(got[500 + i] == got[i] for i in range(10))
    assert got[900] == got[901] == 900 and got[902] == got[903] == 902 and got[904] == 904
    kept = neardup.drop_near_duplicates(source)
    assert kept.columns == source.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(got.values()))


def test_edited_copies_that_are_unlike_each_other_meet_through_their_original(docs):
    rng = random.Random(8)
    original = prose(rng, 400).split()
    rows = [(i, " ".join(original)) for i in range(3)]
    for i in range(3, 83):
        words = list(original)
        for at in rng.sample(range(5, 395, 6), 3):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    assert {r.class_id for r in neardup.near_duplicate_classes(docs(rows)).collect()} == {0}


def test_an_edited_copy_joins_a_group_that_holds_a_third_of_a_large_corpus(spark, docs):
    rng = random.Random(9)
    original = prose(rng, 400).split()
    edits = []
    for i in range(2000):
        words = list(original)
        for at in (50, 200, 350):
            words[at] = f"edit{i}"
        edits.append(" ".join(words))
    others = [prose(rng, 12) for _ in range(4000)]
    for group in (edits, edits[:1] + [" ".join(original)] * 1999):  # near copies, and exact ones
        texts = docs(list(enumerate([" ".join(original), *group, *others]))).select("text")
        idf = spark.sparkContext.broadcast(neardup.inverse_frequencies(texts))
        pair = spark.createDataFrame([(0, 1, " ".join(original), edits[0])], "u long, v long, text_u string, text_v string")
        assert neardup.weighted_similarity(pair, idf).first().similarity >= neardup.MIN_SIMILARITY


def test_similar_texts_meet_when_neither_is_like_a_leader_of_their_bucket(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_BYTES", 4000)  # three or four texts
    rng = random.Random(10)
    texts = {i: prose(rng, 200) for i in range(30)}
    texts[31] = texts[20] + " more"
    texts |= {i: texts[0] + f" {i}" for i in range(40, 60)}
    table = spark.createDataFrame(list(texts.items()), "id long, text string")
    leaders = [(1.0, 1), (1.0, 2), (1.0, 3)]
    members = spark.createDataFrame([(i, 0, 7, leaders) for i in texts], "id long, band int, hash long, leaders array<struct<company:double,leader:long>>")
    roots = spark.createDataFrame([(i, 0) for i in (0, *range(40, 59))], "id long, root long")
    idf = spark.sparkContext.broadcast(neardup.inverse_frequencies(table.select("text")))
    links = {frozenset(r) for r in neardup.links_between_classes(members, roots, table, idf).collect()}
    assert links == {frozenset((20, 31))} | {frozenset((i, 59)) for i in (0, *range(40, 59))}


def test_no_documents_have_no_classes(docs):
    assert neardup.near_duplicate_classes(docs([])).count() == 0


def test_connected_matches_plain_union(spark):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    links = [(a, b) for a, b in links if a != b]
    parent = {x: x for pair in links for x in pair}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {(r.id, r.root) for r in neardup.connected(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {(x, root(x)) for x in parent}


def test_shortages_go_to_siblings_before_the_rest_of_the_tree(spark):
    leaves = [("a", "x", "1", 10.0, 1.0), ("a", "x", "2", 1000.0, 1.0), ("a", "y", "1", 1000.0, 2.0), ("b", None, "1", 1000.0, 4.0)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity double, weight double")
    got = {(r.domain, r.lang, r.source): r.budget for r in mixing.share_budget(table, 800).collect()}
    # a and b get 400 each; a's x gets 200, of which its first source can use only 10.
    assert got == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 190, ("a", "y", "1"): 200, ("b", None, "1"): 400})
    everything = {r.budget for r in mixing.share_budget(table, 1e9).collect()}
    assert everything == {10.0, 1000.0}


def test_mixture_fills_budgets(docs):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(1, 60)), ("en", "de", None)[i % 7 % 3], f"s{i % 2}") for i in range(900)] + [(5000, None, "en", "s0"), (5001, "", None, None)]
    source = docs(rows)
    report = mixing.mixture_report(source).collect()
    used, budgets, tokens = defaultdict(int), {}, defaultdict(int)
    for i, text, lang, src in rows:
        tokens[lang, src] += len((text or "").split())
    for r in report:
        assert 1 <= r.copies <= mixing.MAX_EPOCHS
        used[r.lang, r.source] += r.copies * r.tokens
        budgets[r.lang, r.source] = r.budget
    assert sum(budgets.values()) == pytest.approx(sum(tokens.values()))
    for leaf, budget in budgets.items():  # a prefix ends less than one text short of the budget
        assert budget - 61 < used[leaf] <= budget + 1e-6
    mixed = mixing.mix(source)
    assert mixed.columns == source.columns and mixed.count() == sum(r.copies for r in report)
    assert mixing.mixture_report(docs([])).count() == 0
