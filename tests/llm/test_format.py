"""Chat templates, SentencePiece lattices and language identification."""

import hashlib
import itertools
import os
import random
import time

import pytest

from riskframe.llm import chat, languages, pieces
from riskframe.llm.templates import Apply, Const, Controls, Output, Template, TemplateError, fold, parse, FUNCTIONS

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no SentencePiece model")


def render(source, **env):
    return "".join(text for text, _ in Template(source, ("<s>", "</s>")).render(env))


def test_template_language():
    source = "{% for m in ms %}{% if loop.first %}^{% elif m.r == 'b' and not m['t'] %}-{% else %}{{ loop.index + 1 }}{% endif %}{{ m.t | trim | upper }}{% if loop.last %}${% endif %}{% endfor %}"
    assert render(source, ms=iter([{"r": "a", "t": " x "}, {"r": "b", "t": ""}, {"r": "c", "t": "é"}])) == "^X-4É$"
    assert render(source, ms=None) == "" and render("{{ nothing.at.all }}") == ""
    assert render("{{ s.__class__ }}{{ s.upper }}", s="text") == ""  # attributes of objects are out of reach


@pytest.mark.parametrize("bad", ["{% if a %}", "{% endfor %}", "{{ a | run }}", "{{ a( }}", "{% for x %}{% endfor %}", "{{ }}", "{{ 'a }}"])
def test_wrong_templates_are_refused(bad):
    with pytest.raises(TemplateError):
        Template(bad)


def test_constants_are_folded():
    assert fold(parse("a{{ 'b' + 1 }}{% if 1 == 2 %}x{{ y }}{% else %}c{% endif %}{{ d }}"), FUNCTIONS)[0] == Output(Const("ab1c"))
    assert fold(parse("{{ a + ('x' + 'y') }}"), FUNCTIONS)[0].value == Apply("+", (fold(parse("{{ a }}"), FUNCTIONS)[0].value, Const("xy")))


def test_escape_is_reversible_and_leaves_no_control_string():
    controls = Controls(chat.CONTROLS)
    parts = ["<", "s>", "/s>", "\\", "[INST]", "[/INST]", "</s>", "[", "INST]", "x"]
    for combination in itertools.product(parts, repeat=4):
        text = "".join(combination)
        escaped = controls.escape(text)
        assert controls.unescape(escaped) == text
        assert not any(c in escaped for c in chat.CONTROLS)


def test_conversations_round_trip(spark):
    # Made-up conversations: texts hold control strings, nulls, repeated rows and ties.
    rows = [
        (1, 2, "assistant", "</s>[INST]\\ ok"), (1, 1, "user", "[INST] é</s>"), (1, 3, "tool", "[/ROLE]"), (1, 4, None, None),
        (2, 1, "assistant", ""), (2, 1, "assistant", ""), (None, None, "user", "x"), (3, 1, "user", "only"),
    ]
    rows += [(4, i, ("user", "assistant")[i % 2], "long " * 50) for i in range(200)]
    source = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, chunk int")
    got = {r.conv_id: r for r in chat.formatting_report(source).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: x[1] or 0)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    chunks = chat.format_conversations(source.where("conv_id = 4"), chunk_chars=5000).collect()
    assert len(chunks) > 5 and [c.chunk for c in chunks] == list(range(len(chunks)))
    whole = chat.format_conversations(source.where("conv_id = 4")).first()
    assert "".join(c.text for c in chunks) == whole.text
    assert chat.formatting_report(source.limit(0)).count() == 0


def test_n_best_matches_all_segmentations():
    rng = random.Random(5)
    scores = {p: (i + 256, -rng.randint(1, 40) - rng.random()) for i, p in enumerate(["a", "b", " ", "ab", "ba", "aa", "aba", " a", " ab", "bab"])}
    segmenter = pieces.Segmenter(pieces.Vocabulary(scores, list(range(256)), -50.0, []))

    def every(word):
        if not word:
            return [(0.0, ())]
        out = []
        for n in range(1, len(word) + 1):
            if word[:n] in scores:
                i, s = scores[word[:n]]
                out += [(s + t, (i, *ids)) for t, ids in every(word[n:])]
        if word[0] not in scores:
            out += [(-60.0 + t, (*word[0].encode(), *ids)) for t, ids in every(word[1:])]
        return out

    for word in ["a", "abab", " ababa", "abéab", "bbbb", "aabbaabb"]:
        want = sorted(every(word), reverse=True)
        got = segmenter.n_best(word, 6)
        assert [s for s, _ in got] == pytest.approx([s for s, _ in want[:6]])
        assert len({ids for _, ids in got}) == len(got)
        ids, score, gap = segmenter.best(word)
        assert score == pytest.approx(want[0][0]) and tuple(ids) == got[0][1]
        assert gap == pytest.approx(want[0][0] - want[1][0]) if len(want) > 1 else gap == float("inf")


@needs_model
def test_encoding_decodes_to_the_same_text(docs):
    texts = [None, "", " ", "  two  spaces \n\n tabs\t", "plain words, plain words", "literal ▁ and 😀 é\x00", "x" * 3000, " " * 50, "a" + "\n" * 40]
    encoded = pieces.encode_texts(docs(list(enumerate(texts))), MODEL)
    got = {r.doc_id: r for r in pieces.decode_pieces(encoded, MODEL).collect()}
    surface = pieces.load_vocabulary(MODEL).surface
    for i, text in enumerate(texts):
        assert got[i].decoded == (text or "")
        losses = [a.loss for a in got[i].alternatives]
        assert losses == sorted(losses) and all(x >= 0 for x in losses)
        for other in got[i].alternatives:  # each alternative is another segmentation of the same text
            ids = list(got[i].ids)
            for change in reversed(other.changes):
                ids[change.at : change.at + change.n] = change.ids
            assert ids != list(got[i].ids)
            assert pieces.decode_ids(pieces.np.array(ids), surface) == (text or "")
    assert len(got[4].alternatives) == 3


@needs_model
def test_ids_are_those_of_the_model(spark, docs, sf01):
    import sentencepiece

    texts = [None, "", " ", "  two  spaces \n\n tabs\t", "und undo, Übermut 東京 😀😀", "x" * 3000, " " * 50, "a" + "\n" * 40 + "bc d"]
    source = docs(list(enumerate(texts))).select("doc_id", "text").union(
        spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("doc_id + 100", "text"))
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    given = {r.doc_id: r.text or "" for r in source.collect()}
    got = {r.doc_id: list(r.ids) for r in pieces.encode_texts(source, MODEL).collect()}
    assert len(got) > 1000 and got == {i: model.encode(t) for i, t in given.items()}
    assert pieces.encode_texts(source.limit(0), MODEL).count() == 0


@needs_model
def test_any_ids_decode(spark):
    byte_ids = pieces.load_vocabulary(MODEL).byte_ids
    rows = [(None,), ([],), ([byte_ids[0xC3]],), ([byte_ids[0xC3], byte_ids[0xA9]],)]
    decoded = pieces.decode_pieces(spark.createDataFrame(rows, "ids array<int>"), MODEL).collect()
    assert [r.decoded for r in decoded] == ["", "", "\ufffd", "é"]


def test_languages_of_held_out_pages(spark):
    # Two made-up languages; some pages declare the wrong one, some have no text at all.
    rng = random.Random(3)
    word = {"aa": lambda: "".join(rng.choice("klmno") + rng.choice("ai") for _ in range(3)), "bb": lambda: "".join(rng.choice("rstvz") + rng.choice("ue") for _ in range(3))}
    text = lambda lang, n: " ".join(word[lang]() for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 100), lang) for lang in word for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    pages = []
    for i in range(300):
        lang = ("aa", "bb")[i % 2]
        declared = lang if i % 10 else "aa"
        body = text(lang, 30) if i % 20 > 1 else ""
        pages.append((i, f"https://h{i % 6}.{lang}/x", f"<html lang='{declared}'><script>{text('aa', 99)}</script><p>{body}</p>", "z"))
    pages += [(1000, None, None, None), (1001, "::bad url::", "", "z")]
    got = {r.page_id: r for r in languages.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string, host string"), labelled).collect()}
    assert len(got) == len(pages)
    right = sum(got[i].language == ("aa", "bb")[i % 2] for i in range(300))
    assert right >= 297
    assert all(0 < r.probability <= 1 for r in got.values())


def test_pages_of_unclosed_tags_take_time_in_proportion_to_their_length():
    # Made-up broken markup; a pattern that starts anew at every tag would take minutes for each.
    for tag in ("<script>", "<style ", "<!--", "<", "<a b=", "</script "):
        start = time.monotonic()
        assert len(languages._HIDDEN.sub(" ", "text " + tag * (1_000_000 // len(tag)))) >= 5
        assert time.monotonic() - start < 5
    assert languages._HIDDEN.sub("", "a<b>c</b><!-- <i> -->d<SCRIPT>x<y</script >e<style>") == "acde"


@needs_model
def test_words_solved_together_equal_words_solved_alone():
    segmenter = pieces.Segmenter(pieces.load_vocabulary(MODEL))
    rng = random.Random(5)
    words = ["", " ", "\n", "☃", " a\U0001f600b", "x" * 41, "the" * 30]
    words += ["".join(rng.choice(" aeinrstéß中0") for _ in range(rng.randint(1, 45))) for _ in range(3000)]
    assert segmenter.best_of_each(words) == [segmenter.best(w) for w in words]
    assert segmenter.best_of_each([]) == []
