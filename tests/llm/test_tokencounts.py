"""Token counts against the tokenizer's own encoding."""

import json
import os

import pytest
from tokenizers import Tokenizer

from riskframe.llm.tokencounts import STRETCH, token_report, whole_tokens

# Invented texts that split or merge in unusual ways.
TEXTS = [
    None, "", " ", "\n\n  x", "it's  we'll DON'T 12,345", "naïve Übergröße 東京タワー", "🙂🙂 ok", "՘ ₏!\x1c\x85a",
    "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext", "aaaaaaaaaaaaaaaaaaaaaaaaaa", "�  x", "zqxj" * 400,
]


@pytest.fixture(scope="module")
def description():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def expected(description, text):
    return len(Tokenizer.from_str(description).encode(text or "", add_special_tokens=False))


def test_counts_equal_the_encoding(spark, docs, description):
    long = "some words, then more. " * (STRETCH // 20)
    rows = list(enumerate([*TEXTS, long, "x" * 3000 + " y"]))
    rows.append(rows[4])
    got = sorted(tuple(r) for r in token_report(docs(rows), description).collect())
    assert got == sorted((i, len((t or "").encode()), n := expected(description, t), n > 1024) for i, t in rows)


def test_no_documents(spark, docs, description):
    assert token_report(docs([(1, "x")]).limit(0), description).count() == 0


def test_table_holds_single_tokens_only(description):
    tokenizer = Tokenizer.from_str(description)
    table = whole_tokens(tokenizer)
    assert len(table) > 40_000 and " the" in table and "<|endoftext|>" not in table
    assert all(len(tokenizer.encode(t)) == 1 for t in table if t.isalpha())


def test_other_kinds_of_tokenizers_are_refused(spark, docs, description):
    spec = json.loads(description)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="byte-level"):
        token_report(docs([(1, "x")]), json.dumps(spec))
