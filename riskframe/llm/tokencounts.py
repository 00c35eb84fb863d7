"""How many tokens a byte-level BPE tokenizer makes of every text, mostly without merging.

Such a tokenizer first splits a text into pre-tokens (words with the space before them,
numbers, runs of signs or white space) and then merges the bytes of each.  Most
pre-tokens of ordinary text end as a single token.  Which ones do is proved beforehand:
every vocabulary string is merged on its own once, and those that end as one token form
a table.  A pre-token found there counts as one; only the rest is merged.

The split is done by a pattern.  Its character classes follow another Unicode version
than the tokenizer's, so the code points on which the two disagree are looked up
beforehand too, and texts with any of them are split by the tokenizer itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskframe.session import ship_with_tasks

# How byte-level BPE tokenizers split texts (the pattern published with the vocabulary).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Lengths of merged pre-tokens that a task remembers, and characters it splits at a time; neither changes a count.
REMEMBERED = 200_000
STRETCH = 1 << 20


def _merger(tokenizer: Tokenizer) -> Tokenizer:
    """The same merges, applied to a whole string."""
    merger = Tokenizer(tokenizer.model)
    merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return merger


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that come out of merging as one token.

    Tokens that end inside a character can't be pre-tokens and are left out.
    """
    merger = _merger(tokenizer)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = [tokenizer.decoder.decode([token]) for token in tokenizer.get_vocab() if token not in special]
    texts = [t for t in texts if t and "�" not in t]
    return [t for t, e in zip(texts, merger.encode_batch_fast(texts), strict=True) if len(e) == 1]


def disputed_characters(tokenizer: Tokenizer) -> str:
    """The inside of a character class: code points that the pattern and the tokenizer take for different kinds.

    Code points above U+FFFF are not looked up and all belong to it.
    """
    split, found = regex.compile(SPLIT), []

    def differ(codes: list[int]) -> bool:
        text = "".join(f"a{c}1{c}!{c}!" for c in map(chr, codes))
        return [m.span() for m in split.finditer(text)] != [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    for first in range(0, 0x10000, 64):
        codes = [c for c in range(first, first + 64) if not 0xD800 <= c < 0xE000]
        if codes and differ(codes):
            found += [c for c in codes if differ([c])]
    return "".join(f"\\u{c:04x}" for c in found) + "\\U00010000-\\U0010ffff"


def _check_kind(spec: dict) -> None:
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    if not plain or spec.get("normalizer") or spec["model"]["type"] != "BPE" or spec["model"].get("dropout"):
        raise ValueError("only byte-level BPE tokenizers without normaliser, added first space and dropout can be counted")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
        raise ValueError("special tokens that take in their surroundings can't be counted")


class _Lengths(dict):
    """Tokens in each pre-token; those not in the table are merged, and remembered up to a limit."""

    def __init__(self, whole: list[str], merger: Tokenizer) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self._merger, self._limit = merger, len(whole) + REMEMBERED

    def __missing__(self, pre_token: str) -> int:
        n = len(self._merger.encode(pre_token, add_special_tokens=False))
        if len(self) < self._limit:
            self[pre_token] = n
        return n


def _stretches(text: str) -> Iterator[str]:
    """Cut a long text at single spaces between other characters, where every split has a border."""
    at, border = 0, regex.compile(r"\S (?=\S)")
    while len(text) - at > STRETCH and (cut := border.search(text, at + STRETCH)):
        yield text[at : cut.start() + 1]
        at = cut.start() + 1
    yield text[at:]


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of a string column, as the tokenizer of that JSON description counts them.

    No begin or end tokens are added and nothing is cut off.  The strings of special
    tokens count as one token wherever they stand in a text.  Null texts have no tokens.
    """
    spec = json.loads(tokenizer_json)
    _check_kind(spec)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    table = whole_tokens(tokenizer), disputed_characters(tokenizer)
    special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Tokenizer.from_str(tokenizer_json)
        whole, disputed = table
        lengths = _Lengths(whole, _merger(own)).__getitem__
        split, unsure = regex.compile(SPLIT).findall, regex.compile(f"[{disputed}]").search
        breaks = regex.compile("|".join(map(regex.escape, special)) or "(?!)")

        def tokens(text: str) -> int:
            if not text.isascii() and unsure(text):
                ends = (span for _, span in own.pre_tokenizer.pre_tokenize_str(text))
                return sum(lengths(text[a:b]) for a, b in ends)
            return sum(map(lengths, split(text)))

        for column in columns:
            counts = []
            for text in column:
                parts = breaks.split(text.as_py() or "")
                counts.append(len(parts) - 1 + sum(tokens(s) for part in parts for s in _stretches(part)))
            yield pa.array(counts, pa.int64())

    ship_with_tasks()
    return F.arrow_udf(count, "long")(text)


def token_report(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (whether it has more than ``limit`` tokens).

    Null and empty texts have none of both; repeated rows are reported as often as they
    occur; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
