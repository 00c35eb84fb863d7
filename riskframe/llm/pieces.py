"""SentencePiece encoding and decoding with the N best segmentations of every text.

A text's possible segmentations form a lattice of vocabulary pieces.  A forward
Viterbi pass gives every position the best score from the start; these scores
are exact heuristics for an A* search that walks backward from the end and
yields segmentations from best to worst.

A unigram model scores its pieces by log-probability, so the best path is the model's own
segmentation.  A BPE model stores the ranks of its merges instead.  There the merges give the text's ids, and
the other segmentations come from the lattice, with the log-frequency that a piece of that rank
has by Zipf's law.

No piece goes on after a space run has ended a word, so the lattice narrows to a
single node between words.  Words are therefore solved one by one, and those
seen before are looked up.  The N best segmentations of a whole text differ from
its best one only in the N - 1 words whose second choice costs least.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import ship_with_tasks

# Words whose segmentation a task remembers; the rest is solved again.
REMEMBERED_WORDS = 250_000
# Words whose other segmentations a task remembers.
REMEMBERED_CHOICES = 20_000
# Words of up to so many characters are solved together, so many at a time.
TOGETHER_CHARS = 40
TOGETHER_WORDS = 4096
# Characters without a piece cost this much more than the worst piece, and become bytes.
BYTE_PENALTY = 10.0
_WORDS = re.compile(r" *[^ \n]+|\n| +")


class Vocabulary(NamedTuple):
    """Pieces with spaces as spaces, and the ids of the 256 byte pieces."""

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    worst: float
    surface: list[bytes]  # what each id stands for
    merges: bytes = b""  # the model itself, if it is a BPE model


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces; its normal pieces must not run over a word's end."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores, byte_ids, surface = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surface.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surface.append(b"")
        else:
            text = piece.replace("▁", " ")
            if re.search(r"[^ ] |\n", text):
                raise ValueError(f"piece {piece!r} runs over the end of a word")
            scores[text] = (i, model.get_score(i))
            surface.append(text.encode())
    if not all(byte_ids):
        raise ValueError("the model has no byte pieces")
    merges = b""
    if all(s.is_integer() and s <= 0 for _, s in scores.values()):  # ranks
        merges = model.serialized_model_proto()
        scores = {text: (i, -math.log(1 - s)) for text, (i, s) in scores.items()}
    return Vocabulary(scores, byte_ids, min(s for _, s in scores.values()), surface, merges)


class Segmenter:
    """Solves single words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.model = None
        if vocabulary.merges:
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.merges)
            self.id_scores = dict(vocabulary.scores.values())
            # The first byte of a character stands for all of them.
            self.id_scores |= {i: 0.0 if b & 0xC0 == 0x80 else vocabulary.worst - BYTE_PENALTY for b, i in enumerate(vocabulary.byte_ids)}
        # Every beginning of a piece: (id, score), or None where it is no piece itself.
        self.pieces = {p[:n]: vocabulary.scores.get(p[:n]) for p in vocabulary.scores for n in range(1, len(p) + 1)}
        # The same as a tree for many words at once: sorted steps (node and next character), and where each leads.
        numbers = {"": 0} | {p: i for i, p in enumerate(self.pieces, 1)}
        steps = np.array([numbers[p[:-1]] << 21 | ord(p[-1]) for p in self.pieces])
        order = np.argsort(steps)
        self.steps, self.targets = steps[order], order + 1
        self.node_ids, self.node_scores = map(np.array, zip((-1, -math.inf), *(p or (-1, -math.inf) for p in self.pieces.values())))

    def as_bytes(self, char: str) -> tuple[tuple[int, ...], float]:
        """Ids and score of a character that has no piece."""
        return tuple(self.vocabulary.byte_ids[b] for b in char.encode()), self.vocabulary.worst - BYTE_PENALTY

    def edges(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each position, the pieces that end there: (start, score, ids)."""
        n = len(word)
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(n + 1)]
        for start in range(n):
            for end in range(start + 1, n + 1):
                if (part := word[start:end]) not in self.pieces:
                    break
                if piece := self.pieces[part]:
                    into[end].append((start, piece[1], (piece[0],)))
            if not self.pieces.get(word[start]):
                ids, score = self.as_bytes(word[start])
                into[start + 1].append((start, score, ids))
        return into

    def forward(self, word: str) -> tuple[list[float], list, float]:
        """Viterbi pass: best score up to each position, (start, ids) of the piece it came by, and the second-best score at the end."""
        n, pieces, missing = len(word), self.pieces, ()
        best, second, via = [-math.inf] * (n + 1), [-math.inf] * (n + 1), [None] * (n + 1)
        best[0] = 0.0
        for start in range(n):
            so_far, runner_up = best[start], second[start]
            end = start + 1
            while end <= n:
                piece = pieces.get(word[start:end], missing)
                if piece is missing:
                    break
                if piece is not None:
                    score = so_far + piece[1]
                    if score > best[end]:
                        second[end] = max(best[end], runner_up + piece[1])
                        best[end], via[end] = score, (start, piece[0])
                    elif score > second[end]:
                        second[end] = score
                end += 1
            if not pieces.get(word[start]):  # the only way on from here
                ids, score = self.as_bytes(word[start])
                if so_far + score > best[start + 1]:
                    second[start + 1] = max(best[start + 1], runner_up + score)
                    best[start + 1], via[start + 1] = so_far + score, (start, ids)
                else:
                    second[start + 1] = max(second[start + 1], so_far + score)
        return best, via, second[n]

    def best(self, word: str) -> tuple[list[int], float, float]:
        """(ids, score, how much worse the second choice is)."""
        best, via, second = self.forward(word)
        ids, at = [], len(word)
        while at:
            at, piece = via[at]
            if isinstance(piece, tuple):
                ids.extend(reversed(piece))
            else:
                ids.append(piece)
        ids.reverse()
        return ids, best[-1], best[-1] - second

    def best_of_each(self, words: list[str]) -> list[tuple[list[int], float, float]]:
        """What ``best`` gives for every word."""
        found: list[tuple[list[int], float, float] | None] = [None] * len(words)
        short = sorted((i for i, w in enumerate(words) if 0 < len(w) <= TOGETHER_CHARS), key=lambda i: len(words[i]))
        for first in range(0, len(short), TOGETHER_WORDS):
            some = short[first : first + TOGETHER_WORDS]
            for i, solved in zip(some, self._together([words[i] for i in some]), strict=True):
                found[i] = solved
        return [solved or self.best(word) for solved, word in zip(found, words, strict=True)]

    def _together(self, words: list[str]) -> list[tuple[list[int], float, float] | None]:
        """The Viterbi pass over many words at once; None for words with a character that has no piece."""
        each, sizes = np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max())
        chars = np.full((len(words), width + 1), -1)
        inside = np.arange(width + 1) < sizes[:, None]
        chars[inside] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

        # By length of the pieces: score and id of the piece at each place of each word.
        pieces = []
        word, start = np.nonzero(inside)
        node = np.zeros(len(word), np.int64)
        while len(word):
            step = node << 21 | chars[word, start + len(pieces)]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = np.flatnonzero(self.steps[at] == step)
            word, start, node = word[known], start[known], self.targets[at[known]]
            scores, ids = np.full((width, len(words)), -math.inf), np.zeros((width, len(words)), np.int64)
            scores[start, word], ids[start, word] = self.node_scores[node], self.node_ids[node]
            pieces.append((scores, ids))
        unknown = (inside[:, :width].T & np.isinf(pieces[0][0])).any(axis=0)

        best, second = np.full((2, width + 1, len(words)), -math.inf)
        size, piece = np.zeros((2, width + 1, len(words)), np.int64)
        best[0] = 0.0
        for start in range(width):
            for n, (scores, ids) in enumerate(pieces[: width - start], 1):
                end, score = start + n, best[start] + scores[start]
                better = score > best[end]
                second[end] = np.where(better, np.maximum(best[end], second[start] + scores[start]), np.maximum(second[end], score))
                for to, new in ((best, score), (size, n), (piece, ids[start])):
                    to[end] = np.where(better, new, to[end])

        at, path = np.where(unknown, 0, sizes), [np.full(len(words), -1)]
        while at.any():
            path.append(np.where(at > 0, piece[at, each], -1))
            at = at - size[at, each]
        ids = np.array(path[::-1]).T
        flat, ends = ids[ids >= 0].tolist(), np.cumsum((ids >= 0).sum(axis=1)).tolist()
        total = best[sizes, each]
        solved = zip(unknown.tolist(), [0, *ends], ends, total.tolist(), (total - np.where(unknown, 0.0, second[sizes, each])).tolist())
        return [None if no else (flat[a:b], score, gap) for no, a, b, score, gap in solved]

    def merged(self, words: list[str]) -> list[list[int] | None]:
        """Ids of each word by the merges of a BPE model.

        None for the words of other models, and for words with the mark that stands for a space: merging takes it
        for one, and it could not be told apart any more.
        """
        if not self.model:
            return [None] * len(words)
        # A word doesn't merge with a line break before it, which keeps the model from adding a space.
        before = len(self.model.encode("\n"))
        found = self.model.encode(["\n" + w for w in words], num_threads=1)
        return [None if "▁" in w else ids[before:] for w, ids in zip(words, found, strict=True)]

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best (score, ids), by backward A* search from the word's end."""
        into = self.edges(word)
        best, _, _ = self.forward(word)
        found: list[tuple[float, tuple[int, ...]]] = []
        count = 0
        agenda = [(-best[-1], count, len(word), 0.0, None)]
        while agenda and len(found) < n:
            _, _, at, behind, path = heapq.heappop(agenda)
            if not at:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, score, ids in into[at]:
                count += 1
                heapq.heappush(agenda, (-(best[start] + score + behind), count, start, behind + score, (ids, path)))
        return found


class WordTable(dict):
    """Words to row numbers of growing arrays: ids, score, and how much worse the next choice scores."""

    def __init__(self, segmenter: Segmenter) -> None:
        super().__init__()
        self.segmenter, self.found = segmenter, {}
        self.ids, self.ends, self.scores, self.gaps = array("i"), array("q", [0]), array("d"), array("d")

    def learn(self, words: Iterable[str]) -> None:
        """Solve the words that are new."""
        new = [w for w in dict.fromkeys(words) if w not in self]
        for word, merged, (ids, score, gap) in zip(new, self.segmenter.merged(new), self.segmenter.best_of_each(new), strict=True):
            if merged is not None and merged != ids:  # the lattice has a better choice, which costs nothing
                ids, score, gap = merged, sum(map(self.segmenter.id_scores.__getitem__, merged)), 0.0
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
            self.scores.append(score)
            self.gaps.append(gap)
            self[word] = len(self.scores) - 1

    def others(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best other segmentations of a learnt word: (loss, ids)."""
        if word not in self.found:
            if len(self.found) >= REMEMBERED_CHOICES:
                self.found.clear()
            row = self[word]
            own, score = tuple(self.ids[self.ends[row] : self.ends[row + 1]]), self.scores[row]
            choices = self.segmenter.n_best(word, n + 1)
            self.found[word] = [(max(score - s, 0.0), list(ids)) for s, ids in choices if ids != own][:n]
        return self.found[word]


def split_words(text: str) -> list[str]:
    """The parts that no piece crosses; as in training, a text begins with one more space."""
    return _WORDS.findall(" " + text) if text else []


def alternatives(words: list[str], gaps: np.ndarray, starts: np.ndarray, table: WordTable, n: int) -> list[tuple[float, list]]:
    """The ``n - 1`` next best segmentations: (loss against the best, [(piece offset, pieces replaced, new ids)])."""
    if n < 2 or not len(gaps):
        return []
    # Of equally cheap words the shortest go first: they recur, so their choices are remembered.
    few = np.flatnonzero(gaps <= np.partition(gaps, n - 2)[n - 2]) if len(gaps) >= n else np.arange(len(gaps))
    cheapest = few[np.lexsort((np.diff(starts)[few], gaps[few]))][: n - 1]
    combined: list[tuple[float, list]] = [(0.0, [])]
    for w in cheapest.tolist():
        if not np.isfinite(gaps[w]):
            break
        place = int(starts[w]), int(starts[w + 1] - starts[w])
        options = [(0.0, [])] + [(loss, [(*place, ids)]) for loss, ids in table.others(words[w], n - 1)]
        combined = heapq.nsmallest(n, ((a + b, x + y) for a, x in combined for b, y in options), key=lambda c: c[0])
    return combined[1:]


_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<loss:double,changes:array<struct<at:int,n:int,ids:array<int>>>>>"
)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", n_best: int = 4) -> DataFrame:
    """Encode every whole text: best segmentation, its score, and the next ``n_best - 1`` ones.

    An alternative says how much worse it scores (0 if it isn't) and which pieces of ``ids`` it
    replaces (``at`` first piece, ``n`` pieces, by ``ids``).  Null and empty
    texts have no pieces, score 0 and no alternative.  Rows are encoded one by
    one, repeated ones too; other columns are not looked at.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        table = WordTable(segmenter)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                if len(table) > REMEMBERED_WORDS:
                    table = WordTable(segmenter)
                words = [split_words(t or "") for t in batch.column(1).to_pylist()]
                table.learn(chain.from_iterable(words))
                bounds = np.cumsum([0, *map(len, words)])
                rows = np.fromiter(map(table.__getitem__, chain.from_iterable(words)), np.int64, bounds[-1])
                ids, ends, gaps, scores = map(np.array, (table.ids, table.ends, table.gaps, table.scores))
                sizes = (ends[1:] - ends[:-1])[rows]
                at = np.concatenate(([0], np.cumsum(sizes)))
                flat = ids[np.arange(at[-1]) + np.repeat(ends[rows] - at[:-1], sizes)]
                sums = np.bincount(np.repeat(np.arange(len(words)), np.diff(bounds)), scores[rows], len(words)).astype(float)
                others = []
                for d, doc_words in enumerate(words):
                    part = slice(bounds[d], bounds[d + 1])
                    starts = at[bounds[d] : bounds[d + 1] + 1] - at[bounds[d]]
                    found = alternatives(doc_words, gaps[rows[part]], starts, table, n_best)
                    others.append([{"loss": loss, "changes": [{"at": a, "n": n, "ids": i} for a, n, i in sorted(c)]} for loss, c in found])
                yield pa.record_batch(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(at[bounds], pa.int32()), pa.array(flat)),
                     pa.array(sums), pa.array(others, other_type)],
                    names=["id", "ids", "score", "alternatives"])

    change = pa.struct([("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])
    other_type = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(change))]))
    ship_with_tasks()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, {_SCHEMA}").withColumnRenamed("id", id_col)


def decode_ids(ids: np.ndarray, surface: list[bytes]) -> str:
    """The text that piece ids stand for."""
    text = b"".join(map(surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that each row's piece ids stand for; null ids give an empty text."""
    surface = load_vocabulary(model_file).surface

    def decode(column: pa.Array) -> pa.Array:
        column = pc.fill_null(column, [])
        parts = pa.ListArray.from_arrays(column.offsets, pa.array(surface, pa.binary()).take(column.values))
        texts = pc.binary_join(parts, b"")
        try:
            return pc.replace_substring_regex(texts.cast(pa.string()), r"\A ", "")
        except pa.ArrowInvalid:  # ids that end within a character, which no encoded text has
            return pa.array([decode_ids(ids.values.to_numpy(), surface) for ids in column], pa.string())

    ship_with_tasks()
    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")(F.col(ids_col)))
