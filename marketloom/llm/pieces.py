"""Encoding texts to SentencePiece ids and back, with a Viterbi search that streams.

The models are byte-pair ones: beginning with single characters, the pair of
neighbours is merged whose piece has the highest score, until no pair is a piece. What
comes out is the only segmentation in which every two neighbours, merged on their
own, stay as they are. So the search needs no sums of scores: of all pieces
that end at a boundary, one alone may follow the piece before it, and the
boundary keeps a backpointer to where it begins.

Only as many boundaries are kept as the longest piece has characters. Once all
paths that can still be extended come from one boundary, the ids up to it are final and
are given out, so memory doesn't grow with the text.

A space is written as ``▁`` and one is put before the text, as the model's own
library does. A character that no piece covers becomes its UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.text_arrays import bound_batches, column_bytes, steps
from marketloom.llm.word_cache import WordIds

SPACE_MARK = "▁"
# Pairs of neighbours that a worker remembers, some 50 MB.
REMEMBERED_PAIRS = 400_000
# Stretches whose ids a worker remembers, some 60 MB.
REMEMBERED = 300_000

NO_PIECE = -np.inf
# Stands for the text's beginning, and for a character that occurs in no piece.
NOTHING = -1
# The parts that grow into a piece from its first and from its last character, each with the score that ends it.
Spines = tuple[list[tuple[str, float]], list[tuple[str, float]]]


class Vocabulary:
    """The pieces of a model file.

    ``tree`` leads from character to character through all pieces; where one ends, the
    empty key has its number. That is its id, or a number above all ids for a
    character that occurs in pieces but is none itself.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.byte_ids = [0] * 256
        self.texts: list[bytes] = []
        self.scores: dict[str, float] = {}
        self.names: list[str] = []
        for i in range(self.size):
            piece = model.id_to_piece(i)
            self.names.append(piece)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append(b"")
            else:
                self.texts.append(piece.replace(SPACE_MARK, " ").encode())
                self.scores[piece] = model.get_score(i)
        self.tree: dict = {}
        numbers = {piece: i for i, piece in enumerate(self.names) if piece in self.scores}
        for char in sorted(set("".join(numbers)) - numbers.keys()):
            numbers[char] = len(self.names)
            self.names.append(char)
        for piece, number in numbers.items():
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = number
        self.lengths = list(map(len, self.names))
        self.longest = max(map(len, self.scores))
        # Where no piece runs on into a space or over a line end, every path has a boundary.
        self.cuts = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in self.scores)
        self.known_pairs: dict[int, bool] = {}
        self.known_spines: dict[str, Spines | None] = {}

    def spines(self, piece: str) -> Spines | None:
        """How merging builds up a piece's first and last part; None if merging never gives this piece."""
        if piece not in self.known_spines:
            self.known_spines[piece] = self._merge(piece)
        return self.known_spines[piece]

    def _merge(self, text: str) -> Spines | None:
        parts = list(text)
        first, last = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NO_PIECE) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == NO_PIECE:
                return None
            at = scores.index(best)  # of equal pairs, the first one merges first
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                first.append(parts[0])
            if at == len(parts) - 1:
                last.append(parts[-1])
        grown = []
        for spine in (first, last):
            grown.append([(part, self.scores[whole]) for part, whole in zip(spine, spine[1:], strict=False)] + [(text, NO_PIECE)])
        return grown[0], grown[1]

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging two pieces together leaves them as they are; ``before`` is NOTHING where no piece could reach."""
        if len(self.known_pairs) >= REMEMBERED_PAIRS:
            self.known_pairs.clear()
        after = self.spines(self.names[piece])
        apart = after is not None and (before == NOTHING or self._stay_apart(self.spines(self.names[before])[1], after[0]))
        self.known_pairs[before << 32 | piece] = apart
        return apart

    def _stay_apart(self, lefts: list[tuple[str, float]], rights: list[tuple[str, float]]) -> bool:
        # Both grow towards their whole, the higher score first, unless their parts at the border merge before that.
        i = j = 0
        while True:
            (left, left_next), (right, right_next) = lefts[i], rights[j]
            across = self.scores.get(left + right, NO_PIECE)
            if across > left_next and across >= right_next and across > NO_PIECE:
                return False
            if left_next == right_next == NO_PIECE:
                return True
            if left_next >= right_next:
                i += 1
            else:
                j += 1


class StreamingViterbi:
    """Segments one text that arrives in parts; ``feed`` and ``finish`` return ids that are final."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.text = ""  # the characters after the last final boundary
        self.last = [NOTHING]  # the piece that ends at each boundary in them

    def feed(self, part: str) -> list[int]:
        """Take in more characters; the ids that no later character can change."""
        ids: list[int] = []
        longest = self.vocabulary.longest
        for begin in range(0, len(part), longest):
            self.text += part[begin : begin + longest]
            self._advance()
            if len(self.text) > 2 * longest:
                ids += self._settle()
        return ids

    def finish(self) -> list[int]:
        """The remaining ids; the search is then ready for another text."""
        ids = self._path(len(self.text))
        self.text, self.last = "", [NOTHING]
        return ids

    def _advance(self) -> None:
        """Find the piece that ends at every new boundary."""
        text, last, tree = self.text, self.last, self.vocabulary.tree
        known, may_follow = self.vocabulary.known_pairs.get, self.vocabulary.may_follow
        old, size = len(last) - 1, len(text)
        last += [None] * (size - old)
        for i in range(max(0, old - self.vocabulary.longest + 1), size):
            node = tree.get(text[i])
            if last[i + 1] is None:
                # No longer piece ends here, so the character stands alone.
                last[i + 1] = node.get("", NOTHING) if node else NOTHING
            if not node:
                continue
            before = last[i] << 32
            for j in range(i + 1, size):
                node = node.get(text[j])
                if not node:
                    break
                if last[j + 1] is None and "" in node:
                    piece = node[""]
                    fits = known(before | piece)
                    if fits or (fits is None and may_follow(last[i], piece)):
                        last[j + 1] = piece

    def _settle(self) -> list[int]:
        """Give out the ids before the one boundary that all paths which can go on have in common."""
        lengths = self.vocabulary.lengths
        alive = set(range(len(self.text) - self.vocabulary.longest + 1, len(self.text) + 1))
        while len(alive) > 1:
            end = max(alive)
            alive.remove(end)
            alive.add(end - (1 if self.last[end] == NOTHING else lengths[self.last[end]]))
        common = alive.pop()
        if common <= 0:
            return []
        ids = self._path(common)
        self.text, self.last = self.text[common:], self.last[common:]
        return ids

    def _path(self, end: int) -> list[int]:
        """The ids up to a boundary."""
        ids: list[int] = []
        last, lengths, size = self.last, self.vocabulary.lengths, self.vocabulary.size
        while end > 0:
            piece = last[end]
            if 0 <= piece < size:
                ids.append(piece)
                end -= lengths[piece]
            else:
                ids += [self.vocabulary.byte_ids[b] for b in reversed(self.text[end - 1].encode())]
                end -= 1
        ids.reverse()
        return ids


class PieceCoder:
    """Encodes and decodes whole columns; a stretch between certain boundaries is searched once."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.search = StreamingViterbi(self.vocabulary)
        self.stretch = re.compile(r" *[^ \n]+|\n| +" if self.vocabulary.cuts else r"(?s).+")
        self.known = WordIds(self._encode_stretches, REMEMBERED)
        sizes = np.array([len(t) for t in self.vocabulary.texts], dtype=np.int64)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(self.vocabulary.texts), dtype=np.uint8)

    def _encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        sizes = np.zeros(len(stretches), dtype=np.int64)
        for i, stretch in enumerate(stretches):
            own = self.search.feed(stretch.replace(" ", SPACE_MARK)) + self.search.finish()
            sizes[i] = len(own)
            ids += own
        return np.array(ids, dtype=np.int32), sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the number of ids of each; a null text has none."""
        stretches: list[str] = []
        ends = np.zeros(len(column), dtype=np.int64)
        for i, text in enumerate(column.to_pylist()):
            if text:
                stretches += self.stretch.findall(" " + text)
            ends[i] = len(stretches)
        ids, sizes = self.known.of(stretches)
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends], prepend=0)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all texts laid end to end and their offsets, from the ids of ``encode``."""
        length = self.sizes[ids]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        body = self.bytes[np.arange(total) + np.repeat(self.starts[ids] - (ends - length), length)]
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        filled = offsets[:-1][np.diff(offsets) > 0]  # each begins with the space that encoding put there
        before = np.searchsorted(filled, offsets, side="left")
        return np.delete(body, filled), offsets - before


_coders: dict[str, PieceCoder] = {}


def piece_coder(path: str) -> PieceCoder:
    """The coder of a model file, loaded once in each Python worker."""
    if path not in _coders:
        _coders[path] = PieceCoder(path)
    return _coders[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """The ids of every whole text, and whether decoding them gives the text back.

    Returns doc_id, ids, n_ids and round_trip for each row. A null or empty text
    has no ids and is its own round trip. Repeated rows stay, other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            for step in steps(batch, "text"):
                ids, sizes = coder.encode(step.column("text"))
                wanted, offsets = column_bytes(step.column("text"))
                found, starts = coder.decode(ids, sizes)
                same = np.diff(starts) == np.diff(offsets)
                if not same.all() or not np.array_equal(found, wanted):
                    whole, given = wanted.tobytes(), found.tobytes()
                    edges = zip(offsets, offsets[1:], starts, starts[1:], strict=False)
                    same = np.array([whole[a:b] == given[c:d] for a, b, c, d in edges])
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(ids, pa.int32())
                )
                yield pa.RecordBatch.from_arrays(
                    [step.column("doc_id"), lists, pa.array(sizes), pa.array(same)],
                    ["doc_id", "ids", "n_ids", "round_trip"],
                )

    bound_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_ids long, round_trip boolean")
