"""Token ids of whole text columns with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from marketloom.llm.word_cache import WordIds

WORD_VOCABULARY = "word_bpe_49k.json"
# A control character as a word of its own: it marks where one word's ids end and the next word's begin.
_MARK = "\x01"


def vocabulary_path(name: str = WORD_VOCABULARY, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a vocabulary that drops white space, each distinct word once.

    ``plain`` treats the strings of special tokens as ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.words = WordIds(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode("utf-8", "replace") for w in words]
        joined = self.tokenizer.encode_batch_fast([f" {_MARK} ".join(texts)], add_special_tokens=False)[0].ids
        ids = np.array(joined, dtype=np.int32)
        marks = np.flatnonzero(ids == self.mark[0])
        if len(self.mark) == 1 and len(marks) == len(words) - 1:
            sizes = np.diff(marks, prepend=-1, append=len(ids)) - 1
            return np.delete(ids, marks), sizes
        each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in each], dtype=np.int64)
        return np.array([i for x in each for i in x], dtype=np.int32), sizes

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the number of ids of each text.

        ``end`` is appended to every text; a null text has no other id.
        """
        words: list[bytes] = []
        counts = np.zeros(len(column), dtype=np.int64)
        for i, text in enumerate(column.cast(pa.large_binary()).to_pylist()):
            found = (text or b"").split()
            counts[i] = len(found)
            words += found
        ids, sizes = self.words.of(words)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        totals = np.diff(ends, prepend=0)
        if end is None:
            return ids, totals
        return np.insert(ids, ends, end), totals + 1


_loaded: dict[tuple[str, bool], WordTokenizer] = {}


def word_tokenizer(path: str, plain: bool = False) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once in each Python worker."""
    if (path, plain) not in _loaded:
        _loaded[path, plain] = WordTokenizer(path, plain)
    return _loaded[path, plain]
