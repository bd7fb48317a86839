"""Token tables, separator search and piece ids against the tokenizer libraries, plain loops and round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketloom.llm import pieces, token_blocks
from marketloom.llm.separators import scan_documents
from marketloom.llm.tokenizing import vocabulary_path
from marketloom.tables import read
from tests.llm.rows import ODD, documents, prose

TEXTS = [*ODD, *(prose(i) for i in range(12)), prose(3), "<|endoftext|> inside"]


@pytest.mark.parametrize("ids", [[], [7], list(range(9000)), [5] * 5000 + [2**31 + 5, 1]], ids=["none", "one", "many", "outlier"])
def test_blocks_round_trip(ids):
    ids = np.array(ids, dtype=np.int64)
    segment = token_blocks.pack(ids)
    assert np.array_equal(token_blocks.unpack(segment, 0, len(ids)), ids)
    assert np.array_equal(token_blocks.unpack(segment, 4090, min(4100, len(ids))), ids[4090:4100])


def test_token_table_holds_the_library_ids_in_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_blocks.write_token_table(documents(spark, TEXTS).repartition(5), path, vocabulary_path(), 2)
    got = token_blocks.document_checksums(spark, path).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(vocabulary_path()), 0
    for row, (i, text) in zip(got, enumerate(TEXTS), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_token_table(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_blocks.write_token_table(documents(spark, ["x"]).limit(0), path, vocabulary_path(), 2)
    assert token_blocks.document_checksums(spark, path).count() == 0


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_separators_across_blocks(spark, tmp_path, id_bytes):
    files = {"a.bin": [1, 9, 9, 2, 3, 4, 5, 6, 7, 9], "b.bin": [1] * 11, "c.bin": [], "d.bin": [9, 1]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, f"<u{id_bytes}").tobytes())
    want = []
    for name, ids in files.items():
        start, number = 0, 0
        for i, x in enumerate(ids):
            if x == 9 or i == len(ids) - 1:
                want.append((name, number, start, i + 1 - start, x == 9))
                start, number = i + 1, number + 1
    for block in (1, 3, 100):
        found = scan_documents(spark, str(tmp_path), 9, block, id_bytes)
        assert sorted(map(tuple, found.collect())) == sorted(want)


def library_ids(texts: list[str]) -> list[list[int]]:
    return SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model")).encode(texts)


def test_streaming_search_gives_the_library_ids_early():
    search = pieces.StreamingViterbi(pieces.Vocabulary(vocabulary_path("piece_bpe_32k.model")))
    for text in ["the river stones", "x" * 300, "ab " * 70 + "漢é😀", " " * 50, "internationalisation" * 20, prose(8, 400)]:
        marked = "▁" + text.replace(" ", "▁")
        early = [i for at in range(0, len(marked), 7) for i in search.feed(marked[at : at + 7])]
        assert early or len(text) < 60  # a long text's first ids are final before it ends
        assert len(search.text) <= 2 * search.vocabulary.longest + 7
        assert early + search.finish() == library_ids([text])[0]


def test_piece_ids_are_the_library_ids(spark, data_dir):
    docs = read(spark, os.path.join(data_dir, "sf0.01"), "documents").select("doc_id", "text")
    docs = docs.unionByName(documents(spark, TEXTS).select((F.col("doc_id") + 10**6).alias("doc_id"), "text"))
    found = {row.doc_id: row.ids for row in pieces.encode_pieces(docs, vocabulary_path("piece_bpe_32k.model")).collect()}
    rows = docs.collect()
    wanted = library_ids([row.text or "" for row in rows])
    assert all(found[row.doc_id] == ids for row, ids in zip(rows, wanted, strict=True))
    assert pieces.encode_pieces(docs.limit(0), vocabulary_path("piece_bpe_32k.model")).count() == 0


def test_pieces_round_trip(spark):
    rows = pieces.encode_pieces(documents(spark, TEXTS), vocabulary_path("piece_bpe_32k.model")).collect()
    assert len(rows) == len(TEXTS) and all(r.round_trip and len(r.ids) == r.n_ids for r in rows)
    assert [r.n_ids for r in rows[:2]] == [0, 0]
