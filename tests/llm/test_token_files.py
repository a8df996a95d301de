import heapq
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickerlens.llm import token_files
from tickerlens.llm.huffman import Codebook, SEGMENT, code_lengths
from tickerlens.llm.token_files import encoder, read_token_files, write_token_files


def plain_huffman_cost(counts):
    heap, cost = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    return cost


def test_lengths_are_optimal_and_limited():
    counts = np.array([random.Random(k).randrange(1, 5000) for k in range(300)] + [0, 0])
    lengths = code_lengths(counts)
    assert int((counts * lengths).sum()) == plain_huffman_cost(counts)
    steep = code_lengths(np.array([2**k for k in range(30)]), max_bits=6)
    assert steep.max() == 6 and sum(2.0 ** -int(n) for n in steep) <= 1


@pytest.mark.parametrize("size", [0, 1, SEGMENT - 1, SEGMENT, SEGMENT + 1, 5000])
def test_round_trip(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.geometric(0.01, size), 999).astype(np.uint32)
    book = Codebook(code_lengths(np.bincount(np.append(ids, [1, 7]), minlength=1000)))
    data, checkpoints = book.encode(ids)
    sizes = np.minimum(SEGMENT, size - np.arange(0, size, SEGMENT))
    assert (book.decode(data, checkpoints, sizes) == ids).all()


@pytest.mark.parametrize("slice_bytes", [1, 40, 8_000_000])
def test_slices_hold_every_row_once(monkeypatch, slice_bytes):
    monkeypatch.setattr(token_files, "SLICE_BYTES", slice_bytes)
    batch = pa.record_batch({"doc_id": list(range(9)), "text": ["a" * n if n % 3 else None for n in (0, 7, 30, 1, 90, 2, 2, 9, 8)]})
    parts = list(token_files._slices(batch))
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
    assert all(part.num_rows == 1 or sum(len(t or "") for t in part["text"].to_pylist()) <= slice_bytes for part in parts)


def test_files_hold_the_ids_in_document_order(spark, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {9: "Hello,  World's\nend <|endoftext|> x<|startoftext|>", 2: None, 4: "", 7: "Ünïcode İ ´é 日本 " * 300, 5: "it's 42!!"}
    docs = spark.createDataFrame([*texts.items(), (5, "it's 42!!"), (None, "lost")], "doc_id bigint, text string")
    write_token_files(docs.withColumn("start", docs.doc_id), path, 1, f"{workdir}/tokens")
    rows = sorted(read_token_files(spark, f"{workdir}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 2, 4, 5, 5, 7, 9]
    reference, before = Tokenizer.from_file(path), 0
    for r in rows:
        expected = reference.encode(texts.get(r.doc_id, "lost") or "", add_special_tokens=False).ids + [1]
        assert list(memoryview(bytes(r.ids)).cast("I")) == expected
        assert (r.start, r.n_tokens) == (before, len(expected))
        before += len(expected)


@pytest.mark.parametrize("width", ["<u2", "<u4"])
def test_narrowed_ids_keep_their_values(width):
    ids = [[5, 60_000], [], [7], [1, 2, 3]]
    stored = pa.array([np.array(i, "<u4").tobytes() for i in ids], pa.binary())
    for part, expected in ((stored, ids), (stored.slice(1, 2), ids[1:3])):
        assert [np.frombuffer(i, width).tolist() for i in token_files.narrowed(part, width).to_pylist()] == expected


def test_empty_table(spark, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), path, 1, f"{workdir}/tokens")
    assert read_token_files(spark, f"{workdir}/tokens").count() == 0


def test_odd_characters_are_encoded_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    reference = Tokenizer.from_str(vocabulary)
    # Made up for the test: letters that change in lower case or composed form, zero bytes, added tokens, rare spaces.
    texts = [
        "İstanbul. İ. x", "क़. क़ल!", "a\0b \0 c", "it's IT'S 's. don't!", "é. ́. x̸=",
        "ΟΔΟΣ. ß. ẞ. ﬁn.", "foo<|endoftext|>. <|startoftext|>", "𞤀. 𞤀𞤁!", "\x1ca\x1db \x85 　日本。語.", "a\r\n\nb\t. 1a. ⅷa.", "", None,
    ]
    found = encoder(vocabulary).encode(pa.array(texts), 1).to_pylist()
    for text, ids in zip(texts, found, strict=True):
        assert list(memoryview(ids).cast("I")) == reference.encode(text or "", add_special_tokens=False).ids + [1]
