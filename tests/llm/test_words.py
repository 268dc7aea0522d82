import re
import tracemalloc

import numpy as np
import pyarrow as pa

from sparkeda.llm import words


def test_hashes_follow_words_and_rows():
    texts = ["The cat, the DOG", None, "", "été-2 the", "x" * 50, "  ", "dog"]
    found, bounds = words.hashes(pa.array(texts), words.ALNUM_LOWER)
    expected = [re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode())) for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in expected]
    flat = [w for row in expected for w in row]
    same = {(a, b) for a in range(len(flat)) for b in range(len(flat)) if flat[a] == flat[b]}
    assert same == {(a, b) for a in range(len(flat)) for b in range(len(flat)) if found[a] == found[b]}


def test_words_longer_than_a_block_and_across_blocks():
    long = "a" * (3 << 20)
    text = " ".join(["one", long, "two"] + ["three"] * 500_000)
    found, bounds = words.hashes(pa.array([text, long]), words.SPACED)
    alone, _ = words.hashes(pa.array(["one", long, "two", "three"]), words.SPACED)
    assert bounds.tolist() == [0, 500_003, 500_004]
    assert found[:3].tolist() == alone[:3].tolist() and found[-1] == alone[1]
    assert set(found[3:-1].tolist()) == {int(alone[3])}


def test_sliced_columns():
    column = pa.array(["zero", "one two", None, "three"]).slice(1)
    found, bounds = words.hashes(column, words.SPACED)
    assert bounds.tolist() == [0, 2, 2, 3]
    assert found[2] == words.hashes(pa.array(["three"]), words.SPACED)[0][0]


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": ["ab" * n for n in range(60)] + [None]})
    parts = list(words.slices([batch], "text", 100))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
    assert len(parts) > 10


def test_a_short_column_takes_little_memory():
    column = pa.array(["some words of a text " * 100] * 250)
    words._powers.cache_clear()
    tracemalloc.start()
    words.hashes(column, words.SPACED)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * column.nbytes
