import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkeda.llm import token_files
from sparkeda.sources.workspace import run_dir

# Texts made up for the test: every kind of white space and mark that pieces could be cut at wrongly.
TEXTS = [
    None, "", " ", "a  b", "a \n b", "\n a b", "x　y z", "a b ", "don't 's 'll a's, b.' c", "a\tb c", "1,000. a1. b", "é a. b", "ª. ª, c",
    "a\x1c b", "a\x85 b c", "nul \0 here", "<|endoftext|> b <|endoftext|>", "été naïve 中文 \U0001f600 ok", "word " * 40000, "q" * 20000,
]


def _file(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_round_trip(spark, name):
    rows = [(i // 2 if i else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    path = run_dir(spark, "tokens-test")
    token_files.write_token_files(docs, path, _file(name))
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(_file(name))
    expected = sorted((-1 if k is None else k, plain.encode(t or "", add_special_tokens=False).ids + [2]) for k, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, list(r.token_ids)) for r in found) == expected
    assert [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in found[1:]) and found[0].doc_id is None
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    sums = {r.start: r.ids_crc32 for r in token_files.with_ids_crc32(token_files.read_token_files(spark, path)).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in found}
