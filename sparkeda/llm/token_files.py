"""Token-id files: Parquet with a list column of ids and the numbers needed to
find any document's tokens without reading them.

Files hold key ranges in ascending order.  Ids repeat from a vocabulary, so they
are dictionary-encoded; keys and offsets rise, so they are delta-encoded.  Row
groups and pages are small, and Parquet's page index lets a reader fetch a few
documents, or only their lengths.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkeda.llm.words import slices

# Byte-level pre-tokenizers begin a new piece at a single space or line end between
# two other characters, so both sides can be encoded apart.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
# Texts with any other white space need the pattern above.
_OTHER_SPACE = r"\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNEVEN = rf"[{_OTHER_SPACE}]|[ \n][ \n]|^[ \n]|[ \n]\z"
# A piece also ends between a word's letters (here Latin and Cyrillic) and the marks after it.
_WORD_END = r"([A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ])([.,;:!?%#&*$|\-\"()]+)\x00"
_HELD_PIECES, _KEPT_PIECES = 800_000, 400_000

_WRITE = {"parquet.writer.version": "v2", "parquet.block.size": 32 << 20, "parquet.page.size": 128 << 10, "parquet.enable.dictionary": "true"}


class Encoder:
    """Encodes whole texts with a ``tokenizers`` file.

    For byte-level BPE, which never merges across pieces, the ids of each distinct
    piece are kept and texts are put together from them.  Others encode text by text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        said = json.loads(definition)
        before = said.get("pre_tokenizer") or {}
        self.by_piece = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not said.get("normalizer")
        if self.by_piece:
            self.widths = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
            for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
                self.widths[number] = len(token)
            for number, token in self.tokenizer.get_added_tokens_decoder().items():
                self.widths[number] = len(token.content.encode())
        self.held: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces (each with its leading space or line end) in one text, and part
        the ids by the bytes that they stand for."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.cumsum([len(p.encode()) for p in pieces])
        reached = np.cumsum(self.widths[ids])
        cuts = np.searchsorted(reached, ends) + 1
        if len(reached) and np.array_equal(reached[np.minimum(cuts, len(reached)) - 1], ends):
            raw, cuts = ids.tobytes(), (4 * cuts).tolist()
            self.held.update(zip(pieces, (raw[a:b] for a, b in zip([0, *cuts], cuts))))
        else:
            self.held.update(zip(pieces, self._whole(pieces)))

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces; those without leading white space are
        marks or begin a text, and are encoded one by one."""
        if len(self.held) > _HELD_PIECES:
            # Frequent pieces are met, and so kept, first.
            self.held = dict(islice(self.held.items(), _KEPT_PIECES))
        ids = list(map(self.held.get, pieces))
        missing = [i for i, found in enumerate(ids) if found is None]
        alone = [i for i in missing if not pieces[i].startswith((" ", "\n"))]
        for i, found in zip(alone, self._whole([pieces[i] for i in alone])):
            ids[i] = found
        new = [i for i in missing if ids[i] is None]
        for at in range(0, len(new), 5000):
            self._learn([pieces[i] for i in new[at : at + 5000]])
        for i in new:
            ids[i] = self.held[pieces[i]]
        return ids

    def _from_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        cut = pc.replace_with_mask(cut, uneven, pa.array([_CUT.sub("\0", t) for t in texts.filter(uneven).to_pylist()], texts.type))
        cut = pc.replace_substring_regex(cut, _WORD_END, "\\1\0\\2\0")
        pieces = pc.split_pattern(cut, "\0")
        coded = pieces.flatten().dictionary_encode()
        known = self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(known), np.uint32), np.array([len(x) // 4 for x in known], np.int64)
        which = coded.indices.to_numpy()
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        return ids[places], ends[pieces.offsets.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end; null reads as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        # The null character marks the cuts between pieces.
        if self.by_piece and not pc.any(pc.match_substring(texts, "\0")).as_py():
            return self._from_pieces(texts)
        whole = self._whole(texts.to_pylist())
        return np.frombuffer(b"".join(whole), np.uint32), np.concatenate([[0], np.cumsum([len(x) // 4 for x in whole], dtype=np.int64)])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    """Kept between the tasks of a Python worker, with the pieces it knows."""
    return Encoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | Path, end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text of ``docs``, append ``end_id``, and store the ids
    below ``path`` in ascending key order.

    ``tokenizer`` is a file of the ``tokenizers`` library; special tokens are not
    added.  Null and empty texts hold the end id alone.  ``key`` must be an
    integer column; null keys come first and rows of equal keys are in the order
    of their texts' hashes.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, reached = TaskContext.get().partitionId(), 0
        encoder = _encoder(definition.value)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            values = pa.array(np.insert(ids, bounds[1:], end_id).view(np.int32))
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").cast(pa.int64()), pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(reached + bounds[:-1]),
                    pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values),
                ],
                names=["key", "part", "part_start", "n_tokens", "token_ids"],
            )
            reached += int(bounds[-1])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("_tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange(parts, "key", "_tie").sortWithinPartitions("key", "_tie", "text").select("key", "text")
    encoded = ordered.mapInArrow(encode, "key bigint, part int, part_start bigint, n_tokens bigint, token_ids array<int>")
    encoded.withColumnRenamed("key", key).write.options(**_WRITE).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: key, start (ids of all documents before it),
    n_tokens and token_ids.  Only the columns that are used get read."""
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written part.
    firsts = files.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return files.join(F.broadcast(firsts), "part").withColumn("start", F.col("_first") + F.col("part_start")).drop("part", "part_start", "_first")


def with_ids_crc32(tokens: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Replace token_ids by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("bigint")
    def crc(ids):
        return ids.map(lambda x: zlib.crc32(np.asarray(x, dtype="<i4").tobytes()))

    return tokens.withColumn(name, crc("token_ids")).drop("token_ids")
