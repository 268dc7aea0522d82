import zlib
from hashlib import sha256

import pytest

from sparkeda.llm import jobs, merkle


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _part(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(leaves, proofs):
    """Root of a list of digests; ``proofs`` gain the digests before and after."""
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = [d for d, _ in nodes[at : at + 8]]
            for place, (_, below) in enumerate(nodes[at : at + 8]):
                for i in below:
                    proofs[i].append((run[:place], run[place + 1 :]))
            above.append((_h(*run), [i for _, below in nodes[at : at + 8] for i in below]))
        nodes = above
    return nodes[0][0]


def _manifest(rows):
    """doc_id -> all columns, built plainly from (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    proofs = {lang: [[] for _ in groups[lang]] for lang in names}
    subroots = [_tree([_h(*map(_part, r)) for r in groups[lang]], proofs[lang]) for lang in names]
    upper = [[] for _ in names]
    root, out = _tree(subroots, upper), {}
    for subroot, lang, last in zip(subroots, names, upper):
        for row, proof in zip(groups[lang], proofs[lang]):
            steps, text = proof + last, row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = _h(*map(_part, (*row[:4], text)))
            for before, after in steps:
                node = _h(*before, node, *after)
            siblings = "".join(d for before, after in steps for d in before + after)
            out[row[0]] = (_h(*map(_part, row)), subroot, root, _h(siblings), node, node == root)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_a_plain_tree(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    found = {r[0]: tuple(r[1:]) for r in jobs.document_manifest(spark, f"{data_root}/{scale}").collect()}
    assert found == _manifest([tuple(r) for r in rows])
    assert {r[-1] for r in found.values()} == {True, False}


@pytest.mark.parametrize("count", [1, 8, 9, 64, 65, 511, 512, 513, 4097])
def test_blocks_grow_into_the_plain_tree(spark, count):
    # Rows made up for the test; columns clash with the names of the result.
    digests = [_h(str(i)) for i in range(count)]
    leaves = spark.createDataFrame([(i, "a", d, "x", "y") for i, d in enumerate(digests)], "id long, kind string, leaf string, root string, tree string")
    found = merkle.manifest(leaves, group="kind", order="id").withColumn("folded", merkle.folded_root("leaf")).select("folded", "root", "subroot", "tree")
    root = _tree(digests, [[] for _ in digests])
    assert set(map(tuple, found.collect())) == {(root, root, root, "y")} and found.count() == count


def test_repeated_rows_null_keys_and_no_rows(spark):
    leaves = spark.createDataFrame([(None, None, _h("a")), (1, None, _h("b")), (1, None, _h("b")), (2, "x", _h("c"))], "id long, kind string, leaf string")
    found = merkle.manifest(leaves, group="kind", order="id").withColumn("folded", merkle.folded_root("leaf")).collect()
    assert len(found) == 4 and all(r.folded == r.root == _h(_h(_h("a"), _h("b"), _h("b")), _h("c")) for r in found)
    assert merkle.manifest(leaves.limit(0), group="kind", order="id").count() == 0
