"""Very long unbroken texts and very large numbers, held against the libraries and plain sums."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from hygrolake.llm import byte_bpe, chunk_reuse, nearest, packing, token_counts


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("text", ["a b" + " " * 2_000_000 + "c", "\n " * 400_000, "ab" * 500_000 + " end", "7" * 300_000], ids=["spaces", "lines", "letters", "digits"])
def test_long_runs_have_the_libraries_tokens(text):
    path = vocabulary("byte_bpe_50k.json")
    wanted = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    bpe = byte_bpe.load(path)
    assert bpe.encode(text).tolist() == wanted
    assert chunk_reuse.ChunkEncoder(bpe).encode(text).tolist() == wanted
    path = vocabulary("word_bpe_49k.json")
    assert token_counts.count_tokens(token_counts.load(path), text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))


def test_packed_ids_are_the_librarys(spark):
    path = vocabulary("byte_bpe_50k.json")
    texts = ["A short one.", None, "", "Many words. " * 900, "x" * 5000, "<|endoftext|> inside"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary=path, length=256).collect()
    library = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        own = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == doc_id)
        assert sum((ids for _, ids in own), []) == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [start for start, _ in own] == np.cumsum([0, *(len(ids) for _, ids in own)])[:-1].tolist()


def test_large_components_keep_their_order(spark):
    vectors = {0: [1.0, 0.0], 1: [300_000.0, 0.0], 2: [400_000.0, 0.0], 3: [-3e7, 5.0], 4: [0.5, 1e9]}
    table = nearest.quantize(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), scale=256)
    for query in (0, 2):
        scores = {i: sum(int(256 * a) * int(256 * b) for a, b in zip(vectors[query], v)) for i, v in vectors.items() if i != query}
        got = nearest.top_k(table, table.where(f"vec_id = {query}"), k=5).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in got] == sorted(scores.items(), key=lambda s: -s[1])


def test_scores_that_fit_no_long_end_the_job(spark):
    for value in (1e12, 1e300):
        rows = spark.createDataFrame([(0, [value]), (1, [value])], "vec_id long, embedding array<double>")
        table = nearest.quantize(rows, scale=256)
        with pytest.raises(Exception, match="too large|does not fit"):
            nearest.top_k(table, table.where("vec_id = 0"), k=1).collect()
