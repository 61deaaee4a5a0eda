"""Every operator against a plain version of its rule, over small made-up rows with nulls, repeats and empty texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import tokenizers

from hygrolake.llm import (
    byte_bpe, chunk_reuse, components, dom, language, main_text, nearest, neighbours, packing, sharding, simhash, sketches, substrings, token_counts,
)

DOCS = "doc_id long, text string, lang string, source string, cut string"
PIECES = ["the ", "tree ", "a ", "house\n", "été ", "  ", "x1 ", "!! ", "<|endoftext|>", "漢字 ", "\t", "don't "]
ODD_CHARACTERS = [*"aé1'sΣİ가 \n\r\t\x00\x1c\x85\xa0\u0301\u2028\u3000\u1100\u1161🙂", "<|endoftext|>", " 's", "  "]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Invented documents: random words, shared passages, copies, nulls, one long text and one id used twice."""
    made = random.Random(5)
    words = lambda n: "".join(made.choices(PIECES, k=n))
    shared = words(60)
    texts = [words(made.randint(0, 80)) + (shared if i % 3 == 0 else "") + words(made.randint(0, 30)) for i in range(60)]
    texts += [texts[0], texts[1], None, "", "   ", "word", words(6000)]
    found = [(i, text, "en", "s", "clash") for i, text in enumerate(texts)]
    return [*found, found[4], (5, "another text of the same id", None, None, None), (None, shared, "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_fit_and_split_only_where_needed(docs, none):
    shards = sharding.shard_documents(docs, limit_bytes=3000).collect()
    assert len(shards) == docs.count()
    sizes, names = {}, {r.shard for r in shards}
    for r in shards:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.bytes
    assert all(sizes[r.shard] == r.shard_bytes and (r.fits or r.shard_docs == 1) for r in shards)
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    for name in names - {""}:
        together = sum(size for other, size in sizes.items() if other.startswith(name[:-1]))
        assert together > 3000
    assert sharding.shard_documents(none, limit_bytes=3000).count() == 0


def test_languages_of_held_out_texts(spark, none):
    syllables = {"aa": "ka lo mi tu", "bb": "sch ein ung ber"}  # two invented languages
    made = random.Random(1)
    text = lambda lang: " ".join("".join(made.choices(syllables[lang].split(), k=3)) for _ in range(30))
    known = [(i, text(lang), lang, None, None) for i in range(40) for lang in syllables]
    profiles = language.learn_profiles(spark.createDataFrame(known, DOCS), learn=language.F.lit(True), text_col="text", lang_col="lang")
    asked = [(i, text(lang), lang, None, None) for i in range(20) for lang in syllables] + [(1, None, "und", None, None), (2, "12 !!", "und", None, None)]
    for row in language.identify_languages(spark.createDataFrame(asked, DOCS), profiles).collect():
        assert row.language.name == row.lang and 0 <= row.language.score <= 1
    assert language.learn_profiles(none, learn=language.F.lit(True), text_col="text", lang_col="lang") == {}
    assert language.Profiles({}).predict("text") == ("und", 0.0)


@pytest.mark.parametrize("crowded", [4096, 3])
def test_near_links_connect_like_all_pairs(spark, crowded):
    made = random.Random(2)
    prints = {made.getrandbits(64) for _ in range(80)}
    for value in list(prints)[:40]:
        for _ in range(4):
            value ^= sum(1 << b for b in made.sample(range(64), made.randint(1, 4)))
            prints.add(value)
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(signed):
        for b in signed[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "bits long"), distance=3, crowded=crowded)
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert {p: got.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_near_duplicates_of_odd_rows(docs, none):
    groups = simhash.near_duplicates(docs).collect()
    assert len(groups) == docs.count()
    same = {r.doc_id: r.component_id for r in groups}
    assert same[60] == same[0] and same[62] == same[63] == same[64]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in groups})
    assert simhash.near_duplicates(none).count() == 0


def test_different_texts_without_ids_are_all_kept(spark):
    texts = [hashlib.sha256(bytes([i])).hexdigest() for i in range(6)]  # one invented word each
    rows = [(None, text) for text in [*texts, texts[0]]] + [(1, "a text with an id")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([*texts, "a text with an id"])


def test_main_text_of_an_unseen_page(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a> <a href=/b>News</a></nav>
    <div class="cookie-notice">We use cookies.</div><main><article><h1>A  title &amp; more</h1><p>First <b>bold</b> line.<p>Second&nbsp;one, longer than the first.
    <div class="ad">Buy this now.</div></article></main><section class="comments"><p>I liked it. Very much.</p></section><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None)], "page_id long, html string, text string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages, main_text.learn_model()).collect()}
    assert texts == {1: "A title & more\n\nFirst bold line.\n\nSecond one, longer than the first.", 2: "", 3: ""}


@pytest.mark.parametrize("start", ["<body>", "", "text", "<p>"])
def test_pages_may_leave_out_the_end_of_the_head(start):
    page = f"<!doctype html><html><head><meta charset=utf-8><title>t</title><style>p{{}}</style>\n<script>1</script>{start}<p>First.<div>Second.</div>"
    assert dom.text_blocks(dom.parse(page), lambda node: True) == [*(["text"] if start == "text" else []), "First.", "Second."]


def test_chunked_encoding_equals_the_library(docs, rows, none):
    path = vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    small = chunk_reuse.ChunkEncoder(byte_bpe.load(path), mean_chunk=16)
    for _, text, *_ in rows:
        assert small.encode(text or "").tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert small.reused
    for row in chunk_reuse.encode_documents(docs.dropDuplicates(["doc_id"]), vocabulary=path).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert chunk_reuse.encode_documents(none, vocabulary=path).count() == 0


def test_spliced_counts_equal_the_library(docs, rows, none):
    path = vocabulary("word_bpe_49k.json")
    words = token_counts.load(path)
    library = words.tokenizer
    want = sorted(len(library.encode(text or "", add_special_tokens=False)) for _, text, *_ in rows)
    got = token_counts.count_documents(docs, vocabulary=path, limit=50, chunk=64).collect()
    assert sorted(r.n_tokens for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 50) for r in got)
    assert [token_counts.count_tokens(words, "a" * n, 50, 4) for n in (200, 51)] == [len(library.encode("a" * n, add_special_tokens=False)) for n in (200, 51)]
    made = random.Random(6)
    for text in ("".join(made.choices(ODD_CHARACTERS, k=made.randint(1, 400))) for _ in range(500)):
        assert token_counts.count_tokens(words, text, 60, 8) == len(library.encode(text, add_special_tokens=False))
    with pytest.raises(ValueError):
        token_counts.load(vocabulary("byte_bpe_50k.json"))
    assert token_counts.count_documents(none, vocabulary=path, limit=50).count() == 0


def test_repeated_windows_are_removed(docs, rows, none):
    order = sorted({(-1 if r[0] is None else r[0], r[1] or "") for r in rows})
    want, first = {}, {}
    for place, text in order:
        words = text.encode().split()
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i : i + 20]), []).append((place, text, i))
    for place, text in order:
        words, covered = text.encode().split(), set()
        for i in range(len(words) - 19):
            if any(p < place or (p, t) == (place, text) and j < i for p, t, j in first[tuple(words[i : i + 20])]):
                covered.update(range(i, i + 20))
        want[place, len(words)] = (len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode())
    got = substrings.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert want[-1 if row.doc_id is None else row.doc_id, row.cut.n_words] == (row.cut.n_removed, row.cut.text)
    for row in substrings.remove_repeats(docs, keep_space=True).collect():
        assert len(row.cut.text.encode().split()) == row.cut.n_words - row.cut.n_removed
    assert substrings.remove_repeats(none).count() == 0


def test_packed_pieces_hold_every_token_once(docs, rows, none):
    path = vocabulary("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, vocabulary=path, length=128).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()]
        assert sum(n for _, n in parts) <= 128
    want = sum(len(byte_bpe.load(path).encode(text or "")) + 1 for _, text, *_ in rows)
    assert sum(p.length for p in pieces) == want and all(len(p.ids) == 4 * p.length for p in pieces)
    assert packing.pack_documents(none, vocabulary=path).count() == 0


def test_cuts_are_the_cheapest():
    places, penalties = packing.cut_places(np.array([40, 90, 150]), np.array([20, 63, 131]))
    cost = {0: 0.0}
    for i, here in enumerate(places[1:].tolist(), 1):
        sizes = {p: here - p for p in cost if here - p <= 64}
        cost[here] = min(cost[p] + (0 if n in (16, 32, 64) else 64 - n) for p, n in sizes.items()) + penalties[i] + packing.EXTRA_SEQUENCE
    cuts = [0, *packing.plan_cuts(places, penalties, 64)]
    extra = dict(zip(places.tolist(), penalties))
    paid = sum((0 if b - a in (16, 32, 64) else 64 - b + a) + extra[b] + packing.EXTRA_SEQUENCE for a, b in zip(cuts, cuts[1:]))
    assert cuts[-1] == 150 and paid == pytest.approx(cost[150])


def test_nearest_vectors_equal_brute_force(spark):
    made = np.random.default_rng(3)
    vectors = made.normal(size=(900, 8)).astype(float)
    vectors[300:600] = vectors[0]  # many copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8), (1200, []), (1250, [1.0, 2.0]), (None, rows[0][1])]
    quantized = nearest.quantize(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), scale=256)
    got = nearest.top_k(quantized, quantized.where("vec_id % 50 = 0"), k=5).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 900, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == want
    assert nearest.top_k(quantized.where("false"), quantized.where("false"), k=5).count() == 0


def test_nearest_vectors_do_not_depend_on_the_number_of_tasks(spark):
    made = np.random.default_rng(4)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made.integers(-99, 99, (640, 4)))], "vec_id long, vector array<long>")
    found = lambda parts: sorted(map(tuple, nearest.top_k(rows.repartition(parts), rows.where("vec_id < 20"), k=5).collect()))
    assert found(8 * spark.sparkContext.defaultParallelism) == found(1)


def test_nearest_vectors_of_queries_outside_the_table(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "vec_id long, vector array<long>")
    asked = spark.createDataFrame([(100 + i, [1000, i]) for i in range(9)], "vec_id long, vector array<long>")
    got = nearest.top_k(rows, asked, k=3).collect()
    assert sorted(map(tuple, got)) == [(100 + i, rank, 9 - rank, 1000 * (9 - rank) + i) for i in range(9) for rank in (1, 2, 3)]


def test_sketches_estimate_overlap(spark, none):
    words = [f"w{i}" for i in range(4000)]
    pairs = spark.createDataFrame([(" ".join(words[:3000]), " ".join(words[1000:])), (None, ""), ("a b", "a b"), ("a", "b")], "a string, b string")
    both = sketches.with_sketch(sketches.with_sketch(pairs, "a", "sa"), "b", "sb")
    near = both.select(sketches.resemblance(both.sa, both.sb), sketches.containment(both.sa, both.sb), sketches.distinct_shingles(both.sa)).collect()
    assert near[0][0] == pytest.approx(0.5, abs=0.15) and near[0][1] == pytest.approx(2 / 3, abs=0.2) and near[0][2] == pytest.approx(2996, rel=0.3)
    assert [r[0] for r in near[1:]] == [1.0, 1.0, 0.0]
    merged = sketches.merge_groups(both.selectExpr("1 g", "sa").unionAll(both.selectExpr("1 g", "sb")), "g", "sa").first().sketch
    assert merged[:100] == sorted(set(sum((r.sa + r.sb for r in both.collect()), [])))[:100]


def test_next_text_in_descending_order(docs, rows, none):
    got = neighbours.with_next_text(docs).collect()
    assert len(got) == len(rows)
    order = sorted({r[0] for r in rows if r[0] is not None}, reverse=True)
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, set()).add(text or "")
    after = dict(zip(order, [*order[1:], None]))
    for row in got:
        following = order[0] if row.doc_id is None else after[row.doc_id]
        assert row.next_text in texts[following] | (texts[row.doc_id] if row.doc_id in (4, 5) else set())
    assert neighbours.with_next_text(none).count() == 0


def test_digests_do_not_depend_on_partitions(docs):
    digest = lambda df: hashlib.sha256(repr(sorted(map(str, df.collect()))).encode()).hexdigest()
    assert digest(substrings.remove_repeats(docs)) == digest(substrings.remove_repeats(docs.repartition(1)))
