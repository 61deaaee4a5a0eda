"""Word shares of sources against plain counting, over made-up documents."""

import random
import re
from collections import Counter, defaultdict

from hygrolake.llm.divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def plain_audit(rows, min_docs, top):
    times, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        times[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    result = set()
    for lang in holders:
        kept = [w for w, n in holders[lang].items() if n >= min_docs]
        sources = {s: c for (of, s), c in times.items() if of == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 5) // total for w in kept}

        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = [(-sum(abs(own[w] - shares(c)[w]) for w in kept), s) for s, c in sources.items() if s != source]
            terms = [(whole[w] - own[w], w) for w in kept if count[w] and own[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda t: (t[0], t[1].encode()))[:top])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


def test_shares_are_exact(spark):
    made = random.Random(2)
    words = ["The", "the", "tree", "Été", "été", "漢字", "a", "x1y", "it's", "[b]", "ÀB"]
    rows = [
        (i, made.choice(" \n,") .join(made.choices(words[: made.randint(2, len(words))], k=made.randint(0, 30))), made.choice(["en", "fr", None]), made.choice(["s1", "s2", "s3", None, ""]))
        for i in range(200)
    ]
    rows += [(1, None, "en", "silent"), (2, "--- 12", "de", "s1"), (3, "solo", "de", "s2"), (4, None, "xx", None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows], SCHEMA).repartition(4)
    for min_docs, top in ((10, 3), (30, 50)):
        found = audit_sources(docs, min_docs=min_docs, top=top).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_audit(rows, min_docs, top)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
