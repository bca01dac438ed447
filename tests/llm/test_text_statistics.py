"""Fingerprints, source divergences and the filter audit against plain Python, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from trendcorr.llm import divergence, filter_audit, weighted_sampling

DOCS = "doc_id long, text string, lang string, source string, n_chars long, part int, word string, row int, docs int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("ba Do ki lu mé no pa ri so tu".split()) for _ in range(draw.randint(1, 2)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(i, 5 + 9 * i) for i in range(40)]
    texts += [texts[7], texts[7], texts[30], None, "", " \n\t ", "one", "A#B " * 300, prose(99, 20_000), "É" * 50, "ABC " + texts[35]]
    return [(i * 3, t, ("en", "de", None)[i % 3] if i % 7 else "en", f"s{i % 4}" if i % 5 else None, 1, 2, "x", 3, 4)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def jaccard(a: str, b: str) -> float:
    x, y = (Counter(WORD.findall(t)) for t in (a, b))
    larger = sum((x | y).values())
    return sum((x & y).values()) / larger if larger else 1.0


def test_fingerprints_estimate_similarity(docs, rows):
    found = {r.doc_id: r for r in weighted_sampling.edited_fingerprints(docs).collect()}
    assert len(found) == len(rows)
    texts = [r[1] or "" for r in rows]
    errors = []
    for i, (doc_id, *_) in enumerate(rows):
        text, after, r = texts[i], texts[(i + 1) % len(rows)], found[doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [r.near_edited - jaccard(text, edited), r.near_next - jaccard(text, after)]
    assert abs(sum(errors)) / len(errors) < 0.03
    assert sum(e * e for e in errors) / len(errors) < 1 / (4 * weighted_sampling.SAMPLES)
    assert found[21].fingerprint == found[120].fingerprint == found[123].fingerprint


def test_weights_count_in_fingerprints(spark):
    """The same words in other numbers: the estimate follows the counts."""
    texts = ["a " * n + "b " * m for n, m in ((1, 1), (1, 3), (8, 2), (8, 9), (50, 50))]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    prints = [r.fingerprint for r in sorted(weighted_sampling.fingerprints(table, ["id"], samples=400).collect())]
    size = weighted_sampling.DIGITS
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            same = sum(a[k:k + size] == b[k:k + size] for k in range(0, len(a), size)) / 400
            assert abs(same - jaccard(texts[i], texts[j])) < 0.1


def test_fingerprints_of_odd_tables(spark):
    assert weighted_sampling.edited_fingerprints(spark.createDataFrame([], DOCS)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (5, "a b c d"), (5, "a b c d"), (5, None)], "doc_id long, text string")
    found = weighted_sampling.edited_fingerprints(odd).collect()
    assert sorted(r.n_chars for r in found) == [0, 3, 7, 7]
    alone = weighted_sampling.edited_fingerprints(odd.where("doc_id is null")).first()
    assert alone.near_next == 1 and alone.edited_sha256 == hashlib.sha256(b"a a").hexdigest()


def plain_divergences(rows, min_docs=3, top=200):
    counts, in_docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        in_docs[lang].update(set(terms))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(source):
            own = counts[lang, source]
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

        whole, own = shares(None), {s: shares(s) for s in sources}
        for s in sources:
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in sources - {s}]
            terms = [((own[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept
                     if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items[:limit])}
    return out


def test_divergences_are_exact(spark, docs, rows):
    expected = plain_divergences(rows)
    assert {tuple(r) for r in divergence.divergences(docs).collect()} == expected
    few = divergence.divergences(docs, top_terms=3)
    assert {tuple(r) for r in few.collect()} == plain_divergences(rows, top=3)
    bare = [(1, "a", "en", "x"), (2, None, "en", "y"), (3, "b", "de", None)]
    table = spark.createDataFrame(bare, "doc_id long, text string, lang string, source string")
    assert {tuple(r) for r in divergence.divergences(table).collect()} == {
        ("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}
    assert divergence.divergences(table.limit(0)).count() == 0


def test_chunks_and_blocks_do_not_change_divergences(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK_CHARS", 500)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 30)
    assert {tuple(r) for r in divergence.divergences(docs).collect()} == plain_divergences(rows)


def plain_audit(rows, good, toxic):
    texts, first = [(r[0], r[1] or "", r[3] or "") for r in rows], {}
    for i, text, _ in sorted(texts):
        first.setdefault(text, i)
    failed = {}
    for i, text, _ in texts:
        words = WORD.findall(text)
        failed[i] = {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), first[text] < i)) if bad}
    out, shapley = {}, Counter()
    for part in {p for *_, p in texts}:
        for order in permutations("ABCDE"):
            left = {i for i, _, p in texts if p == part}
            gone = set()
            for step, f in enumerate(order, 1):
                bad = {i for i in left if f in failed[i]}
                again = {i for i in gone if f in failed[i]}
                left, gone = left - bad, gone | bad
                shapley[part, f] += len(bad)
                out[part, "".join(order), step] = [len(left), len(bad), len(again), sum(failed[i] == {f} for i in left | gone),
                                                   len(bad & good), len(bad & toxic)]
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_of_all_orders(spark, docs, rows):
    good, toxic = {r[0] for r in rows[::2]}, {r[0] for r in rows[::5]}
    labels = spark.createDataFrame([(r[0], int(r[0] in good), int(r[0] in toxic)) for r in rows[:-9]] + [(None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    kept = {r[0] for r in rows[:-9]}
    found = filter_audit.audit(docs, labels).collect()
    assert len(found) == 120 * 5 * 5
    assert {tuple(r) for r in found} == plain_audit(rows, good & kept, toxic & kept)


def test_filter_audit_of_odd_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame([], DOCS), labels).count() == 0
    odd = spark.createDataFrame([(None, "x", "s"), (None, "x", "s"), (2, "x", "s"), (2, "x", "s"), (3, "x", "s")],
                                "doc_id long, text string, source string")
    last = filter_audit.audit(odd, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (4, 1)
