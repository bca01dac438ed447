"""Corpus operators against plain versions, on small rows that the tests make up.

Addresses, numbers and insults in these rows are invented.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from trendcorr.llm import (compression, licenses, mixing, packing, private_data, repeated_text, simhash, subwords, toxicity,
                           vectors)
from trendcorr.llm.common import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, rank int, label string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("ba do ki lu me no pa ri so tu".split()) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 80 + i) for i in range(12)]
    return [*base, base[0], base[0], base[1] + " " + base[2], base[3][:200] + base[4][50:], None, "", " \n\t ", "one",
            "é" * 60 + base[5][:100], prose(99, 20_000), "ab" * 100, "ab" * 70]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows too: no id, no source, the same row twice, and columns that operators might use themselves."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[2], None, None, None, 1, 2, "x"), rows[5], rows[5]], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 41), (50, 50), (41, 42), (60, 41)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 41: 40, 42: 40, 60: 40}


def test_mix_hits_its_targets(spark, docs, nothing):
    many = spark.createDataFrame([(i, prose(i, 20 + i % 50), "abc"[i % 3 if i % 4 else 0]) for i in range(3000)],
                                 "doc_id long, text string, source string")
    rows = mixing.copy_counts(many).collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        taken = sum(r.size * r.copies for r in own)
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(taken - own[0].target) <= max(r.size for r in own)
    assert sorted(rows) == sorted(mixing.copy_counts(many).collect())
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6
    odd = mixing.copy_counts(docs).collect()
    assert sum(r.n for r in odd) == docs.count() and all(0 <= r.copies <= 3 for r in odd)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.n * r.copies for r in odd)
    assert mixing.copy_counts(nothing).count() == 0 and mixing.mix(nothing).count() == 0


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == {"a": 30.0, "b": 300.0, None: 270.0, "c": 600.0}


def test_compression_figures(docs, texts, nothing):
    rows = {r.doc_id: r for r in compression.compression_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        inside = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(w) < 500 else None
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines) == \
            (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        if inside is not None:
            assert rows[i].n_repeat_words == len(inside)
    assert rows[0].kept is not None and not rows[16].kept
    junk = compression.profile_texts(["ab " * 400, "".join(map(chr, np.random.default_rng(1).integers(33, 126, 4000)))])
    assert not junk["in_band"].any()
    assert compression.compression_verdicts(nothing).count() == 0


def test_junk_at_the_end_is_found():
    # Texts and junk are made up for the test.
    draw = random.Random(8)
    letters = "etaoinshrdlucmfwypvbgk"
    known = ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(800)]
    text = " ".join(draw.choices(known, [(i + 1) ** -0.7 for i in range(800)], k=3000))
    junk = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=4095))
    found = compression.profile_texts([text[:8191], text[:4096] + junk, text[:8192 + 20]])
    assert found["in_band"].tolist() == [True, False, True]
    assert found["bad_chunks"].round(2).tolist() == [0.0, 0.5, 0.0]


def test_packing_places_every_token(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    rows = packing.pack(docs, packing.tokenizer_path(), capacity=512).collect()
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(used) <= sum(r.length for r in rows) / 512 * 1.1 + 1
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        copies = 3 if i == 5 else 1
        want = sorted([(k, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))
                       for k, at in enumerate(range(0, len(ids), 512))] * copies)
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == want
    assert packing.pack(nothing, packing.tokenizer_path()).count() == 0


def test_known_words_give_the_tokenizer_s_ids():
    from tokenizers import Tokenizer

    tokenizer, draw = Tokenizer.from_file(packing.tokenizer_path()), random.Random(3)
    parts = ["a", "J", "j", "H", "T", "é", "É", "İ", "ß", "Σ", "中", "\u030c", "\u0331", "\u0308", "\u0301", "\u0344", "'s", "'T", "'", ".", ",",
             "!?", "#", "—", "7", "42", "<", "<|endoftext|>", "<|EndOfText|>", "foo", "Bar", " ", " ", "\n", "\x1c", "\x85", "\xa0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)] + ["Long." * 100]
    known = packing.WordIds(tokenizer, {})
    for _ in range(2):
        found = known.encode(texts)
        assert found == [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def without_repeats(texts):
    """Bytes, removed bytes, removed spans and hash of the rest for each text, byte by byte."""
    seen, out = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_go(docs, texts, nothing):
    want = without_repeats(texts)
    rows = repeated_text.without_repeats(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert r.n_removed == r.n_bytes
        else:
            assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id]
    assert repeated_text.without_repeats(nothing).count() == 0


def test_a_line_in_every_document_fills_no_bucket(spark, monkeypatch):
    """Lines of 25 to 80 bytes in all documents, with other text around them, once or twice."""
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 5e3)
    lines = [prose(k, 40)[:size] for k, size in ((1, 25), (2, 49), (3, 50), (4, 80))]
    texts = [prose(1000 + i, 6) + lines[i % 4] + prose(3000 + i, 8) + lines[3] + prose(5000 + i, i % 9) for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = repeated_text.without_repeats(rows).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == without_repeats(texts)

    frame = pd.DataFrame({"doc": range(400), "text": texts})
    packed = pd.concat(repeated_text._first_digits(50, 20)(iter([frame])))
    strings = np.concatenate([repeated_text.unpack(data)[3] for data in packed.loc[packed["kind"] == "digit", "data"]])
    assert np.unique(strings, return_counts=True)[1].max() < repeated_text.COMMON
    assert packed.loc[packed["kind"] == "open", "bucket"].nunique() > 10


def test_trie_join_finds_all_near_pairs():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres] + [
        centres ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (k, 40)).astype(np.uint64), axis=0)
        for k in range(1, 7)]))
    pairs = {tuple(sorted(p)) for p in simhash.near_pairs(values, np.array([0]), np.array([len(values)]), 4).tolist()}
    assert pairs == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                     if bin(int(values[i]) ^ int(values[j])).count("1") <= 4}


def test_simhash_groups(spark, docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 3)   # makes large subtrees split
    near = [(100 + i, texts[21] + " extra" * i, "en", "s", None, 1, 2, "x") for i in range(12)]
    rows = simhash.near_duplicates(docs.union(spark.createDataFrame(near, DOCS))).collect()
    prints = {r.fp: None for r in rows}
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= 4 and root[a] != root[b]:
                old, new = root[a], root[b]
                root = {p: new if r == old else r for p, r in root.items()}
    lowest = {}
    for r in rows:
        if r.doc_id is not None:
            lowest[root[r.fp]] = min(r.doc_id, lowest.get(root[r.fp], r.doc_id))
    assert all(r.component_id == lowest[root[r.fp]] for r in rows)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (0, 12, 13)").count() == 1
    assert simhash.near_duplicates(nothing).count() == 0


def test_similar_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + draw.normal(size=16) * 0.1).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, []),
             (306, [1.0, 2.0])]
    found = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    x = np.array([r[1] for r in rows[:301]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(301)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(301, 307))
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.similar_vectors(empty).count() == 0


def test_dense_groups_of_vectors_keep_all_links(spark):
    draw = np.random.default_rng(6)
    x = np.concatenate([draw.normal(size=16) + draw.normal(size=(n, 16)) * spread for n, spread in ((4500, 0.15), (300, 0.2))])
    x = x.astype(np.float32).astype(float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*x, x[0]])], "vec_id long, embedding array<float>")
    found = sorted(vectors.similar_vectors(rows).collect())
    x = np.concatenate([x, x[:1]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert links.max() > 4000 and [r.n_links for r in found] == links.tolist()


def test_large_tables_of_vectors_get_more_passes():
    assert vectors.pass_count(0, 0.9) == vectors.pass_count(1000, 0.9) == vectors.PASSES
    assert vectors.pass_count(10 ** 6, 0.9) > 2 * vectors.PASSES


def test_classifiers_on_held_out_rows(spark):
    insults = ["grobnik", "vlatzer"]
    def text(i):
        plain = prose(i, 60)
        return plain.replace(" ", f" {insults[i % 2] if i % 10 else 'gr0bnіk'} ", 3) if i % 3 == 0 else plain
    def quality(i):
        return "$$ ## &&& " * 30 if i % 4 == 0 else ""
    docs = spark.createDataFrame([*((i, text(i) + quality(i)) for i in range(600)), (600, None), (601, ""), (None, "x")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(600)],
                                   "doc_id long, quality int, toxic int")
    for rows, truth in ((toxicity.toxicity_scores(docs, labels), lambda i: i % 3 == 0),
                        (subwords.quality_scores(docs, labels), lambda i: i % 4 != 0)):
        rows = rows.collect()
        assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 600]
        assert {r.doc_id for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
        assert sum(r.predicted == truth(r.doc_id) for r in held) >= 0.95 * len(held)
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("score <> 0.5").count() == 0
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 603


def test_phrases_clear_only_the_words_inside_them():
    """The phrase is made up for the test; the same word elsewhere in the text still counts."""
    lexicon = toxicity.Lexicon({" monst": 2.0, " grob": 3.0}, [0.0] * 3, {" monsters ball "})
    table = toxicity.Folding()
    sums = {"a Monsters Ball tonight": 0, "you monsters": 2, "monsters, monsters ball, you m0nsters": 2, "monsters ball grob": 3,
            "the monsters ball monsters ball": 0, "monstrous monsters": 4, "": 0}
    assert lexicon.sums([toxicity.fold(t, table) for t in sums]).tolist() == list(sums.values())


def test_very_long_texts_are_scored_but_not_learned_from(spark):
    docs = spark.createDataFrame([(1, "x" * 60_000), (2, "short"), (2, "short"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in (1, 2, 3)], "doc_id long, toxic int")
    assert toxicity.training_texts(docs, labels, "toxic", 10)[0]["doc_id"].tolist() == [
        i for i in (2, 3) if zlib.crc32(str(i).encode()) % 5]
    assert toxicity.toxicity_scores(docs, labels).count() == 4


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15}[kind]


def test_private_spans_hold_all_strict_matches(spark, nothing):
    draw = random.Random(4)
    parts = ["a@b.c", "x_y@mail.example.org", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+49 (30) 123-45-67", "é", " ", "@",
             ".", "-", "7", "12", "+", "\n", "call 030 123 4567", "mail me [at] home.org"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(1, 14)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "1" * 20_000), (403, "a" * 50_000 + "@")]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        base = [x[2] for x in sorted((m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, p) in enumerate(PLAIN.items())
                                     for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m.group()))]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), texts[r.doc_id]
        assert set(base) <= set(r.spans.split(",")) | {""}
    masked = private_data.redact(spark.createDataFrame([(1, "at a@b.c or 1.2.3.4.", 5), (2, None, 6)],
                                                       "doc_id long, text string, spans int"))
    assert sorted(map(tuple, masked.collect())) == [(1, "at <email> or <ip>.", 5), (2, None, 6)]
    assert private_data.private_spans(nothing).count() == 0


def test_phone_numbers_in_sentences_are_masked(spark):
    # The numbers are made up for the test.
    cases = {"Call 030 123 4567.": "Call <phone>.", "My mobile: 0171 2345678, thanks": "My mobile: <phone>, thanks",
             "Phone (030) 1234567.\nBye": "Phone <phone>.\nBye", "See version 2019.2020.1.x": "See version 2019.2020.1.x"}
    masked = private_data.redact(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string"))
    assert [r.text for r in sorted(masked.collect())] == list(cases.values())


def test_dates_stay_and_spelled_out_contacts_are_masked(spark):
    # The addresses and numbers are made up for the test.
    cases = {"The meeting was on 05/12/2021": None, "Seen 2021-05-12 on 10.0.0.300": None, "Order 17 20 31 44 50": None,
             "My number is 415-555-2671": "My number is <phone>", "write to john.smith [at] mail.org": "write to <email>"}
    common = [(f"mail a{i}@b.org, +49 30 12345{i} or 4111 1111 1111 1111",) for i in range(20)]
    weights = private_data.learn(spark.createDataFrame(common, "text string"))
    assert weights == private_data.learn(spark.createDataFrame(common, "text string"))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*cases, *[c[0] for c in common]])], "doc_id long, text string")
    masked = [r.text for r in sorted(private_data.redact(rows).collect())]
    assert masked[:len(cases)] == [after or before for before, after in cases.items()]
    assert set(masked[len(cases):]) == {"mail <email>, <phone> or <card>"}


def test_texts_with_very_many_spans(spark):
    """More spans than are gathered at once, next to numbers that are none; addresses are made up for the test."""
    draw = random.Random(5)
    labels = {"é1.2.3.4": "é<ip>", "x@y.org,": "<email>,", "+1 (30) 555-0100;": "<phone>;", "z 030 123 4567 z": "z <phone> z",
              "77;": "77;", "12345;": "12345;"}
    parts = draw.choices(list(labels), k=3000)
    table = spark.createDataFrame([(1, " ".join(parts)), (2, "; ".join(map(str, range(100_000))))], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in private_data.redact(table).collect()}
    assert masked == {1: " ".join(labels[p] for p in parts), 2: "; ".join(map(str, range(100_000)))}
    found = {r.doc_id: r for r in private_data.private_spans(table).collect()}
    assert (found[1].n_ip, found[1].n_email, found[1].n_card) == (parts.count("é1.2.3.4"), parts.count("x@y.org,"), 0)


def test_license_notices(spark, nothing):
    rows = [(i, f"{prose(i, 30 * i)} {text.upper() if i % 2 else text} {prose(i + 50, 40)}")
            for i, text in enumerate(licenses.TEMPLATES.values())]
    rows += [(1000, prose(7, 500)), (1001, None), (1002, ""), (1003, "Licensed under")]
    found = {r.doc_id: r.licenses for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, name in enumerate(licenses.TEMPLATES):
        assert name in found[i]
    assert all(found[i] == [] for i in range(1000, 1004))
    assert licenses.license_notices(nothing).count() == 0


def test_versions_and_short_forms_of_licenses():
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public " \
          "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any " \
          "later version."
    cases = {gnu.format("", 2): {"gpl-2.0"}, gnu.format("", 3): {"gpl-3.0"}, gnu.format("Lesser ", "2.1"): {"lgpl-2.1"},
             gnu.format("Affero ", 3): {"agpl-3.0"}, gnu.format("", 2) + prose(1, 300) + gnu.format("", 3): {"gpl-2.0", "gpl-3.0"},
             "Licensed under the MIT License": {"mit-name"}, "SPDX-License-Identifier: MPL-2.0": {"mpl-2.0-spdx"},
             "Distributed under the terms of the MIT license": {"mit-name"}, "It is MIT licensed": {"mit-adjective"},
             "Under GNU GPL v3": {"gpl-3.0-letters"}, "Under GNU LGPL v2.1": {"lgpl-2.1-letters"},
             "GNU Lesser General Public License v3": {"lgpl-3.0-short"}, "Shared as CC BY-NC-SA 4.0": {"cc-by-nc-sa-4.0-short"}}
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.SHINGLE, licenses.SIMILARITY)
    for text, names in cases.items():
        for around in ("", prose(2, 70), prose(3, 110)):
            assert {name for _, name, _ in scanner.matches([f"{around} {text} {around}"])} == names
