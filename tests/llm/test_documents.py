"""Corpus operators against plain definitions and round trips, on small
made-up rows that include null, empty and repeated texts."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.llm import fingerprints, near_dedup
from retention.llm.exact_dedup import exact_duplicates
from retention.llm.licenses import TEMPLATES, scan_licenses
from retention.llm.near_dedup import near_duplicates
from retention.llm.packing import ByteEncoder, pack_documents
from retention.llm.sentencepieces import encode_documents
from retention.llm.toxicity import fit_toxicity, score_toxicity

ODD = [None, "", " ", "  a  b   c ", "tab\t and\n  line \n", "a", "<|endoftext|> x", "ﬁ ▁ Ⅷ", "日本語 テキスト 😀😀", "don't we'll", "x " * 3000, "a", None]
SCHEMA = "doc_id long, text string, ids string, row int"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "clash", 0) for i, text in enumerate(texts)], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_sentencepiece_ids_spans_and_round_trip(spark):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        rows = encode_documents(table(spark, ODD), file.read()).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
        assert row.ends == sorted(row.ends) and (not row.ids or row.ends[-1] == len(text.encode()))


def test_packing_keeps_every_token_in_place(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        pieces = pack_documents(table(spark, ODD), file.read(), with_ids=True).toPandas()
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert ids.tolist() == [*library.encode(ODD[doc_id] or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.length[1:] == 1024).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(x) for x in own.ids]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 1024)


@pytest.mark.parametrize("blank", ["\n", " ", "\t ", "\u3000"])
def test_ids_of_very_long_white_space(blank):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = ByteEncoder(file.read())
    long = blank * (2_000_000 // len(blank))
    texts = [long, f"a{long}b c", f"{long}<|endoftext|>{long[:5000]}\nb", f"{long[:3000]}é {long[:999]}x{long[:1001]}"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents_need_no_sequences(spark):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        assert pack_documents(table(spark, ODD).limit(0), file.read()).count() == 0


def test_exact_duplicates(spark):
    texts = [*ODD, "tab and line ", "a", "A"]
    plain: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table(spark, texts)).collect()}
    assert found == {i: (min(ids), len(ids), i == min(ids)) for ids in plain.values() for i in ids}
    repeated = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_duplicates(repeated).collect()) == [False, False, True, True]


def test_near_duplicates(spark):
    draw = random.Random(3)
    words = [f"word{i}" for i in range(3000)]
    originals = [draw.choices(words, k=200) for _ in range(8)]
    texts = [" ".join(o) for o in originals]
    for original in originals[:5]:  # one word of 200 changed: similarity 0.95
        for _ in range(3):
            copy = list(original)
            copy[draw.randrange(200)] = "other"
            texts.append(" ".join(copy))
    texts += [" ".join(originals[5][:100] + originals[6][:100]), None, "", "", "short", "Short!"]
    found = {r.doc_id: r.class_id for r in near_duplicates(table(spark, texts)).collect()}
    expected = {i: i for i in range(len(texts))} | {8 + 3 * i + j: i for i in range(5) for j in range(3)}
    expected[len(texts) - 1] = len(texts) - 2
    assert found == expected
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_near_duplicates_hold_chains_together(spark):
    """Each text is similar only to its neighbours, at 0.86 against 0.73."""
    words = [f"word{i}" for i in range(200)]
    texts = []
    for step in range(8):
        texts.append(" ".join(words))
        for place in (10 + step * 6, 70 + step * 6, 130 + step * 6):
            words[place] = f"new{place}"
    found = near_duplicates(table(spark, texts)).collect()
    assert {r.class_id for r in found} == {0} and [r.doc_id for r in found if r.kept] == [0]


def test_near_duplicates_among_form_letters(spark, monkeypatch):
    """Letters of one form are at most 0.79 alike, and every two of them 0.82:
    all pairs are found, also where the letters crowd a bucket."""
    monkeypatch.setattr(near_dedup, "BUCKET_TEXTS", 8)
    form = [f"word{i}" for i in range(300)]
    own = [[f"pair{i // 2}x{j}" for j in range(3)] + [f"own{i}x{j}" for j in range(3)] for i in range(120)]
    letters = table(spark, [" ".join(form[:150] + words + form[150:]) for words in own])
    assert {r.doc_id: r.class_id for r in near_duplicates(letters).collect()} == {i: i // 2 * 2 for i in range(120)}


def test_fingerprints_and_next_rows(spark):
    texts = [" ".join(f"w{(i * j) % 97}" for j in range(1, 200)) for i in range(1, 6)] + [None, "", "one two", "one two"]
    rows = table(spark, texts).withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "print", fingerprints.fingerprint(F.col("text")))
    found = {r.doc_id: r for r in fingerprints.with_next(rows, ["doc_id"]).withColumn("own", F.expr("text")).collect()}
    assert {i: r.next.doc_id for i, r in found.items()} == {i: (i + 1) % len(texts) for i in range(len(texts))}
    assert found[5].print == found[6].print == [] and found[7].print == found[8].print and len(found[7].print) == 1
    assert all(r.print == sorted(set(r.print)) for r in found.values())
    whole = rows.select(fingerprints.likeness(F.col("print"), F.col("print")).alias("same"))
    assert {r.same for r in whole.collect()} == {1.0}


def test_license_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.", "a license to kill", None, "",
             "x " * 500 + "This work is licensed under the GNU General Public License, version 3. " + "y " * 9 + "Licensed under CC BY-NC 4.0."]
    found = {r.doc_id: [(n.license, n.start) for n in r.notices] for r in scan_licenses(table(spark, texts)).collect()}
    assert found == {0: [("MIT", 2)], 1: [], 2: [], 3: [], 4: [("GPL-3.0", 500), ("CC-BY-NC-4.0", 521)]}


def test_kindred_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
           "Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = next(t.text for t in TEMPLATES if t.license == "BSD-3-Clause" and len(t.text) > 300)
    cases = {
        "Licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Released under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Distributed under the GNU Affero General Public License version 3": ["AGPL-3.0"],
        "Licensed under the GNU General Public License, version 1.": [],
        gnu.format("GNU General Public License", 2): ["GPL-2.0"],
        gnu.format("GNU General Public License", 3): ["GPL-3.0"],
        gnu.format("GNU General Public License", 1): [],
        gnu.format("GNU Lesser General Public License", 3): ["LGPL-3.0"],
        gnu.format("GNU Affero General Public License", 3): ["AGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        bsd.replace("the copyright holder", "Example Works"): ["BSD-3-Clause"],
        bsd[:bsd.index(" 3. ")]: ["BSD-2-Clause"],
        "Not released under the MIT License": [],
        "This work isn't licensed under the MIT License": [],
        "This project is not licensed under the GNU General Public License, version 3.": [],
    }
    found = {r.doc_id: [n.license for n in r.notices] for r in scan_licenses(table(spark, list(cases))).collect()}
    assert found == dict(enumerate(cases.values()))
    assert scan_licenses(table(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.3])
def test_toxicity_on_held_out_texts(spark, share):
    draw = random.Random(4)
    insults = ["nitwit", "blockhead"]  # made-up labels for the test
    rows = []
    for _ in range(600):
        toxic = draw.random() < share
        words = [f"w{draw.randrange(300)}" for _ in range(40)] + draw.choices(insults, k=2) * toxic
        rows.append((" ".join(draw.sample(words, len(words))), int(toxic)))
    texts = spark.createDataFrame([*rows, (None, None), ("", 0)], "text string, toxic int")
    model = fit_toxicity(texts.limit(300))
    scored = score_toxicity(texts, model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
