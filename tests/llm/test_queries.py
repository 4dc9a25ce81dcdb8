"""The training data queries on small made-up tables, column by column against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from claimwright.llm import contamination, language, neighbours, packing, personal, repeats, shards, similar, warc
from tests.llm.test_similar import _expected as shingle_components

ENGLISH = "the of and with for that this from are was have not they which their would there been when more".split()
GERMAN = "der die und nicht mit für dass eine auch werden sich über wurde nach wie einer noch sein haben zwischen".split()
QUESTION = "Which of the seven rivers that cross the old town has no bridge at all, and why was none built?"
# Made-up personal data.
CARD, PHONE, MAIL = "4111 1111 1111 1111", "+1 (499) 555-6503", "jo.doe@mail.example.org"


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables, and its documents as {doc_id: text}."""
    rng, folder = random.Random(12), str(tmp_path_factory.mktemp("tables"))
    texts = [_prose(rng, ENGLISH if i % 3 else GERMAN, rng.randrange(30, 200)) for i in range(120)]
    langs = ["en" if i % 3 else "de" for i in range(120)]
    # Numbers 60 to 69 are near copies of 0 to 9.
    for i in range(10):
        texts[60 + i] = texts[i] + " indeed"
    texts[20] += f" {QUESTION.lower()} "
    texts[30] = f"card {CARD}, {texts[30]} {PHONE}\n{MAIL} 10.20.30.40 999.1.1.1 é😀 {CARD[:-1]}2"
    texts += [None, "", "12 ?!", "same", "same", "a <|endoftext|> b"]
    langs += [None] * 6
    rows = [(i, t, lang, "made-up", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(enumerate(texts))


def _by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_languages(spark, tables):
    folder, texts = tables
    rows = _by_id(language.document_languages(spark, folder))
    assert set(rows) == set(texts)
    for i, r in rows.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (re.search(r"[^\W\d_]", texts[i] or "") is None)
    assert sum(rows[i]["lang_pred"] == ("en" if i % 3 else "de") for i in range(120)) >= 117


def test_shards(spark, tables):
    folder, texts = tables
    slots = collections.defaultdict(list)
    for i, r in _by_id(shards.document_shards(spark, folder)).items():
        data = (texts[i] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_similar_documents(spark, tables):
    folder, texts = tables
    rows = _by_id(similar.document_components(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in rows.items()} == shingle_components(list(texts.items()), 4, 85)
    assert all(rows[60 + i]["component_id"] == i for i in range(10))


def test_leaks_and_passages(spark, tables):
    folder, texts = tables
    at = texts[20].index(QUESTION.lower())
    assert [tuple(r) for r in contamination.benchmark_leaks(spark, folder).collect()] == [(20, 1, at, at + len(QUESTION), 0)]
    for r in repeats.shared_passages(spark, folder).collect():
        passage = texts[r["doc_id"]][r["start"] : r["end"]]
        assert len(passage.split()) >= 50 and sum(passage in (t or "") for t in texts.values()) > 1


def test_packing(spark, tables):
    folder, texts = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, used = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.packed_corpus(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        used[r["sequence_id"]].append((r["offset"], r["offset"] + r["length"]))
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    for spans in used.values():
        edges = sorted(spans)
        assert edges[0][0] == 0 and edges[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(edges, edges[1:]))


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _strict(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    fits = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
            "card": lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m)), "phone": lambda m: 9 <= len(digits(m)) <= 15}
    return [(kind, *m.span()) for kind, pattern in kinds.items() for m in re.finditer(pattern, text) if fits[kind](m)]


def test_personal_data(spark, tables):
    folder, texts = tables
    for i, r in _by_id(personal.personal_spans(spark, folder)).items():
        base = _strict(texts[i] or "")
        counts = collections.Counter(kind for kind, *_ in base)
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[kind] for kind in ("email", "ip", "card", "phone")]
        listed = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))
        assert i != 30 or counts == {"email": 1, "ip": 1, "card": 1, "phone": 1}


def test_nearest_embeddings(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(250, 5)))]
    rows[200], rows[7], rows[8], rows[9] = (200, None), (7, [math.nan] * 5), (8, [1.0, math.inf, 0.0, 0.0, 0.0]), (9, [9.0, None, 9.0, 9.0, 9.0])
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(np.int64) for i, v in rows if i not in (7, 8, 9, 200)}
    want = set()
    for q in (0, 100):
        best = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:10]
        want |= {(q, n, i, -score) for n, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in neighbours.nearest_embeddings(spark, str(tmp_path)).collect()} == want


def test_archived_pages(spark, tmp_path):
    pages = [(1, "http://a", "x" * 1000), (2, "b", "x" * 1000), (3, "c", "x" * 999), (4, "d", "x" * 999), (5, None, None), (6, "f", "é" * 500), (7, "g", "é" * 500)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    want = {(i, len(h := (html or "").encode()), hashlib.sha1(h).hexdigest(), "revisit" if i in (1, 6) else "response", {1: 2, 6: 7}.get(i))
            for i, _, html in pages}
    assert {tuple(r) for r in warc.archived_pages(spark, str(tmp_path)).collect()} == want
