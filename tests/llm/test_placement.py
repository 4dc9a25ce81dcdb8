"""Shards, packed windows, chat examples, archives and vector search on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwright.llm.chat import chat_examples, escape, read_back, unescape
from claimwright.llm import neighbours
from claimwright.llm.neighbours import Best, search_rings, top_products
from claimwright.llm.packing import fill, packed_documents, plan, ranks_path
from claimwright.llm.shards import deal
from claimwright.llm.warc import read_archives, read_records, record, with_revisits, write_archives


def test_shards_are_even_and_growth_moves_few_rows(spark):
    rows = spark.range(5000).select(F.col("id").alias("key"), F.lit("old").alias("shard"), F.lit(1).alias("cell_size"))
    dealt = [{r["key"]: (r["shard"], r["slot"]) for r in deal(rows, ["key"], n, slack).collect()}
             for n, slack in ((16, 0.0), (16, 0.1), (17, 0.1))]
    for placed, most in zip(dealt, (313, 344, 324)):
        slots = collections.defaultdict(list)
        for shard, slot in placed.values():
            slots[shard].append(slot)
        assert len(placed) == 5000 and max(map(len, slots.values())) <= most
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {shard for shard, _ in dealt[0].values()} == set(range(16))
    assert sum(dealt[1][k][0] != dealt[2][k][0] for k in dealt[1]) < 1250
    odd = spark.createDataFrame([(None,), (None,), (3,), (3,), (4,)], "key long")
    assert sorted(r["slot"] for r in deal(odd, ["key"], 2).collect()) == [0, 0, 1, 1, 2]
    assert deal(odd.limit(0), ["key"], 2).collect() == []
    # Columns named like the operator's own are kept as they are.
    named = odd.select("key", *[F.lit(7).alias(c) for c in ("cell", "first", "last", "at", "rank", "row")])
    assert {tuple(r)[1:7] for r in deal(named, ["key", "cell"], 2).collect()} == {(7,) * 6}


def test_fill_comes_closest_to_the_room():
    assert fill({5: 3, 7: 1, 11: 2}, 23) == {5: 1, 7: 1, 11: 1}
    assert sum(k * v for k, v in fill({6: 2, 10: 1}, 15).items()) == 12
    assert fill({}, 9) == {} and fill({9: 4}, 5) == {}
    counts = {n: (n * 7919) % 23 for n in range(1, 129)}
    room = collections.Counter()
    placed = collections.Counter()
    for length, first, last, each, sequence, _ in plan(counts, 128):
        placed[length] += last - first
        for i in range(last - first):
            room[sequence + i // each] += length
    assert placed == collections.Counter({n: c for n, c in counts.items() if c})
    # No more windows than when each piece, longest first, goes to the first window with room.
    first_fit: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = next((i for i, used in enumerate(first_fit) if used + length <= 128), len(first_fit))
            first_fit[at : at + 1] = [(first_fit[at] if at < len(first_fit) else 0) + length]
    assert max(room.values()) <= 128 and len(room) <= len(first_fit)


def test_packed_ids_are_those_of_the_tokenizer(spark):
    texts = ["Hello  world\n\n", None, "", "x" * 9000, "naïve 😀 it's 12345 <|endoftext|>  \t z", "<|endoftext|><|endoftext|>\n<|endoftext", "a <|endoftext|>", "word " * 5000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    rows = packed_documents(docs, ranks_path()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    windows = collections.defaultdict(list)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for r in own:
            windows[r["sequence_id"]].append((r["offset"], r["offset"] + r["length"]))
    for spans in windows.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert packed_documents(docs.limit(0), ranks_path()).collect() == []


def test_chat_examples_read_back_whole(spark):
    # Made-up turns; some hold control strings of this and other templates.
    turns = [(1, 0, "system", "be <|end|> brief"), (1, 1, "user", r"<\|end|> [INST] \ </s>"), (1, 2, "assistant", "<<|says|>>é😀"),
             (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "a\nb"), (1, 6, "user", "bye"), (2, 0, "user", "alone"),
             (3, None, None, "no role"), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"), (None, 0, "assistant", "<")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("example", F.lit(1))
    examples = chat_examples(df)
    assert examples.where("conversation = 1").count() == 4
    back = {r["conversation"]: r for r in read_back(examples).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in back[conv]["turns"]] == own
        assert "".join(back[conv]["replies"]) == "".join(t for r, t in own if r == "assistant")
    strings = spark.createDataFrame([("<|x",), (r"<\\|x",), ("[/INST]</s><<SYS>>",), ("<<|",)], "s string")
    assert strings.where(unescape(escape(F.col("s"))) != F.col("s")).count() == 0
    assert chat_examples(df.limit(0)).collect() == []


def test_archives_keep_payloads_and_name_repeats(spark, tmp_path):
    long = "é" * 2000
    pages = [(1, "http://a\r\nb", long), (2, None, long), (3, "c", "short"), (4, "d", "short"), (5, "e", None), (6, "f", "z" * 3_000_000), (None, "g", long)]
    df = with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "html")
    urn = lambda c: F.concat(F.lit("urn:"), F.col(c).cast("string"))
    records = df.select(F.coalesce(urn("page_id"), F.lit("urn:none")).alias("record_id"), F.col("url").alias("target_uri"),
                        F.col("html").alias("payload"), urn("refers_to").alias("refers_to"))
    archives = write_archives(records, str(tmp_path / "warc"), archive_bytes=2000)
    assert archives.agg(F.sum("records")).first()[0] == 7 and archives.count() > 1
    got = {r["record_id"]: r for r in read_archives(archives, str(tmp_path / "warc")).collect()}
    for page, _, html in pages:
        r, data = got[f"urn:{page}" if page else "urn:none"], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", "urn:2") if page == 1 else ("response", None))
        assert r["payload"] == (None if page == 1 else data)


def test_a_page_id_with_several_payloads_keeps_them_all(spark):
    one, other = "x" * 2000, "y" * 2000
    pages = spark.createDataFrame([(1, one, 0), (2, one, 0), (1, other, 0), (1, one, 0)], "page long, html string, digest int")
    got = sorted((r["page"], r["html"][0], r["refers_to"]) for r in with_revisits(pages, "page", "html").collect())
    assert got == [(1, "x", 2), (1, "x", 2), (1, "y", None), (2, "x", None)]


def test_damaged_archives_are_refused():
    whole = record("urn:1", "u", "2024-02-01T00:00:00Z", b"payload", None)
    assert [r["payload"] for r in read_records(io.BytesIO(whole * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(whole[:-9])))


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-1000, 1000, (600, 8))
    x[100:300] = x[100]
    rows = [(int(i), [float(c) for c in v]) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in
           top_products(vectors, vectors.where("id % 50 = 0"), pivots=5).collect()}
    for q in range(0, 600, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, scores[i]) for i in best]
    repeated = vectors.unionByName(vectors.where("id < 100"))
    again = top_products(repeated, repeated.where("id % 50 = 0"), pivots=5).collect()
    assert {((r["query_id"], r["rank"]), (r["id"], r["score"])) for r in again} == set(got.items()) and len(again) == len(got)
    few = top_products(vectors.limit(3), vectors.limit(3)).collect()
    assert len(few) == 6
    assert top_products(vectors.limit(0), vectors.limit(0)).collect() == []


def test_results_do_not_depend_on_blocks_of_queries(spark, monkeypatch):
    x = np.random.default_rng(5).integers(-1000, 1000, (90, 4))
    vectors = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "id long, v array<double>")
    queries = vectors.where("id % 10 = 0")
    whole = top_products(vectors, queries, pivots=3)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PASS", 4)
    blocks = top_products(vectors, queries, pivots=3)
    assert sorted(blocks.collect()) == sorted(whole.collect()) and blocks.count() == 90
    # The blocks' searches are done and no longer part of the plan.
    assert "MapInArrow" not in blocks._jdf.queryExecution().toString()


def test_files_of_one_pivot_may_come_in_any_order():
    pivots = np.array([[0.0, 0.0], [95.0, 0.0]])
    far, near, other = np.arange(90.0, 101), np.arange(1.0, 51), np.array([95.0])
    x = np.concatenate([far, near, other])
    rows = np.stack([x, np.zeros(len(x))], axis=1)
    pivot = np.repeat([0, 1], [len(far) + len(near), 1])
    best = Best(np.array([-1]), 1)
    search_rings(best, np.array([[100.0, 0.0]]), pivots, np.arange(len(x)), rows, pivot, np.abs(x - pivots[pivot, 0]))
    assert best.found[0].tolist() == [[10, 10000]]
