"""Language, shared passages, benchmark leaks and personal data on small made-up texts."""

from __future__ import annotations

import collections
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from claimwright.llm.contamination import clean_documents, contaminated, nearest_end
from claimwright.llm.language import fit, known_language, predictor
from claimwright.llm.personal import KINDS, accepted_spans, candidates, classify, estimate, redact, redacted_documents
from claimwright.llm.personal import fit as fit_labelers
from claimwright.llm.repeats import repeated_passages
from claimwright.llm.words import joined, words

ENGLISH = "the of and with for that this from are was have not they which their would there been when more".split()
GERMAN = "der die und nicht mit für dass eine auch werden sich über wurde nach wie einer noch sein haben zwischen".split()


def _text(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_are_learned_and_odd_texts_are_unknown(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, w, rng.randrange(5, 300)), lang, 0.5)
            for i, (w, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    predict = predictor(fit(docs.where("doc_id < 200")))
    held_out = docs.where("doc_id >= 200").withColumn("p", predict(F.col("text")))
    assert held_out.where("p.lang = lang").count() >= 95
    odd = spark.createDataFrame([(None,), ("",), ("12 % 34",), ("nicht werden über nach " * 8000,)], "text string").select(predict(F.col("text")).alias("p"))
    assert [r["p"]["lang"] for r in odd.collect()] == ["und", "und", "und", "de"]
    assert known_language(docs.unionByName(docs.limit(1).withColumn("text", F.lit("123")))).count() == 300
    assert known_language(docs.limit(0)).collect() == []


def test_only_texts_like_a_learned_language_stay(spark):
    rng = random.Random(7)
    russian = "который был очень хорош но я не знаю можно ли будет купить его в магазине до конца недели".split()
    french = "les des est dans que pour une qui sur pas plus par avec sont mais nous vous cette tout être".split()
    rows = [(_text(rng, w, 200), lang) for w, lang in [(ENGLISH, "en"), (GERMAN, "de"), (french, "fr")] * 100]
    docs = spark.createDataFrame(rows + [(_text(rng, russian, 200), None) for _ in range(20)], "text string, lang string")
    kept = known_language(docs)
    assert kept.where("lang IS NOT NULL").count() == 300 and kept.where("lang IS NULL").count() < 10
    assert known_language(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 320


def test_clean_texts_stay_with_few_or_many_languages(spark):
    rng = random.Random(9)
    syllables = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er", "ol")]
    vocabularies = [["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(60)] for _ in range(10)]
    for count in (2, 10):
        clean = [(_text(rng, vocabularies[i % count], rng.randrange(8, 200)), f"l{i % count}") for i in range(80 * count)]
        mixed = [(_text(rng, vocabularies[0], 80) + " " + _text(rng, vocabularies[1], 80), None) for _ in range(20)]
        docs = spark.createDataFrame(clean + mixed, "text string, lang string")
        assert known_language(docs).count() == len(clean) + 20


def test_shared_passages_are_found_in_every_document(spark):
    rng = random.Random(2)
    fresh = lambda n: " ".join(f"u{rng.randrange(10**9)}" for _ in range(n))
    passage, short = fresh(55), fresh(30)
    texts = [f"{fresh(rng.randrange(80))} {passage}\n{fresh(rng.randrange(80))}" for _ in range(30)]
    texts += [f"{fresh(90)} {short}" for _ in range(5)] + [fresh(300), None, "", " ".join([fresh(60)] * 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("place", F.lit("x"))
    found = {r["id"]: r for r in repeated_passages(docs).collect()}
    assert set(found) == set(range(30))
    for i, r in found.items():
        assert texts[i][r["start"] : r["end"]] == passage
        assert r["first_id"] <= i
    assert repeated_passages(docs.limit(0)).collect() == []


def test_passages_around_a_frequent_line_are_found(spark):
    rng = random.Random(6)
    fresh = lambda n: " ".join(f"u{rng.randrange(10**9)}" for _ in range(n))
    # A line with a small hash is what every window around it is known by.
    start = lambda text: joined(words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0], 20)[0]
    line, texts = min((fresh(20) for _ in range(2000)), key=start), []
    for _ in range(60):
        # Two documents share 52 words around a line that all documents have.
        before, after = fresh(16), fresh(16)
        texts += [f"{fresh(40)} {before} {line} {after} {fresh(40)}" for _ in range(2)]
    texts.append(" ".join([texts[0]] * 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["id"], len(texts[r["id"]][r["start"] : r["end"]].split()), r["first_id"]) for r in repeated_passages(docs).collect())
    assert found == [(0, 132, 0)] + [(i, 52, i - i % 2) for i in range(1, 120)] + [(120, 132, 0)] * 2


def _windows(words_, size):
    return {tuple(words_[i : i + size]) for i in range(len(words_) - size + 1)}


def test_every_shared_window_outlives_the_cut(spark):
    rng = random.Random(11)
    size, texts = 25, []
    passages = [[f"p{rng.randrange(10**9)}" for _ in range(rng.randrange(25, 60))] for _ in range(12)]
    passages += [a[-rng.randrange(10, 25) :] + b[: rng.randrange(15, 30)] for a, b in zip(passages, passages[1:])]
    for _ in range(60):
        words_ = []
        for _ in range(rng.randrange(4)):
            words_ += [f"u{rng.randrange(10**9)}" for _ in range(rng.randrange(12))] + rng.choice(passages)
        texts.append(words_)
    texts += [texts[5] + texts[9], ["again"] * 90, ["again"] * 70, [], passages[0] * 3]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = repeated_passages(docs, least_words=size).collect()
    held = [_windows(t, size) for t in texts]
    left, marked = [], collections.defaultdict(set)
    for i, words_ in enumerate(texts):
        cut, at = set(), {}
        for n, word in enumerate(words_):
            at[sum(len(w) + 1 for w in words_[:n])] = n
        for r in (r for r in rows if r["id"] == i):
            inside = [n for start, n in at.items() if r["start"] <= start < r["end"]]
            assert not marked[i] & set(inside)
            marked[i] |= set(inside)
            assert r["first_id"] <= i
            cut |= set(inside) if r["first_id"] < i else set()
        shared = {n + k for n in range(len(words_) - size + 1) for k in range(size)
                  if any(tuple(words_[n : n + size]) in other for j, other in enumerate(held) if j != i)}
        assert marked[i] == shared
        parts = [[]]
        for n, word in enumerate(words_):
            parts = parts + [[]] if n in cut else [*parts[:-1], parts[-1] + [word]]
        left.append(set().union(*(_windows(p, size) for p in parts)))
    everywhere = [w for i, own in enumerate(held) for w in own if any(w in other for j, other in enumerate(held) if j != i)]
    assert everywhere and set(everywhere) <= set().union(*left)
    assert sum(r["first_id"] < r["id"] for r in rows) > 40


def test_texts_of_one_repeated_word_are_quick(spark):
    docs = spark.createDataFrame([(i, "word " * 300_000) for i in range(2)], "doc_id long, text string")
    start = time.monotonic()
    assert sorted(tuple(r) for r in repeated_passages(docs).collect()) == [(0, 0, 1_499_999, 0), (1, 0, 1_499_999, 0)]
    assert time.monotonic() - start < 60


def test_edit_distance_matches_a_table():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randrange(1, 12), rng.randrange(20)))
        row = np.zeros(len(b) + 1, int)
        for i, c in enumerate(a, 1):
            new = [i]
            for j, d in enumerate(b, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = np.array(new)
        assert nearest_end(a, b) == (row.min(), int(row.argmin()))


def test_items_with_few_edits_are_found(spark):
    item = "Which of the seven rivers that cross the old town has no bridge at all, and why was none built?"
    edited = item.upper().replace("SEVEN", "SEVN").replace(" ", "\n", 3)
    changed = item.replace("rivers", "valleys").replace("bridge", "tunnel").replace("old town", "new city")
    texts = [f"é {item} end", f"start {edited}", changed, None, "", item[:50], f"{item} {item}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit(0))
    items = spark.createDataFrame([(7, item), (8, None), (9, "end"), (None, item)], "item_id long, text string")
    found = sorted(tuple(r) for r in contaminated(docs.drop("item_id"), items.where("text != 'end'")).collect())
    assert found == [(0, 7, 2, 2 + len(item), 0), (1, 7, 6, 5 + len(item), 1), (6, 7, 0, len(item), 0),
                     (6, 7, len(item) + 1, 2 * len(item) + 1, 0)]
    assert sorted(r["doc_id"] for r in clean_documents(docs, items.where("text != 'end'")).collect()) == [2, 3, 4, 5]
    assert contaminated(docs.drop("item_id"), items.limit(0)).collect() == []


def test_short_items_are_found_word_for_word(spark):
    texts = ["Who wrote\nFaust? Nobody.", "who wrote faust", "Whoever: who wrote Faust?!", "awho wrote faust?", "who wrotes faust?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " Who wrote Faust? "), (2, "faust"), (3, " "), (4, "ever")], "item_id long, text string")
    found = sorted(tuple(r) for r in contaminated(docs, items).collect())
    assert [f for f in found if f[1] == 1] == [(0, 1, 0, 16, 0), (2, 1, 9, 25, 0)]
    assert {f[0] for f in found if f[1] == 2} == {0, 1, 2, 3, 4} and not any(f[1] > 2 for f in found)


# Made-up personal data and near misses.
PERSONAL = [
    "mail a.b@c.de, x@y or q_@r.s.t@u.v", "at 1.2.3.4.5.6.7.8 and 300.1.1.1, 001.002.003.004.", "4111 1111 1111 1111 or 4111-1111-1111-1112",
    "é😀 +1 (499) 555-6503 +12 +49 30 1234567890123456", None, "", "7" * 50000, "a" * 50000 + "@", "1.2.3.4" * 300]


def _strict(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, pattern in patterns.items():
        if kind == "email" and len(text) > 40000:
            continue
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "phone" and 9 <= len(digits) <= 15:
                out.append((kind, *m.span()))
    return out


def test_strict_personal_data_matches_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in docs.select("doc_id", candidates(F.col("text")).alias("found")).collect():
        got = [(k, s["start"], s["end"]) for k in KINDS if k != "card" for s in row["found"][k] if s["valid"]]
        assert got == _strict(PERSONAL[row["doc_id"]] or "")
        assert sum(s["valid"] for s in row["found"]["card"]) == (row["doc_id"] == 2)


def test_many_numbers_in_one_text_are_quick(spark):
    text = " ;".join(str(i) for i in range(10, 40_010))
    docs = spark.createDataFrame([(f"{text}; 4111 1111 1111 1111",)], "text string")
    docs.select(candidates(F.lit("warm 12")).alias("found")).collect()
    start = time.monotonic()
    found = docs.select(candidates(F.col("text")).alias("found")).first()["found"]
    assert [s["start"] for s in found["card"]] == [len(text) + 2] and time.monotonic() - start < 5


def test_redaction_replaces_spans_and_keeps_the_rest(spark):
    docs = spark.createDataFrame([(t, 1) for t in PERSONAL], "text string, found int")
    got = [r["text"] for r in redacted_documents(docs).collect()]
    assert got[0].startswith("mail [EMAIL], x@y or [EMAIL]") and got[3].startswith("é😀 [PHONE] ") and got[4:6] == [None, ""]
    assert redacted_documents(docs.limit(0)).collect() == []
    named = docs.select("text", F.lit(1).alias("_found"), F.lit(2).alias("row"))
    assert [tuple(r)[1:] for r in redacted_documents(named).collect()] == [(1, 2)] * len(PERSONAL)
    spans = accepted_spans(candidates(F.col("text")), [])
    assert docs.select(redact(F.col("text"), spans)).first()[0].startswith("mail [EMAIL]")


def test_labelers_that_agree_are_trusted():
    counts = {"++++": 500, "+++0": 200, "----": 800, "--0-": 300, "+---": 5, "-+++": 40}
    belief = estimate(counts)
    assert belief["++++"] > 0.99 > 0.01 > belief["----"] and belief["-+++"] > 0.5 > belief["+---"]
    accepted = classify({(p, 1): n for p, n in counts.items()}, belief)
    assert ("++++", 1) in accepted and ("----", 1) not in accepted


def test_labelers_find_loose_forms_that_strict_patterns_miss(spark):
    # Made-up personal data in prose, and numbers of the same shape that are none.
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    local = lambda: f"{rng.choice('23456789')}{digits(2)}-{digits(3)}-{digits(4)}"
    forms = [("mail", lambda: f"jo{digits(2)}@mail.example.com", True), ("call", lambda: f"+49 ({digits(3)}) {digits(3)}-{digits(4)}", True),
             ("host", lambda: f"{rng.randrange(1, 255)}.{rng.randrange(255)}.3.4", True),
             ("write to", lambda: f"ann{digits(2)} (at) mail{digits(1)} (dot) com", True), ("phone", lambda: f"0{digits(2)}-{local()[4:]}", True),
             ("order", local, False), ("version", lambda: f"{rng.choice([300, 999])}.{digits(1)}.{digits(1)}.{digits(1)}", False)]
    rows, spans = [], []
    for i in range(560):
        cue, form, real = forms[i % len(forms)]
        before, value = f"{_text(rng, ENGLISH, 8)} {cue} ", form()
        rows.append((i, f"{before}{value} {_text(rng, ENGLISH, 8)}"))
        spans.append((len(before), len(before) + len(value), real))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", candidates(F.col("text")))
    found = {}
    for name, patterns in (("strict", []), ("all", fit_labelers(docs))):
        kinds = accepted_spans(F.col("found"), patterns)
        marked = docs.select("doc_id", F.flatten(F.array(*[F.transform(k, lambda x: x["start"]) for k in kinds.values()])).alias("starts"))
        found[name] = {r["doc_id"] for r in marked.collect() if any(spans[r["doc_id"]][0] <= at < spans[r["doc_id"]][1] for at in r["starts"])}
    real = {i for i, (_, _, is_real) in enumerate(spans) if is_real}
    assert len(found["strict"] & real) == 240 and len(found["all"] & real) >= 390
    assert len(found["all"] & real) / len(found["all"]) > 0.95
