"""Corpus operators against brute force, exact round trips and held-out labels, on small invented
texts with NULLs, empty texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faregrid.llm import language_id, pii, sentencepiece_codec, warc
from faregrid.llm.components import connected_components
from faregrid.llm.exact_dedup import drop_copies, mark_copies
from faregrid.llm.line_dedup import bands, jaccard_reaches, repeated_lines
from faregrid.llm.ngram_join import similar_documents
from faregrid.llm.packing import TOKENIZER, pack
from faregrid.llm.sharding import hilbert_shards, with_hilbert_index, write_shards
from faregrid.llm.vector_search import top_k

DOCS = "doc_id long, text string, lang string, id long, n int, content string"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, x, None, 7, 7, "c") for i, x in enumerate(texts)], DOCS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, words, syllables="ba ce di fo gu ha je ki lo mu na pe"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables.split(), k=pick.randint(1, 3))) for _ in range(words))


def test_exact_copies(spark):
    texts = ["a", None, "b", "a", "", "A", "a ", "x" * 200_000, "x" * 200_000, "a"]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(frame(spark, texts)).collect()}
    groups = {}
    for i, x in enumerate(texts):
        groups.setdefault(x or "", []).append(i)
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    twice = frame(spark, texts).union(frame(spark, texts))
    kept = drop_copies(twice)
    assert kept.columns == twice.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert mark_copies(frame(spark, texts).limit(0)).isEmpty()


def test_hilbert_curve_visits_neighbours(spark):
    grid = spark.range(512).selectExpr("id % 8 a", "id div 8 % 8 b", "id div 64 c", "id % 8 x", "id div 8 % 8 y",
                                       "id div 64 z")
    rows = with_hilbert_index(grid, ["x", "y", "z"], 3, "at").orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(abs(p.a - q.a) + abs(p.b - q.b) + abs(p.c - q.c) == 1 for p, q in zip(rows, rows[1:]))


def test_shards_are_even_and_prune(spark, scratch):
    docs = spark.createDataFrame([(i, f"t{i % 50}" if i % 9 else None, f"s{i % 10}", (i * 37) % 1000)
                                  for i in range(1003)], "doc_id long, text string, source string, n_chars int")
    placed = hilbert_shards(docs, ["source", "n_chars"], 16)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert {len(s) for s in slots.values()} == {62, 63} and len(slots) == 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    write_shards(docs, placed, f"{scratch}/shards")
    spans = (spark.read.parquet(f"{scratch}/shards").groupBy("shard")
             .agg(F.min("n_chars").alias("low"), F.max("n_chars").alias("high"),
                  F.min("source").alias("first"), F.max("source").alias("last")).collect())
    assert sum(s.low <= 500 <= s.high for s in spans) <= 8 and sum(s.first <= "s5" <= s.last for s in spans) <= 8
    # Sources that begin alike are told apart by what follows.
    sites = docs.withColumn("source", F.concat(F.lit("https://example.org/"), "source"))
    spans = (hilbert_shards(sites, ["source"], 10).join(sites, "doc_id").groupBy("shard")
             .agg(F.min("source").alias("first"), F.max("source").alias("last")).collect())
    assert sum(s.first <= "https://example.org/s5" <= s.last for s in spans) <= 3
    assert hilbert_shards(docs.limit(0), ["source"], 16).isEmpty()
    assert hilbert_shards(docs.limit(3), ["source"], 16).count() == 3


def test_packing_round_trip(spark):
    texts = [prose(i, 40) for i in range(30)] + [None, "", " \n", "É 's <|endoftext|> Ünï ½ 漢字", prose(99, 5000),
             "Café. é, <|ENDOFTEXT|> x", "don't, İstanbul. ŉ. ΑΣ. 12.5, a.b,c .. ,", "ª º. ʰ, ß. ẞ, ǅ. e\u0301, ."]
    path = tokenizer_file(TOKENIZER)
    rows = pack(frame(spark, texts).repartition(4), path, length=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(ends[s] == 256 for s in range(max(ends)))
    assert pack(frame(spark, []), path).isEmpty()


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = [pick.integers(-3, 4, 40).astype(float).tolist() for _ in range(300)]
    vectors += [vectors[0], vectors[1], None, [], [1.0] * 3, [float("nan")] * 40, [None] + [1.0] * 39]
    rows = [(i, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in top_k(df.filter("vec_id % 20 = 0"), df, 7, scale=2).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    good = {i: np.floor(2 * np.array(v)).astype(int) for i, v in rows if v and len(v) == 40
            and all(x is not None and np.isfinite(x) for x in v)}
    for q in range(0, 300, 20):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:7]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_archives_round_trip_at_any_split(spark, scratch):
    big = "<p>" + prose(3, 30_000)
    html = ["<p>one" * 40, None, "", "<p>one" * 40, "short", "short", big, "<p>one" * 40, "é\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} a\r\nb" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    assert warc.write_archives(pages.coalesce(1), f"{scratch}/warc") == len(html)
    for split in (100, 7001, 1 << 24):
        rows = {int(re.search(r"\d+", r.record_id)[0]): r
                for r in warc.read_archives(spark, f"{scratch}/warc", split).collect()}
        assert len(rows) == len(html)
        for i, text in enumerate(html):
            data = (text or "").encode()
            assert rows[i].payload_bytes == len(data)
            assert rows[i].stated_digest == "sha256:" + hashlib.sha256(data).hexdigest()
            assert rows[i].payload == (None if i in (3, 7) else data)
            assert rows[i].refers_to == ("<urn:page:0>" if i in (3, 7) else None)


def test_base_patterns_equal_plain_search():
    pick = random.Random(4)
    for _ in range(3000):
        text = "".join(pick.choices(["a", ".", "@", "-", " ", "+", "1", "25", "300", "(", "4111 1111 1111 1111", "b.c", "é"],
                                    k=pick.randint(0, 25)))
        found = [(m.start(), m.end(), 0) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(part) < 256 for part in m[0].split("."))]
        got = [span for span in pii.base_spans(text) if span[2] < 2]
        assert got == sorted(found, key=lambda s: (s[0], s[2])), text


def test_repeated_mentions_are_labelled_alike(spark):
    # Made-up personal data.
    texts = ["Call +1 (555) 010-2030, later 555.010.2030; room 12", "jo.doe7@x.example signs as jo.doe7", None, "",
             "order 20240101 of 1234567"]
    docs = frame(spark, texts * 20)
    weights = pii.fit(docs)
    rows = docs.limit(5).select("text", pii.personal_data(F.col("text"), weights).alias("found"),
                                pii.redact(F.col("text"), weights).alias("clean")).collect()
    assert [r.clean for r in rows] == ["Call [PHONE], later [PHONE]; room 12", "[EMAIL] signs as [EMAIL]", None, "",
                                       "order 20240101 of 1234567"]
    assert [len(r.found.base) for r in rows] == [1, 1, 0, 0, 0]


def test_repeated_mentions_among_many_loose_numbers(spark):
    # Made-up numbers: nearly all documents hold a loose one, the last a phone number and its repeats.
    loose = [f"order {5_000_000_000 + 7919 * i} sent" for i in range(3000)]
    text = "call +1 (555) 010-2030, " + ", ".join(f"{6_000_000_000 + i} or 555.010.2030" for i in range(20))
    weights = pii.fit(frame(spark, loose + [text]))
    base, spans = pii.all_spans(text, weights)
    assert [text[start:end] for start, end, _ in base] == ["+1 (555) 010-2030"]
    assert [text[start:end] for start, end, _ in spans] == ["+1 (555) 010-2030"] + ["555.010.2030"] * 20
    assert {kind for *_, kind in spans} == {pii.KINDS.index("phone")}
    assert pii.all_spans(loose[0], weights)[1] == []


def test_labels_beyond_repeats_of_full_forms(spark):
    # Made-up numbers: phone numbers follow "call", part numbers of the same layout follow "part".
    texts = [f"call +1 (555) {i:03}-2030 or +1 (555) {i:03}-2031, part {i:03}.{i + 7:03}.4000 fits, part {i:03}.555.9000"
             for i in range(100, 300)]
    card = "4417744280351547"
    weights = pii.fit(frame(spark, texts + [f"paid with {card} today"] * 100))

    def added(text):
        base, spans = pii.all_spans(text, weights)
        return [(pii.KINDS[kind], text[start:end]) for start, end, kind in spans if (start, end, kind) not in base]

    assert added("please call 555.010.2030 today") == [("phone", "555.010.2030")]
    assert added("the part 555.010.2030 is out") == []
    # One clear mention decides about its repeats.
    assert added("call 555.010.2030 soon; again, 555-010-2030") == [
        ("phone", "555.010.2030"), ("phone", "555-010-2030")]
    assert added("again, 555-010-2030") == []
    # Two card numbers side by side are too long for the pattern; only one passes the check.
    assert added(f"paid with {card} {int(card) + 1}") == [("card", card)]


def test_card_and_phone_patterns_equal_plain_search():
    # Made-up numbers, many of them broken.
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices(["4417", "7442", "8035", "1547", "+1", "+", "0", "59", " ", "-", "(", ").", "x", ", "],
                                    k=pick.randint(1, 14)))
        found, at = [], 0
        while at < len(text):  # cards: digits with at most one blank or hyphen between them
            end = at
            if text[at] in "0123456789":
                end += 1
                while True:
                    step = 1 if text[end:end + 1] in (" ", "-") else 0
                    if text[end + step:end + step + 1] not in tuple("0123456789"):
                        break
                    end += step + 1
                digits = [int(c) for c in text[at:end] if c.isdigit()][::-1]
                total = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(digits))
                if 12 <= len(digits) <= 19 and total % 10 == 0:
                    found.append((at, end, 2))
            at = max(end, at + 1)
        at = 0
        while at < len(text):  # phones: from "+" and a digit to the last digit of the run
            end = at + 2
            while text[at] == "+" and end < len(text) and text[end] in " ().-0123456789":
                end += 1
            while end > at + 2 and text[end - 1] not in "0123456789":
                end -= 1
            if text[at] == "+" and text[at + 1:at + 2].isdigit() and end > at + 3:
                if 9 <= sum(c.isdigit() for c in text[at:end]) <= 15:
                    found.append((at, end, 3))
                at = end
            else:
                at += 1
        assert [s for s in pii.base_spans(text) if s[2] >= 2] == sorted(found, key=lambda s: (s[0], s[2])), text


def test_language_of_held_out_texts(spark):
    spoken = {"aa": "ba ce di fo gu ha", "bb": "ša čo ři ku li", "cc": "the ing of ou er and"}
    texts = [(i, prose(i, 30, spoken[lang]), lang) for i, lang in enumerate(list(spoken) * 60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 90"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 +3!", "aa"), (902, "", None)], docs.schema)
    rows = docs.filter("doc_id >= 90").union(odd).select(
        "doc_id", "lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.p.score <= 1 for r in rows)
    assert language_id.fit(odd.limit(0)) is None


def shingles(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


@pytest.mark.parametrize("words,percent", [(4, 85), (2, 60)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    pick, texts = random.Random(words), [None, "", "one two", "One  two", "one", "\x0b", "É é"]
    for group in range(12):
        text = prose(group, pick.randint(5, 120)).split()
        for _ in range(12):  # a chain of ever more changed copies, so links are not transitive
            texts.append(" ".join(text))
            for _ in range(pick.randint(0, 3)):
                text[pick.randrange(len(text))] = prose(pick.random(), 1)
    sets = [shingles(text, words) for text in texts]
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in similar_documents(frame(spark, texts), words, percent).collect()}
    assert got == {i: (len(sets[i]), parent[i]) for i in range(len(texts))}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_repeated_lines(spark):
    line = prose(1, 60)
    texts = [line + "\n" + prose(2, 60), None, "", prose(3, 60) + "\n" + line.replace(line.split()[30], "changed", 1),
             "short\n\n", "short"]
    rows = repeated_lines(frame(spark, texts).coalesce(1)).collect()
    assert sorted((r.doc_id, r.line, r.kept_key, r.kept_line) for r in rows) == [(3, 1, 0, 0), (5, 0, 4, 0)]


def test_repeated_lines_of_rows_with_one_key(spark):
    first, second, near = prose(1, 60), prose(2, 60), prose(1, 60) + " ba"
    rows = [(1, first), (1, "x\n" + second), (2, near + "\n" + second + "\n" + near), (2, None), (3, first),
            (None, "\n" + near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = repeated_lines(docs).collect()
    assert {(r.doc_id, r.line, r.kept_key, r.kept_line) for r in found} == {
        (2, 0, 1, 0), (2, 1, 1, 1), (2, 2, 1, 0), (3, 0, 1, 0), (None, 1, 1, 0)}
    assert repeated_lines(docs.filter("text IS NULL")).isEmpty()


def test_template_lines_equal_brute_force(spark):
    # Made-up notices with mostly shared wording, about 76 % alike; a few come twice or nearly so.
    pick, shared = random.Random(5), prose(9, 40).split()
    lines = []
    for _ in range(400):
        words = list(shared)
        for at in (8, 24):
            words[at] = "".join(pick.choices("abcdefghij", k=pick.randint(2, 9)))
        lines.append(" ".join(words))
    lines += [line + " ab" for line in lines[::40]] + lines[7::50] * 3
    found, parent = bands(lines), list(range(len(lines)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = 0
    for i in range(len(lines)):
        for j in np.flatnonzero((found[:i] == found[i]).any(1)):
            if jaccard_reaches(lines[i], lines[j], 80):
                links += 1
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    expected = {i: root(i) for i in range(len(lines)) if root(i) != i}
    got = {r.doc_id: r.kept_key for r in repeated_lines(frame(spark, lines).coalesce(1)).collect()}
    assert got == expected
    assert len({root(i) for i in range(len(lines))}) > 50 and links > 50


def test_sentencepiece_equals_the_library(spark):
    texts = [prose(i, 50) for i in range(20)] + ["", "  two  spaces ", "tab\there\n\nnew", "日本語 😀 x", "a" * 60,
                                                  "internationalization, don't; 3.14159 http://a.example/b?c=d"]
    path = tokenizer_file(sentencepiece_codec.MODEL)
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    ids = sentencepiece_codec.encode(F.col("text"), path)
    rows = frame(spark, texts + [None]).select("doc_id", "text", ids.alias("ids")).select(
        "*", sentencepiece_codec.decode(F.col("ids"), path).alias("back")).collect()
    assert {r.doc_id: r.ids for r in rows} == dict(enumerate(expected + [[]]))
    assert all(r.back == (r.text or "") for r in rows)
