"""Text and vector operators against brute force over small invented rows,
among them nulls, empty and long texts, repeated rows and clashing columns."""

import collections
import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playerlens.llm import near_copies as near_copies_module
from playerlens.llm.alignment import align_tokenizers
from playerlens.llm.components import components
from playerlens.llm.licences import NAMES, scan_licences
from playerlens.llm.lines import LineRuns, drop_common_lines
from playerlens.llm.near_copies import near_copies
from playerlens.llm.neighbours import nearest
from playerlens.llm.packing import best_fit, pack_documents
from playerlens.llm.private_data import FIRST_NAMES, replace_private_data
from playerlens.llm.quality import MEASURES, judged_by_host
from playerlens.llm.repeats import remove_repeats
from playerlens.llm.sentencepieces import encoded_digests
from playerlens.llm.token_counts import END, PieceCounter, token_counts
from playerlens.llm.toxicity import ftrl, score_toxicity, train_toxicity
from playerlens.llm.whitening import whiten

WORD = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, score string, n_lines string, component_id string"
FILES = Path(os.environ["TOKENIZER_DIR"])


def invented() -> dict[int, str | None]:
    """Texts of random syllables with copies, shared lines and odd cases."""
    r = random.Random(4)
    say = lambda n: " ".join("".join(r.choices(("the", "or", "in", "Ka", "mé", "漢", "x,"), k=r.randint(1, 3))) for _ in range(n))
    shared, base = say(20), say(120)
    texts = [None, "", " ", "\n", "one", "Two  words", "<|endoftext|> a <s>", "\0 b", "😀 ▁ é", "a\n\na\n \na", say(9000), "z" * 3000]
    texts += [f"{say(r.randint(1, 60))}\n{shared}\n{say(30)}" for _ in range(14)]
    for _ in range(12):
        words = base.split()
        words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [base, base, base.upper()]
    return dict(enumerate(texts))


TEXTS = invented()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i else None, "x", "y", "z") for i, t in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_packing_is_whole_and_gapless(docs, none):
    model = (FILES / "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(model)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in TEXTS.items()}
    rows = pack_documents(docs, model, 2).collect()
    pieces, places = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == part
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, found in pieces.items():
        assert sum(n for _, _, n in found) == len(ids[i])
        assert all(n == 1024 for k, _, n in found if k)
    for found in places.values():
        assert [o for o, _ in sorted(found)] == np.cumsum([0, *(n for _, n in sorted(found))])[:-1].tolist()
        assert sum(n for _, n in found) <= 1024
    assert set(pieces) == set(ids)
    assert pack_documents(none, model, 2).count() == 0


def test_best_fit_gives_each_rank_one_slot():
    counts = {n: (n * 7919) % 50 + 1 for n in range(1, 1025)}
    ranks, room = collections.defaultdict(int), collections.defaultdict(int)
    for length, first, n, sequence, offset in best_fit(counts):
        assert first == ranks[length]
        ranks[length] += n
        for s in range(sequence, sequence + n):
            assert room[s] == offset
            room[s] += length
    assert ranks == counts and max(room.values()) <= 1024
    assert len(room) <= 1.01 * sum(k * v for k, v in counts.items()) / 1024 + 1


def all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int]]:
    """Size of each set of 4-grams, smallest document reached, and links."""
    low = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, t in texts.items():
        w = re.findall(WORD, (t or "").translate(low))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = {a: [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])] for a in sets}
    least, before = {i: i for i in sets}, None
    while least != before:
        before, least = least, {a: min([least[a], *(least[b] for b in links[a])]) for a in sets}
    return {i: (len(s), least[i], max(0, len(links[i]) - 1)) for i, s in sets.items()}


def classes(df):
    return {i: (r["n_shingles"], r["component_id"], r["n_links"]) for i, r in by_id(df).items()}


@pytest.mark.parametrize("task", [3_000_000, 4000])
def test_near_copies_equal_all_pairs(docs, none, monkeypatch, task):
    monkeypatch.setattr(near_copies_module, "TASK_WEIGHT", task)
    assert classes(near_copies(docs, n=4, percent=85)) == all_pairs(TEXTS)
    assert near_copies(none).count() == 0


def test_texts_that_share_a_part_are_not_all_compared(spark, monkeypatch):
    """Half of each text is the same, which chains them into one cluster."""
    r = random.Random(8)
    say = lambda n: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(n))
    part = say(60)
    texts = {i: f"{part} {say(60)}" for i in range(300)}
    texts |= {i + 300: f"{texts[i]} {say(3)}" for i in range(0, 300, 25)}
    texts |= {i + 600: texts[i] for i in range(0, 300, 30)}
    monkeypatch.setattr(near_copies_module, "TASK_WEIGHT", 40_000)
    units = []
    compare = near_copies_module.linked_sets
    monkeypatch.setattr(near_copies_module, "linked_sets", lambda df, *rest: units.append(df) or compare(df, *rest))
    assert classes(near_copies(spark.createDataFrame([*texts.items()], "doc_id long, text string"), n=4, percent=85)) == all_pairs(texts)
    assert units[0].where("draws is not null").count() > 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_sentencepieces_equal_the_library(docs, none):
    model = (FILES / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(encoded_digests(docs, model))
    for i, t in TEXTS.items():
        ids = library.encode(t or "")
        assert tuple(got[i])[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
    assert encoded_digests(none, model).count() == 0


def test_quality_measures(docs, none):
    got = by_id(judged_by_host(docs))
    for i, t in TEXTS.items():
        words = re.findall(WORD, t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = collections.Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(WORD, x)]
        expect = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][m] for m in MEASURES) == expect
        assert got[i]["base_failed"] == (expect[0] < 50 or 2 * expect[4] > expect[0])
        assert not (got[i]["kept"] and got[i]["base_failed"])
    assert judged_by_host(none).count() == 0


def test_a_bad_host_takes_its_good_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good if i % 20 == 0 else "short", "bad") for i in range(100)] + [(i, good, f"host{i % 5}") for i in range(100, 200)]
    got = by_id(judged_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not got[0]["base_failed"] and not got[0]["kept"]
    assert all(got[i]["kept"] for i in range(100, 200))


def test_common_lines_go_everywhere(docs, none):
    key = lambda x: x.strip(" \t\n\v\f\r").encode().lower()
    seen = collections.Counter(k for t in TEXTS.values() for k in {key(x) for x in (t or "").split("\n")})
    got = by_id(drop_common_lines(docs, min_docs=10))
    for i, t in TEXTS.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r["n_dropped"] for r in got.values()) >= 14
    assert drop_common_lines(none).count() == 0


def test_line_runs_can_be_opened_again(spark, tmp_path):
    batch = lambda first: spark.createDataFrame([(i, k) for i in range(first, first + 3) for k in (b"all", str(i % 5).encode())], "doc_id long, key binary")
    for first in range(0, 18, 3):
        LineRuns(spark, str(tmp_path), 4).add(batch(first))
    runs = LineRuns(spark, str(tmp_path), 4)
    assert [len(level) for level in runs.levels] == [2, 1]
    assert {bytes(r["key"]) for r in runs.frequent().collect()} == {b"all", b"0", b"1", b"2"}
    # Once frequent, a line isn't counted again.
    assert {bytes(r["key"]): r["n_docs"] for r in runs._read([p for x in runs.levels for p in x]).collect()}[b"all"] == 6


def test_toxicity_on_held_out_rows(spark, docs, none):
    r = random.Random(1)
    say = lambda bad: " ".join([*r.choices([f"w{i}" for i in range(300)], k=40), *(["awful"] * bad)])
    rows = [(i, say(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 600"))
    held = score_toxicity(table, model).where("doc_id >= 600").collect()
    assert sum((x["score"] > 0.5) == x["toxic"] for x in held) > 0.97 * len(held)
    assert all(0 <= x["score"] <= 1 for x in score_toxicity(docs, model).collect())
    empty = train_toxicity(none, table.select("doc_id", "toxic"))
    assert {x["score"] for x in score_toxicity(docs, empty).collect()} == {0.5}


def test_toxicity_weights_follow_the_formula():
    """FTRL-proximal with every weight of a row worked out at each step."""
    r, order, bias = np.random.default_rng(3), np.random.default_rng(5), -1
    rows = [np.unique(r.integers(0, 60, 15)) for _ in range(300)]
    labels = np.array([float(7 in row) for row in rows])
    z, n = collections.defaultdict(float), collections.defaultdict(float)

    def weight(f, alpha=3.0, beta=1.0, l1=3.0):
        least = 0 if f == bias else l1
        return (np.sign(z[f]) * least - z[f]) / ((beta + n[f] ** 0.5) / alpha) if abs(z[f]) > least else 0.0

    for _ in range(4):
        for i in order.permutation(len(rows)):
            w = {f: weight(f) for f in [*rows[i].tolist(), bias]}
            g = 1 / (1 + np.exp(-sum(w.values()))) - labels[i]
            for f in w:
                z[f] += g - ((n[f] + g * g) ** 0.5 - n[f] ** 0.5) / 3.0 * w[f]
                n[f] += g * g
    model = ftrl(rows, labels)
    assert model.feature.tolist() == [f for f in range(60) if weight(f)] and 7 in model.feature
    assert np.allclose(model.weight, [weight(f) for f in model.feature.tolist()], atol=1e-5) and abs(model.bias - weight(bias)) < 1e-6


def test_nearest_vectors(spark):
    r = np.random.default_rng(2)
    rows = [(i, r.normal(size=8).astype("float32").tolist()) for i in range(400)] + [(i, [1.0] * 8) for i in range(400, 460)]
    rows += [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, [1.0])]
    got = collections.defaultdict(list)
    for x in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got[x["query_id"]].append(x["vec_id"])
    known = np.array([v for _, v in rows[:460]])
    assert set(got) == set(range(0, 460, 20))
    for q, found in got.items():
        scores = known @ known[q]
        scores[q] = -np.inf
        assert found == np.lexsort((np.arange(460), -np.round(scores, 9)))[:5].tolist()


def test_ties_go_to_smaller_ids(spark):
    """Binary vectors have many equal products."""
    known = np.random.default_rng(9).integers(0, 2, (256, 8))
    known[:, 0] = 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(known.astype(float))], "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for x in nearest(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got[x["query_id"]].append(x["vec_id"])
    for q in range(0, 256, 20):
        assert got[q] == [i for i in np.lexsort((np.arange(256), -(known @ known[q]))).tolist() if i != q][:20]


@pytest.mark.parametrize("longest", [1, 100])
def test_search_grows_until_it_finds_enough(spark, longest):
    """One much longer vector makes all others look alike to a forest."""
    known = np.random.default_rng(3).normal(size=(6000, 16))
    known /= np.linalg.norm(known, axis=1)[:, None]
    known[1] *= longest
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(known)], "vec_id long, embedding array<double>")
    got = {(x["query_id"], x["vec_id"]) for x in nearest(vectors, F.col("vec_id") % 20 == 0, k=10, trees=4, reach=64).collect()}
    scores = known[::20] @ known.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true = {(20 * q, i) for q, row in enumerate(np.argsort(-scores)[:, :10].tolist()) for i in row}
    assert len(got) == 3000 and len(got & true) >= 0.9 * len(true)


def test_surrogates_keep_kind_format_and_identity(spark):
    # Invented entities, none of them real.
    rows = [
        (1, "bob.22@mail7.example.com or BOB.22@MAIL7.EXAMPLE.COM, +1 (017) 555-7713."),
        (2, "+1 017 555 7713; card 4785380592391139### ip 152.143.123.131 password=e3b3ed3cc8548923d6"),
        (3, "Mrs. Anna Иванова met Mr John Smith"),
        (4, None),
        (5, "clean 2024-01-01 3,000.50 v1.2.3.4.5"),
    ]
    got = {i: r["text"] for i, r in by_id(replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key")).items()}
    assert got[4] is None and got[5] == rows[4][1]
    low, high = re.match(r"(\S+@\S+) or (\S+@[^,]+),", got[1]).groups()
    assert low.upper() == high and "bob" not in low
    phones = [re.search(p, got[i])[0] for i, p in ((1, r"\+\d \(\d{3}\) \d{3}-\d{4}"), (2, r"\+\d \d{3} \d{3} \d{4}"))]
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "555-7713" not in got[1]
    assert re.search(r"card \d{16}### ip (\d{1,3}\.){3}\d{1,3} password=[0-9a-f]{18}$", got[2])
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+ [А-Я][а-я]+ met Mr [A-Z][a-z]+ [A-Z][a-z]+", got[3]) and "Smith" not in got[3]


def test_surrogates_of_names_and_odd_entities(spark):
    # Invented people and numbers, none of them real.
    rows = [
        (1, "Ms Priya Patel met Mr Jean Dupont. Priya Patel left; Jean Duponts stayed. Dr John Smith"),
        (2, "Mr John Smith came. John Smith left."),
        (3, "a@b" + ".c" * 50_000),
        (4, "06 12 34 56 78, 0171 2345678, 078-05-1120, DE44 5001 0517 5407 3249 31, 2001:db8:0:0:8:800:200c:417a"),
        (5, "on 2024-01-01, 10-12-2024, 1.5 or 0.25 of 12 34"),
    ]
    table = spark.createDataFrame([(*r, "x", "y") for r in [*rows, rows[0]]], "doc_id long, text string, kind string, key string")
    found = replace_private_data(table, "key")
    assert found.count() == 6 and replace_private_data(table.where("doc_id > 9"), "key").count() == 0
    got = {i: r["text"] for i, r in by_id(found).items()}
    women, men = ("|".join(FIRST_NAMES[i]) for i in (1, 0))
    priya = re.match(rf"Ms ((?:{women}) [A-Z][a-z]{{4}}) met Mr (?:{men}) [A-Z][a-z]{{5}}\. \1 left; Jean Duponts stayed\. Dr ", got[1])
    assert priya and "Smith" not in got[1]
    john = re.fullmatch(r"Mr (\w+ \w+) came\. (\w+ \w+) left\.", got[2])
    assert john[1] == john[2] == got[1].split("Dr ")[1] != "John Smith"
    assert "@" in got[3] and not got[3].startswith("a@b.c")
    assert re.sub("[0-9]", "0", re.sub("[a-f]", "a", got[4]))[:39] == "00 00 00 00 00, 0000 0000000, 000-00-00"
    assert not any(x in got[4] for _, t in rows[3:4] for x in t.split(", ")) and got[5] == rows[4][1]


def test_piece_counts_equal_greedy_matching(docs, none):
    r = random.Random(3)

    def greedy(word, pieces):
        symbols, i, n = [*word, END], 0, 0
        while i < len(symbols):
            j = next((j for j in range(len(symbols), i, -1) if "".join(symbols[i:j]) in pieces), None)
            if j is None:
                return 1
            i, n = j, n + 1
        return n

    for _ in range(300):
        pieces = {"".join(r.choices("abc", k=r.randint(1, 5))) + r.choice(["", END]) for _ in range(8)} | {"a", "b", END, "c" + END}
        counter = PieceCounter(sorted(pieces))
        for word in ("".join(r.choices("abcd", (9, 9, 9, 1), k=r.randint(1, 9))) for _ in range(10)):
            assert counter.count(word) == greedy(word, pieces)
    model = (FILES / "word_bpe_49k.json").read_text()
    got = by_id(token_counts(docs, model))
    assert all(x["n_words"] == len((TEXTS[i] or "").lower().split()) <= x["n_tokens"] for i, x in got.items())
    assert token_counts(none, model).count() == 0


@pytest.mark.parametrize("n", [5, 13, 40])
def test_repeats_equal_brute_force(docs, none, n):
    words, first = {i: re.findall(WORD, t or "") for i, t in TEXTS.items()}, {}
    for i, w in words.items():
        for k in range(len(w) - n + 1):
            first.setdefault(tuple(w[k : k + n]), i)
    got = by_id(remove_repeats(docs, n))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < i for j in range(n)}
        assert (got[i]["n_removed"], got[i]["text"]) == (len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert remove_repeats(none, n).count() == 0


def test_licence_names_equal_brute_force(spark, none):
    r = random.Random(8)
    parts = ("mit", "MIT", "license", "License,", "apache", "general", "public", "work", "licen\u212ae", "é", "-", "\n")
    texts = [None, "", "--", "MIT-license", " ".join(["general public license"] * 500)]
    texts += [" ".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(60)]
    got = by_id(scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("x"))))
    low = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(low))
        expect = [
            (k, label) for k in range(len(words)) for label, phrase in NAMES if words[k:][: len(phrase.split())] == phrase.lower().split()
        ]
        assert (got[i]["n_words"], [(x["word"], x["label"]) for x in got[i]["licences"] if x["named"]]) == (len(words), sorted(expect))
    assert scan_licences(none).count() == 0


def test_licence_notices_may_be_reworded_outside_their_key_phrase(spark):
    notice = "Permission is hereby given, free of charge, to any person obtaining a copy of this program and associated documentation files, to {} in the Software without restriction"
    rows = [(1, "x " + notice.format("deal")), (2, notice.format("meddle")), (3, "deal in the software without restriction"), (4, "Licensed under CC BY-NC 4.0.")]
    got = {i: [(x["word"], x["label"]) for x in r["licences"]] for i, r in by_id(scan_licences(spark.createDataFrame(rows, "doc_id long, text string"))).items()}
    assert got == {1: [(1, "mit")], 2: [], 3: [], 4: [(0, "cc-by-nc")]}


def test_alignment_equals_brute_force(docs, none):
    a = Tokenizer.from_file(str(FILES / "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=str(FILES / "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}
    links, groups, sizes = {}, {}, {}
    for i, t in TEXTS.items():
        ids = a.encode(" " + (t or ""), add_special_tokens=False).ids if t else [], b.encode(t or "")
        parts = [bytes(byte_of[c] for c in a.id_to_token(x)) for x in ids[0]], [
            bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode() for x in ids[1]
        ]
        links[i], groups[i], sizes[i] = [], [], (0, 0)
        if not t or any(b"".join(p) != (" " + t).encode() for p in parts):
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        sizes[i], start = (len(ids[0]), len(ids[1])), (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = ends[0].index(end) + 1, ends[1].index(end) + 1
            left, right = (x[s:e] for x, s, e in zip(ids, start, stop))
            groups[i].append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            links[i] += [(x, y) for x in left for y in right]
            start = stop
    n_docs = collections.Counter(x for found in links.values() for x in set(found))
    most = collections.Counter()
    for (x, _), n in n_docs.items():
        most[x] = max(most[x], n)
    files = (FILES / "byte_bpe_50k.json").read_text(), (FILES / "piece_bpe_32k.model").read_bytes()
    got = by_id(align_tokenizers(docs, *files))
    for i, found in links.items():
        expect = (*sizes[i], len(groups[i]), len(found), sum(n_docs[x] == most[x[0]] for x in found), sum(n_docs[x] for x in found), ";".join(groups[i]))
        assert tuple(got[i])[1:] == expect, TEXTS[i]
    assert align_tokenizers(none, *files).count() == 0


def test_whitened_vectors_are_uncorrelated(spark):
    r = np.random.default_rng(6)
    known = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6))).astype("float32")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(known)] + [(300 + i, known[0].tolist(), "x") for i in range(40)]
    rows += [(400, None, "x"), (401, [None] * 6, "x"), (402, [float("inf")] * 6, "x"), (403, [], "x"), (404, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    got = {x["vec_id"]: x for x in whiten(table).collect()}
    x = np.floor(256 * known.astype(float)).astype(int)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expect = (x - x.mean(0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert set(got) == set(range(340)) and got[0]["n"] == 300
    found = np.array([got[i]["whitened"] for i in range(300)])
    assert np.allclose(np.abs(found), np.abs(expect), atol=1e-6)
    assert np.allclose(np.cov(found.T, bias=True), np.eye(6), atol=1e-9) and got[0]["identity_error"] < 1e-9
    assert np.allclose(got[0]["explained"], values[::-1] / values.sum())
    total = x.sum(0).tolist()
    for i in range(340):
        mine = x[i if i < 300 else 0].tolist()
        assert got[i]["deviation"] == sum((300 * a - b) ** 2 for a, b in zip(mine, total))
    assert whiten(table.where("vec_id > 399 and vec_id < 403")).count() == 0
    assert whiten(table.where("vec_id > 299 and vec_id < 400")).first()["whitened"] == []
