"""Operators on single texts, against brute force on small rows that the tests make up."""

import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, language_model, line_rules, near_duplicates, packing, quality_classifier, tables, tokenizing, toxicity
from ledgerloom.llm.tokenizing import PieceEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "one", "¡Ünï çödé! 🙂", "a b " * 30_000]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def made_up_texts(n, seed=1, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, words))).capitalize() + "." for _ in range(n)]


def test_benchmark_passages_match_brute_force(spark):
    items = made_up_texts(12, 2, 40) + ["Two words", None, "...", made_up_texts(1, 2, 40)[0]]
    texts = made_up_texts(40, 3) + ODD
    texts += [f"Start; {items[0].upper()} end", f"{items[1]} {items[1]}", "It says: two -- WORDS!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = documents(spark, texts).withColumn("hits", F.lit("an own column"))
    found = decontamination.scan_documents(docs, benchmark).orderBy("doc_id").collect()
    for row in found:
        words, hit, ids = split(row.text), set(), set()
        for item, text in enumerate(items):
            own = split(text)
            for at in range(max(len(own) - 9, 1) if own else 0):
                window = own[at : at + 10]
                for place in range(len(words) - len(window) + 1):
                    if words[place : place + len(window)] == window:
                        hit |= set(range(place, place + len(window)))
                        ids.add(str(item))
        scan = row[decontamination.SCAN]
        assert scan.n_words == len(words)
        assert {w for h in scan.hits for w in range(h.first_word, h.last_word + 1)} == hit
        assert {h.item_id for h in scan.hits} == ids
        for h in scan.hits:
            assert split(row.text[h.start : h.end]) == words[h.first_word : h.last_word + 1]
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not r[decontamination.SCAN].hits for r in found)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_line_counts_match_brute_force():
    for text in made_up_texts(60, 4, 30) + ["x y z w v u t s " * 3 + "end", "same line\nsame line\n\n\nsame line", *[t or "" for t in ODD[:5]]]:
        got = line_rules.clean(text)
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        lines = text.split("\n")
        again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"]) == (len(words), sum(map(len, words)), len(covered), again)


def test_furniture_goes_and_prose_stays():
    # Made-up page furniture around made-up prose.
    prose = "The river rose in the night. By morning the lower fields were under water, and nobody could cross."
    assert line_rules.clean(f"Home | News | Shop | Contact\n{prose}\n{prose} Again.\nAccept cookies")["cleaned"] == f"{prose}\n{prose} Again."
    assert line_rules.clean(f"{prose} {made_up_texts(1)[0]}")["kept"]
    assert not line_rules.clean("Home | News | Shop | Contact | Map | Help | Jobs | Press | Blog | Terms | More | End\n" + "ok " * 5)["kept"]


def test_word_pair_model_is_a_distribution_and_counts_exactly(spark):
    texts = made_up_texts(80, 5) + ODD[:5]
    model = language_model.train(documents(spark, texts))
    for context in (-1, 0, model.distinct // 2, model.distinct):
        total = model.probability(np.full(model.distinct + 1, context), np.arange(-1, model.distinct)).sum()
        assert total == pytest.approx(1)
    tokens = [w for t in texts for w in [*(t or "").encode().lower().split(), b"\n"]]
    scored = language_model.score_documents(documents(spark, [*texts[:3], "never seen", None]), model).orderBy("doc_id").collect()
    base = lambda t: sum(np.log10((tokens.count(w) + 0.5) / (len(tokens) + 0.5 * (len(set(tokens)) + 1))) for w in [*(t or "").encode().lower().split(), b"\n"])
    assert [r.base_score for r in scored] == pytest.approx([base(t) for t in [*texts[:3], "never seen", None]])
    assert scored[3].n_known == 1 and scored[4].n_tokens == 1
    assert sum(r.score - r.base_score for r in scored[:3]) > 0
    assert language_model.score_documents(documents(spark, ["a"]), language_model.train(documents(spark, ["a"]).limit(0))).first().n_known == 0


def test_packing_places_every_token_once(spark):
    texts = made_up_texts(150, 6, 900) + ODD
    docs = documents(spark, texts).withColumn("segment", F.lit("an own column"))
    tokens = packing.tokenized(docs, packing.tokenizer_path())
    pieces = packing.pack(tokens).orderBy("doc_id", "start").collect()
    ids = {i: b"" for i in range(len(texts))}
    for p in pieces:
        assert p.start == len(ids[p.doc_id]) // 4 and p.ids_crc32 == zlib.crc32(p.ids) and p.length * 4 == len(p.ids)
        ids[p.doc_id] += bytes(p.ids)
    whole = packing.encoder(open(packing.tokenizer_path()).read()).tokenizer
    for i, text in enumerate(texts):
        assert list(np.frombuffer(ids[i], "<u4")) == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert sum(n != packing.SEQUENCE for n in ends.values()) <= 1 and max(ends.values()) <= packing.SEQUENCE
    assert packing.pack(packing.tokenized(docs.limit(0), packing.tokenizer_path())).count() == 0


def test_quality_classifier_learns_and_takes_odd_texts(spark):
    good = made_up_texts(150, 7)
    bad = [" | ".join(t.split()) if i % 2 else "!! ".join(t.upper().split()) + "!!" for i, t in enumerate(made_up_texts(150, 8)) if " " in t]
    labels = np.array([1] * 100 + [0] * 100)
    model = quality_classifier.fit(quality_classifier.statistics(good[:100] + bad[:100]), labels)
    assert (model.score(good[100:]) >= 0.7).mean() > 0.9 and (model.score(bad[100:]) < 0.7).mean() > 0.9
    assert np.isfinite(model.score([t or "" for t in ODD])).all()
    docs = documents(spark, good + ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_classifier.drop_low_quality(docs, none).count() == len(good) + len(ODD)
    assert quality_classifier.drop_low_quality(docs.limit(0), none).count() == 0


def test_toxicity_network_learns_from_document_labels():
    texts = made_up_texts(500, 9, 80)
    # "zzbad" stands for an insult in these made-up texts.
    labels = np.array([i % 4 == 0 for i in range(500)], int)
    texts = [f"{t} zzbad{'er' * (i % 3)} {t[:20]} zzbad" if y else t for i, (t, y) in enumerate(zip(texts, labels))]
    scorer = toxicity.Scorer(toxicity.fit(texts[:400], labels[:400]))
    assert ((scorer.score(texts[400:]) >= 0.5) == labels[400:]).mean() > 0.95
    assert np.isfinite(scorer.score([t or "" for t in ODD])).all()
    assert [b - a for a, b in toxicity.windows(70)] == [32, 32, 32, 22] and list(toxicity.windows(0)) == [(0, 0)]


def test_pieces_have_the_ids_of_the_whole_text():
    # Made-up words, some with marks, digits, contractions and letters whose lower case or normal form has two parts.
    path = packing.tokenizer_path()
    with open(path) as file:
        pieces = PieceEncoder(file.read())
    texts = ["", "one two, two; 'one' it's x's' 3.5 a--b $$$ end$$$", "İ, İstanbul. क़! ﬁ é, ΣΑΣ. 東京。 x́? ½", "two one!"]
    for _ in range(2):  # then from what is remembered
        found = [np.frombuffer(ids, "<u4").tolist() for ids in pieces.encode(texts)]
        assert found == [pieces.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", 20)
    with open(packing.tokenizer_path()) as file:
        pieces = PieceEncoder(file.read())
    encoded, ids = [], pieces.ids
    monkeypatch.setattr(pieces, "ids", lambda texts: encoded.extend(" ".join(texts).split()) or ids(texts))
    # Made-up words: one that every text has, and others that occur once.
    texts = ["common " + " ".join(f"rare{chr(97 + i)}{chr(97 + k)}" for k in range(12)) for i in range(20)]
    found = [np.frombuffer(pieces.encode([text])[0], "<u4").tolist() for text in texts]
    assert found == [pieces.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoded.count("common") == 1 and len(pieces.known) + len(pieces.older) < 80
    assert pieces.encode([]) == [] and pieces.encode(["", " "]) == [b"", b""]


def test_hashing_words_keeps_no_memory():
    made_up = [b"w%d" % i for i in range(100_000)]
    tracemalloc.start()
    try:
        assert len(near_duplicates.order_min_hash(made_up)) == near_duplicates.SKETCHES
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_what_a_worker_remembers_goes_with_the_stage(monkeypatch):
    store = tables.Remembered()
    for stage, kept in ((7, False), (7, True), (8, False)):
        monkeypatch.setattr(tables.TaskContext, "get", lambda stage=stage: SimpleNamespace(stageId=lambda: stage))
        assert list(tables.small_batches([])) == [] and ("piece" in store) == kept
        store["piece"] = b"ids"
