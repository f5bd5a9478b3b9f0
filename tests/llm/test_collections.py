"""Operators that relate rows to each other, on small rows that the tests make up."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import archives, near_duplicates, passages
from ledgerloom.llm.components import components
from ledgerloom.llm.preferences import format_preferences
from ledgerloom.llm.tables import parted_by_ids, stored
from ledgerloom.session import new_workspace
from test_texts import ODD, documents


def words(rng, n):
    return ["".join(rng.choices("abcdefghijkl", k=rng.randint(3, 8))) for _ in range(n)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_matches_the_full_table():
    rng = random.Random(3)
    for _ in range(3000):
        a = [rng.choice("abcd").encode() for _ in range(rng.randint(0, 12))]
        b = [w for w in a if rng.random() > 0.2]
        for _ in range(rng.randint(0, 4)):
            b.insert(rng.randint(0, len(b)), rng.choice("abcd").encode())
        for most in (0, 1, 2, 4, 7):
            assert near_duplicates.within(a, b, most) == (distance(a, b) <= most)


def test_word_parities_never_rule_out_near_copies():
    rng = random.Random(12)
    for _ in range(400):
        a = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        b = [w for w in a if rng.random() > 0.1]
        for _ in range(rng.randint(0, 5)):
            b.insert(rng.randint(0, len(b)), rng.choice("abcdefghij"))
        (la, pa), (lb, pb) = (near_duplicates.word_parities(" ".join(t)) for t in (a, b))
        assert (la, lb) == (len(a), len(b))
        assert int(np.bitwise_count((pa ^ pb).view(np.uint64)).sum()) <= 2 * distance(a, b) - abs(la - lb)


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(4)
    base = [words(rng, 200) for _ in range(6)]
    texts = [" ".join(w) for w in base]
    for copy in range(12):  # near copies of the first text, each with its own changes
        changed = list(base[0])
        for _ in range(4):
            changed[rng.randrange(200)] = f"new{copy}"
        texts.append(" ".join(changed))
    texts += [texts[1].upper(), texts[2] + "!"] + ODD
    docs = documents(spark, texts).unionByName(documents(spark, [texts[3]], first=3))  # a repeated row
    docs = docs.unionByName(documents(spark, [texts[0]]).withColumn("doc_id", F.lit(None).cast("long")))
    found = dict(near_duplicates.near_copies(docs).collect())
    assert [found[i] for i in range(6)] == list(range(6))
    assert {found[i] for i in range(6, 18)} == {0} and found[18] == 1 and found[19] == 2
    assert all(found[i] == i for i in range(20, 20 + len(ODD)))
    kept = near_duplicates.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [*range(6), *range(20, 20 + len(ODD))]
    assert near_duplicates.near_copies(docs.limit(0)).count() == 0


def test_copies_that_differ_from_each_other_meet_through_their_source(spark):
    rng = random.Random(6)
    base = words(rng, 200)
    texts = []
    for copy in range(300):  # each with 12 % of the words changed, in places of its own
        changed = list(base)
        for at in rng.sample(range(200), 24):
            changed[at] = f"new{copy}x{at}"
        texts.append(" ".join(changed))
    assert not near_duplicates.similar(texts[0], texts[1])
    texts.insert(150, " ".join(base))
    found = dict(near_duplicates.near_copies(documents(spark, texts)).collect())
    sketches = [set(near_duplicates.order_min_hash(near_duplicates.folded_words(t)).tolist()) for t in texts]
    reached = {i for i, s in enumerate(sketches) if s & sketches[150]}
    assert len(reached) > 200 and len({found[i] for i in reached}) == 1


def test_every_pair_that_shares_a_sketch_is_compared(spark):
    rng = random.Random(7)
    common = words(rng, 60)
    texts = [" ".join(common + words(rng, 60)) for _ in range(40)]
    for i in range(0, 40, 2):  # a near copy of each second text; all share half of their words
        changed = texts[i].split()
        for at in rng.sample(range(120), 14):
            changed[at] = f"new{i}x{at}"
        texts.append(" ".join(changed))
    sketches = [set(near_duplicates.order_min_hash(near_duplicates.folded_words(t)).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for j in range(40, 60):
        i = 2 * (j - 40)
        if sketches[i] & sketches[j]:
            expected[j] = i
    found = dict(near_duplicates.near_copies(documents(spark, texts)).collect())
    assert [found[i] for i in range(60)] == expected


def test_a_pair_with_many_common_sketches_is_given_once(spark):
    keys = list(range(48))
    rows = [(key, i, i, keys, 10, [0] * near_duplicates.PARITIES) for i in range(12) for key in keys]
    # These two also share a key whose first document is one of them, so they have been compared.
    rows += [(key, i, i, [-1, *keys], 10, [0] * near_duplicates.PARITIES) for i in (12, 13) for key in keys]
    members = spark.createDataFrame(rows, "key long, id long, class long, keys array<long>, words long, parities array<long>")
    found = sorted(map(tuple, near_duplicates.pairs_apart(members).collect()))
    assert found == [(i, j) for i in range(14) for j in range(i) if (i, j) != (13, 12)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_only_texts_with_listed_ids_are_moved(spark):
    docs = documents(spark, ["a"] * 3000).union(documents(spark, ["no id"]).selectExpr("cast(null as bigint) doc_id", "* except (doc_id)"))
    ids = spark.range(0, 3000, 30).union(spark.range(5000, 5100)).union(spark.sql("select cast(null as bigint)")).toDF("doc_id")
    some, others = parted_by_ids(docs, ids)
    found, rest = ([r.doc_id for r in part.collect()] for part in (some, others))
    assert sorted(found) == list(range(0, 3000, 30)) and len(rest) == 2901 and None in rest
    assert some.columns == others.columns == docs.columns


def test_documents_without_cuts_or_copies_are_not_shuffled(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 400)) for _ in range(300)]
    docs = stored(documents(spark, [*texts, f"{texts[0]} {texts[1]}"]), "documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for step in (passages.cut_repeats, near_duplicates.drop_near_copies):
            plan = step(docs)._jdf.queryExecution().sparkPlan()
            others = plan.children().apply(0).toString()
            assert plan.nodeName() == "Union" and "BroadcastHashJoin" in others and "SortMergeJoin" not in others
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(5)
    passage = " ".join(words(rng, 70))
    changed = passage.split()
    changed[35] = "other"
    own = [" ".join(words(rng, 150)) for _ in range(5)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage}", f"{' '.join(changed)} {own[3]}", own[4], *ODD]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {1, 2} and {r.first_id for r in found.values()} == {0}
    assert texts[1][found[1].start : found[1].end] == passage
    cut = {r.doc_id: r for r in passages.cut_repeats(docs).collect()}
    assert cut[0].text == texts[0] and cut[1].text.strip() == own[2] and cut[2].text.strip() == own[3]
    assert len(cut) == len(texts) and cut[1].n_chars == len(cut[1].text)
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_made_of_common_phrases_are_found(spark):
    rng = random.Random(8)
    phrases = [" ".join(words(rng, 30)) for _ in range(4)]
    own = [" ".join(words(rng, 100)) for _ in range(8)]
    texts = [f"{own[i]} {phrases[i]}" for i in range(4)]  # earlier documents with a phrase each
    texts += [f"{phrases[0]} {phrases[1]} {own[4]}", f"{own[5]} {phrases[0]} {phrases[1]}"]
    texts += [f"{own[6]} {' '.join(phrases)}", f"{' '.join(phrases)} {own[7]}"]
    found = {(r.doc_id, r.first_id): r.n_words for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(5, 4): 60, (6, 4): 60, (7, 4): 60, (7, 6): 120}


def test_phrases_far_apart_are_no_passage(spark):
    # Made-up words: two phrases of 30 words, 5,000 words apart in one text and side by side in the other.
    rng = random.Random(8)
    made_up = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    one, two = made_up(30), made_up(30)
    texts = [" ".join(one + made_up(5000) + two), " ".join(made_up(20) + one + two + made_up(20))]
    own, other = (passages.shingled(t) for t in texts[::-1])
    anchors = np.flatnonzero(np.isin(own, other)).tolist()
    assert len(anchors) > 50 and not passages.passages_of(texts[1], texts[0], anchors)
    assert passages.repeated_passages(documents(spark, texts)).count() == 0


def test_texts_that_share_an_id_do_no_harm(spark):
    rng = random.Random(10)
    shared = " ".join(words(rng, 70))
    docs = documents(spark, [shared, f"{shared} end"]).union(documents(spark, ["short", " ".join(words(rng, 90)), None]))
    assert {(r.doc_id, r.first_id) for r in passages.repeated_passages(docs).collect()} == {(1, 0)}


def test_smallest_shingles_match_a_plain_search():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 60, 900).astype(np.uint64)  # many ties
    values[500:700] = 7
    start, end = np.array([0, 300, 500]), np.array([300, 400, 900])
    found = passages.smallest(values, start, end)
    for a, b in zip(start, end):
        for x in range(a, b - passages.LEAST + 1):
            window = values[x : x + passages.LEAST]
            assert x <= found[x] < x + passages.LEAST and values[found[x]] == window.min()


def test_nine_of_ten_near_copies_of_passages_are_found(spark):
    # Made-up prose: a passage of 60 words with a changed one, within unrelated words of each text.
    rng = random.Random(9)
    made_up = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for _ in range(150):
        passage = made_up(60)
        copy = list(passage)
        copy[rng.randrange(60)] = "changed"
        texts += [" ".join(made_up(40) + passage + made_up(40)), " ".join(made_up(25) + copy + made_up(60))]
    similar = {
        n + 1 for n in range(0, 300, 2)
        for a, b in [map(set, (passages.shingled(texts[n])[40:96].tolist(), passages.shingled(texts[n + 1])[25:81].tolist()))]
        if len(a & b) >= passages.SIMILARITY * len(a | b)
    }
    found = {(r.doc_id, r.first_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert all(first == doc - 1 for doc, first in found)
    assert len(similar) == 150 and len(similar & {doc for doc, _ in found}) >= 0.9 * len(similar)


def test_archives_round_trip(spark):
    # Made-up pages.
    html = [None, "", "short", "short", "x" * 100, "é🙂" * 60, "x" * 100, "a\r\n\r\nb" * 50, "x" * 100]
    pages = spark.createDataFrame([(i, f"http://example.org/ä {i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = os.path.join(new_workspace(spark, "test"), "warc")
    index = archives.write_archives(pages.repartition(2), folder)
    got = {r.page_id: r for r in archives.read_records(index, folder).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert got[i].payload_bytes == len(data) and got[i].payload_digest == hashlib.sha256(data).hexdigest()
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 4) if i in (6, 8) else ("response", None))
        assert got[i].payload is None if i in (6, 8) else bytes(got[i].payload) == data
    assert archives.read_records(index.where("page_id = 5"), folder).count() == 1
    assert archives.write_archives(pages.limit(0), folder).count() == 0


def test_a_damaged_payload_is_an_error():
    # A made-up page, damaged on purpose: the digest is that of another text.
    digest = hashlib.sha256(b"page").hexdigest()
    assert archives.parse_record(archives.record_bytes(1, "u", b"page", digest, None)[1])["payload"] == b"page"
    with pytest.raises(ValueError, match="damaged"):
        archives.parse_record(archives.record_bytes(1, "u", b"pagf", digest, None)[1])


def test_preferences_share_a_prompt(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn long, role string, text string"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"), (1, 3, "assistant", "good bye"), (2, 0, "user", None), (None, 0, None, "x")]
    worse = [(*t[:3], "no") if t[3] == "good bye" else t for t in turns]
    found = {r.conv_id: r for r in format_preferences(spark.createDataFrame([*turns, turns[0]], schema), spark.createDataFrame(worse, schema)).collect()}
    assert found[1].prompt == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in (("user", "hi"), ("assistant", "hello"), ("user", "bye")))
    assert [s.text for s in found[1].chosen if s.train] == ["good bye<|im_end|>"]
    assert [s.text for s in found[1].rejected if s.train] == ["no<|im_end|>"]
    assert found[2].chosen == [] and len(found) == 3
    assert format_preferences(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0
