"""Text operators on small made-up rows, against plain Python where a result can be restated."""

from __future__ import annotations

import hashlib
import io
import os
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, chat, language, mixing, near_duplicates, neighbours, quality, repeats, secret_scan, warc

PROSE = " ".join(f"word{i}" for i in range(60))
DOCS = "doc_id bigint, text string, source string, n_chars bigint, kept string"


def documents(spark, *texts):
    return spark.createDataFrame([(i, t, "a", None if t is None else len(t), "x") for i, t in enumerate(texts)], DOCS)


def test_quality_keeps_prose_and_rejects_navigation(spark):
    menu = "\n".join("home | shop | news | about | help" for _ in range(20))
    rows = documents(spark, PROSE, menu, None, "", "same words " * 60, PROSE + "\nall rights reserved")
    judged = [r.asDict() for r in quality.judge(rows).orderBy("doc_id").collect()]
    assert [r["kept_"] for r in judged] == [True, False, False, False, False, True]
    assert judged[4]["n_repeat_words"] == 120 and judged[1]["n_dup_lines"] == 19
    cleaned = quality.clean(rows).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == [PROSE, PROSE] and cleaned[1].n_chars == len(PROSE) and cleaned[0].kept == "x"
    assert quality.clean(rows.limit(0)).count() == 0


def kept_lines(spark, *lines):
    """The lines that stay when each is judged in one made-up document of prose."""
    text = "\n".join((PROSE, *lines))
    return quality.judge(documents(spark, text)).first()["cleaned_text"].split("\n")[1:]


def test_quality_keeps_paragraphs_with_quotations_or_a_few_separators(spark):
    quoted = "Il a dit « oui » hier , puis « non » ce matin , et enfin « peut-être » ce soir ."
    nested = "Elle lit ‹ un › et ‹ deux › et ‹ trois › encore"
    article = f"{PROSE} a | b | c | d"
    menus = ["Home » Shop » Shoes » Boots", "Our shop | About us | Contact us | Help", "« Back | 1 | 2 | 3 | Next »"]
    assert kept_lines(spark, quoted, nested, *menus, article) == [quoted, nested, article]
    assert quality.judge(documents(spark, " ".join([quoted] + [f"mot{i}" for i in range(50)]))).first()["lost_share"] == 0


def test_quality_keeps_prose_that_mentions_a_boilerplate_phrase(spark):
    prose = "The court found that the privacy policy of the shop had never been shown to its customers."
    notices = ["© 2024 Example Ltd. All rights reserved.", "Terms of Service, Privacy Policy", "  Accept all cookies  "]
    assert kept_lines(spark, prose, *notices) == [prose]
    article = quality.judge(documents(spark, f"{PROSE} {prose}")).first()
    assert article["lost_share"] == 0 and article["kept_"]


def test_quality_keeps_short_lines_with_ordinary_symbols(spark):
    usual = [
        "Research & Development", "Salt & pepper", "Price: $20", "## Getting started", "* Eggs", "**Note** and *hint*", "Tea $2, cake $4",
        "100% cotton, 20 % off", "R&D & M&A", "#1", "C# & F#", "> Quoted", "What?!", "a < b", "年增长20%，占比35%，达到历史新高。",
    ]
    decoration = ["***", "$$$ Win $$$", "WOW!! BUY!! NOW!!", "And$$$ more.", "<div>", "#love #summer #beach", "####", "%%% x %%%"]
    assert kept_lines(spark, *usual, *decoration) == usual


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return byte_bpe.BytePairEncoder(file.read(), leaf=16, window=2)


@pytest.mark.parametrize(
    "text", ["", "a", " " * 200 + "x", "it's they're'll " * 9, "ab" * 300, "漢字、かな。" * 40, "\n\n \t" * 50 + "end", "12,34.5!? " * 30, "é🙂 " * 70]
)
def test_tree_encoding_equals_encoding_at_once(encoder, text):
    assert encoder.encode(text) == encoder._encoding.encode_ordinary(text)
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_repeated_passages_keep_the_first_document(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = documents(spark, f"a b {passage} c", f"x {passage} y z", None, "", passage[:-1], passage)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(spark, rows).collect()}
    assert got[0][1] == 0 and got[1] == (53, 50, "x y z") and got[5] == (50, 50, "") and got[4][1] == 0
    assert got[2] == got[3] == (0, 0, "")
    assert repeats.remove_repeats(spark, rows.limit(0)).count() == 0


def test_secrets_are_scanned_once_per_rule_version(spark, workdir):
    # The credentials are made up for the test.
    text = "ö password = 'abcdefgh12' and " + "0f" * 16 + " then token: short"
    rows = documents(spark, text, text, None, "nothing")
    spans = [r.spans for r in secret_scan.scan(spark, rows, workdir + "/ledger").orderBy("doc_id").collect()]
    assert [(s.kind, text[s.start : s.end]) for s in spans[0]] == [("assign", "password = 'abcdefgh12"), ("hex", "0f" * 16)]
    assert spans[1] == spans[0] and spans[2] == spans[3] == []
    scans = spark.read.parquet(workdir + "/ledger/scans")
    assert scans.count() == 3
    secret_scan.scan(spark, rows, workdir + "/ledger").count()
    assert spark.read.parquet(workdir + "/ledger/scans").count() == 3
    raised = tuple(secret_scan.Rule(**{**r.__dict__, "version": 2}) if r.kind == "hex" else r for r in secret_scan.RULES)
    assert len(secret_scan.scan(spark, rows, workdir + "/ledger", rules=raised).orderBy("doc_id").first().spans) == 2
    new = spark.read.parquet(workdir + "/ledger/scans").where(F.size("rules") == 1)
    assert new.count() == 3 and new.first().rules == ["hex@2"]
    safe = [r.text for r in secret_scan.redact(spark, rows, workdir + "/ledger").orderBy("doc_id").collect()]
    assert safe[0] == "ö <secret>' and <secret> then token: short" and safe[2] is None and safe[3] == "nothing"


def test_known_contents_stay_where_they_are(spark, workdir):
    rows = documents(spark, PROSE, PROSE + " token=abcdefgh12", None)  # The token is made up for the test.
    secret_scan.scan(spark, rows, workdir + "/ledger").count()
    blob = secret_scan.blob_id(F.col("text")).alias("blob")
    before = {tuple(r) for r in spark.read.parquet(workdir + "/ledger/findings").collect()}
    more = rows.union(documents(spark, "password: longenough9").withColumn("doc_id", F.lit(9).cast("bigint")))
    found = {r.doc_id: len(r.spans) for r in secret_scan.scan(spark, more, workdir + "/ledger").collect()}
    assert found == {0: 0, 1: 1, 2: 0, 9: 1}
    scanned = spark.read.parquet(workdir + "/ledger/scans")
    assert scanned.count() == 4 == scanned.select("blob").distinct().count() and more.select(blob).distinct().count() == 4
    assert before < {tuple(r) for r in spark.read.parquet(workdir + "/ledger/findings").collect()}


def test_mix_targets_and_copies(spark):
    rows = spark.createDataFrame([(i, "w " * 10, s) for i, s in enumerate("aaaabbbbcc")] + [(99, None, None)], "doc_id int, text string, source string")
    plan = mixing.plan_mix(spark, rows)
    targets = {r.source: r.target for r in plan.collect()}
    assert targets == pytest.approx({"a": 62.5, "b": 25.0, "c": 12.5, None: 0.0})
    assert all(r.copies in (1, 2) for r in plan.where("source = 'a'").collect())
    mixed = mixing.mix(spark, rows)
    assert mixed.columns == rows.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_near_duplicates_follow_links_between_different_texts(spark):
    words = [f"w{i}" for i in range(100)]
    one, two = list(words), list(words)
    one[0], two[0], two[99], two[98], two[97] = "X", "X", "Y", "Y", "Y"
    far = words[:50] + [f"z{i}" for i in range(50)]
    rows = documents(spark, *(" ".join(w) for w in (two, one, words, far, words)), None, "", "a b", "A b")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(spark, rows).collect()}
    assert [got[i][1] for i in range(9)] == [0, 0, 0, 3, 0, 5, 6, 7, 7]
    assert [got[i][0] for i in (2, 5, 7)] == [96, 0, 1]
    assert near_duplicates.keep_one(spark, rows).count() == 5


def test_near_duplicates_judge_rows_that_share_an_id_by_their_own_texts(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(100)) for x in "ab")
    rows = spark.createDataFrame([(1, one), (1, two), (1, one), (2, two + " c"), (0, one + " c"), (3, ""), (3, " ")], "doc_id int, text string")
    kept = sorted(tuple(r) for r in near_duplicates.keep_one(spark, rows).collect())
    assert kept == [(0, one + " c"), (1, two), (3, ""), (3, " ")]


def test_near_duplicates_link_through_a_text_without_an_id(spark):
    words = [f"w{i}" for i in range(100)]
    bridge = words[:92] + [f"x{i}" for i in range(8)]
    end = [f"y{i}" for i in range(8)] + bridge[8:]
    texts = [" ".join(w) for w in (words, bridge, end)]
    rows = spark.createDataFrame(list(zip((4, None, 7), texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark, rows).collect()}
    assert got == {4: 4, None: 4, 7: 4}
    apart = near_duplicates.near_duplicates(spark, rows.where("doc_id is not null")).collect()
    assert {r.component_id for r in apart} == {4, 7}


def test_near_duplicates_match_brute_force_around_the_threshold(spark):
    """Families of made-up texts whose members differ in a few words, so that many pairs are close calls."""
    random = Random(3)
    texts = []
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(120)]
        for _ in range(25):
            changed = list(base)
            for _ in range(random.randint(0, 4)):
                changed[random.randrange(120)] = f"x{random.random()}"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    smallest = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and smallest[i] != smallest[j]:
            low, high = sorted((smallest[i], smallest[j]))
            smallest = [low if x == high else x for x in smallest]
    rows = documents(spark, *texts)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark, rows).collect()}
    assert 6 < len(set(smallest)) < len(texts) and [got[i] for i in range(len(texts))] == smallest


def test_one_of_each_group_stays_and_so_do_rows_without_an_id(spark):
    rows = spark.createDataFrame([(2, PROSE), (1, PROSE), (1, PROSE), (None, PROSE), (None, "a"), (3, None)], "doc_id bigint, text string")
    kept = near_duplicates.keep_one(spark, rows).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "a"), (0, PROSE), (1, PROSE), (3, "")]


def test_languages_of_unseen_text(spark):
    samples = [("the cat and the dog were with them " * 9, "en"), ("der hund und die katze waren nicht hier " * 9, "de")]
    model = language.fit(samples)
    rows = documents(spark, "the dog and the cat", "die katze und der hund", None, "12 !", "")
    got = [(r.lang_pred, r.score) for r in language.identify(spark, rows, model).orderBy("doc_id").collect()]
    assert [p for p, _ in got] == ["en", "de", "und", "und", "und"] and got[0][1] > 0.9 and got[2][1] == 0
    assert {r.lang_pred for r in language.identify(spark, rows, language.fit([])).collect()} == {"und"}


def test_language_samples_reach_all_parts_of_a_long_text(spark):
    words = [f"w{i:04}" for i in range(2000)]
    rows = spark.createDataFrame([(1, " ".join(words), "en"), (2, "short text", "en"), (3, "語" * 5000, "ja")], "doc_id bigint, text string, lang string")
    japanese, short, long = sorted((text for text, _ in language.sample_texts(rows)), key=lambda t: ("語" not in t, len(t)))
    places = [words.index(w) for w in long.split()]
    assert short == "short text" and {p // 250 for p in places} == set(range(8)) and 1500 < len(long) <= 2000
    assert 1900 < len(japanese) <= 2000


def test_neighbours_match_brute_force_on_few_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [3.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.search(spark, table, table.where("vec_id in (0, 4)")).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 8), (0, 3, 3), (0, 4, 2)]


def test_archives_round_trip_and_detect_damage(spark, workdir):
    body = "<p>" + "ä" * 100
    rows = spark.createDataFrame([(2, "u", body), (1, None, body), (3, "u v", "x"), (4, "u", "x"), (5, "u", None)], "page_id bigint, url string, html string")
    warc.write_archives(spark, rows, workdir + "/a")
    got = {r.page_id: r for r in warc.read_archives(spark, workdir + "/a", with_payload=True).collect()}
    assert bytes(got[1].payload) == body.encode() and got[1].record_type == "response"
    assert (got[2].record_type, got[2].refers_to, got[2].payload_bytes) == ("revisit", 1, len(body.encode()))
    assert got[3].record_type == got[4].record_type == got[5].record_type == "response"
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<r>", "WARC-Payload-Digest": hashlib.sha256(b"x").hexdigest()}
    good = warc.record_bytes(headers, b"x")
    assert [r.payload for r in warc.read_records(io.BytesIO(good * 3))] == [b"x"] * 3
    for damaged in (good[:-5], warc.record_bytes(headers, b"y")):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))


def test_each_speaker_becomes_the_assistant_once(spark):
    # The chat turns are made up for the test.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello"), (1, 2, "bob", "hello"), (1, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    got = {r.perspective: r for r in chat.rotate_perspectives(rows).collect()}
    assert set(got) == {"ann", "bob", "unknown"}
    (span,) = got["bob"].masks
    assert got["bob"].rendered[span.start : span.end] == "hello<|end|>\n" and "user name=ann\nhi" in got["bob"].rendered
