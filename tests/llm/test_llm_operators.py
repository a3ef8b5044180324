"""Each operator against a plain version on small rows made up for the test, odd ones included."""

import base64
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm import byte_bpe, chat, decontaminate, licenses, near_dedup, pii, quality, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, row long, window string"
WORDS = [f"w{i}{'xyz'[i % 3]}" for i in range(400)]


def prose(start, n=60):
    """Made-up text whose words differ by start."""
    return " ".join(WORDS[(start * 7 + i * i) % 400] for i in range(n))


@pytest.fixture(scope="module")
def rows():
    near = prose(3, 200).split()
    near[10] = "changed"
    texts = [None, "", " \n ", "one two", "One  TWO", prose(3, 200), " ".join(near), prose(3, 200), prose(9), "ab" * 30_000,
             "ΟΔΟΣ İstanbul é 😀 日本 <|endoftext|> it's 12.5%\r\n\tend a\x01b", "line\nline\n" + prose(5), "x\n" + prose(5) + "\nline", prose(5)]
    return [(i, t, "en" if i % 2 else None, None, 1, "w") for i, t in enumerate(texts)] + [(13, prose(5), "en", None, 1, "w"), (None, prose(9), None, None, 1, "w")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizers_library(docs, rows, empty):
    known = Tokenizer.from_file(file("word_bpe_49k.json"))
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs, file("word_bpe_49k.json")).collect())
    expected = [(i, len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows]
    assert got == Counter((*e, e[2] > 2048) for e in expected)
    assert token_counts.count_tokens(empty, file("word_bpe_49k.json")).count() == 0


def test_byte_bpe_equals_tiktoken_and_decodes(docs, rows, empty):
    path = file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert Counter(tuple(r["ids"]) for r in got) == Counter(tuple(known.encode_ordinary(t or "")) for _, t, *_ in rows)
    assert all(r["decoded"] == (r["text"] or "") for r in got)
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(t)) for i, t, *_ in rows]
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                label = [min(label[a], label[b]) if v in (label[a], label[b]) else v for v in label]
    least = {c: min((i for (i, _), v in zip(sets, label) if v == c and i is not None), default=None) for c in label}
    got = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect())
    assert got == Counter((i, len(s), least[c]) for (i, s), c in zip(sets, label))
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_estimates_keep_pairs_at_the_threshold(percent):
    share = percent / 100 + (1 - percent / 100) / 256
    equal = np.random.default_rng(1).binomial(near_dedup.MINIMA, share, 1_000_000)
    assert (equal < near_dedup.least_equal(percent)).sum() < 30


def test_pipeline_drops_copies_from_four_fifths(spark):
    # Every changed word changes five of 196 shingles: 4 changes leave a similarity of 0.81, and 5 one of 0.77.
    words = [[f"d{d}w{i}" for i in range(200)] for d in range(40)]
    changed = [["new" if i % 30 == 20 and i < 30 * (4 + d % 2) else w for i, w in enumerate(ws)] for d, ws in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(ws)) for i, ws in enumerate(words + changed)], "doc_id long, text string")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == set(range(40)) | {40 + d for d in range(40) if d % 2}


def test_licenses(spark, docs, empty):
    rows = [(1, "x " * 31 + "CC-BY\nAll rights; reserved. all rights"), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, "rights all reserved")]
    out = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(out[1])[1:6] == (38, 2, 31, 33, "cc-by,reserved")
    assert (out[2]["n_base"], out[2]["first_word"], out[2]["labels"]) == (0, None, "apache") and out[2]["score"] == 1
    assert tuple(out[3])[1:] == (0, 0, None, None, "", "", 0.0) and out[4]["n_base"] == 0
    assert licenses.find_licenses(docs).count() == docs.count() and licenses.find_licenses(empty).count() == 0


def test_personal_data(spark, docs, empty):
    # The addresses and numbers are made up for the test.
    person = "Call Zebedee at ann.b@mail.example now"
    rows = [(1, "é a@b.c_d@e.f 1.2.3.4.5 300.1.1.1 +1 (619) 555-0053, 4111 1111 1111 1111"), (2, person), (3, person + " again"), (4, "plain text"), (5, None)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    out = {r["doc_id"]: r for r in found.select("*", pii.listed(F.col("spans")).alias("listed")).collect()}
    assert out[1]["listed"] == "email:2:7,email:7:13,ip:14:21,phone:34:51,card:53:72"
    assert out[2]["listed"] == "term:5:12,term:13:15,email:16:34" and out[2]["sanitized"] == "Call [TERM] [TERM] [EMAIL] now"
    assert out[4]["listed"] == "" and out[4]["sanitized"] == "plain text" and out[5]["sanitized"] == ""
    assert pii.find_personal_data(docs).count() == docs.count() and pii.find_personal_data(empty).count() == 0


def test_telling_names_are_hidden_in_all_texts(spark):
    # The people and the address are made up for the test.
    texts = ["We saw Özlem at ozlem@mail.example then", "They saw Özlem at ozlem@mail.example now", "Then ÖZLEM left"]
    texts += ["We saw Ann at a.lee@mail.example then", "They saw Ann at a.lee@mail.example now", "Now Ann left Annecy"]
    texts += ["We saw İrem at irem@mail.example then", "They saw İrem at irem@mail.example now", "Now İrem left"]
    texts += [f"We they saw at then now {WORDS[i]}" for i in range(400)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    out = {r["doc_id"]: r["sanitized"] for r in found.where("doc_id < 10").collect()}
    assert out[2] == "Then [TERM] left" and out[5] == "Now [TERM] left Annecy" and out[8] == "Now [TERM] left"
    assert out[0] == "We saw [TERM] at [EMAIL] then" and out[9] == texts[9]


def test_quality_rejects_outliers(spark, docs, empty):
    rows = [(i, prose(i, 80 + i % 50), "en", "a") for i in range(300)]
    rows += [(1000, " | ".join(WORDS[:90]), "en", "a"), (1001, None, None, None), (1002, "same words here " * 40, "en", "a")]
    out = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(out[i]["kept"] for i in range(300)) == 300
    assert not out[1000]["base_failed"] and not out[1000]["kept"]
    assert out[1001]["base_failed"] and out[1002]["base_failed"] and out[1002]["n_repeat_words"] == 120
    assert quality.judge_quality(docs).count() == docs.count() and quality.judge_quality(empty).count() == 0


def test_outliers_of_small_sources_are_judged_by_their_language(spark):
    rows = [(i, prose(i, 80 + i % 50), "en", None) for i in range(300)]
    rows += [(1000, " | ".join(WORDS[:90]), "en", "b"), (1001, prose(7, 90), "en", "b"), (1002, " | ".join(WORDS[:90]), "de", "c"), (1003, prose(8, 90), None, None)]
    out = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(out[i] for i in range(300)) and [out[i] for i in range(1000, 1004)] == [False, True, False, True]


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # Made-up insults stand in for a lexicon.
    rows = [(i, prose(i) + (" you grobnik" if i % 4 == 0 else " you friend"), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.score(prose(777) + " gr0bn1k") > 0.7 > 0.3 > lexicon.score(prose(777) + " friend")
    spared = toxicity.Lexicon({"ciown": 5.0}, ("clown fish",), 5.0, -3.0)
    assert spared.score("a clown fish") < 0.1 < 0.7 < spared.score("a clown")
    none = toxicity.learn_lexicon(empty.withColumn("toxic", F.lit(1)))
    assert all(r[0] < 0.5 for r in docs.select(toxicity.score_toxicity("text", none)).collect())


def test_reparameterised_questions(spark, docs, empty):
    item = "A farmer named Tom sells 12 apples to Mary for 3 dollars and then 12 more to a friend"
    rows = [(1, f"Before. {item}. After that"), (2, item.replace("12", "40").replace("Tom", "Bob").replace("3 dollars", "7 euros")),
            (3, item.replace("12 more", "55 more")), (4, "A farmer sells apples"), (5, None)]
    bench = spark.createDataFrame([(9, item), (8, None), (7, "short one")], "item_id long, text string")
    got = {r["doc_id"]: r["exact"] for r in decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert got[1] is True and got[2] is False and set(got) <= {1, 2, 3}
    assert decontaminate.find_contamination(docs, bench).count() == 0 == decontaminate.find_contamination(empty, bench).count()


def test_questions_that_begin_with_names(spark):
    item = "Anna has 5 apples. Anna gives 2 apples to Tom. How many apples does Anna have left?"
    rows = [(1, item.replace("Anna", "Ben")), (2, item.lower().replace("anna", "Anna").replace("tom", "Tom")), (3, item.replace("Anna gives", "Eve gives"))]
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    got = {r["doc_id"]: r["exact"] for r in decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert got == {1: False, 2: True}


def test_several_variants_of_a_question_in_one_text(spark):
    item = "A farmer named Tom sells 12 apples to Mary for 3 dollars and then 12 more to a friend"
    variants = [item.replace("12", n).replace("Tom", name) for n, name in (("40", "Bob"), ("55", "Jim"))]
    rows = [(1, ". ".join(variants)), (2, ". ".join([*variants, item])), (3, variants[0].replace("apples to", "fresh apples to"))]
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    got = {r["doc_id"]: (r["coverage"], r["exact"]) for r in decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench, coverage=0.3).collect()}
    assert got[1] == (1, False) and got[2] == (1, True) and 0.3 < got[3][0] < 1


def test_chat_turns_without_markers_are_recovered(spark, empty):
    # The dialogues are made up for the test.
    def lines(i, marked):
        turns = [("user", f"Why is {WORDS[i]} so?"), ("assistant", prose(i, 30)), ("user", "And then?"), ("assistant", prose(i + 1, 30))]
        return [(("User: " if r == "user" else "Assistant: ") * (marked or k < 2) + t, r, True) for k, (r, t) in enumerate(turns)]

    known = spark.createDataFrame([(i, lines(i, i % 3 > 0)) for i in range(60)], "id long, lines array<struct<line string, role string, begins boolean>>")
    model = chat.learn_speakers(known)
    raw = spark.createDataFrame([(1, "\n".join(x[0] for x in lines(99, False))), (2, None), (3, " \n")], "transcript_id long, text string")
    out = {r["transcript_id"]: r for r in chat.format_transcripts(raw, model).collect()}
    assert out[1]["roles"] == "user,assistant,user,assistant" and out[1]["chat"].startswith("<|user|>\nWhy is")
    assert out[2]["n_turns"] == out[3]["n_turns"] == 0 and out[2]["chat"] == ""
