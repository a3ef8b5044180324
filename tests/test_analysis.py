"""Text analysis: Porter stems, case and accent folding, token positions."""

import pytest
from pyspark.sql import functions as F

from quire.functions.analysis import analyze_text, stem_token
from quire.functions.porter import stem_word
from quire.operators.index import tokenize_documents

# Examples from the 1980 paper, plus the two later rules.
PORTER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "digitizer": "digit", "operator": "oper",
    "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
    "formative": "form", "formalize": "formal", "electriciti": "electr", "electrical": "electr",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
    "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalli": "gener", "archaeologi": "archaeolog",
}


@pytest.mark.parametrize("word,stem", sorted(PORTER_EXAMPLES.items()))
def test_porter_examples(word, stem):
    assert stem_word(word) == stem


def test_short_and_long_tokens_are_not_stemmed():
    assert stem_token("is") == "is"
    long = "running" * 10
    assert stem_token(long) == long


def test_analysis_folds_case_and_single_accents():
    # Porter then drops the final 'e' of 'ete' but keeps it after the c-v-c of 'caf'.
    assert analyze_text("Été CAFÉ") == ["et", "cafe"]
    assert analyze_text("Straße") == ["straße"]
    # A combining accent continues its token and is dropped.
    assert analyze_text("cafés") == ["cafe"]
    # Letters with two accents keep them; Cyrillic is untouched by accent removal.
    assert analyze_text("ộ ё й") == ["ộ", "ё", "й"]
    assert analyze_text("state-of-the_art l'homme") == ["state", "of", "the", "art", "l", "homm"]


def test_spark_tokens_equal_python_analysis(spark):
    # Made-up texts with punctuation, accents, emoji and repeats.
    texts = [
        (1, "The Running dogs, running! Caresses & ponies."),
        (2, "Électricité à Paris: déjà vu \U0001F600 x2 3.14"),
        (3, None),
        (4, ""),
        (5, "The Running dogs, running! Caresses & ponies."),
        (6, "ΣΟΦΙΑ İstanbul straße"),
    ]
    df = spark.createDataFrame(texts, "id bigint, content string")
    rows = tokenize_documents(df).select("id", "pos", "token").collect()
    got = {}
    for r in rows:
        got.setdefault(r["id"], []).append((r["pos"], r["token"]))
    for doc_id, text in texts:
        expected = [] if text is None else analyze_text(text)
        assert [t for _, t in sorted(got.get(doc_id, []))] == expected
        assert [p for p, _ in sorted(got.get(doc_id, []))] == list(range(len(expected)))
