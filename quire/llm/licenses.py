"""License notices in texts, by an exact set-similarity join with templates.

A text is read as overlapping blocks of words.  A block holds a template when it contains at least a given share of
the template's distinct words, the name of the license among them.  The words of all templates are ordered by how often the texts use them, rarest first.
A block that reaches the share must hold one of a template's first few words in that order (prefix
filter), must have enough such words (length filter), and after the word in which both meet,
enough must be left on either side (positional filter).  So only blocks around rare words are ever built,
and no other pair of block and template is looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import computed

#: Label, words, share, and the words that name the license, without which a block can't hold its notice.
#: Templates with a share of 1 are phrases, whose words must also stand in a row.
TEMPLATES = [
    ("cc-by", "cc by", 1.0, ""),
    ("gpl", "general public license", 1.0, ""),
    ("reserved", "all rights reserved", 1.0, ""),
    ("apache", "licensed under the apache license version 2 0", 0.8, "apache"),
    ("bsd", "released under the bsd license", 0.8, "bsd"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.8, "redistribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", 0.8, "nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial license", 0.8, "noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", 0.8, "sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license", 0.8, "sharealike"),
    ("epl", "made available under the terms of the eclipse public license", 0.8, "eclipse"),
    ("gpl", "this work is licensed under the gnu general public license version 3", 0.8, "gnu general"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.8, "fee"),
    ("lgpl", "licensed under the gnu lesser general public license", 0.8, "lesser"),
    ("mit", "released under the mit license", 0.8, "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.8, "charge"),
    ("mpl", "subject to the terms of the mozilla public license", 0.8, "mozilla"),
    ("unlicense", "this is free and unencumbered software released into the public domain", 0.8, "unencumbered"),
]

#: Words between the starts of two blocks; a block is twice as long, so it holds any template whole.
STEP = 32

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD), "")


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates=None) -> DataFrame:
    """Rows ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``, one per row of ``docs``.

    ``n_base`` counts the places of phrases, and ``first_word`` and ``last_word`` are the smallest and largest
    start among them, in words from 0, or null.  ``labels`` adds the templates found to ``base_labels``; both are sorted
    and joined by commas.  ``score`` is the largest share of a template found in a block.  A null or empty text has
    no words and no labels.  Words are runs of digits, letters a to z in either case, and all characters beyond ASCII.
    """
    templates = templates or TEMPLATES
    if any(len(words.split()) > STEP for _, words, _, _ in templates):
        raise ValueError(f"a template has more than {STEP} words")
    spark = docs.sparkSession
    vocabulary = sorted({w for _, words, _, _ in templates for w in words.split()})
    words = _words(F.col(text))

    known = F.filter(words, lambda w: w.isin(vocabulary))
    counts = dict(docs.select(F.explode(known).alias("w")).groupBy("w").count().collect())  # at most the vocabulary
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}

    rows, prefixes = [], set()
    for i, (label, phrase, share, name) in enumerate(templates):
        tokens = sorted({order[w] for w in phrase.split()})
        need = math.ceil(share * len(tokens) - 1e-9)
        for at, token in enumerate(tokens[: len(tokens) - need + 1]):
            rows.append((i, label, phrase.split(), share == 1.0, name.split(), tokens, need, at, token))
            prefixes.add(token)
    template = spark.createDataFrame(
        rows, "template int, label string, phrase array<string>, exact boolean, name array<string>, t_tokens array<int>, need int, t_at int, token int"
    )
    rare = [w for w in vocabulary if order[w] in prefixes]
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])

    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    read = computed(read, words=_words(F.col("text"))).drop("text")
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), F.floor(i / STEP).cast("int"))))
    starts = F.array_distinct(F.flatten(F.transform(F.array_distinct(places), lambda b: F.array(b, F.greatest(b - 1, F.lit(0))))))
    read = computed(read, starts=starts)
    blocks = F.transform("starts", lambda b: F.struct(b.alias("b"), F.slice("words", b * STEP + 1, 2 * STEP).alias("w")))
    read = read.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), blocks.alias("blocks"))
    block = read.select("row", "doc_id", "n_words", F.explode_outer("blocks").alias("block"))
    tokens = F.array_sort(F.transform(F.filter(F.array_distinct("block.w"), lambda w: w.isin(vocabulary)), lambda w: ranks[w]))
    met = computed(block, tokens=tokens).select("*", F.posexplode_outer("tokens").alias("at", "token"))

    left = F.least(F.size("t_tokens") - F.col("t_at"), F.size("tokens") - F.col("at"))
    found = met.join(F.broadcast(template), "token", "left").withColumn(
        "shared", F.when((F.size("tokens") >= F.col("need")) & (left >= F.col("need")), F.size(F.array_intersect("tokens", "t_tokens")))
    )
    starts = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda i: F.slice("block.w", i + 1, F.size("phrase")) == F.col("phrase"))
    starts = F.transform(starts, lambda i: (F.col("block.b") * STEP + i).cast("long"))
    found = found.withColumn("hit", (F.col("shared") >= F.col("need")) & (F.size(F.array_except("name", "block.w")) == 0)).withColumn("starts", F.when(F.col("hit") & F.col("exact"), starts))
    base = F.when(F.size("starts") > 0, F.col("label"))
    other = F.when(F.col("hit") & ~F.col("exact"), F.col("label"))
    share = F.when(F.col("hit") & ~F.col("exact"), F.col("shared") / F.size("t_tokens")).when(F.size("starts") > 0, 1.0)
    result = found.groupBy("row", "doc_id", "n_words").agg(
        F.coalesce(F.sum(F.when(F.size("starts") > 0, F.size("starts"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.array_min("starts")).alias("first_word"),
        F.max(F.array_max("starts")).alias("last_word"),
        F.collect_set(base).alias("base"),
        F.collect_set(other).alias("other"),
        F.coalesce(F.max(share), F.lit(0.0)).alias("score"),
    )
    return result.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "other")), ",").alias("labels"),
        "score",
    )
