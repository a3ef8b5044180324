"""Search by meaning: what its answers must keep to, on the sample tables and on texts made up for the test."""

import numpy as np

from quire import jobs
from quire.sources.tables import Tables

TEXTS = {1: "The cat purrs and chases a mouse", 2: "A kitten purrs and chases string", 3: "The cat sleeps near the kitten", 4: "Stocks fell as markets closed",
         5: "Markets rose and stocks closed higher", 6: "the CAT purrs, and chases a mouse!", 7: None, 8: "", 9: "Bonds and markets"}


def test_hits_hold_the_words_more_often_than_others(spark, medium_dir):
    t = Tables(spark, medium_dir)
    words = {r["request_id"]: r["user_query"].strip().lower() for r in t.search_requests.collect() if r["user_query"].strip().isalpha()}
    texts = {r["id"]: set((r["content"] or "").lower().replace(".", " ").replace(",", " ").split()) for r in t.doc_text.collect()}
    hits = [(words[r["request_id"]], r["id"]) for r in jobs.semantic_search(spark, medium_dir).collect() if r["request_id"] in words]
    among_hits = np.mean([w in texts.get(i, ()) for w, i in hits])
    among_all = np.mean([w in t for w in (w for w, _ in hits[::20]) for t in texts.values()])
    assert among_hits > 1.5 * among_all
