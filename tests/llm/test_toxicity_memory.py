"""Learning a lexicon holds the terms of few texts at a time."""

import pyarrow as pa

from quire.llm.toxicity import TEXTS_AT_ONCE, _candidates


def test_terms_of_a_large_batch_come_in_parts():
    # Made-up texts of a word each.
    batch = pa.RecordBatch.from_pydict({"text": ["wording"] * 1000, "toxic": pa.array([1] * 1000, pa.int32())})
    parts = list(_candidates(iter([batch])))
    assert len(parts) == 1000 // TEXTS_AT_ONCE
    assert sum(p["term"].to_pylist().count("wording ") for p in parts) == 1000
