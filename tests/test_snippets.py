"""Highlighting and snippets: tags wrap whole occurrences and removing them restores the text."""

from quire import jobs
from quire.operators.ranking import top_k


def pieces(words):
    toks = words.split(" ")
    return toks, [""] + [" "] * (len(toks) - 1) + [""]


def occ(*spans):
    return [{"s": s, "e": e, "leaf": leaf} for s, e, leaf in spans]


def best_start_brute(spans, n, width):
    if n <= width:
        return 0
    cands = {0} | {max(0, min(s - (width - (e - s + 1)) // 2, n - width)) for s, e, _ in spans}
    best, best_score = 0, -1
    for c in sorted(cands):
        inside = [x for x in spans if x[0] >= c and x[1] < c + width]
        d = len({x[2] for x in inside})
        score = d * 1000 + len(inside) - d
        if score > best_score:
            best, best_score = c, score
    return best


def test_a_word_search_reads_the_index_once_and_only_its_term(spark, small_dir, capsys):
    found = jobs.match_term(spark, small_dir, "the")
    capsys.readouterr()
    found.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters") and "term,the" in line]
    assert len(filters) == 1
