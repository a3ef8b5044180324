"""Positions over many rows, streams in several files, and single bad values beside good ones."""

import pytest
from pyspark.sql import functions as F

from quire import jobs
from quire.functions.metadata import merge_metadata
from quire.functions.text import clean_encoding
from quire.operators.catalog import table_digest
from quire.operators.ordering import with_global_position
from quire.plans.query_syntax import parse_query


@pytest.mark.parametrize("merge", ["true", "false"])
def test_positions_have_no_gaps(spark, merge):
    was = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("wide"), 50).alias("pad"))
        got = with_global_position(rows, ["k"], running={"total": F.lit(2)})
        found = got.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"), F.max("total")).first()
        assert tuple(found) == (200_000, 200_000, 1, 200_000, 400_000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", was)


@pytest.mark.parametrize("query", ["NEAR(a b, ²)", "NEAR(a b, 99999999999)", "(" * 1200 + "a" + ")" * 1200])
def test_odd_queries_are_malformed(query):
    assert not parse_query(query)["ok"]
    assert parse_query("NEAR(a b, 7)")["nears"][0]["distance"] == 7


def test_repeated_json_keys_and_invalid_bytes(spark):
    rows = spark.createDataFrame([('{"a":1,"a":2}',), ('{"b":3}',)], "m string")
    merged = {r[0] for r in rows.select(merge_metadata("m", F.lit(5), F.lit(None))).collect()}
    assert merged == {'{"a":2,"file_size":5}', '{"b":3,"file_size":5}'}
    # Deliberately invalid UTF-8: a surrogate, a lone continuation byte, and a surrogate beside a genuine U+FFFD.
    raw = spark.sql("select cast(x as string) t from values (X'61EDA08062'), (X'618062'), (X'6162'), (X'62EFBFBDEDA080') as v(x)")
    assert [r["c"] for r in clean_encoding(raw, "t", "c").orderBy("c").collect()] == ["a?b", "a?b", "ab", "b\ufffd?"]


def test_pages_out_of_range_are_rejected(spark, small_dir):
    with pytest.warns(UserWarning, match="page 99 is rejected"):
        assert jobs.paginate_hits(spark, small_dir, page=99).count() == 0


def test_table_digests_notice_every_change_but_order(spark):
    def digest(*rows):
        return table_digest(spark.createDataFrame(rows, "a string, b string").repartition(3)).first()["digest"]

    whole = digest(("x", None), ("y", "z"), ("y", "z"))
    assert digest(("y", "z"), ("x", None), ("y", "z")) == whole
    others = [digest((None, "x"), ("y", "z"), ("y", "z")), digest(("x", None), ("x", None), ("y", "z")), digest(("x", None), ("y", "z")), digest(("x", ""), ("y", "z"), ("y", "z"))]
    assert whole not in others and len(set(others)) == 4
