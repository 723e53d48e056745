"""Stage results between the steps of a job."""

from __future__ import annotations

from carecohort.session import cut_lineage


def test_later_steps_read_only_their_columns(spark, capsys):
    stage = cut_lineage(spark.range(10).selectExpr("id AS member_id", "id % 3 AS k", "repeat('x', 9) AS note"))
    stage.groupBy("k").count().explain()
    assert "ReadSchema: struct<k:bigint>" in capsys.readouterr().out
    assert sorted(r.member_id for r in stage.collect()) == list(range(10))


def test_an_empty_stage_keeps_its_columns(spark):
    stage = cut_lineage(spark.range(5).selectExpr("id", "array(id) AS ids").where("id > 9"))
    assert stage.dtypes == [("id", "bigint"), ("ids", "array<bigint>")] and stage.count() == 0


def test_code_size_limit_is_restored(spark):
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    cut_lineage(spark.range(1))
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before
