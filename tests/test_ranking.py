"""Rankings without a limit are numbered in several partitions."""

from pyspark.sql import functions as F

from tracklake.operators.events import rank_rows


def test_ranks_run_on_across_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        scores = [(k, None if k % 50 == 0 else k * 37 % 11) for k in range(500)]
        rows = spark.createDataFrame(scores, "id long, score long")
        ranked = rank_rows(rows, [F.desc("score"), F.asc("id")])
        assert len(ranked.inputFiles()) > 1
        found = [row.id for row in sorted(ranked.collect(), key=lambda row: row["rank"])]
        assert sorted(row["rank"] for row in ranked.collect()) == list(range(1, 501))
    finally:
        spark.conf.set(setting, before)
    order = sorted(scores, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert found == [k for k, _ in order]
    assert rank_rows(rows.where("id < 0"), [F.asc("id")]).count() == 0
