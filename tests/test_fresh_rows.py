"""Training rows follow the input files within one session."""

from pyspark.sql import functions as F

from quintal.plans import jobs
from quintal.sources import tables


def test_replaced_filings_are_seen(spark, sf001, tmp_path):
    rows = tables.read_transfers(spark, sf001)
    path = tables.table_path(str(tmp_path), "transfers")

    def counts():
        return sum(r["rows"] for r in jobs.regression_metrics(spark, str(tmp_path)).collect())

    rows.write.parquet(path)
    before = counts()
    rows.where(F.col("source_row") % 2 == 0).write.mode("overwrite").parquet(path)
    assert 0 < counts() < before
