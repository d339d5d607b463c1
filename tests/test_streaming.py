import itertools
from datetime import date, datetime

import pytest
from quotacast.sources.store import Store
from quotacast.sources.tables import FACT_SCHEMA, Inputs
from quotacast.streaming.runner import replay_as_stream
from tests.awkward_tables import write_edge_case_tables, write_table

FACT_DDL = ", ".join(f"{name} {data_type}" for name, data_type in FACT_SCHEMA.items())


class FactFeed:
    """A streaming source backed by a Parquet directory that tests append facts to."""

    def __init__(self, spark, source_dir):
        source_dir.mkdir()
        self.spark, self.folder = spark, str(source_dir)
        self.stream = spark.readStream.schema(FACT_DDL).parquet(self.folder)

    def deliver(self, *facts):
        def make_row(amount, load_month, revenue_month=1):
            return (
                1,
                1,
                1,
                amount,
                date(2018, revenue_month, 1),
                datetime(2018, load_month, 1),
            )

        rows = list(itertools.starmap(make_row, facts))
        self.spark.createDataFrame(rows, FACT_DDL).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)


def test_replay_rejects_single_file_source_replaced_between_runs(spark, tmp_path):
    inputs = Inputs(spark, write_edge_case_tables(tmp_path))
    store = Store(spark, tmp_path / "store")
    replay_as_stream(inputs, "revenue_facts", store, batches=3)
    write_table(tmp_path, "revenue_facts", [])
    with pytest.raises(ValueError, match="has been replaced"):
        replay_as_stream(inputs, "revenue_facts", store, batches=3)
