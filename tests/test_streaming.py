"""Test that streaming matches batch results regardless of arrival order, duplicates or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from regweave.plans import sql
from regweave.sources.store import Store
from regweave.streaming import matrix_ingest, tables
from regweave.streaming.arrivals import read_file_stream
from tests.support import BASE_TIMESTAMP, make_arrow_table, collect_sorted


class StreamFeeder:
    """Feed batches of one table to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder, table, job):
        self.store = Store(spark, folder / "output")
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.start = lambda: job(
            read_file_stream(spark, table, str(self.inbox), 1), self.store
        )

    def deliver(self, table):
        pq.write_table(table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")
        self.start().awaitTermination()


@pytest.fixture
def replay(spark, tmp_path, odd_data, monkeypatch):
    """Replay a shuffled table in three overlapping batches; the second fails after writing."""

    def run(table, job, patch_target, method_name):
        rows = pq.read_table(f"{odd_data}/{table}.parquet")
        rows, batch_size = (
            rows.take(np.random.default_rng(1).permutation(len(rows))),
            len(rows) // 3,
        )
        feeder = StreamFeeder(spark, tmp_path, table, job)
        write = getattr(patch_target, method_name)

        def write_and_fail(*args):
            write(*args)
            raise RuntimeError("lost before the commit")

        feeder.deliver(rows[: batch_size + 20])
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost before"
        ):
            patch.setattr(patch_target, method_name, write_and_fail)
            feeder.deliver(rows[batch_size : 2 * batch_size + 20])
        feeder.deliver(rows[2 * batch_size :])
        return feeder.store

    return run


def test_lines_are_buffered_until_header_arrives(spark, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, "matrix_csv_lines", matrix_ingest.ingest_matrices
    )

    def ingest_and_get_status(lines):
        feeder.deliver(
            make_arrow_table(
                "matrix_csv_lines",
                [("f", *line, BASE_TIMESTAMP) for line in lines.items()],
            )
        )
        return collect_sorted(matrix_ingest.ingestion_status(feeder.store))

    assert ingest_and_get_status({2: "g,1,2", 3: "short,1"}) == [
        ("f", False, 0, 0, 2, 0, 0.0)
    ]
    assert ingest_and_get_status({5: ""}) == [("f", False, 0, 0, 2, 0, 0.0)]
    assert feeder.store.read_appended(matrix_ingest.PENDING_LINES_TABLE).count() == 2
    assert ingest_and_get_status({1: ",a,b", 2: "g,1,2", 4: "h,0,4"}) == [
        ("f", True, 2, 1, 0, 3, 7.0)
    ]
    quarantined_df = feeder.store.read_appended(matrix_ingest.QUARANTINE_TABLE)
    assert collect_sorted(quarantined_df, "line_no", "reason") == [(3, "field_count")]
