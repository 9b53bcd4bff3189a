"""Labels that leave the stream once they are due."""

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwise.operators.events import event_fields, validate_transaction_messages
from cardwise.plans import streams
from cardwise.plans.inputs import tables, transactions
from cardwise.session import scratch_path
from cardwise.streaming.labels import LabelRelease


def expected(spark, data_dir, delay):
    """Due labels from the whole topic at once."""
    messages, txn = tables(spark, data_dir, "txn_messages", "card_txn")
    first = event_fields(validate_transaction_messages(messages)).groupBy("transaction_id").agg(F.min("timestamp").alias("at"))
    due = first.join(txn, F.col("transaction_id") == F.col("TransactionID")).toPandas()
    due["due_at"] = due["at"] + delay
    end = messages.agg(F.max("timestamp")).first()[0]
    return {(r.transaction_id, f"label-{r.transaction_id}", bool(r.isFraud), r.due_at.to_pydatetime()) for r in due.itertuples() if r.due_at <= end}


@pytest.fixture(scope="module")
def topic_in_parts(spark, sf_small):
    """The topic in order of time as four files."""
    path = scratch_path(spark, "topic")
    in_time = Window.orderBy("timestamp", "offset")
    messages = tables(spark, sf_small, "txn_messages")[0].withColumn("part", F.ntile(4).over(in_time))
    for part in range(1, 5):
        messages.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)
    return path


def test_job_releases_what_is_due(spark, sf_small):
    for delay in (30, 20 * 86_400):
        rows = streams.delayed_label_release(spark, sf_small, delay_seconds=delay).collect()
        assert len(rows) == len({r.transaction_id for r in rows})
        assert set(map(tuple, rows)) == expected(spark, sf_small, pd.Timedelta(seconds=delay))


def test_state_is_kept_without_python(spark, sf_small, monkeypatch):
    """A Python call per transaction would make long topics slow."""
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", None)
    assert streams.delayed_label_release(spark, sf_small).count() > 0


def test_waiting_labels_survive_a_restart(spark, sf_small, topic_in_parts):
    delay = 2 * 86_400
    root, txn = scratch_path(spark, "restart"), transactions(spark, sf_small)

    class Failing(LabelRelease):
        def process_batch(self, seen, batch_id):
            super().process_batch(seen, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after the batch was written, before it was committed")

    with pytest.raises(StreamingQueryException):
        Failing(root, txn, delay).run(spark, topic_in_parts, max_files_per_trigger=1)
    release = LabelRelease(root, txn, delay)
    assert release.waiting.read(spark).where("batch_id = 1").count() > 0
    rows = release.run(spark, topic_in_parts, max_files_per_trigger=1).collect()
    assert len(rows) == len({r.transaction_id for r in rows})
    assert set(map(tuple, rows)) == expected(spark, sf_small, pd.Timedelta(seconds=delay))
