"""End-to-end tests that process real files from a landing directory."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from cardwarden.sources.dataset import read_source_tables
from cardwarden.sources.landing import read_landing
from cardwarden.streaming.loads import TransactionIngest
from cardwarden.streaming.watchers import create_stream_job
from cardwarden.warehouse.layout import Warehouse
from tests.support.builders import bank, day, make_transaction_line, make_transaction
from tests.support.compare import collect_multiset


def test_stream_job_detects_city_hop_against_stored_transaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    input_dir = str(tmp_path / "arrivals")
    warehouse.import_history(vars(bank(spark, [make_transaction(1, 0)])))
    bank(spark, [make_transaction(2, 60, terminal="B")]).transactions.write.parquet(
        input_dir
    )
    job, stream_df = create_stream_job("city_hop", warehouse, input_dir)
    job.catch_up(stream_df)
    assert collect_multiset(job.result(), "trans_id") == Counter(zip("12"))
