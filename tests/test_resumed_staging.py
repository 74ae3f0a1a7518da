"""Tests that a resumed run reuses staged data only if the input files and tables are unchanged."""

from cardwarden import schemas
from cardwarden.staging.refresh import refresh_staging
from cardwarden.warehouse.layout import Warehouse
from tests.support.builders import make_df, make_transaction_line, make_file_rows
from tests.support.compare import collect_multiset


def test_restages_only_when_input_or_staging_table_changes(spark, tmp_path):
    staging_table = Warehouse(spark, str(tmp_path)).staging["transactions"]

    def run_staging(amount):
        valid_rows = make_file_rows(
            "transactions_02012024", make_transaction_line(1, amt=amount)
        )
        duplicate_rows = make_file_rows(
            "transactions_03012024", make_transaction_line(2), make_transaction_line(2)
        )
        inputs = {
            "transactions": make_df(
                spark, schemas.FEED_TRANSACTION_LINES, valid_rows + duplicate_rows
            )
        }
        assert refresh_staging(inputs, Warehouse(spark, str(tmp_path))) == {
            "transactions": 1
        }
        assert collect_multiset(staging_table.read(), "amt") == {(int(amount),): 1}
        return staging_table.version()

    assert [run_staging(amount) for amount in ("10", "10", "11", "10")] == [1, 1, 2, 3]
    staging_table.replace(staging_table.read().filter("false"))
    assert run_staging("10") == 5
