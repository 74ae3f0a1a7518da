"""Test compression of stored tables, exports and materialized intermediate results."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from cardwarden.schemas import TEXT, build_schema
from cardwarden.storage.export import export_table
from cardwarden.storage.scratch import materialize
from cardwarden.storage.table import Table
from tests.support.compare import collect_multiset


def get_stored_bytes(df) -> int:
    return sum(
        Path(unquote(urlparse(file_uri).path)).stat().st_size
        for file_uri in df.inputFiles()
    )


def test_card_numbers_use_25_percent_less_space_than_snappy(spark, tmp_path):
    # The card numbers are synthetic.
    cards_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "string(abs(xxhash64(id))) AS card"
    )
    cards_df.write.parquet(str(tmp_path / "snappy"), compression="snappy")
    snappy_bytes = get_stored_bytes(spark.read.parquet(str(tmp_path / "snappy")))
    table = Table(spark, str(tmp_path / "table"), build_schema(card=TEXT))
    table.append(cards_df)
    export_table(table, str(tmp_path / "published"), "cards")
    exported_df = spark.read.parquet(str(tmp_path / "published/cards"))
    for stored_df in (table.read(), exported_df, materialize(cards_df, "cards")):
        assert get_stored_bytes(stored_df) < 0.75 * snappy_bytes
    assert collect_multiset(exported_df) == collect_multiset(cards_df)
