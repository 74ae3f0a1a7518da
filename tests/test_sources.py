"""Tests for reading real files and a real JDBC source. The corrupt workbooks are synthetic."""

import io
import re
import zipfile
from collections import Counter
from datetime import date
from html import unescape

import pyarrow.parquet as pq
import pytest

from cardwarden import schemas
from cardwarden.operators.frames import apply_schema_by_position
from cardwarden.sources import jobs, landing, workbooks
from cardwarden.sources.database import JdbcSource
from cardwarden.sources.dataset import read_table
from cardwarden.sources.text_lines import read_lines
from cardwarden.staging.feeds import validate_terminals
from tests.support.builders import day, make_df
from tests.support.compare import collect_multiset
from tests.support.workbooks import make_workbook, make_workbook_from_xml


def decode(spark, width, **contents):
    return workbooks.decode_workbooks(
        make_df(spark, schemas.WORKBOOKS, contents.items()), width
    )


def test_reads_all_cell_types_from_first_sheet(spark):
    content = make_workbook_from_xml(
        """<row r="1"><c r="A1" t="s"><v>0</v></c></row>
           <row r="2"><c r="A2" t="s"><v>0</v></c><c r="D2" t="s"><v>1</v></c></row>
           <row r="3"><c r="A3" s="1"/><c r="B3" t="s"><v>2</v></c><c r="AA3"><v>1</v></c></row>
           <row r="7"><c r="A7"><v>1.2E+11</v></c><c r="B7"><v>32.0</v></c>
             <c r="C7" t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>&amp;b</t></r></is></c>
             <c r="D7" t="str"><f>A1</f><v>computed</v></c></row>
           <row><c/><c><v>1.5</v></c></row>""",
        """<si><t xml:space="preserve"> 007 </t></si>
           <si><r><rPr><b/></rPr><t>ул</t></r><r><t>. Ёлки</t></r><rPh><t>hint</t></rPh></si>
           <si><t/></si>""",
    )
    assert collect_multiset(
        workbooks.terminal_rows(decode(spark, 4, book=content))
    ) == Counter(
        [
            ("book", 2, " 007 ", None, None, "ул. Ёлки"),
            ("book", 7, "120000000000", "32", "a\r&b", "computed"),
            ("book", 8, None, "1.5", None, None),
        ]
    )


def test_parses_blacklist_dates_from_serials_or_iso_text(spark):
    cells = {
        "<c><v>45292</v></c>": date(2024, 1, 1),
        "<c><v>45292.99</v></c>": date(2024, 1, 1),
        "<c><v>1E+30</v></c>": None,
        '<c t="str"><v>2024-02-29</v></c>': date(2024, 2, 29),
        '<c t="d"><v>2024-02-29T00:00:00</v></c>': date(2024, 2, 29),
        '<c t="str"><v>2023-02-29</v></c>': None,
        '<c t="str"><v>45292</v></c>': None,
        '<c t="str"><v>29.02.2024</v></c>': None,
    }
    rows_xml = "".join(f"<row>{cell}<c><v>42</v></c></row>" for cell in ["", *cells])
    result_df = workbooks.blacklist_rows(
        decode(spark, 2, book=make_workbook_from_xml(rows_xml))
    )
    assert [row[2:] for row in result_df.orderBy("row_no").collect()] == [
        (entry_date, "42") for entry_date in cells.values()
    ]


def test_unreadable_workbooks_yield_no_rows_and_are_reported(spark):
    valid_workbook = make_workbook(("T1", "POS", "A", "here"))
    row_xml = '<row r="2"><c><v>1</v></c></row>'
    corrupt_workbooks = {
        "cut": valid_workbook[: len(valid_workbook) // 2],
        "empty": b"",
        "half_a_sheet": make_workbook_from_xml(row_xml + "<row>"),
        "lost_string": make_workbook_from_xml(
            row_xml + '<row><c t="s"><v>5</v></c></row>'
        ),
    }
    decoded_df = decode(
        spark, 4, good=valid_workbook, header_only=make_workbook(), **corrupt_workbooks
    )
    assert collect_multiset(workbooks.terminal_rows(decoded_df), "file_name") == {
        ("good",): 1
    }
    assert collect_multiset(
        workbooks.get_unreadable_workbooks(decoded_df), "file_name"
    ) == Counter(zip(corrupt_workbooks))


def parse_cells_with_regex(content):
    """Parse the first sheet into {row number: {column letter: text}} as a naive reference."""

    def extract_text(xml):
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rows = {}
    for letter, row_no, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
    ):
        value = re.sub("<.*?>", "", body)
        cell_text = (
            extract_text(shared_strings[int(value)])
            if 't="s"' in attrs
            else extract_text(body) or value
        )
        if cell_text and row_no != "1":
            rows.setdefault(int(row_no), {})[letter] = cell_text
    return rows


@pytest.mark.parametrize(
    ("job", "prefix", "letters", "columns"),
    [
        (
            jobs.xlsx_scan_terminals,
            "terminals_",
            "ABCD",
            schemas.FEED_TERMINALS.names[1:],
        ),
        (jobs.xlsx_scan_blacklist, "passport_blacklist_", "AB", ["passport_num"]),
    ],
)
def test_archive_decoding_matches_reference_parser(
    spark, sample_dir, job, prefix, letters, columns
):
    data_dir = sample_dir("sf0.01")
    expected = Counter(
        (workbook["file_name"], row_no, *map(cells.get, letters[-len(columns) :]))
        for workbook in pq.read_table(
            f"{data_dir}/archive_workbooks.parquet"
        ).to_pylist()
        if workbook["file_name"].startswith(prefix)
        for row_no, cells in parse_cells_with_regex(workbook["file_bytes"]).items()
        if set(cells) & set(letters)
    )
    assert (
        expected
        and collect_multiset(job(spark, data_dir), "file_name", "row_no", *columns)
        == expected
    )


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_by_file = {
        "long one+%20.txt": ["ё" * (n % 7) for n in range(900)],
        "short.txt": ["a", "", "b"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    assert collect_multiset(read_lines(session, [str(tmp_path)])) == Counter(
        (name, line_no, line)
        for name in lines_by_file
        for line_no, line in enumerate(lines_by_file[name], start=1)
    )


def test_read_landing_returns_pending_feed_files(spark, tmp_path):
    (tmp_path / "terminals_01012024 [a].xlsx").write_bytes(
        make_workbook(("T1", None, "A"))
    )
    (tmp_path / "terminals_02012024.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "passport_blacklist_01012024.xlsx").write_bytes(
        make_workbook((day(1), "P1"))
    )
    (tmp_path / "passport_blacklist_02012024.xlsx").write_bytes(
        make_workbook((day(2), "P2"))
    )
    (tmp_path / "notes.txt").write_text("no feed")
    processed_df = make_df(
        spark, "file_name string", [("passport_blacklist_01012024.xlsx",)]
    )

    feeds = landing.read_landing(spark, str(tmp_path), skip=processed_df)
    assert feeds.transactions.isEmpty()
    assert collect_multiset(feeds.blacklist, "entry_dt", "passport_num") == {
        (day(2), "P2"): 1
    }
    assert collect_multiset(
        validate_terminals(feeds.terminals).verdicts, "file_name", "accepted"
    ) == Counter(
        [("terminals_01012024 [a].xlsx", True), ("terminals_02012024.xlsx", False)]
    )


@pytest.mark.parametrize(
    "read", [landing.read_landing, landing.stream_transaction_files, jobs.feed_scan]
)
def test_missing_landing_directory_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "missing"))


def test_parquet_extract_columns_are_mapped_by_position(spark, tmp_path):
    schema = "pan string, account long, made date, changed date"
    make_df(spark, schema, [("K1", 7, day(1))]).write.parquet(
        str(tmp_path / "src_cards.parquet")
    )
    cards_df = read_table(spark, str(tmp_path), "src_cards")
    assert cards_df.schema == schemas.CARDS and collect_multiset(cards_df) == {
        ("K1", "7", day(1), None): 1
    }


def test_partitioned_jdbc_read_returns_every_row_once(spark, tmp_path):
    """Uses the embedded in-memory Derby database that ships with Spark, which opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:operations;create=true"
    rows = [("K" * length + " ", "A1", day(1), None) for length in range(9)] + [
        (None,) * 4
    ]
    cards_df = (
        make_df(spark, schemas.CARDS, rows)
        .fillna("-")
        .toDF("PAN", "ACCOUNT", "MADE", "CHANGED")
    )
    cards_df.write.option(
        "createTableColumnTypes", "PAN VARCHAR(20), ACCOUNT VARCHAR(20)"
    ).jdbc(url, "info.raw_cards")
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(
        "CREATE VIEW info.cards (pan, account, made, changed) AS"
        " SELECT NULLIF(pan, '-'), NULLIF(account, '-'), made, changed FROM info.raw_cards"
    )
    connection.close()

    extract_df = JdbcSource(
        url, connections=4, key_hash="LENGTH({key}) - 5"
    ).read_table(spark, "cards")
    assert extract_df.rdd.getNumPartitions() == 4
    assert collect_multiset(
        apply_schema_by_position(extract_df, schemas.CARDS)
    ) == Counter(rows)
    with pytest.raises(ValueError, match="key_hash"):
        JdbcSource(url).read_table(spark, "cards")


@pytest.mark.parametrize(
    ("kind", "key_hash"),
    [
        ("postgresql", "hashtext(card_num::text)"),
        ("mysql", "CRC32(card_num)"),
        ("mariadb", "CRC32(card_num)"),
        ("oracle", "ORA_HASH(card_num)"),
    ],
)
def test_partition_predicates_use_dialect_specific_hash(kind, key_hash):
    assert JdbcSource(f"jdbc:{kind}://nowhere/bank", connections=2).shares(
        "card_num"
    ) == [
        f"COALESCE(ABS(MOD({key_hash}, 2)), 0) = 0",
        f"COALESCE(ABS(MOD({key_hash}, 2)), 0) = 1",
    ]


def test_out_of_range_row_number_is_reported_without_blocking_other_workbooks(spark):
    invalid_workbook = make_workbook_from_xml(
        '<row r="99999999999"><c><v>1</v></c></row>'
    )
    decoded_df = decode(spark, 4, absurd=invalid_workbook, sound=make_workbook(("T1",)))
    assert collect_multiset(
        workbooks.get_unreadable_workbooks(decoded_df), "file_name"
    ) == {("absurd",): 1}
    assert collect_multiset(
        workbooks.terminal_rows(decoded_df), "file_name", "terminal_id"
    ) == {("sound", "T1"): 1}
