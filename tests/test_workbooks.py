"""Tests for workbook parsing, validation and type inference. Rows and corrupt files are synthetic."""

from datetime import date
from random import Random

import pytest

from tests.builders import create_df, product, sale, make_upload, write_tables
from tests.comparison import assert_same_rows
from tests.workbook_files import (
    FIRST_CUSTOM_STYLE,
    RawCell,
    build_zip,
    build_workbook,
    build_workbook_from_records,
)
from tillroll import schemas
from tillroll.plans import bronze
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import workbooks, xlsx

COLUMNS = list(schemas.TRANSACTION)

CORRUPT_FILES = [
    b"",
    b"product_id,price\n1,2\n",
    build_workbook_from_records([sale()])[:-40],
    build_zip({"notes.txt": "no workbook"}),
    build_workbook([["a"], [RawCell('t="s"', "<v>99</v>")]]),
    build_workbook([["sound"]] * (xlsx.ROWS_PER_CHUNK + 1) + [[RawCell("", "<v>1")]]),
]


def read_cell(cell: object, **options) -> tuple[str, str] | None:
    return dict(
        dict(xlsx.FirstSheetReader(build_workbook([[cell]], **options))).get(1, ())
    ).get(1)


def read_uploaded_sheets(spark, *uploads):
    return workbooks.read_sheets(create_df(spark, uploads, schemas.UPLOAD))


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (" a <b> ", ("text", " a <b> ")),
        ("line_x000D_break _x005F_x0041_", ("text", "line\rbreak _x0041_")),
        (
            RawCell('t="inlineStr"', "<is><r><t>Desk </t></r><r><t>1</t></r></is>"),
            ("text", "Desk 1"),
        ),
        (
            RawCell('t="inlineStr"', "<is><t>東京</t><rPh><t>とう</t></rPh></is>"),
            ("text", "東京"),
        ),
        (RawCell('t="str"', "<f>A2</f><v>result</v>"), ("text", "result")),
        (RawCell("", "<f>1/20</f><v>5E-2</v>"), ("number", "5E-2")),
        (RawCell('s="1"', "<v>45306.99</v>"), ("date", "2024-01-15")),
        (RawCell('s="1"', "<v>59</v>"), ("date", "1900-02-28")),
        (RawCell('s="1"', "<v>1E+20</v>"), ("number", "1E+20")),
        (RawCell('t="d"', "<v>2024-01-15T10:30:00</v>"), ("date", "2024-01-15")),
        (False, ("boolean", "FALSE")),
        (RawCell('t="e"', "<v>#N/A</v>"), None),
        (RawCell("", "<f>A2</f>"), None),
        (RawCell('s="1"', ""), None),
        ("", None),
    ],
)
def test_cell_values(cell, expected):
    assert read_cell(cell) == expected


@pytest.mark.parametrize(
    ("code", "kind"),
    [
        (r"yyyy\-mm\-dd", "date"),
        ("[$-409]D MMM YY h:mm", "date"),
        ("mmmm", "date"),
        ('0 "days"', "number"),
        ("#,##0.00;[Red]-0.00", "number"),
        ("[h]:mm", "number"),
    ],
)
def test_only_date_formatted_numbers_are_read_as_dates(code, kind):
    assert (
        read_cell(RawCell(f's="{FIRST_CUSTOM_STYLE}"', "<v>45306</v>"), formats=[code])[
            0
        ]
        == kind
    )


def test_supports_1904_date_system():
    assert read_cell(RawCell('s="1"', "<v>43844</v>"), from_1904=True) == (
        "date",
        "2024-01-15",
    )


def test_cells_without_addresses_get_sequential_positions():
    rows = [["a", "b"], [1, 2]]
    without_addresses = build_workbook(rows, with_addresses=False)
    assert list(xlsx.FirstSheetReader(without_addresses)) == list(
        xlsx.FirstSheetReader(build_workbook(rows))
    )


def test_cell_scan_preserves_positions_and_skips_corrupt_files(spark, tmp_path):
    sparse_workbook = build_workbook(
        [["a", None, "c"], [], [None] * 27 + [date(2024, 2, 29)]]
    )
    uploads = [
        make_upload(file_id, file)
        for file_id, file in enumerate([sparse_workbook, *CORRUPT_FILES])
    ]
    cells_df = bronze.workbook_cell_scan(
        spark, write_tables(tmp_path, bronze_workbooks=uploads)
    )
    expected = [
        (0, 1, 1, "text", "a"),
        (0, 1, 3, "text", "c"),
        (0, 3, 28, "date", "2024-02-29"),
    ]
    assert_same_rows(cells_df, expected)


def test_header_check(spark, tmp_path):
    files = [
        build_workbook([[" Price ", "PRODUCT-ID", None, "(Category)", "Product Name"]]),
        build_workbook([["price", "Zone", "PRICE", "product_id", "area", "zone"]]),
        build_workbook([[], ["product_id", "product_name", "category", "price"]]),
        *CORRUPT_FILES,
    ]
    uploads = [
        make_upload(file_id, file, schemas.PRODUCTS)
        for file_id, file in enumerate(files)
    ]
    header_with_duplicates = "price,zone,price,product_id,area,zone"
    expected = [
        (0, "accepted", "price,product_id,category,product_name", "", ""),
        (
            1,
            "mismatched",
            header_with_duplicates,
            "category,product_name",
            "area,price,zone",
        ),
        (2, "mismatched", "", "category,price,product_id,product_name", ""),
        *(
            (file_id, "unreadable", None, None, None)
            for file_id in range(3, len(files))
        ),
    ]
    data_dir = write_tables(tmp_path, bronze_workbooks=uploads)
    assert_same_rows(bronze.workbook_header_check(spark, data_dir), expected)


def test_single_value_widens_inferred_column_type(spark, tmp_path):
    columns = {
        "whole": ([1, "-2"], "bigint"),
        "pointed": ([1, "2.0"], "double"),
        "huge": ([1, 2**63], "double"),
        "padded": ([1, " 2"], "string"),
        "dated": ([1, date(2024, 1, 1)], "string"),
        "phone": ([5550100, None], "string"),
        "empty": ([None, ""], "string"),
    }
    rows = zip(*([name, *values] for name, (values, _) in columns.items()), strict=True)
    content = build_workbook([*rows, [None] * len(columns) + ["under no header"]])
    expected = [
        (1, position, name, sum(map(bool, values)), dtype)
        for position, (name, (values, dtype)) in enumerate(columns.items(), start=1)
    ]
    data_dir = write_tables(tmp_path, bronze_workbooks=[make_upload(1, content)])
    assert_same_rows(bronze.workbook_type_inference(spark, data_dir), expected)


def test_type_drift_counts_files_and_ignores_empty_columns(spark, tmp_path):
    rows = [(1, 1), (2.5, 2), (None, "two"), (3, None)]
    uploads = [
        make_upload(n, build_workbook([["Price", "Units"], row]))
        for n, row in enumerate(rows)
    ]
    uploads += [
        make_upload(8, build_workbook([["Price"]]), schemas.FEED_B),
        make_upload(9, b""),
    ]
    expected = [
        ("feed_a", "price", 2, 1, 0, 1, "double"),
        ("feed_a", "units", 2, 0, 1, 1, "string"),
        ("feed_b", "price", 0, 0, 0, 1, "string"),
    ]
    data_dir = write_tables(tmp_path, bronze_workbooks=uploads)
    assert_same_rows(bronze.workbook_type_drift(spark, data_dir), expected)


def test_rows_round_trip_through_workbooks_in_any_column_order(spark, tmp_path):
    rng, uploads, expected = Random(8), [], []
    for file_id, row_count in enumerate([0, 1, 30, 2 * xlsx.ROWS_PER_CHUNK + 7]):
        records = [
            sale(2**62 + number, price=rng.random(), remarks=' "é" &\n<b> ')
            | dict.fromkeys(rng.sample(COLUMNS, 3))
            for number in range(row_count)
        ]
        columns = rng.sample(COLUMNS, len(COLUMNS))
        uploads.append(
            make_upload(
                file_id, build_workbook_from_records(records, columns), schemas.FEED_B
            )
        )
        expected += [
            (file_id, n + 2, "feed_b", *row.values()) for n, row in enumerate(records)
        ]
    data_dir = write_tables(tmp_path, bronze_workbooks=uploads)
    assert_same_rows(bronze.bronze_workbook_ingest(spark, data_dir), expected)


def test_ingest_casts_cells_and_reports_rejected_files_and_failed_casts(
    spark, tmp_path
):
    dirty_record = sale(
        phone=5550100, transaction_date=date(2024, 1, 15), discount="10%", quantity=1.5
    )
    margin_note = [None] * len(COLUMNS) + ["checked"]
    content = build_workbook([COLUMNS, margin_note, list(dirty_record.values())])
    uploads = [
        make_upload(1, content),
        make_upload(2, content),
        make_upload(3, build_workbook_from_records([dirty_record], COLUMNS[1:])),
        make_upload(4, b""),
        make_upload(
            5, build_workbook_from_records([product(price="tbd")]), schemas.PRODUCTS
        ),
    ]
    data_dir = write_tables(tmp_path, bronze_workbooks=uploads)
    output_dir = str(tmp_path / "out")

    bronze_df = bronze.bronze_workbook_ingest(spark, data_dir, output_dir)
    expected_values = sale(discount=None, quantity=None).values()
    assert bronze_df.dtypes == list(
        {**bronze.LINEAGE_SCHEMA, **schemas.TRANSACTION}.items()
    )
    assert_same_rows(
        bronze_df, [(file_id, 3, "feed_a", *expected_values) for file_id in (1, 2)]
    )

    rejected_df = Warehouse(spark, output_dir).table(bronze.REJECTED_TABLE)
    reasons_df = rejected_df.select("file_id", "reason", "missing_columns")
    assert_same_rows(
        reasons_df, [(3, "mismatched", "transaction_id"), (4, "unreadable", None)]
    )

    invalid_cells = [(3, "discount", "double", "10%"), (3, "quantity", "bigint", "1.5")]
    failed_casts = [(file_id, *cell) for file_id in (1, 2) for cell in invalid_cells]
    failed_casts.append((5, 2, "price", "double", "tbd"))
    assert_same_rows(bronze.workbook_lost_values(spark, data_dir), failed_casts)


def test_inferred_schemas_follow_majority_of_files_and_share_product_id_type(spark):
    custom_record = sale(till=4, weight=1, price="tbd")
    inferred_schemas = bronze.infer_schemas(
        read_uploaded_sheets(
            spark,
            make_upload(1, build_workbook_from_records([custom_record])),
            make_upload(
                2,
                build_workbook_from_records(
                    [custom_record | {"weight": 0.5}], reversed(custom_record)
                ),
                schemas.FEED_B,
            ),
            make_upload(3, build_workbook_from_records([sale(till="by the door")])),
            make_upload(
                4,
                build_workbook_from_records([{"product_id": "P1", "price": 5}]),
                schemas.PRODUCTS,
            ),
        )
    )
    custom_types = {"product_id": "string", "till": "bigint", "weight": "double"}
    assert inferred_schemas.feed == {**schemas.TRANSACTION, **custom_types}
    assert inferred_schemas.product == {"product_id": "string", "price": "double"}


def test_schema_inference_fails_when_all_files_are_unreadable(spark):
    with pytest.raises(schemas.SchemaError, match="transaction sheet lacks"):
        bronze.infer_schemas(read_uploaded_sheets(spark, make_upload(1, b"")))
