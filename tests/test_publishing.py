"""Tests for quality-gated publishing, CSV export and quarantine."""

import csv
import random

import pytest

from tests.support import (
    assert_equal_frames,
    create_dataframe,
    make_message,
    make_sale,
    stopping,
    values,
)
from vendaval.operators import quarantine
from vendaval.operators.quality import CheckFailed
from vendaval.plans import publishing, rejects
from vendaval.schema import FACT_COLUMNS


def test_publish_allows_20_percent_invalid_and_is_idempotent(spark, warehouse):
    quantities = {"app": ["1", "2", "3", "4", "x"], None: ["1", "2", "3", "x"]}
    records = [
        (source, quantity) for source, batch in quantities.items() for quantity in batch
    ]
    messages = [
        make_message(n, source=source, quantity=q)
        for n, (source, q) in enumerate(records)
    ]
    feed_df = create_dataframe(spark, "sales_feed", messages)

    with stopping(warehouse, "append_missing", publishing.HELD_TABLE):
        publishing.publish_batches(warehouse, feed_df)
    for _ in range(2):
        batches_df = publishing.publish_batches(warehouse, feed_df)
        assert values(batches_df, "source_system", "published_rows") == [
            (None, 0),
            ("app", 4),
        ]
        assert (
            values(warehouse.read(publishing.HELD_TABLE), "quantity")
            == quantities[None]
        )


def test_held_batches_retain_all_messages_and_replay_is_idempotent(spark, warehouse):
    repairable = [
        make_message(n, order_date="05/03/2024", quantity=q)
        for n, q in enumerate("112")
    ]
    unrepairable = [
        make_message(3, source=None, order_date=" 05/03/2024", quantity="dois")
    ]
    held_df = create_dataframe(spark, "sales_feed", repairable + unrepairable)
    publishing.publish_batches(
        warehouse,
        held_df.union(
            create_dataframe(spark, "sales_feed", [make_message(4, source="ok")])
        ),
    )
    assert_equal_frames(warehouse.read(publishing.HELD_TABLE), held_df)

    with stopping(warehouse, "append_missing", publishing.PUBLISHED_TABLE, after=True):
        publishing.replay_held(warehouse)
    for _ in range(2):
        assert values(publishing.replay_held(warehouse).drop("batch_date")) == [
            (None, 1, 1, 1, 1, False, 0, 0),
            ("app", 3, 2, 2, 0, True, 2, 300),
        ]
    published_df = warehouse.read(publishing.PUBLISHED_TABLE)
    assert values(published_df, "source_system") == ["app", "app", "ok"]
    assert_equal_frames(
        publishing.read_unpublished_held_messages(warehouse),
        create_dataframe(spark, "sales_feed", unrepairable),
    )
    retry_df = publishing.publish_batches(
        warehouse, publishing.read_unpublished_held_messages(warehouse)
    )
    assert values(retry_df, "published") == [False]


def test_export_writes_standard_csv_and_overwrites_only_previous_export(
    fact_of, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    publishing.export_fact(fact_of(make_sale(order_date="2023-01-01")), str(tmp_path))
    name = 'Ana "Nina",\r\nLima\\'
    fact_df = fact_of(
        make_sale(customer_name=name, unit_price="0.000000001", salesperson=None)
    )
    assert_equal_frames(publishing.export_fact(fact_df, str(tmp_path)), fact_df)

    (csv_path,) = tmp_path.rglob("*.csv")
    assert (
        csv_path.parent.name == "order_month=2024-03"
        and (tmp_path / "notes.txt").exists()
    )
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert tuple(row) == FACT_COLUMNS
    actual = [
        row[key]
        for key in ("customer_name", "unit_price", "discount_pct", "salesperson")
    ]
    assert actual == [name, "0.000000001", "0.000000000", ""]


def test_export_round_trips_special_characters(fact_of, tmp_path):
    rng = random.Random(6)
    # Generate synthetic strings from characters that CSV readers and writers treat specially.
    special_chars = '"",,\\#\n\r\t\0\x01\x1a\x85\u2028\ufeff\uffff aé😀'
    texts = [
        "".join(rng.choices(special_chars, k=rng.randint(1, 6))) for _ in range(3000)
    ]
    fact_df = fact_of(
        *(
            make_sale(order_id=text, customer_name=text, salesperson=text)
            for text in texts
        )
    )
    assert_equal_frames(publishing.export_fact(fact_df, str(tmp_path)), fact_df)


def test_repair_preserves_raw_values_of_unrepairable_records(warehouse, staged):
    repairable = make_sale(
        order_date=" 05/03/2024", quantity="2,0", payment_status="CANCELED"
    )
    unrepairable = make_sale(order_date="05/03/2024", quantity="2.5")
    rejects.store_quarantine(
        warehouse, staged(make_sale(), repairable, repairable, unrepairable)
    )
    for _ in range(2):
        recovered_df = rejects.repair_quarantine(warehouse)
        assert values(recovered_df, "payment_status", "net_revenue") == [
            ("cancelled", 200)
        ]
    unrepaired = values(
        warehouse.read(rejects.UNREPAIRED_TABLE), "order_date", "failed_rules"
    )
    assert unrepaired == [("05/03/2024", ["quantity"])]


def test_quarantine_raises_on_row_count_mismatch(warehouse, staged, monkeypatch):
    original_rejected_records = quarantine.rejected_records

    def get_partial_rejects(inspected_df):
        return original_rejected_records(inspected_df).filter("quantity = '0'")

    monkeypatch.setattr(quarantine, "rejected_records", get_partial_rejects)
    with pytest.raises(CheckFailed, match="Staging has 3 rows"):
        rejects.store_quarantine(
            warehouse,
            staged(make_sale(), make_sale(quantity="0"), make_sale(quantity="x")),
        )
