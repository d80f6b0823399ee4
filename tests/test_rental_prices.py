"""The price index per segment: links worked out by hand, and whole tables against SQL."""

import datetime as dt

import pytest

from rollbook import jobs
from rollbook.plans import rental_prices
from support import assert_matches_sql, assert_same_rows


def test_index_by_hand(spark):
    def rent(code, month, amount):
        return code, dt.datetime(2024, month, 3), amount

    rows = [
        rent("a", 1, "100"), rent("a", 1, "300"), rent("b", 1, "50"), rent("c", 1, "24.99"), rent("c", 1, "inf"),
        rent("a", 2, "400"), rent("b", 2, "100"), rent("d", 2, "1000"),  # 200 to 400 and 50 to 100: both doubled
        rent("a", 5, "100"),  # nothing in the month before
        rent("a", 6, "50"), rent(None, 6, "30"), ("a", None, "999"),
        rent("e", 2, "30"),
    ]
    rentals = spark.createDataFrame(rows, "Product_Code string, Rental_Start timestamp_ntz, Equipment_Rental_Payment_Month string")
    listed = [("a", "Seg 1-3"), ("a", "Seg 1-3"), ("b", "Seg 1-3"), ("c", "Seg 1-3"), ("d", "Seg 1-3"), (None, "Seg 4-6"), ("e", "Unassigned"), ("b", None)]
    segments = spark.createDataFrame(listed, "Product_Code string, Segment string")
    found = rental_prices.segment_price_index(rentals, segments)
    assert found.columns == ["Segment", "month", "products", "link", "price_index"]
    assert_same_rows(list(map(tuple, found.collect())), [
        ("Seg 1-3", "2024-01", 0, 1.0, 100.0),
        ("Seg 1-3", "2024-02", 2, 2.0, 200.0),
        ("Seg 1-3", "2024-03", 0, 1.0, 200.0),
        ("Seg 1-3", "2024-04", 0, 1.0, 200.0),
        ("Seg 1-3", "2024-05", 0, 1.0, 200.0),
        ("Seg 1-3", "2024-06", 1, 0.5, 100.0),
        ("Seg 4-6", "2024-06", 0, 1.0, 100.0),
    ])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_index_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(jobs.segment_price_index(spark, folder), rental_prices.SEGMENT_PRICE_INDEX_SQL, folder)
