"""Hand-computed scenarios for enrichment, lateness, windows and leaderboards."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerflow.plans import dimensions as dj
from ledgerflow.plans import sales as sj
from tests.builders import DataFolder, at, customer, log_rows, money, product, sale, salesperson

AS_OF = datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def windows_case(spark):
    """Nine sales in one lateness clock; the last one arrives late."""
    dims_t = -60
    folder = (
        DataFolder(spark)
        .log("customer_log", log_rows([(dims_t, customer("C1"))]))
        .log("product_log", log_rows([(dims_t, product("PROD1"))]))
        .log(
            "salesperson_log",
            log_rows(
                [
                    (dims_t, salesperson("SP1", city="Paris", country="France")),
                    (dims_t, salesperson("SP2", city="Lyon", country="France")),
                    (dims_t, salesperson("SP3", city="Rome", country="Italy")),
                ]
            ),
        )
        .log(
            "sale_log",
            log_rows(
                [
                    (0, sale("S1", "C1", "PROD1", "SP1", 1, "10")),
                    (1, sale("S2", "C1", "PROD1", "SP1", 2, "20")),
                    (2, sale("S3", "C1", "PROD1", "SP3", 1, "50", "Store")),
                    (4 + 59 / 60, sale("S4", "C1", "PROD1", "SP3", 1, "70")),
                    (5, sale("S5", "C1", "PROD1", "SP1", 3, "500", None)),
                    (6, sale("S6", "C1", "PROD1", "SP2", 1, "900", "Store")),
                    (7, sale("S7", "C9", "PROD1", "SP2", 1, "5", "Store")),
                    (8, sale("S8", "C1", "PROD1", "SP9", 1, "1", "Store")),
                    (3, sale("S9", "C1", "PROD1", "SP1", 1, "1000")),
                ]
            ),
        )
        .done()
    )
    return folder


def test_late_sale_is_listed_with_its_clock(spark, windows_case):
    rows = sj.late_sale_records(spark, windows_case).collect()
    assert [(r.sale_id, r.clock_ts, r.window_end) for r in rows] == [("S9", at(8), at(5))]


def test_dimension_windows_drop_late_and_null_keys(spark, windows_case):
    rows = {
        (r.dimension, r.key, r.window_start): (r.total_sales, r.total_revenue, r.total_quantity, r.average_order_value)
        for r in sj.window_sales_by_dimension(spark, windows_case).collect()
    }
    assert rows[("region", "North", at(0))] == (4, money(150), 5, money("37.5"))
    assert rows[("region", "North", at(5))] == (3, money(1401), 5, money(467))
    assert rows[("channel", "Online", at(0))] == (3, money(100), 4, money("33.3333"))
    assert rows[("channel", "Store", at(0))] == (1, money(50), 1, money(50))
    assert rows[("channel", "Store", at(5))] == (2, money(901), 2, money("450.5"))
    assert ("channel", None, at(5)) not in rows
    assert ("segment", "Premium", at(0)) in rows and ("category", "Electronics", at(5)) in rows


def test_rejected_sale_keeps_matched_attributes(spark, windows_case):
    rows = {r.sale_id: r for r in sj.enrich_sales(spark, windows_case).collect()}
    assert not rows["S7"].accepted and rows["S7"].customer_name is None
    assert rows["S7"].product_name == "Prod" and rows["S7"].salesperson_city == "Lyon"
    assert rows["S8"].accepted and rows["S8"].salesperson_city is None


def test_city_leaderboard_ranks_peaks_and_keeps_global_ranks(spark, windows_case):
    board = [tuple(r) for r in sj.top_cities(spark, windows_case, as_of=AS_OF).collect()]
    assert board == [
        (1, "Rome", "Italy", 2, money(120)),
        (2, "Paris", "France", 2, money(30)),
        (3, "Lyon", "France", 1, money(900)),
    ]
    france = [(r.rank, r.city) for r in sj.top_cities_in_country(spark, windows_case, country="france", as_of=AS_OF).collect()]
    assert france == [(2, "Paris"), (3, "Lyon")]
    stats = sj.city_stats(spark, windows_case, city="LYON", country="france", as_of=AS_OF).collect()
    assert [(r.rank, r.total_revenue) for r in stats] == [(3, money(900))]


def test_salesperson_leaderboard_keeps_unknown_salesperson(spark, windows_case):
    board = sj.top_salespeople(spark, windows_case, as_of=AS_OF).collect()
    assert [r.salesperson_id for r in board] == ["SP3", "SP1", "SP2", "SP9"]
    sp9 = board[-1]
    assert (sp9.salesperson_name, sp9.city, sp9.country) == (None, None, None)


def test_as_of_versions_are_never_revised(spark):
    """Versions A at t=2, B at t=4, deletion at t=6; sales at 1, 3, 4, 7 see null, A, B, null."""
    folder = (
        DataFolder(spark)
        .log(
            "customer_log",
            log_rows([(2, customer("C1", name="A")), (4, customer("C1", name="B")), (6, ("C1", None))]),
        )
        .log("product_log", log_rows([(0, product("P1"))]))
        .log(
            "sale_log",
            log_rows([(m, sale(f"S{m}", "C1", "P1", None)) for m in (1, 3, 4, 7)]),
        )
        .done()
    )
    rows = sorted(sj.enrich_sales(spark, folder).collect(), key=lambda r: r.record_ts)
    assert [r.customer_name for r in rows] == [None, "A", "B", None]
    assert [r.accepted for r in rows] == [False, True, True, False]
    unmatched = {(r.dimension, r.key): r.sales_count for r in sj.unmatched_keys(spark, folder).collect()}
    assert unmatched == {("customer", "C1"): 2}
    assert dj.current_customers(spark, folder).count() == 0


def test_null_named_customer_is_rejected(spark):
    folder = (
        DataFolder(spark)
        .log("customer_log", log_rows([(0, customer("C1", name=None))]))
        .log("product_log", log_rows([(0, product("P1"))]))
        .log("sale_log", log_rows([(1, sale("S1", "C1", "P1", "SP1"))]))
        .done()
    )
    (row,) = sj.enrich_sales(spark, folder).collect()
    assert not row.accepted and row.customer_segment == "Premium"
    counts = {r.cause: r.sales_count for r in sj.dead_letter_counts(spark, folder).collect()}
    assert counts == {"customer": 1}


def test_peak_window_tie_keeps_the_earlier_window(spark):
    sales = [
        (0, sale("S1", "C1", "P1", "SP1", 1, "1")),
        (1, sale("S2", "C1", "P1", "SP1", 1, "1")),
        (10, sale("S3", "C1", "P1", "SP1", 1, "500")),
        (11, sale("S4", "C1", "P1", "SP1", 1, "500")),
    ]
    folder = (
        DataFolder(spark)
        .log("customer_log", log_rows([(-1, customer("C1"))]))
        .log("product_log", log_rows([(-1, product("P1"))]))
        .log("salesperson_log", log_rows([(-1, salesperson("SP1"))]))
        .log("sale_log", log_rows(sales))
        .done()
    )
    (row,) = sj.top_salespeople(spark, folder, as_of=AS_OF).collect()
    assert (row.total_sales, row.total_revenue) == (2, money(2))


def test_lookback_keeps_the_boundary_window_only(spark):
    as_of = at(60 * 24 * 30 + 5)
    folder = (
        DataFolder(spark)
        .log("customer_log", log_rows([(-1, customer("C1"))]))
        .log("product_log", log_rows([(-1, product("P1"))]))
        .log("salesperson_log", log_rows([(-1, salesperson("SP1", city="Old")), (-1, salesperson("SP2", city="Edge"))]))
        .log("sale_log", log_rows([(0, sale("S1", "C1", "P1", "SP1")), (5, sale("S2", "C1", "P1", "SP2"))]))
        .done()
    )
    board = sj.top_cities(spark, folder, as_of=as_of).collect()
    assert [r.city for r in board] == ["Edge"]


def test_pipe_in_city_name_stays_intact(spark):
    folder = (
        DataFolder(spark)
        .log("customer_log", log_rows([(-1, customer("C1"))]))
        .log("product_log", log_rows([(-1, product("P1"))]))
        .log("salesperson_log", log_rows([(-1, salesperson("SP1", city="Ville|Haute", country="France"))]))
        .log("sale_log", log_rows([(0, sale("S1", "C1", "P1", "SP1"))]))
        .done()
    )
    (row,) = sj.window_sales_by_city(spark, folder).collect()
    assert (row.city, row.country) == ("Ville|Haute", "France")


def test_average_is_rounded_once(spark):
    """A revenue of 1.0000 over 20,001 sales averages 0.0000, not 0.0001."""
    sales = [(0, sale("S0", "C1", "P1", "SP1", 1, "1"))] + [
        (0, sale(f"S{i}", "C1", "P1", "SP1", 1, "0")) for i in range(1, 20001)
    ]
    folder = (
        DataFolder(spark)
        .log("customer_log", log_rows([(-1, customer("C1"))]))
        .log("product_log", log_rows([(-1, product("P1"))]))
        .log("sale_log", log_rows(sales))
        .done()
    )
    rows = sj.window_sales_by_dimension(spark, folder).where("dimension = 'region'").collect()
    assert [(r.total_sales, r.average_order_value) for r in rows] == [(20001, money(0))]


def test_both_timestamp_forms_truncate_to_microseconds(spark):
    base = sale("S1", "C1", "P1", "SP1")[1]
    numeric = dict(base, saleId="S2")
    numeric_text = __import__("json").dumps(numeric).replace(
        '"saleDate": "2024-01-01T00:00:00Z"', '"saleDate": 1705312800.123456789'
    )
    iso = dict(base, saleDate="2024-01-15T10:00:00.123456789Z")
    folder = (
        DataFolder(spark)
        .log("sale_log", log_rows([(0, ("S1", iso)), (1, ("S2", numeric_text))]))
        .done()
    )
    rows = sj.decode_sale_log(spark, folder).collect()
    assert {r.sale_date for r in rows} == {datetime(2024, 1, 15, 10, 0, 0, 123456)}


def test_strict_decoding_quarantines_bad_records(spark):
    good = sale("S1", "C1", "P1", "SP1")[1]
    # Made-up malformed records: unknown field, truncated text, null quantity, wrong type.
    folder = (
        DataFolder(spark)
        .log(
            "sale_log",
            log_rows(
                [
                    (0, ("S1", good)),
                    (1, ("S2", dict(good, saleId="S2", couponCode="X"))),
                    (2, ("S3", '{"saleId":"S3","quantity":')),
                    (3, ("S4", dict(good, saleId="S4", quantity=None))),
                    (4, ("S5", dict(good, saleId="S5", quantity=1.5))),
                    (5, ("S6", None)),
                    (6, ("S7", dict(good, saleId="S7", customerId=None))),
                ]
            ),
        )
        .done()
    )
    assert sorted(r.sale_id for r in sj.decode_sale_log(spark, folder).collect()) == ["S1", "S7"]
    assert sorted(r.key for r in sj.quarantined_sale_records(spark, folder).collect()) == ["S2", "S3", "S4", "S5"]
    summary = {r.log: r for r in dj.log_validation_summary(spark, folder).collect()}
    sale_log = summary["sale_log"]
    assert (sale_log.records, sale_log.tombstones, sale_log.valid, sale_log.invalid) == (7, 1, 2, 4)


def test_repeated_sales_count_twice_and_distinct_view_keeps_first(spark):
    s = sale("S1", "C1", "P1", "SP1", 1, "10")
    folder = (
        DataFolder(spark)
        .log("customer_log", log_rows([(-1, customer("C1"))]))
        .log("product_log", log_rows([(-1, product("P1"))]))
        .log("sale_log", log_rows([(0, s), (1, s)]))
        .done()
    )
    (row,) = sj.window_sales_by_dimension(spark, folder).where("dimension = 'channel'").collect()
    assert row.total_sales == 2
    (dup,) = sj.duplicate_sale_records(spark, folder).collect()
    assert (dup.copies, dup.identical) == (2, True)
    (first,) = sj.distinct_sales(spark, folder).collect()
    assert first.offset == 0
