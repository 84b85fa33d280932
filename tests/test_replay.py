"""Staged events and facts after all loads, against a replay of the load windows in another engine."""

from __future__ import annotations

import pytest

from spokehouse.plans import replays
from spokehouse.sources.tables import LOAD_DATES
from tests.conftest import assert_same, data_dir, duck, rows_of, sorted_rows

FACTS = ["fact_order_transactional", "fact_service_transactional", "fact_customer_gift_card_factless",
         "fact_staff_sale_accumulative"]
# What a load sees of each source: distinct rows, and the latest version of each order.
SEEN = {
    "customer_services": ("date", "SELECT DISTINCT * FROM customer_services WHERE recorded_at < '{load}'"),
    "gift_card_usages": ("date", "SELECT DISTINCT * FROM gift_card_usages WHERE recorded_at < '{load}'"),
    "store_orders": ("order_date", """SELECT DISTINCT * FROM store_orders WHERE recorded_at < '{load}'
        QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY order_id)"""),
}


@pytest.fixture(scope="module")
def loaded(spark):
    return replays.load_all(replays.open_warehouse(spark, data_dir("odd"), "t-replay", loaders=FACTS))


@pytest.fixture(scope="module")
def replayed():
    """Tables staged_<source>, filled load by load: each takes the dates after the last staged one."""
    con = duck(data_dir("odd"))
    for table in [*SEEN, "order_items"]:
        con.execute(f"CREATE TABLE staged_{table} AS SELECT *, DATE '2000-01-01' AS loaded_on FROM {table} LIMIT 0")
    for load in LOAD_DATES:
        for table, (column, seen) in SEEN.items():
            con.execute(f"""INSERT INTO staged_{table} SELECT *, DATE '{load}' FROM ({seen.format(load=load)})
                WHERE {column} < '{load}' AND {column} >= (
                    SELECT coalesce(max({column}) + 1, DATE '2016-01-01') FROM staged_{table})""")
        con.execute(f"""INSERT INTO staged_order_items SELECT DISTINCT *, DATE '{load}' FROM order_items
            WHERE recorded_at < '{load}' AND order_id IN (SELECT order_id FROM staged_store_orders WHERE loaded_on = '{load}')""")
    return con


def _same(frame, con, sql: str) -> None:
    expected = con.execute(f"SELECT {', '.join(frame.columns)} FROM ({sql})").fetchall()
    assert expected
    assert_same(rows_of(frame), sorted_rows(expected))


@pytest.mark.parametrize("table, key", [("store_orders", "order_id"), ("customer_services", "id"), ("gift_card_usages", "id"),
                                        ("order_items", "order_id")])
def test_staged_rows(loaded, replayed, table, key):
    _same(loaded.table(f"staging_{table}").select(key, "recorded_at", "loaded_on"), replayed,
          f"SELECT {key}, recorded_at, loaded_on FROM staged_{table}")


def test_service_and_card_facts(loaded, replayed):
    _same(loaded.table("fact_service_transactional").select("customer_id", "date", "service_type", "service_cost"), replayed,
          "SELECT customer_id, date, type AS service_type, cost AS service_cost FROM staged_customer_services")
    _same(loaded.table("fact_customer_gift_card_factless"), replayed,
          "SELECT customer AS customer_id, card AS gift_id, date FROM staged_gift_card_usages")


def test_order_fact(loaded, replayed):
    columns = ["order_id", "product_id", "store_id", "staff_id", "customer_id", "ordered_date", "product_count",
               "item_income_without_discount", "discount_rate", "sale_income_with_discount"]
    _same(loaded.table("fact_order_transactional").select(*columns), replayed, """
        SELECT o.order_id, product_id, store_id, staff_id, customer_id, order_date AS ordered_date, quantity AS product_count,
            list_price * quantity AS item_income_without_discount, discount AS discount_rate,
            round(list_price * quantity * (1 - discount), 2) AS sale_income_with_discount
        FROM staged_store_orders o LEFT JOIN staged_order_items USING (order_id)""")


def test_staff_totals(loaded, replayed):
    _same(loaded.table("fact_staff_sale_accumulative").select(
        "staff_id", "total_sale", "total_sold_item_count", "total_registered_order_count", "avg_discount_rate"), replayed, """
        WITH days AS (SELECT staff_id, order_date, round(coalesce(sum(list_price * quantity * (1 - discount)), 0), 2) AS sale,
                coalesce(sum(quantity), 0) AS units, count(*) AS n, sum(discount) AS rates, count(discount) AS rated
            FROM staged_store_orders LEFT JOIN staged_order_items USING (order_id) GROUP BY staff_id, order_date)
        SELECT staff_id, sum(sale) AS total_sale, sum(units)::BIGINT AS total_sold_item_count,
            sum(n)::BIGINT AS total_registered_order_count,
            CASE WHEN sum(rated) > 0 THEN floor(sum(rates) * 100 / sum(rated) + 0.5) / 100 END AS avg_discount_rate
        FROM days GROUP BY staff_id""")
