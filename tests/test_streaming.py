"""The streams give the batch answer whatever the order of arrival, the batch boundaries and the restarts."""

import json
import random
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, day, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.failing import Stop, stop_at
from tests.odd_tables import generate_edge_case_tables
from tillcast.sources.locations import Location
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming import forecasts, orders, results_sql, runner, sales
from tillcast.streaming.runner import Pace

# Each stream with the SQL for its final table, and the tables that reach it file by file.
STREAMS = {
    sales.stream_sales_upsert: (results_sql.STREAM_SALES_UPSERT, ["sales_feed"]),
    sales.stream_demand_features: (
        results_sql.STREAM_DEMAND_FEATURES,
        ["raw_sales_data"],
    ),
    sales.stream_forecast_errors: (
        results_sql.STREAM_FORECAST_ERRORS,
        ["raw_sales_data"],
    ),
    sales.stream_sales_quality: (results_sql.STREAM_SALES_QUALITY, ["raw_sales_data"]),
    orders.stream_daily_sales: (
        results_sql.STREAM_DAILY_SALES,
        ["raw_orders", "raw_order_items"],
    ),
    orders.stream_restaurant_revenue: (
        results_sql.STREAM_RESTAURANT_REVENUE,
        ["raw_orders"],
    ),
    forecasts.stream_latest_forecasts: (
        results_sql.STREAM_LATEST_FORECASTS,
        ["forecasts"],
    ),
    forecasts.forecast_notification_stream: (
        results_sql.LAST_NOTIFICATIONS,
        ["forecasts"],
    ),
    forecasts.stream_request_answers: (
        results_sql.STREAM_REQUEST_ANSWERS,
        ["forecast_requests"],
    ),
}


def stopping_after_its_writes(stream, apply_batch, *others):
    """Like ``run_stream``, but the job dies when a batch is fully written and not yet noted in the checkpoint."""

    def apply_and_stop(batch, batch_id):
        apply_batch(batch, batch_id)
        raise Stop("stopped before the checkpoint")

    runner.run_stream(stream, apply_and_stop, *others)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_deliveries_with_stops_in_between(spark, tmp_path, monkeypatch, job):
    (sql, streamed), tables = STREAMS[job], generate_edge_case_tables(seed=1)
    inputs = write_tables(
        tmp_path / "inputs",
        **{name: rows for name, rows in tables.items() if name not in streamed},
    )
    for name in streamed:
        random.Random(2).shuffle(tables[name])

    def deliver(number):
        write_tables(inputs, **{name: tables[name][number::4] for name in streamed})

    def start():
        return job(
            spark,
            inputs,
            pace=Pace(max_files=1),
            warehouse=Warehouse(spark, str(tmp_path / "warehouse")),
        )

    deliver(0)
    start()
    deliver(1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patched.setattr(
            sys.modules[job.__module__], "run_stream", stopping_after_its_writes
        )
        start()
    deliver(2)
    deliver(3)
    with stop_at(Location, "publish_as", call=2), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        start()
    assert_matches_sql(start().drop("message"), connect_duckdb(inputs), sql)


def test_a_polling_stream_takes_in_new_files_until_it_is_stopped(
    spark, tmp_path, warehouse
):
    def deliver_and_wait(order_id):
        write_tables(
            tmp_path / "outside", raw_orders=[(order_id, 1, None, at(day(0)), 10.0)]
        )
        name = f"part-{order_id}.parquet"
        (tmp_path / "raw_orders.parquet" / name).hardlink_to(
            tmp_path / "outside" / "raw_orders.parquet" / name
        )
        while not (
            job.done()
            or table.parts()
            and collect_sorted_rows(table.read(), "order_count") == [(order_id + 1,)]
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    (tmp_path / "raw_orders.parquet").mkdir()
    table = warehouse.snapshot_table("daily_revenue")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        options = {"pace": Pace(poll_seconds=1), "warehouse": warehouse}
        job = pool.submit(
            orders.stream_restaurant_revenue, spark, str(tmp_path), **options
        )
        try:
            deliver_and_wait(0)
            deliver_and_wait(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job.result()) == [(1, day(0), 2, 20.0)]


def test_invalid_lines_and_requests_are_recorded_once_across_a_restart(
    spark, tmp_path, warehouse, monkeypatch
):
    # Both rows are made up to be invalid.
    inputs = write_tables(
        tmp_path,
        sales_feed=[(1, at(day(0)), "date", "store", "1", "1")],
        forecast_requests=[(1, at(day(0)), None, None, None, None)],
        forecasts=[],
    )
    for module, job in (
        (sales, sales.stream_sales_upsert),
        (forecasts, forecasts.stream_request_answers),
    ):
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(module, "run_stream", stopping_after_its_writes)
            job(spark, inputs, warehouse=warehouse)
        assert job(spark, inputs, warehouse=warehouse).isEmpty()

    lines, requests = (
        spark.read.parquet(f"{warehouse.root.path}/{name}")
        for name in ("current_sales_quarantine", "request_answers_invalid")
    )
    assert collect_sorted_rows(lines, "line_id", "bad_fields") == [
        (1, ["date", "store"])
    ]
    assert collect_sorted_rows(requests, "request_id", "reason") == [
        (1, "restaurant_id is missing")
    ]


def test_the_outbox_gets_one_message_per_batch_and_run(
    spark, tmp_path, warehouse, monkeypatch
):
    def deliver(hour, ids):
        rows = [
            (number, at(day(0), hour), 1, number, day(1), 2.5, None, 4.0, "v1")
            for number in ids
        ]
        return write_tables(tmp_path, forecasts=rows)

    inputs = deliver(1, range(10, 14))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(forecasts, "run_stream", stopping_after_its_writes)
        forecasts.forecast_notification_stream(spark, inputs, warehouse=warehouse)
    deliver(1.5, range(3))
    deliver(2, [20])
    last = forecasts.forecast_notification_stream(spark, inputs, warehouse=warehouse)

    outbox = spark.read.parquet(f"{warehouse.root.path}/notification_outbox")
    assert collect_sorted_rows(
        outbox.selectExpr("hour(run_hour)", "prediction_count")
    ) == [(1, 4), (1, 7), (2, 1)]
    message = json.loads(last.filter("prediction_count = 7").first().message)
    assert datetime.fromisoformat(message.pop("timestamp"))
    values = {
        "forecast_date": "2025-07-01",
        "yhat": 2.5,
        "yhat_lower": None,
        "yhat_upper": 4.0,
        "model_version": "v1",
    }
    preview = [{"store": 1, "item": item, **values} for item in (0, 1, 2, 10, 11)]
    assert message == {"type": "new_predictions", "count": 7, "predictions": preview}


def sale(number, units=5):
    return day(number % 5), 64 * (number % 7), number, units, at(day(9), units)


def forecast(number):
    return (
        number,
        at(day(-1), number / 1000),
        64 * (number % 7),
        number % 35,
        day(number % 5),
        1.0,
        0.0,
        2.0,
        "v1",
    )


def order(number, total=1.0):
    return (
        number % 7 << orders.ID_BLOCK_BITS | number,
        1,
        None,
        at(day(number % 5)),
        total,
    )


def line(number):
    return number, at(day(9), number), str(day(number % 5)), "1", "1", "5"


# Each stream with its first delivery, a single row that follows, and stored tables with their numbers of parts.
SMALL_BATCHES = {
    sales.stream_sales_upsert: ("sales_feed", line, line(35), {"current_sales": 5}),
    sales.stream_demand_features: (
        "raw_sales_data",
        sale,
        sale(0, 6),
        {"next_day_features": 7},
    ),
    sales.stream_forecast_errors: (
        "raw_sales_data",
        sale,
        sale(0, 6),
        {"scored_sales_days": 5, "forecast_errors": 5},
    ),
    orders.stream_daily_sales: (
        "raw_orders",
        order,
        order(0, 2.0),
        {"daily_sales_orders": 7},
    ),
    orders.stream_restaurant_revenue: (
        "raw_orders",
        order,
        order(0, 2.0),
        {"daily_revenue_orders": 5},
    ),
    forecasts.stream_latest_forecasts: (
        "forecasts",
        forecast,
        forecast(35),
        {"serving_forecasts": 5},
    ),
}


@pytest.mark.parametrize("job", SMALL_BATCHES, ids=lambda job: job.__name__)
def test_one_row_reads_and_writes_one_part(spark, tmp_path, warehouse, written, job):
    def parts(table):
        return {
            file.parent for file in (tmp_path / "warehouse" / table).rglob("*.parquet")
        }

    name, make_row, last_row, tables = SMALL_BATCHES[job]
    delivery = {
        "raw_order_items": [],
        "forecasts": map(forecast, range(35)),
        name: map(make_row, range(35)),
    }
    job(spark, write_tables(tmp_path, **delivery), warehouse=warehouse)
    before = {table: parts(table) for table in tables}
    written.clear()
    job(spark, write_tables(tmp_path, **{name: [last_row]}), warehouse=warehouse)

    read = {
        Path(urlparse(file).path).parent
        for rows in written
        for file in rows.inputFiles()
    }
    for table, count in tables.items():
        assert (
            len(before[table]) == count
            and len(before[table] & read) <= 1
            and len(parts(table) - before[table]) == 1
        )


def test_a_request_takes_only_its_own_store_and_days_from_the_forecasts(
    spark, tmp_path, written, capsys
):
    request = (1, at(day(0)), "64", "2", None, None)
    inputs = write_tables(
        tmp_path, forecasts=map(forecast, range(35)), forecast_requests=[request]
    )
    assert forecasts.stream_request_answers(spark, inputs).count() == 2

    (taken,) = (
        rows
        for rows in written
        if any("/forecasts.parquet/" in file for file in rows.inputFiles())
    )
    taken.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "LessThanOrEqual(forecast_date,2025-07-02)" in plan
        and "GreaterThanOrEqual(store,64)" in plan
    )
