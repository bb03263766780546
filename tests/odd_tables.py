"""A full set of small input tables with edge cases for every rule. All ids, names and malformed text are synthetic.

Values are sampled from short lists, so ties and duplicate keys are common. Every nullable column contains some nulls.
"""

import random

from tests.building import INF, NAN, at, day, demand, make_model_row, series

NUMBERS = [0.0, 1.5, 2.5, 7.25, 40.0, 95.0, 130.5, -3.0, NAN, INF, -INF]
TEXT_IDS = ["1", "1", "1", "2", "3", "01", " 1", "+1", "", "R1", "١"]
ITEM_NAMES = [
    "soup",
    "Soup",
    "soup ",
    "",
    "café",
    "café",
    'the "big"\none',
    "\U0001f35c",
    "ｓoup",
]
DATE_TEXTS = [
    *(
        "2025-06-29",
        " 2025-06-30 ",
        "2025-07-01T08:00",
        "2025-07-02 late\nupload",
        "2024-02-29",
        "2025-03-01",
    ),
    *(
        "2025-02-29",
        "2025-6-1",
        "30/06/2025",
        "2025-06-30\n",
        "2025-06-30x",
        "\t2025-06-30",
        "date",
        "",
    ),
]
NUMBER_TEXTS = [
    *("1", "1", "2", " 2 ", "003", "9" * 18, "-4", "4.9", "-0.9"),
    *("9" * 19, "+5", "1e3", "1,000", "5.", "٣", ""),
]

# DST makes the first time nonexistent and the second ambiguous in New York, and the third nonexistent in Adelaide.
DST_TRANSITION_TIMES = [
    at("2025-03-09 02:30"),
    at("2024-11-03 01:30"),
    at("2024-10-06 02:30"),
]


def generate_edge_case_tables(seed=0):
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "raw_sales_data": _sales(rng),
        "sales_feed": _generate_sales_feed(rng),
        "raw_orders": _generate_orders(rng),
        "raw_order_items": _generate_order_items(rng),
        "forecasts": _generate_forecasts(rng),
        "saved_models": _generate_models(),
        "training_runs": _generate_runs(),
        "demand_features": _generate_features(rng),
        "feature_lookups": _generate_lookups(rng),
        "forecast_requests": _generate_requests(rng),
    }


def _generate_random_rows(rng, num_rows, *column_choices):
    return [
        tuple(rng.choice(values) for values in column_choices) for _ in range(num_rows)
    ]


def _inject_duplicates_and_nulls(rng, rows, null_share=0.04):
    """Set random values to null, duplicate some rows and return the result in random order."""
    rows = [
        tuple(None if rng.random() < null_share else value for value in row)
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def _sales(rng):
    rows = [
        *series(1, 1, demand(400), last=2),
        *series(
            1,
            2,
            [units if rng.random() < 0.7 else None for units in demand(200, 8, seed=1)],
        ),
        *series(2, 1, demand(130, 60, seed=2)),
        *series(2, 2, [0] * 120, last=-20),
        *series(3, 1, demand(20, seed=3)),
        *series(3, 2, [-5] * 110),
        *series(3, 3, demand(50, seed=4)) * 2,
        *series(-7, 2**40, [4]),
        *series(4, 1, [9]) * 100,
    ]
    for sale_date, store, item, units, loaded_at in rng.sample(rows, 120):
        corrected_at = rng.choice(
            [loaded_at, at(sale_date, 24 * 9), at(day(-6), 2), at(day(1), 6), None]
        )
        rows.append(
            (
                sale_date,
                store,
                item,
                rng.choice([units + 3, units - 3, units * 12]),
                corrected_at,
            )
        )
    return _inject_duplicates_and_nulls(rng, rows, null_share=0.005) + [
        (None, 5, 5, None, None),
        (day(0), None, None, 3, None),
    ]


def _generate_sales_feed(rng):
    lines = _generate_random_rows(
        rng, 150, DATE_TEXTS, NUMBER_TEXTS, NUMBER_TEXTS, NUMBER_TEXTS
    )
    lines += _generate_random_rows(
        rng, 150, DATE_TEXTS[:6], NUMBER_TEXTS[:5], NUMBER_TEXTS[:5], NUMBER_TEXTS[:9]
    )
    arrival_times = [at(day(-1), 12), at(day(0), 1), at(day(1), 1)]
    return _add_row_ids(
        (rng.choice(arrival_times), *line)
        for line in _inject_duplicates_and_nulls(rng, lines)
    )


def _generate_orders(rng):
    timestamps = [
        at(day(offset), hours)
        for offset in (-91, -90, *range(-9, 2))
        for hours in (0, 23.99)
    ] + DST_TRANSITION_TIMES
    return _inject_duplicates_and_nulls(
        rng,
        _generate_random_rows(
            rng,
            120,
            [1] * 40 + list(range(2, 100)),
            [1, 1, 2, 3],
            [10, 11],
            timestamps,
            NUMBERS,
        ),
    )


def _generate_order_items(rng):
    order_ids = [1] * 40 + list(range(10, 120))
    return _inject_duplicates_and_nulls(
        rng,
        _generate_random_rows(
            rng, 250, order_ids, [1, 1, 2, 4], ITEM_NAMES, [1, 1, 2, 0, -1], NUMBERS
        ),
    )


def _generate_forecasts(rng):
    timestamps = [
        at(day(offset), hours)
        for offset in (-20, -9, -3, -1, 0)
        for hours in (0, 2, 2.5, 23.99)
    ] + DST_TRANSITION_TIMES
    key_choices = [
        timestamps,
        [1, 1, 2, 3],
        [1, 1, 2, 3],
        [day(offset) for offset in range(-8, 18)],
    ]
    versions = ["v1", "V1", "v1 ", "", "unknown"]
    valid_rows = _generate_random_rows(
        rng,
        900,
        *key_choices,
        [20.0, 70.25, 101.0],
        [0.0, 15.0],
        [110.0, 150.5],
        versions
    )
    edge_case_rows = _generate_random_rows(
        rng, 300, *key_choices, NUMBERS, NUMBERS, NUMBERS, [*versions, "long " * 9000]
    )
    return _add_row_ids(_inject_duplicates_and_nulls(rng, valid_rows + edge_case_rows))


def _generate_models():
    invalid_overrides = [
        {"store": None},
        {"y_scale": None},
        {"beta": None, "delta": None},
        {"first_date": None},
        {"last_date": day(-97)},
        {"beta": [0.0] * 33},
        {"delta": [0.1]},
        {"k": NAN},
        {"sigma": INF},
        {"delta": [0.1, None, 0.1]},
        {"changepoints_t": [0.1, 0.2, -INF]},
    ]
    model_overrides = [
        {"created_at": at(day(0)), "run_id": 2} | overrides
        for overrides in invalid_overrides
    ] + [
        {},
        {"k": -0.9},
        {"created_at": None, "run_id": 2},
        {"item": 2, "delta": [], "changepoints_t": [], "model_version": None},
        {
            "store": 2,
            "y_scale": -50.0,
            "sigma": -0.1,
            "m": -1.0,
            "changepoints_t": [1.1, -0.5, 0.4],
        },
        {"store": 2, "item": 2, "m": NAN},
        {"store": 3, "created_at": None, "run_id": 3},
        {
            "store": 3,
            "item": 3,
            "first_date": day(-31),
            "last_date": day(-30),
            "run_id": 99,
        },
        {"store": 9},
    ]
    return [
        make_model_row(model_id, **overrides)
        for model_id, overrides in enumerate(model_overrides, 1)
    ]


def _generate_runs():
    def make_params(*pairs):
        return [pair and {"name": pair[0], "setting": pair[1]} for pair in pairs]

    valid_params = make_params(
        ("Daily_seasonality", "TRUE"),
        ("weekly_seasonality", "false"),
        ("interval_width", "0.95"),
    )
    malformed_params = make_params(
        ("interval_width", "0.8"),
        ("INTERVAL_WIDTH", "wide"),
        ("yearly_seasonality", " true"),
        ("weeKly_seasonality", "true"),
        ("changepoint_prior_scale", "5e-2"),
        ("seasonality_prior_scale", "010"),
        (None, "1"),
        None,
    )
    return [
        (1, at(day(-6), 2), at(day(-6), 2.000125), "FINISHED", valid_params),
        (2, at(day(-6), 2), at(day(-7)), "FINISHED", malformed_params),
        (3, at(day(-1)), None, "finished", []),
        (4, at("2025-03-09 01:00"), at("2025-03-09 04:00"), "FAILED", None),
    ]


def _generate_feature_timestamps():
    return [
        at(day(offset), hours)
        for offset in (-700, -366, -365, -364, -30, 0, 1)
        for hours in (0, 1e-6, 12)
    ]


def _generate_features(rng):
    rows = _generate_random_rows(
        rng,
        400,
        TEXT_IDS,
        TEXT_IDS[:6],
        _generate_feature_timestamps() + DST_TRANSITION_TIMES,
        *[NUMBERS] * 6,
        [0, 6],
        [0, 1]
    )
    return _inject_duplicates_and_nulls(rng, rows)


def _generate_lookups(rng):
    return _add_row_ids(
        _inject_duplicates_and_nulls(
            rng,
            _generate_random_rows(
                rng,
                300,
                TEXT_IDS,
                TEXT_IDS[:6],
                _generate_feature_timestamps() + DST_TRANSITION_TIMES,
            ),
        )
    )


def _generate_requests(rng):
    horizons = [
        None,
        None,
        "1",
        "3",
        "0015",
        "9999",
        "0",
        "-1",
        "10000",
        " 7",
        "7.0",
        "7\n",
        "",
    ]
    item_id_lists = [None, None, [], ["1"], ["1", "1", None, "3"], ["01", " 2"], [None]]
    start_dates = [
        None,
        None,
        None,
        "2025-06-25",
        "2025-07-10",
        "2001-01-01",
        "9999-12-31",
        "2025-02-29",
        "2025-7-1",
    ]
    requests = _generate_random_rows(
        rng, 250, [*TEXT_IDS, None], horizons, item_id_lists, start_dates
    )
    timestamps = [
        at(day(offset), hours) for offset in (-30, -9, -1, 0) for hours in (2, 23.99)
    ]
    return _add_row_ids((rng.choice(timestamps), *request) for request in requests)
