"""Small synthetic input tables covering edge cases that are missing from the sample data."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np

from tests.support import months, unit_sheet
from tillcast.columns import AGGREGATED, RATES

# IDs that differ only in case or whitespace, look like a CSV null, need quoting, or are non-ASCII.
# Store "N_1" belongs to two states and department "D_1" to two categories.
STORES = [
    ("N", "N_1"),
    ("N", "N_10"),
    ("n ", "N_1"),
    ("NA", "NA"),
    ("S", "S,\"7'"),
    ("S", "Ş_\U0001f6d2_2"),
]
DEPARTMENTS = [("C", "D_1"), ("C", "0D_1"), ("K", "D_1")]
LEAVES = [(*store, *department) for store, department in product(STORES, DEPARTMENTS)][
    :-2
]

MONTHS = months(2013, 2, 40)
DAYS = [date(2013, 2, 27) + timedelta(days=4 * step) for step in range(300)]
SHEET_DAYS = 295


def _make_item_key(item_id, leaf):
    state, store, category, department = leaf
    return item_id, department, category, store, state


ITEMS = [_make_item_key(f"I{i}", leaf) for i, leaf in enumerate(LEAVES + LEAVES[:3])]


def _week_id(day):
    return 100 + (day - DAYS[0]).days // 7


def _to_money(value):
    return Decimal(f"{value:.2f}")


def _randomly_null(rng, value, null_rate=0.05):
    return None if rng.random() < null_rate else value


def build_input_tables():
    """Build all input tables, keyed by table name."""
    rng = np.random.default_rng(7)
    return {
        **_build_daily_tables(rng),
        **_feeds(rng),
        "upload_lines": _build_upload_lines(),
        "item_months": _build_item_months(rng),
        "store_closures": _build_closures(),
        "dept_rates": _build_rates(rng),
        "filed_forecasts": _build_filed_forecasts(rng),
        **_build_order_tables(rng),
    }


def _build_daily_tables(rng):
    day_labels = [f"d_{i}" for i in rng.permutation(SHEET_DAYS)]
    day_labels += ["d.1", "d 2", "d`3", *(f"extra_{i}" for i in range(6))]
    rows = [
        (
            item,
            [
                _randomly_null(rng, int(units))
                for units in rng.integers(-1, 40, len(day_labels))
            ],
        )
        for item in ITEMS[2:]
    ]
    rows += [
        (ITEMS[0], [None] * len(day_labels)),
        (ITEMS[1], [2_000_000_000] * len(day_labels)),
    ]
    prices = [
        (
            item[3],
            item[0],
            week,
            _randomly_null(rng, _to_money(rng.integers(-10, 900) / 100)),
        )
        for item in [*ITEMS[:-1], _make_item_key("unlisted", LEAVES[0])]
        for week in range(99, _week_id(DAYS[-1]) + 1)
        if rng.random() < 0.9
    ]
    return {
        "day_calendar": [(f"d_{i}", day, _week_id(day)) for i, day in enumerate(DAYS)],
        "unit_sheet": unit_sheet(day_labels, rows),
        "sell_prices": prices + prices[::9] + [prices[400]] * 1000,
    }


def _feeds(rng):
    def random_arrival_time():
        return datetime(2016, 5, 20, 23, 59, 59) + timedelta(
            days=3 * int(rng.integers(6))
        )

    day_labels = [
        None,
        "D_290",
        "d_290 ",
        "extra_1",
        "d_3",
        *(f"d_{i}" for i in range(291, 300)),
    ]
    items = [
        *ITEMS[:6],
        _make_item_key("new", LEAVES[0]),
        _make_item_key(ITEMS[2][0], LEAVES[1]),
    ]
    reports = [
        (
            i,
            *items[rng.integers(len(items))],
            day_labels[rng.integers(len(day_labels))],
            _randomly_null(rng, int(rng.integers(-2, 9)), 0.1),
            random_arrival_time(),
        )
        for i in range(300)
    ]
    weeks = [1, 101, *range(_week_id(DAYS[290]), _week_id(DAYS[-1]) + 1)]
    revisions = [
        (
            i,
            item[3],
            item[0],
            int(rng.choice(weeks)),
            _randomly_null(rng, _to_money(i / 7), 0.3),
            random_arrival_time(),
        )
        for i, item in enumerate(items * 10)
    ]
    return {
        "unit_reports": reports + reports[::7] + [reports[5]] * 150,
        "price_revisions": revisions + revisions[::5],
    }


def _build_upload_lines():
    # Synthetic CSV text that is deliberately malformed.
    id_header = "id,item_id,dept_id,cat_id,store_id,state_id"
    long_header = ",".join(f'"d_{i}"' for i in range(3000))
    files = [
        (
            "prices",
            [
                '\N{BYTE ORDER MARK}"sell_price", remark ,wm_yr_wk,item_id,store_id\r',
                '1.5,"a, ""b""",7,I1," N_1 "\r',
                "",
                "\r",
                "NA,,7,I1,N_1",
                '"NA",,007,"I""1",na',
                "1,,7,,N_1",
                "1.234,,7,I1,N_1",
                '"1,5",,7,I1,N_1',
                "$1,,NA,I1,N_1",
                "1,,1234567890,I1,N_1",
                "1,,\N{ARABIC-INDIC DIGIT THREE},I1,N_1",
                "-9999999999999999.99,,7,I1,N_1",
                "1.,,7,I1,N_1",
                '1,a"b,7,I1,N_1',
                '1, "b",7,I1,N_1',
                '1,"b"c,7,I1,N_1',
                '1,"b,7,I1,N_1',
                "1,,7,I1",
                "1,,7,I1,N_1,",
                " ",
                "1,,7\t,I1,N_1",
                "1,,7\N{LINE SEPARATOR},I1,N_1",
                "sell_price,remark,wm_yr_wk,item_id,store_id",
            ],
        ),
        ("prices", ["store_id,item_id,week,sell_price", "N_1,I1,7,1.00"]),
        ("prices", ['store_id,item_id,wm_yr_wk,"sell_price', "N_1,I1,7,1.00"]),
        ("prices", ["store_id,item_id,wm_yr_wk,sell_price"]),
        (
            "units",
            [
                f"\N{BYTE ORDER MARK}{id_header}, d_1 ,other\r",
                ",I1,D,C,S,T, 1,-2\r",
                'x,I1,D,C,S,T,NA,""',
                'x,"I,1",D,C,S,T,"3",0',
                "x,NA,D,C,S,T,1,1",
                "x,I1,D,C,S,T,1.0,1",
                "x,I1,D,C,S,T,1234567890,1",
                "x,I1,D,C,S,T,+1,1",
                "x,I1,D,C,S,T,1",
                'x,I"1,D,C,S,T,1,1',
                f"{id_header},d_1,other",
                "",
            ],
        ),
        ("units", [id_header, "x,I1,D,C,S,T"]),
        ("units", ["id,item_id", "x,I1"]),
        (
            "units",
            [
                f"{id_header},{long_header}",
                '"x",I1,D,C,S,T,' + ",".join(['"4"', "5", ""] * 1000),
            ],
        ),
    ]
    return [
        (file_id, kind, line_no, line)
        for file_id, (kind, lines) in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def _build_item_months(rng):
    rows = []
    for i, item in enumerate(
        [
            *ITEMS,
            _make_item_key(ITEMS[0][0], LEAVES[1]),
            _make_item_key(ITEMS[0][0], LEAVES[3]),
        ]
    ):
        for step, month in enumerate(MONTHS[i % 4 * 6 : len(MONTHS) - i % 3]):
            units = int(
                40
                + 15 * np.sin(month.month)
                + step
                + rng.normal(0, 3)
                + 200 * (rng.random() < 0.04)
            )
            if rng.random() < 0.95:
                rows.append(
                    (
                        *item,
                        _randomly_null(rng, month, 0.01),
                        _randomly_null(rng, units, 0.01),
                        _randomly_null(rng, _to_money(units * 2.5), 0.01),
                    )
                )
    rows += [
        (
            *_make_item_key("steady", ("Z", "Z_1", "C", "D_1")),
            month,
            50,
            _to_money(10.5),
        )
        for month in MONTHS
    ]
    rows += [
        (*_make_item_key("undated", ("Z", "Z_2", "C", "D_1")), None, 1, _to_money(1))
    ]
    return rows + rows[::50] + [(*ITEMS[4], MONTHS[9], -1, _to_money(-0.25))] * 300


def _build_closures():
    full_month_closures = [("N_10", date(2014, 2, day)) for day in range(1, 29)]
    days = [
        None,
        *(date(2014, 7, day) for day in (4, 5, 7, 7)),
        date(2016, 12, 30),
        date(2020, 1, 2),
    ]
    return (
        full_month_closures
        + [("N_1", day) for day in days]
        + [("unknown", date(2014, 7, 7))]
    )


def _build_rates(rng):
    def seasonal_rate(step, month):
        return int(300 + 4 * step + 80 * np.cos(month.month / 2) + rng.normal(0, 12))

    series_specs = [
        (MONTHS, lambda step, month: 0),
        (MONTHS, lambda step, month: 17),
        (MONTHS, lambda step, month: 800 - 20 * step),
        (MONTHS[-1:], seasonal_rate),
        (MONTHS[-11:], seasonal_rate),
        (MONTHS[:24], seasonal_rate),
        (MONTHS[::3], seasonal_rate),
        (MONTHS, lambda step, month: int(rng.integers(-3, 4))),
    ]
    series_specs += [(MONTHS, seasonal_rate)] * (len(LEAVES) - len(series_specs))
    rates = [
        (leaf, month, rate_fn(step, month))
        for leaf, (observed_months, rate_fn) in zip(LEAVES, series_specs)
        for step, month in enumerate(observed_months)
    ]
    return [
        (
            *leaf,
            month,
            _randomly_null(rng, rate * 7),
            _randomly_null(rng, rate * 21),
            rate,
            rate // 3,
        )
        for leaf, month, rate in rates
    ]


def _hierarchy_nodes(leaves):
    nodes = {
        (
            *leaf[:geo_depth],
            *[AGGREGATED] * (2 - geo_depth),
            *leaf[2 : 2 + product_depth],
            *[AGGREGATED] * (2 - product_depth),
        )
        for leaf, geo_depth, product_depth in product(leaves, range(3), range(3))
    }
    return sorted(nodes)


def _build_filed_forecasts(rng):
    leaf_without_rates = ("S", "S_9", "C", "D_1")
    nodes_without_leaves = [
        ("E", AGGREGATED, "Q", "Q_1"),
        ("N", "N_2", "C", AGGREGATED),
    ]
    nodes_by_market = {
        1: _hierarchy_nodes(LEAVES[:8]) + nodes_without_leaves,
        2: _hierarchy_nodes([*LEAVES[7:], leaf_without_rates]),
        3: LEAVES[9:11],
    }
    months_by_origin = {
        date(2015, 11, 1): months(2015, 12, 3),
        date(2016, 5, 1): months(2016, 11, 3),
    }
    rows = []
    for (market, nodes), origin, measure, model in product(
        nodes_by_market.items(), months_by_origin, RATES, ["Zed", "alpha", "beta"]
    ):
        if market == 3 and origin.year == 2016:
            continue
        for (i, node), month in product(enumerate(nodes), months_by_origin[origin]):
            if rng.random() < (0.15 if AGGREGATED in node else 0.03):
                continue
            # The first two models have identical means, so they tie.
            mean = float(
                rng.integers(-200, 4000) / 8 if model == "beta" else 37.5 * (i % 13)
            )
            moments = (
                mean,
                float(rng.choice([0, 2.25, 900, 4e5])),
                float(rng.choice([0, 1.5, 700, 3e5])),
            )
            moments = [_randomly_null(rng, moment, 0.003) for moment in moments]
            rows.append((market, origin, measure, model, *node, month, *moments))
    failed_rows = [
        (
            3,
            min(months_by_origin),
            "daily_sales",
            "failed",
            *LEAVES[0],
            month,
            None,
            None,
            None,
        )
        for month in MONTHS[-2:]
    ]
    return rows + failed_rows


def _build_order_tables(rng):
    edge_values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.125,
        -0.125,
        1.005,
    ]

    def random_amount():
        return (
            edge_values[rng.integers(len(edge_values))]
            if rng.random() < 0.3
            else float(rng.integers(1, 9000)) / 8
        )

    line_items = [
        (
            _randomly_null(rng, int(rng.integers(6))),
            _randomly_null(rng, int(rng.integers(6))),
            random_amount(),
            random_amount(),
            _randomly_null(
                rng,
                datetime(1999, 8, 31, 23, 30) + timedelta(days=int(rng.integers(450))),
            ),
            i % 9,
        )
        for i in range(900)
    ]
    return {
        "lineitem": line_items + line_items[::10],
        "orders": [(0, 0), (1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 9), (7, None)],
        "customer": [(0, 0), (1, 0), (2, 1), (3, 3), (4, None)],
        "part": [
            (0, "BOLT", 25, "A"),
            (1, "BOLT", 26, "A"),
            (2, "nut ", 1, None),
            (3, None, 4, "B"),
            (4, "BOLT", None, "B"),
        ],
        "supplier": [(0, 0), (1, 1), (2, 2), (3, 3), (4, None)],
        "nation": [(0, "ALPHA", 0), (1, "BETA", 0), (2, "GAMMA", 1), (3, "DELTA", 9)],
        "region": [(0, "EAST"), (1, "WEST")],
    }
