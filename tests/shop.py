"""Synthetic e-commerce dataset in which customers stay within one department, giving models a learnable signal.

Every table ends with synthetic edge-case rows that are deliberately malformed or extreme.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.queries import tables

Y2K = 946_684_800
GAP = 1_209_600
SCHEMAS = {
    **tables.SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, props string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_shipdate timestamp_ntz",
    "orders": "o_orderkey bigint, o_custkey bigint",
}

PLAIN_EDGE_CASE_IDS = [
    "007",
    "#9",
    "caf\u00e9",
    "cafe\u0301",
    "\uff58",
    "\U0002000b",
    "a\u00a0b",
]
PLAIN_EDGE_CASE_IDS += ["\x01x\x00", "null", "{x:1}"]
SPECIAL_EDGE_CASE_IDS = [
    "",
    " 7",
    "box set",
    "a,b",
    "it's",
    'say "x"',
    "back\\slash",
    "two\nlines",
    "cr\r",
]
ITEMS = [str(i) for i in range(110)] + PLAIN_EDGE_CASE_IDS
DEPARTMENTS = [ITEMS[offset::8] for offset in range(8)]

_random = random.Random(7)
_normal = np.random.default_rng(7).standard_normal


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, rows_by_name: dict[str, list]) -> str:
    """Write each table as `<name>.parquet` and return the output directory."""
    for name, rows in rows_by_name.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _with_line_numbers(lines: list[str]) -> list[tuple[int, str]]:
    return [(3 * i + 1, line) for i, line in enumerate(lines)]


def _epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def _make_ratings() -> list[tuple]:
    rows = [
        (
            str(user),
            _random.choice(DEPARTMENTS[user % 8]),
            _random.choice([2, 4, 5, 5]),
            Y2K + user * 99_999 + i * 50,
        )
        for user in range(-20, 120)
        for i in sorted(_random.choices(range(20), k=16))
    ]
    rows += [
        ("guest", _random.choice(DEPARTMENTS[i // 80]), 5, Y2K + i // 3 * 40_000)
        for i in range(600)
    ]
    rows += [("guest", "7", 4, Y2K + 500)] * 400
    rows += [
        ("edge", str(i), 4, ts)
        for i, ts in enumerate([Y2K - 1, Y2K, Y2K + GAP, Y2K + 2 * GAP - 1])
    ]
    rows += [
        ("far", "1", 9, ts)
        for ts in (-GAP - 1, -1, 0, 978_307_199, 978_307_200, 253_402_300_799, 10**17)
    ]
    rows += [("", iid, 5, Y2K + 9) for iid in SPECIAL_EDGE_CASE_IDS * 4]
    return rows + [
        (None, "1", 5, Y2K),
        ("1", None, 5, Y2K),
        ("1", "unloved", None, Y2K),
        ("1", "9", 5, None),
    ]


def _make_rating_lines(ratings: list[tuple]) -> list[str]:
    lines = ["::".join(map(str, row)) for row in ratings[:2900] if row[0] != "3"]
    for i, (uid, iid, rating, ts) in enumerate(ratings[400:900:7]):
        lines.append(f"{uid}::{iid}::{9 - rating}::{ts + i % 2}")
    lines += ["", " \t", "uid::iid::rating::ts", "1::2::5", "1::2::5::6::7"]
    lines += ["::2::5::6", "1::a b::5::6", "1::2::4.5::6"]
    lines += [
        f"\x0b 1::2::+5::+0{Y2K}\r",
        f"1:::2::5::{Y2K}",
        "1::2::5::" + "9" * 19,
        "1::2::\u0665::6",
        "1::2::5::-1",
    ]
    lines += [f"1::unloved::3::{Y2K}", "1::2\r3::5::6", "1::2::1234567890::6"]
    return lines + ["1::2::5::6\u00a0", "1::2::5::6\u2028"]


def _make_views() -> list[tuple]:
    rows = []
    for view_id in range(500):
        seconds = (
            Y2K + _random.randrange(200) * 50_000 + _random.choice([0, 0.25, 0.75])
        )
        arrival_time = _epoch_to_datetime(seconds + _random.choice([1] * 4 + [3 * GAP]))
        visitor_id = _random.choice(
            [0, 0, _random.randrange(30), _random.randrange(30)]
        )
        rows.append(
            (
                view_id,
                visitor_id,
                _random.choice(ITEMS),
                _epoch_to_datetime(seconds),
                seconds,
                arrival_time,
                1,
            )
        )
    late = _epoch_to_datetime(2 * Y2K)
    early = _epoch_to_datetime(0)
    boundary_views = [
        (Y2K + 0.9, early),
        (Y2K + GAP + 0.1, early),
        (Y2K + 2 * GAP + 5, early),
    ]
    boundary_views += [(Y2K + GAP + 99, late), (-0.5, late)]
    for i, (ts, arrival_time) in enumerate(boundary_views):
        rows.append(
            (600 + i, 77, str(i), _epoch_to_datetime(ts), float(ts), arrival_time, None)
        )
    rows += [(700, None, "1", late, 1.0, late, 1), (701, 1, None, late, 1.0, late, 1)]
    rows += [(702, 1, "", None, np.nan, late, 1), (703, 1, "", late, np.inf, late, 1)]
    return rows + rows[:40] + rows[:1] * 150


def _edge_rows() -> list[tuple]:
    rows = [
        (src, dst, _random.randint(1, 4))
        for items in DEPARTMENTS
        for src in items
        for dst in _random.sample(items, 7)
    ]
    rows += [("7", dst, 1) for dst in ITEMS] + [("7", "7", 40)]
    rows += [(f"chain{i}", f"chain{i + 1}", 5) for i in range(21)]
    rows += [(f"ring{i}", f"ring{(i + 1) % 3}", 4 + i) for i in range(3)] + [
        ("loop", "loop", 4)
    ]
    rows += [("1", iid, 4) for iid in SPECIAL_EDGE_CASE_IDS] + [
        ("", "2", 2),
        ("box set", "rare", 3),
        ("source", "lonely", 9),
    ]
    return (
        rows
        + rows[:20]
        + [
            (None, "1", 5),
            ("1", None, 5),
            ("1", "void", None),
            ("1", "void", 0),
            ("7", "7", -30),
        ]
    )


def _adjacency_lines(edges: list[tuple]) -> list[str]:
    lines = []
    for src in ITEMS:
        entries = ", ".join(
            f"'{dst}': {weight}"
            for edge_src, dst, weight in edges[:840]
            if edge_src == src
        )
        lines.append(f'{src},"{{{entries}}}"')
    lines += [
        "1,{'end': 9, 'rare': 1, 'end': 2}\r",
        "2,{}",
        '3,"{}"',
        " 4,{'stuck': 7}",
    ]
    lines += ["stuck,{'rare': 1}", "", ",{'1': 1}"]
    lines += ["5,{'1': 0}", "5,{'1': 01}", "5,{'1': 1 + 1}", "5,{'1': 2.5}"]
    lines += ["5,\"{'1': 2}", "5,{'1': 2,'2': 1}", "5,{'1': 2, }"]
    return [
        "iid,counter",
        *lines,
        lines[0],
        "5,{'1': 2, 'a b': 1}",
        "5,{'1': " + "1" * 19 + "}",
        "5,dict(a=1)",
    ]


def _walk_lines() -> list[str]:
    lines = [
        " ".join(_random.choices(DEPARTMENTS[i % 8], k=_random.randint(2, 25)))
        for i in range(500)
    ]
    return (
        lines
        + lines[:5]
        + [
            "",
            " \t\r",
            "alone",
            "\t1  9\x0c17\x0b1\r",
            "chain3 chain4",
            " ".join(["7"] * 1200),
        ]
    )


def _pair_lines() -> list[str]:
    lines = [
        "{}, {}, 1".format(*_random.sample(DEPARTMENTS[i % 8], 2)) for i in range(200)
    ]
    lines += ["{}, {}, 0".format(*_random.sample(ITEMS, 2)) for _ in range(200)] + [
        "7, 15, 1"
    ] * 90
    lines += [
        "",
        "in_item, out_item, label",
        "1, 2",
        "1, 2, 1, 1",
        ", 2, 1",
        "1, 2, 2",
        "1, 2, 1.0",
        "1, 2, 01",
    ]
    lines += ["1,1,1", " 1 ,\t9 , 0\r", "1, 9, 1", "box set, 1, 0"]
    return lines + ["zero, zero, 1", "short, nowhere, 0", "twin, 0, 1"]


def _vector_rows() -> list[tuple]:
    centers = _normal((8, 128))
    rows = [
        (iid, (centers[i % 8] + _normal(128)).tolist())
        for i, iid in enumerate(ITEMS + SPECIAL_EDGE_CASE_IDS[:2])
    ]
    base_vector = rows[0][1]
    rows += [
        ("twin", base_vector),
        ("!twin", base_vector),
        ("double", [2 * x for x in base_vector]),
        ("huge", [3e38] * 128),
    ]
    rows += [("tiny", [1e-44] + [0.0] * 127), ("missing", None)]
    rows += [("short", base_vector[:64]), ("empty", []), ("zero", [-0.0] * 128)]
    return rows + [
        (str(value), [value] + base_vector[1:])
        for value in (None, np.nan, np.inf, -np.inf)
    ]


def _centroid_rows() -> list[tuple]:
    rows = [
        (90 - 3 * i, (row / np.linalg.norm(row)).tolist())
        for i, row in enumerate(_normal((30, 128)))
    ]
    return rows + [
        (-5, rows[0][1]),
        (2**40, rows[1][1]),
        (1000, [0.0] * 128),
        (1001, [1.0]),
    ]


def _recommendation_rows() -> list[tuple]:
    rows = [
        (iid, _random.sample(DEPARTMENTS[i % 8], 12))
        for i, iid in enumerate(ITEMS)
        if i % 11
    ]
    rows += [
        ("0", []),
        ("11", [None]),
        ("22", [None, "6", "22", "6", "gone"]),
        ("33", ITEMS),
        ("iid", ['"iid":"']),
    ]
    return rows + [(iid, SPECIAL_EDGE_CASE_IDS) for iid in SPECIAL_EDGE_CASE_IDS]


def _request_rows() -> list[tuple]:
    items = ITEMS[:40] + ["7"] * 25 + SPECIAL_EDGE_CASE_IDS + [None, "unknown"]
    k_values = [None, 0, 1, 5, 12, 13, -1, -12, -13, 2**31 - 1, -(2**31)]
    timestamps = [None, _epoch_to_datetime(-0.5)] + [
        _epoch_to_datetime(Y2K + 900 * i - 0.001) for i in range(20)
    ]
    return [
        (i, _random.choice(items), _random.choice(k_values), _random.choice(timestamps))
        for i in range(600)
    ]


def _random_local_timestamp() -> datetime | None:
    """Return a naive timestamp around the North American spring DST transition, or occasionally None."""
    offset = timedelta(
        days=_random.choice([0, 14, 28]),
        minutes=20 * _random.randrange(9),
        seconds=_random.random(),
    )
    return datetime(2024, 3, 10, 1) + offset if _random.random() < 0.95 else None


def _event_rows() -> list[tuple]:
    payloads = [f'{{"k": {i}}}' for i in range(12)] + [
        '{"k": "3"}',
        '{"a": [1], "k": "x\\"y"}',
        '{"k": ""}',
    ]
    payloads += [None, "", "{}", '{"k": null}', '{"a": {"k": 1}}', '[{"k": 1}]']
    payloads += ['{"k": 1', '{"k": 1} x', "{'k': 1}", "5"]
    user_ids = [None, 1, 1, 1, *range(9)]
    return [
        (
            i,
            _random_local_timestamp(),
            _random.choice(user_ids),
            _random.choice(payloads),
        )
        for i in range(600)
    ]


def _order_line_rows() -> list[tuple]:
    order_keys = [1] * 20 + list(range(40))
    part_keys = [None, *range(15)]
    return [
        (
            *map(_random.choice, (order_keys, part_keys, [None, 1, 2])),
            _random_local_timestamp(),
        )
        for _ in range(600)
    ]


def _tables() -> dict[str, list]:
    ratings, edges = _make_ratings(), _edge_rows()
    return {
        "ratings": ratings,
        "rating_lines": _with_line_numbers(_make_rating_lines(ratings)),
        "view_events": _make_views(),
        "graph_edges": edges,
        "adjacency_lines": _with_line_numbers(_adjacency_lines(edges)),
        "walk_lines": _with_line_numbers(_walk_lines()),
        "pair_lines": _with_line_numbers(_pair_lines()),
        "item_vectors": _vector_rows(),
        "cell_centroids": _centroid_rows(),
        "served_lists": _recommendation_rows(),
        "lookup_requests": _request_rows(),
        "events": _event_rows(),
        "lineitem": _order_line_rows(),
        "orders": [(key, key % 7 or None) for key in range(35)],
    }


TABLES = _tables()


def edge_weights() -> Counter:
    """Return the total weight per (src, dst), skipping rows with nulls or non-positive weights."""
    weights = Counter()
    for src, dst, weight in TABLES["graph_edges"]:
        if None not in (src, dst, weight) and weight > 0:
            weights[src, dst] += weight
    return weights
