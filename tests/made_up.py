"""Generators for small test tables. All values, remarks and malformed lines are synthetic."""

import hashlib
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabreg.housing import CSV_COLUMNS, HOUSING

NAN, INF = math.nan, math.inf
START = datetime(2024, 1, 1, tzinfo=UTC)
HEADER = ",".join(CSV_COLUMNS)
GOOD_LINE = "8.3,41,6.9,1.02,322,2.5,37.88,-122.23,4.5"

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_MEASURES = dict.fromkeys(HOUSING.measures, _DOUBLE)
SCHEMAS = {
    "block_groups": {"block_id": _LONG, "county_id": _LONG, **_MEASURES},
    "block_feed": {
        **dict.fromkeys(["record_id", "block_id", "county_id"], _LONG),
        **dict.fromkeys(["surveyed_at", "received_at"], _TIME),
        **_MEASURES,
        "remark": _TEXT,
    },
    "csv_lines": {"file_id": _LONG, "line_no": _LONG, "line_text": _TEXT},
    "past_scores": {
        **{"run_id": _LONG, "model_name": _TEXT, "split": _TEXT, "block_id": _LONG},
        **{"actual": _DOUBLE, "estimate": _DOUBLE},
    },
    "saved_forest": {
        **{"tree_id": _LONG, "node_no": _LONG, "feature": _TEXT},
        **{
            "threshold": _DOUBLE,
            "node_value": _DOUBLE,
            "gain": _DOUBLE,
            "n_rows": _LONG,
        },
    },
    "counties": {"county_id": _LONG, "county_name": _TEXT, "zone_name": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
    "lineitem": {
        "l_orderkey": _LONG,
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _DOUBLE
        ),
    },
}

REMARKS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "null",
        "NaN",
        "#hash",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '","',
    ),
    *("back\\slash", "ends in \\", '\\"'),
    *("two\nlines", "\n", "dos\r\nline", "lone\rreturn", "end\r"),
    *("tab\t", "e\u0301 é \U0001f3e1", "\ufeffmark", "nul\x00byte", "long " * 20_000),
]

EDGE_CASE_LINES = [
    *(
        "",
        "\r",
        " ",
        HEADER,
        HEADER + "\r",
        GOOD_LINE,
        GOOD_LINE + "\r",
        GOOD_LINE + "\r\r",
    ),
    *(",,,,,,,,", ",,,,,,,", GOOD_LINE + ",", GOOD_LINE + ",extra", "1,2,3"),
    "+5,-.5,5.,1.5E-3,NaN,Inf,-Inf,007,1e+2",
    ' 1 ,"2", "3" ," 4 ",""," ",  ,8,9',
    "0." + "3" * 30_000 + ",2,3,4,5,6,7,8,9",
    '"' + 'x"",' * 10_000 + '",2,3,4,5,6,7,8,9',
    *(
        f"{field},2,3,4,5,6,7,8,9"
        for field in (
            '"3,75"',
            '"1',
            '1"',
            '"1""2"',
            "n/a",
            "nan",
            "+Inf",
            "Infinity",
            "1 2",
            ".",
        )
        + ("1d", "0x1p3", "1e", "--1", "1_0", "\t1", "１２", "1.2.3", "-", "-NaN")
    ),
    GOOD_LINE + "\u2028",
]


def draw(salt, key):
    """Hash a salted key to a uniform value in [0, 1) (naive reference implementation)."""
    return int(hashlib.md5(f"{salt}:42:{key}".encode()).hexdigest()[:8], 16) / 2**32


def ids_for_split(split, n_ids):
    """Return the first `n_ids` IDs assigned to the given split."""
    matching_ids = (
        i for i in count(1) if (draw("split", i) < 0.8) == (split == "train")
    )
    return list(islice(matching_ids, n_ids))


def measures(rng, fault_rate=0.0):
    """Generate realistic housing measures with a label that is nonlinear in the inputs."""
    income = round(rng.uniform(0.5, 12), 1)
    latitude = round(rng.uniform(33, 41), 1)
    label = 0.4 + 0.25 * income + abs(latitude - 37) / 2 + rng.gauss(0, 0.1)
    values = [
        *(income, float(rng.randint(1, 52)), rng.uniform(3, 8), rng.uniform(0.8, 1.4)),
        *(float(rng.randint(100, 4000)), rng.uniform(1.5, 4), latitude),
        *(round(rng.uniform(-124, -115), 2), min(round(label, 2), 4.0)),
    ]
    faults = (None, NAN, INF, -INF, 0.0, -0.0, -1.0)
    values = [rng.choice(faults) if rng.random() < fault_rate else v for v in values]
    return dict(zip(HOUSING.measures, values))


def make_blocks(ids, fault_rate=0.0, seed=1, **overrides):
    """Generate block group rows, skewed so that about a third are in county 1."""
    rng = random.Random(seed)
    county_ids = (1, 1, 1, 2, 2, 3, 4, 99, None)
    return [
        {
            "block_id": i,
            "county_id": rng.choice(county_ids),
            **measures(rng, fault_rate),
            **overrides,
        }
        for i in ids
    ]


def make_readings(n_readings, fault_rate=0.0, seed=2):
    """Generate readings in arrival order, with coarse timestamps to hit ties and exact boundaries."""
    rng, rows = random.Random(seed), []
    for record_id in rng.sample(range(10 * n_readings), n_readings):
        received_at = START + timedelta(
            hours=24 * rng.randrange(120), microseconds=rng.randrange(2)
        )
        delay = timedelta(
            hours=rng.choice((-3, 0, 0, 5, 168, 400)), microseconds=rng.randrange(2)
        )
        row = {
            "record_id": record_id,
            "block_id": rng.choice((7, rng.randrange(-5, 30), rng.randrange(590, 640))),
            "county_id": rng.choice((1, 2, None)),
            "surveyed_at": None if rng.random() < 0.1 else received_at - delay,
            "received_at": received_at,
            **measures(rng, fault_rate),
            "remark": REMARKS[len(rows)] if len(rows) < len(REMARKS) else None,
        }
        if rng.random() < 0.5:
            row[HOUSING.label] = rng.choice((None, None, NAN, INF))
        rows.append(row)
    return sorted(
        rows + rng.sample(rows, n_readings // 10), key=lambda row: row["received_at"]
    )


def _csv_lines(rng):
    def make_data_line():
        return ",".join(map(str, measures(rng).values()))

    reversed_header = ",".join(reversed(CSV_COLUMNS))
    quoted_header = ",".join(f' "{name}" ' for name in CSV_COLUMNS)
    files = [
        [HEADER, *EDGE_CASE_LINES, *(make_data_line() for _ in range(150))],
        [reversed_header + "\r", GOOD_LINE, HEADER, reversed_header],
        [quoted_header, GOOD_LINE, HEADER],
        [HEADER],
        [HEADER.lower(), GOOD_LINE, ""],
        [HEADER + ",MedInc", GOOD_LINE + ",1"],
        [HEADER.replace("HouseAge", "MedInc"), GOOD_LINE],
        ["", "1", ""],
        ['id,"a ""b"", c",,note', "1,2.5,,x", "-2", '3,"4', "+4,1e3,,7,8"],
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files, start=1)
        for line_no, text in enumerate(lines, start=1)
    ]


def _past_scores(rng):
    def generate_run(
        run_id, n_blocks, noise_by_model, splits=("train", "test"), actual=None
    ):
        for block_id in range(n_blocks):
            split = rng.choice(splits)
            label = actual or rng.randrange(-5, 60) / 10
            error = rng.choice((-2, -1, 0, 1, 3))
            for model_name, scale in noise_by_model.items():
                yield [
                    run_id,
                    model_name,
                    split,
                    block_id,
                    label,
                    label + scale * error,
                ]

    rows = [
        *generate_run(
            1, 200, {"linear": 0.3, "forest": 0.2, "tuned": 0.1, "Forest ": 0.5}
        )
    ]
    for row in rng.sample(rows, 60):
        row[rng.choice((4, 5))] = rng.choice((None, NAN, INF, -INF))
    rows += [
        *generate_run(2, 20, {"linear": 0.2, "forest": 0.2, "tuned": 0.2}),
        *generate_run(3, 20, {"linear": 0.0, "forest": 0.0, "tuned": 0.1}),
        *generate_run(4, 20, {"linear": 0.1, "forest": 3.0}, actual=0.1),
        *generate_run(5, 20, {"linear": 0.1, "tuned": 0.2}, splits=("test", "TEST")),
        *generate_run(6, 5, {"linear": 0.1, "forest": 0.1}, splits=("train",)),
        *generate_run(
            7,
            1,
            {"linear": 0.1, "forest": 0.3, "tuned": NAN, "rare": 1},
            splits=("test",),
        ),
        *generate_run(8, 30, {"forest": 9.0, "tuned": 5.0}),
    ]
    return [
        dict(zip(SCHEMAS["past_scores"], row)) for row in rows + rng.sample(rows, 80)
    ]


def _forest(rng):
    threshold_ranges = {
        "med_inc": (1, 12),
        "house_age": (1, 52),
        "latitude": (33, 41),
        "rooms_per_hh": (3, 8),
    }

    def generate_subtree(tree_id, node_no, depth):
        is_leaf = depth == 0 or rng.random() < 0.1
        feature = (
            None
            if is_leaf
            else rng.choice([*threshold_ranges] * 8 + ["MED_INC", "med_house_val"])
        )
        threshold = (
            None
            if is_leaf
            else float(rng.randint(*threshold_ranges.get(feature, (0, 5))))
        )
        gain = (
            None if is_leaf else rng.choice([rng.random()] * 12 + [0.0, -1.0, NAN, INF])
        )
        if rng.random() < 0.05:
            threshold = rng.choice((None, NAN, INF, -INF))
        if rng.random() > 0.04:
            yield tree_id, node_no, feature, threshold, rng.uniform(
                0, 5
            ), gain, rng.randrange(50)
        for child in () if is_leaf else (2 * node_no, 2 * node_no + 1):
            yield from generate_subtree(tree_id, child, depth - 1)

    rows = [
        row
        for tree_id in (9, -3, 4, 70, 12, 13)
        for row in generate_subtree(tree_id, 1, 7)
    ]
    rows += [
        *generate_subtree(5, 2, 2),
        (6, 1, None, None, 2.0, None, 9),
        (6, 0, "med_inc", 1.0, 9.0, 1.0, 9),
    ]
    rows += [
        (8, 2**level - 1, "house_age", level - 20.0, level, 0.1, 5)
        for level in range(1, 64)
    ]
    return [dict(zip(SCHEMAS["saved_forest"], row)) for row in rows]


def _generate_embeddings(rng):
    def make_vector():
        shared_factor = rng.gauss(0, 1)
        has_missing = rng.random() < 0.3
        values = [
            shared_factor + 1000,
            rng.gauss(0, 1) - shared_factor,
            0.1,
            rng.random() if has_missing else 0.7,
        ]
        return [*values, rng.choice((None, NAN, INF)) if has_missing else rng.random()]

    vectors = [make_vector() for _ in range(90)] + [
        None,
        [],
        [1.0, 2.0],
        [1.0, 2.0],
        [NAN] * 6 + [1.0],
    ]
    return [{"vec_id": i, "embedding": values} for i, values in enumerate(vectors)]


def _generate_line_items(rng):
    def make_line_item():
        quantity = rng.choice((*range(1, 30), 0, None, NAN))
        price = rng.choice(
            [round(rng.uniform(900, 1100) * (quantity or 1), 2)] * 20 + [None, INF]
        )
        return (
            rng.randrange(80),
            quantity,
            price,
            rng.randrange(5) / 100,
            rng.randrange(4) / 100,
        )

    rows = [make_line_item() for _ in range(300)]
    return [dict(zip(SCHEMAS["lineitem"], row)) for row in rows + rows[:20]]


def generate_edge_case_tables():
    """Generate all tables, covering every kind of bad data the jobs must handle."""
    rng = random.Random(3)
    block_groups = [
        *make_blocks(range(-10, 600), fault_rate=0.03),
        *make_blocks([2**62], county_id=5, **dict.fromkeys(HOUSING.measures)),
        *make_blocks(
            [700],
            county_id=6,
            ave_rooms=1.005,
            ave_bedrms=1,
            population=-2.675,
            ave_occup=1,
        ),
        *make_blocks([701], seed=9),
        *make_blocks([702], seed=9),
    ]
    counties = [(1, "Alder", "coast"), (2, "Alder", "coast")]
    counties += [(3, "Öst", None), (4, "Elm", "Hills ")]
    return {
        "block_groups": block_groups,
        "block_feed": make_readings(400, fault_rate=0.02),
        "csv_lines": _csv_lines(rng),
        "past_scores": _past_scores(rng),
        "saved_forest": _forest(rng),
        "counties": [dict(zip(SCHEMAS["counties"], row)) for row in counties],
        "embeddings": _generate_embeddings(rng),
        "lineitem": _generate_line_items(rng),
    }


def append_parquet_file(data_dir, table, rows):
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), table_dir / file_name
    )


def write_tables(data_dir, tables, files=1):
    """Write each table's rows round-robin across `files` part files and return the data directory."""
    for table, rows in tables.items():
        for offset in range(files):
            append_parquet_file(data_dir, table, rows[offset::files])
    return str(data_dir)
