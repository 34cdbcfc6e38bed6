"""Small test tables covering the edge cases that the jobs must handle. All data is synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from patronlens import schema
from patronlens.schema import CAMPAIGN_FLAGS, CHANNEL_COLUMNS, MEASURES, SPEND_COLUMNS

LEVELS = {
    "education": ["school", "college", "degree"],
    "marital_status": ["single", "married", "séparé"],
}

_RAW_CATEGORY_VALUES = {
    "education": [
        "school",
        " College ",
        "DEGREE",
        "degree",
        "",
        "  ",
        "n/a",
        "ÉCOLE",
        "école",
        "\tschool",
        None,
    ],
    "marital_status": [
        "single",
        "Married",
        "SÉPARÉ",
        "school",
        "Ω",
        "𝒳",
        "ｚ",
        "",
        None,
    ],
}
_DATES = [
    *(
        "2020-02-29",
        " 2021-07-04 ",
        "31-12-2019",
        "03/04/2020",
        "04/23/2020",
        "1582-10-10",
        "0001-01-01",
    ),
    *(
        "2021-02-29",
        "31/04/2020",
        "0000-01-01",
        "2020-1-05",
        "2020-01-05 10:00",
        "٢٠٢٠-01-05",
        "2020-01-05\t",
    ),
    *("", None),
]
_REMARKS = [
    None,
    None,
    None,
    "",
    " ",
    'said "no, thanks"',
    "back\\slash\\",
    "ünï, " * 2000,
]
_EDGE_CASE_INCOMES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -500.0, 9e11]
_EDGE_CASE_NUMBERS = [
    "1.5",
    "+3",
    " 4",
    "1e3",
    "٣",
    "-",
    "2147483647",
    "2147483648",
    "-2147483648",
    "00000000007",
    '"8"',
]
_EDGE_CASE_SCORES = [
    None,
    [],
    [0.5],
    [math.nan, None, 0.2],
    [math.inf, -0.0, 0.0],
    [0.0, 0.0, -3.0, 7.0],
]
_START = datetime(2024, 1, 1)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all eight tables to ``output_dir`` as Parquet files."""
    rng = random.Random(7)
    ids = [-5, 0, 2**63 - 1, *rng.sample(range(1, 2**40), 597)]
    clustering_schema = to_arrow_schema(
        schema.CLASSIFICATION_ROW_SCHEMA[: -len(CAMPAIGN_FLAGS)]
    )
    tables = {
        "campaign_customers": (
            _generate_customers(rng, ids),
            to_arrow_schema(schema.CUSTOMER_SCHEMA),
        ),
        "customer_updates": (
            _shuffle_with_duplicates(rng, _generate_updates(rng, ids)),
            to_arrow_schema(schema.CUSTOMER_UPDATE_SCHEMA),
        ),
        "export_lines": (
            _shuffle_with_duplicates(rng, _generate_export_lines(rng)),
            to_arrow_schema(schema.EXPORT_LINE_SCHEMA),
        ),
        "classification_rows": (
            _generate_numeric_rows(rng, [None, -1, 3]),
            to_arrow_schema(schema.CLASSIFICATION_ROW_SCHEMA),
        ),
        "clustering_rows": (_generate_numeric_rows(rng, []), clustering_schema),
        "prediction_log": (
            _shuffle_with_duplicates(rng, _generate_predictions(rng)),
            to_arrow_schema(schema.PREDICTION_SCHEMA),
        ),
        "category_levels": (_build_levels_table(), None),
        "personas": (_build_personas_table(), None),
    }
    for name, (rows, arrow_schema) in tables.items():
        table = pa.Table.from_pylist(rows, arrow_schema) if arrow_schema else rows
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_measures(rng: random.Random, wealth: float) -> dict:
    """Generate purchase measures correlated with wealth, with occasional refunds or very large spend values."""
    measures = {"children": rng.randint(0, 3), "recency_days": rng.randint(0, 99)}
    measures |= {
        name: int(300 * wealth ** (1 + index % 3) * rng.uniform(0.7, 1.3))
        for index, name in enumerate(SPEND_COLUMNS)
    }
    measures |= {name: rng.randint(0, 3 + int(8 * wealth)) for name in CHANNEL_COLUMNS}
    if rng.random() < 0.03:
        measures[rng.choice(SPEND_COLUMNS)] = rng.choice([-40, -1, 900, 3000])
    return measures


def _generate_customer(rng: random.Random, customer_id: int | None) -> dict:
    wealth = rng.random()
    record = {
        "store_id": 1 if rng.random() < 0.4 else rng.randint(2, 60),
        "year_birth": (
            rng.choice([1890, 71]) if rng.random() < 0.02 else rng.randint(1950, 1998)
        ),
        **{
            name: rng.choice(raw_values)
            for name, raw_values in _RAW_CATEGORY_VALUES.items()
        },
        "income": (
            rng.choice(_EDGE_CASE_INCOMES)
            if rng.random() < 0.1
            else round(9e4 * wealth, rng.choice([-4, 2]))
        ),
        "dt_customer": rng.choice(_DATES),
        **_generate_measures(rng, wealth),
        **{name: rng.choices([0, 1, 2], [90, 9, 1])[0] for name in CAMPAIGN_FLAGS},
        "complain": int(rng.random() < 0.01),
        "z_cost_contact": 3,
        "z_revenue": None,
        "remarks": rng.choice(_REMARKS),
    }
    record["accepted_cmp5"] = 0
    return {"id": customer_id} | {
        name: None if rng.random() < 0.01 else value for name, value in record.items()
    }


def _generate_customers(rng: random.Random, ids: list[int]) -> list[dict]:
    customers = [_generate_customer(rng, customer_id) for customer_id in ids]
    customers[5] |= {"spend_meat": 2**31 - 1, "spend_home": 2**31 - 1}
    customers[6] |= {"spend_meat": -(2**31)}
    return customers[:-40] + [
        customers[9] | {"id": customer["id"]} for customer in customers[-40:]
    ]


def _generate_updates(rng: random.Random, ids: list[int]) -> list[dict]:
    """Generate skewed updates: about a third belong to one customer, and many have tied timestamps."""
    updates = []
    for update_id in range(400):
        customer_id = rng.choices(
            [ids[3], rng.choice(ids[:150]), rng.randint(1, 30), None], [33, 50, 14, 3]
        )[0]
        updated_at = _START + timedelta(
            hours=12 * rng.randint(0, 12), microseconds=-rng.randint(0, 1)
        )
        timestamps = {
            "updated_at": updated_at,
            "received_at": updated_at + timedelta(days=rng.choice([0, 0, 400])),
        }
        updates.append(
            {
                "update_id": update_id,
                **timestamps,
                **_generate_customer(rng, customer_id),
            }
        )
    return updates


def _format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_export_lines(rng: random.Random) -> list[dict]:
    """Generate a mix of valid and deliberately malformed CSV lines."""
    lines = [
        _format_csv_line(list(_generate_customer(rng, rng.randint(1, 500)).values()))
        for _ in range(300)
    ]
    defaults = ["1"] * len(schema.CUSTOMER_SCHEMA)
    for index, values in {
        0: ["", '""', "9223372036854775808", "9223372036854775807"],
        2: _EDGE_CASE_NUMBERS,
    }.items():
        lines += [
            ",".join([*defaults[:index], value, *defaults[index + 1 :]])
            for value in values
        ]
    lines += [
        ",".join([*defaults[:5], value, *defaults[6:]])
        for value in ("1.", ".5", "NaN", "-0.50", "9" * 400, '""')
    ]
    lines += [
        ",".join([*defaults[:-1], value])
        for value in ('"open', 'in"side', '"a"b', '""""', "a,b", '"a\\"', "")
    ]
    lines += [None, "", " ", "1,2,3", "," * 28, ",".join(schema.CUSTOMER_SCHEMA.names)]
    rng.shuffle(lines)

    header = ",".join(schema.CUSTOMER_SCHEMA.names)
    files = {
        "big.csv": [header, *lines[20:]],
        "small.csv": [header.upper(), *lines[:20]],
        "cut.csv": [header[:30]],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]


def _generate_numeric_rows(rng: random.Random, invalid_labels: list) -> list[dict]:
    """Generate feature rows where a tenth duplicate one row, one flag is constant and one group is a singleton."""
    rows = []
    for index in range(600):
        wealth = rng.random()
        band = (
            rng.choice(invalid_labels)
            if invalid_labels and rng.random() < 0.03
            else (wealth > 0.35) + (wealth > 0.8)
        )
        codes = {
            "year_birth": rng.randint(0, 29),
            "education": rng.randint(0, 2),
            "marital_status": 0,
        }
        flags = {name: int(rng.random() < 0.1) for name in CAMPAIGN_FLAGS} | {
            "accepted_cmp5": 0
        }
        values = (
            rows[1]
            if index % 10 == 9
            else {**codes, "income": band, **_generate_measures(rng, wealth), **flags}
        )
        rows.append(values | {"row_id": 2**33 * index - 100})
    rows[0]["education"] = 4
    return rows


def _generate_predictions(rng: random.Random) -> list[dict]:
    """Generate predictions with a hot ``case_id``, a single-class model and model names that differ only by case."""
    predictions = []
    for prediction_id in range(900):
        model = rng.choices(["tree", "Tree", "über", "blind"], [40, 25, 30, 5])[0]
        label = (
            1
            if model == "blind"
            else rng.choices([0, 1, 2, 7, None], [35, 35, 22, 3, 5])[0]
        )
        scores = [
            round(rng.random() / 2 + (band == label) / 4, rng.choice([1, 9]))
            for band in range(3)
        ]
        scored_at = _START + timedelta(
            hours=12 * rng.randint(0, 6), microseconds=-rng.randint(0, 1)
        )
        predictions.append(
            {
                "prediction_id": prediction_id,
                "case_id": 0 if rng.random() < 0.33 else rng.randint(1, 150),
                "store_id": rng.choices([1, rng.randint(2, 40), None], [40, 55, 5])[0],
                "model_name": model,
                "scored_at": scored_at,
                "received_at": scored_at + timedelta(days=rng.choice([0, 0, 400])),
                "label": label,
                "prediction": (
                    label
                    if rng.random() < 0.5 and label != 7
                    else rng.choice([0, 1, -1, None])
                ),
                "probability": (
                    rng.choice(_EDGE_CASE_SCORES) if rng.random() < 0.1 else scores
                ),
            }
        )
    return predictions


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with some duplicated once and one duplicated many times."""
    with_duplicates = rows + rng.sample(rows, 30) + [rows[10]] * 100
    return rng.sample(with_duplicates, len(with_duplicates))


def _build_levels_table() -> pa.Table:
    rows = [
        (level, attribute, level_no)
        for attribute in LEVELS
        for level_no, level in enumerate(LEVELS[attribute])
    ]
    arrow_schema = pa.schema(
        {"level_name": pa.string(), "attribute": pa.string(), "level_no": pa.int32()}
    )
    return pa.table(list(zip(*rows, strict=True)), schema=arrow_schema)


def _build_personas_table() -> pa.Table:
    """Build personas, including an identical pair to test tie-breaking by lowest ID and one far from all customers."""
    spends = {2**40: 20, 7: 120, -3: 120, 12: 260, 5: -100_000}
    measures = {
        name: [spend if name in SPEND_COLUMNS else 2 for spend in spends.values()]
        for name in MEASURES
    }
    names = ["thrifty", "average", "twin", "lavish", "nobody"]
    columns = {name: pa.array(values, pa.int32()) for name, values in measures.items()}
    return pa.table({"persona_id": list(spends), "persona_name": names, **columns})
