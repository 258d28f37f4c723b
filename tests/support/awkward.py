"""Small edge-case versions of every standard table, with ties, nulls, boundary values and skewed keys.

All values are synthetic, including the deliberately corrupted ones.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tallyhouse.schemas import TABLES
from tests.support.rows import Record, delivery, to_money, transaction, write_parquet

MERCHANTS = [
    "Corner Shop",
    "CORNER SHOP!",
    "corner shop #2",
    "Café Ünü",
    "İK Markt",
    "食堂",
    "",
    " ",
    'A, "B"\\',
]
CATEGORIES = [
    "grocery",
    "grocery",
    "Grocery",
    "grocery ",
    "fuel",
    "rent",
    "fun",
    "All",
    "",
    "ü",
]
CODES = [
    "5411",
    "5422",
    "5912",
    "4121",
    "4111",
    "5812",
    "5814",
    "0742",
    "541",
    "54111",
    "ab",
    "٥٤١١",
    "5411\n",
]
CURRENCIES = ["USD", "USD", "USD", "EUR", "GBP", "usd", "DOLLAR"]
AMOUNTS = [
    "0",
    "-1",
    "-0.99",
    "-25",
    "5",
    "10",
    "10",
    "500",
    "1000",
    "12.34",
    "100000.01",
    "-1000000.01",
]

AMOUNT_TEXTS = [
    "12.50",
    "12.5",
    "12",
    "12.505",
    "-12.505",
    "$1,234.50",
    "-$8.00",
    " 7 ",
    "+3",
    "0",
    "1000000",
]
AMOUNT_TEXTS += [
    "1000000.001",
    "99999999.995",
    "9999999999999.995",
    "1e3",
    ".5",
    "5.",
    "n/a",
    "١٢",
    "\t4",
]
TIME_TEXTS = [
    "2025-03-01",
    " 2025-03-01 ",
    "2025-03-01 08:15:00",
    "2025-01-31T08:15:00",
    "2024-12-30 23:59:59",
]
TIME_TEXTS += [
    "2025-02-28",
    "1970-01-01",
    "2025-02-29",
    "2025-03-01 24:00:00",
    "2025-03-01T08:15:00Z",
    "3/1/25",
]


def write_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    ledger = _generate_ledger(rng)
    runs = _generate_model_runs(rng)
    tables = {
        "ledger": ledger,
        "ledger_replica": _generate_replica(rng, ledger),
        "raw_transactions": _feed(rng, ledger),
        "merchant_categories": [
            {"merchant": name, "category": "listed"}
            for name in ("Corner Shop", "", "No")
        ],
        "budgets": _budgets(),
        "stored_predictions": _generate_predictions(rng, ledger),
        "model_runs": runs,
        "model_versions": _generate_model_versions(rng, runs),
        "forecast_points": _generate_forecast_points(rng),
        "evaluation_reports": _generate_reports(),
        "incoming_lines": [
            {"line_text": text}
            for text in (None, "", 't,"acc_pool_01"', "t,acc_pool_012", "acc_00000002")
        ],
    }
    for name, rows in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet", TABLES[name], rng.sample(rows, len(rows))
        )


def _inject_nulls(rng: Random, row: Record, *excluded_columns: str) -> Record:
    return {
        name: value if name in excluded_columns or rng.random() > 0.06 else None
        for name, value in row.items()
    }


def _choose_skewed_value(rng: Random, hot_value, default_value):
    """Return ``hot_value`` with probability 1/3, otherwise ``default_value``."""
    return hot_value if rng.random() < 1 / 3 else default_value


def _generate_ledger(rng: Random) -> list[Record]:
    def make_row() -> Record:
        # Cluster timestamps around midnight so rows fall on whole-day window boundaries or one microsecond either side.
        offset = timedelta(
            days=rng.randrange(115), microseconds=rng.choice([0, 0, 1, -1, 45 * 10**9])
        )
        amount = rng.choice([rng.choice(AMOUNTS), rng.randrange(9000) / 100])
        merchant, amount = _choose_skewed_value(
            rng, ("Streamer", "9.99"), (rng.choice(MERCHANTS), amount)
        )
        return transaction(
            _choose_skewed_value(
                rng, datetime(2025, 3, 1), datetime(2024, 12, 1) + offset
            ),
            amount,
            merchant=merchant,
            account_id=_choose_skewed_value(
                rng, "pooled", rng.choice(["a", "A", "b", "c", "d", ""])
            ),
            category=rng.choice(CATEGORIES),
            mcc=rng.choice(CODES),
            currency=rng.choice(CURRENCIES),
            city=rng.choice(["", " padded ", "two\nlines", "cr\r\nlf", "#1"]),
            is_recurring=rng.random() < 0.5,
            normalized_amount=to_money(amount),
            created_at=datetime(2025, 3, 21, microsecond=rng.randrange(10**6)),
        )

    edge_case_rows = [
        transaction("2025-03-02", 5, account_id="single"),
        transaction(None, None, account_id="unusable"),
        *[
            transaction(f"2025-01-{day:02d}", 0.1, account_id="constant", category="x")
            for day in range(1, 32)
        ],
        *[
            transaction("2025-02-03", amount, account_id="zero sum", category="x")
            for amount in (7, -7)
        ],
        *[
            transaction(
                f"2025-0{month}-04", -month, account_id="reversed", category="x"
            )
            for month in (1, 3)
        ],
    ]
    return [
        _inject_nulls(rng, make_row(), "tx_id") for _ in range(700)
    ] + edge_case_rows


def _generate_replica(rng: Random, ledger: list[Record]) -> list[Record]:
    def make_replica_row(row: Record) -> Record:
        amount = row["amount"] and float(row["amount"]) + rng.choice(
            [0, 0, 1e-9, 0.004, 0.006]
        )
        mutations = [{}] * 8 + [
            {"tx_id": None},
            {"tx_id": "unknown"},
            {"category": None},
            {"merchant": "new"},
        ]
        double_fields = {
            "amount": None if amount is None else float(amount),
            "normalized_amount": None,
        }
        return {
            **row,
            **double_fields,
            **rng.choice([*mutations, {"amount": math.nan}]),
        }

    return [
        make_replica_row(row)
        for row in ledger
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]


def _feed(rng: Random, ledger: list[Record]) -> list[Record]:
    tx_ids = (
        [row["tx_id"] for row in ledger[:40]]
        + [f"new{n}" for n in range(200)]
        + ["x" * 51, "y" * 256, ""]
    )

    def make_row() -> Record:
        return delivery(
            _choose_skewed_value(rng, "resent", rng.choice(tx_ids)),
            rng.choice(TIME_TEXTS),
            rng.choice(AMOUNT_TEXTS),
            currency=rng.choice(CURRENCIES),
            merchant=rng.choice([*MERCHANTS, "m" * 255, "m" * 256]),
            mcc=rng.choice(CODES),
            account_id=rng.choice(
                ["pooled", "a", "b", "constant", "single", "reversed", "z" * 51]
            ),
            description=rng.choice(
                ["fresh fruit", "TAXI ride\nhome", "", "lunch " * 300]
            ),
            source_file=rng.choice(["one.csv", "two.csv"]),
            landed_at=datetime(2025, 3, 3)
            + timedelta(microseconds=rng.choice([-1, 0, 1])),
        )

    rows = [
        _inject_nulls(rng, make_row(), "row_id", "source_file", "landed_at")
        for _ in range(600)
    ]
    return rows + rows[:20] + rows[:1] * 100


def _budgets() -> list[Record]:
    settings = {
        "pooled": (100, 50),
        "a": (0, 80),
        "b": (None, 95),
        "c": (300, None),
        "d": (-5, 50),
    }
    settings |= {"single": ("6.25", 80), "constant": (1, 50), "idle": (10, 60)}
    return [
        {
            "account_id": account_id,
            "monthly_budget": to_money(budget),
            "alert_threshold": threshold,
        }
        for account_id, (budget, threshold) in settings.items()
    ]


def _generate_predictions(rng: Random, ledger: list[Record]) -> list[Record]:
    def make_row(prediction_id: int) -> Record:
        is_anomaly = rng.random() < 0.2
        scores = [rng.random()] * 6 + [0.25, -1.0, math.nan, math.inf]
        return {
            "id": prediction_id,
            "transaction_id": _choose_skewed_value(
                rng, ledger[0], rng.choice(ledger[:150])
            )["tx_id"],
            "predicted_category": rng.choice(["grocery", "transport", ""]),
            "anomaly_score": 0.9 if is_anomaly else rng.choice(scores),
            "is_anomaly": is_anomaly,
            "prediction_timestamp": datetime(2025, 3, rng.randint(1, 3), 4),
        }

    return [
        _inject_nulls(rng, make_row(prediction_id), "id")
        for prediction_id in range(400)
    ]


def _generate_model_runs(rng: Random) -> list[Record]:
    def make_row(run_index: int) -> Record:
        metric_columns = ("anomaly_rate", "mean_reconstruction_error", "forecast_std")
        return {
            "run_id": f"run{run_index}",
            "sweep_id": _choose_skewed_value(rng, 5, rng.randrange(9)),
            "account_id": rng.choice("abcdefgh"),
            "model_family": rng.choice(
                ["isolation_forest", "autoencoder", "seasonal", "arima", "ARIMA"]
            ),
            "config": f"setting={run_index}",
            "started_at": datetime(2025, 3, rng.randint(1, 2)),
            **{
                name: rng.choice([0.05, 0.1, 0.15, 0.15, math.nan, math.inf])
                for name in metric_columns
            },
        }

    non_null_columns = ("run_id", "sweep_id", "model_family", "config", "started_at")
    return [
        _inject_nulls(rng, make_row(run_index), *non_null_columns)
        for run_index in range(400)
    ]


def _generate_model_versions(rng: Random, runs: list[Record]) -> list[Record]:
    return [
        {
            "account_id": run["account_id"] or "orphan",
            "model_name": run["model_family"] + "_production",
            "version_no": version_no,
            "stage": rng.choice(["Production", "Staging", "Archived", None]),
            "run_id": rng.choice([run["run_id"]] * 5 + [None]),
        }
        for version_no, run in enumerate(rng.choices(runs, k=300))
    ]


def _generate_forecast_points(rng: Random) -> list[Record]:
    actuals = {
        "mixed": [0.0, 1.5, -2.0, 40.0, math.nan, math.inf, None],
        "constant": [0.1],
        "unseen": [None],
    }
    return [
        {
            "run_id": run_id,
            "ds": date(2025, 3, rng.randint(1, 20)),
            "actual": rng.choice(choices),
            "predicted": rng.choice([0.0, 1.0, 38.5, 38.5, -math.inf, None]),
        }
        for run_id, choices in actuals.items()
        for _ in range(40)
    ]


def _generate_reports() -> list[Record]:
    report = {
        "anomaly_detection": {
            "anomalies_found": 21,
            "total_records": 100,
            "anomaly_rate": 0.21,
            "more": [],
        },
        "forecasting": {
            "z": {"status": "success"},
            "a.b": {"status": "success"},
            "m": {"status": "Success"},
        },
    }
    valid_json = json.dumps(report)
    bodies = [
        valid_json,
        json.dumps(report, indent=2),
        valid_json[:-1],
        valid_json[:40],
        valid_json + "}",
        "",
        None,
        "[]",
        "7",
        "{}",
    ]
    bodies += [
        '{"anomaly_detection": null, "forecasting": {}}',
        '{"anomaly_detection": {"anomaly_rate": 0.2}}',
    ]
    bodies += [
        '{"forecasting": {"arima": {"status": "failed", "error": "} \\" success"}, "none": null}}'
    ]
    file_names = [
        f"ml_evaluation_{day}_031500.json"
        for day in ("20250312", "20250313", "00000000", "2025031")
    ]
    file_names += [
        "ML_EVALUATION_20250301_031500.json",
        "old_ml_evaluation_20250301_031500.json",
        "notes.txt",
    ]
    rows = [
        {"file_path": f"{n}/{name}", "body": body}
        for n, body in enumerate(bodies)
        for name in file_names
    ]
    return [
        *rows,
        {"file_path": file_names[0], "body": valid_json},
        {"file_path": file_names[0] + "/", "body": valid_json},
    ]
