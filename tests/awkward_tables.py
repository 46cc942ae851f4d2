"""Generate a small version of the shop tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

from __future__ import annotations

import random
import shutil
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

USER_HEADER = [
    "user_id",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior",
    "reordered",
]
PRODUCT_HEADER = [
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "add_to_cart_order",
    "department_id",
    "aisle_id",
]

VALID_CELLS = ["1", "1", "1", "2", "1.0", "2.0"]
EDGE_CASE_CELLS = [
    "0",
    "-0",
    "-0.0",
    "0.0",
    "+1",
    "01",
    "1.",
    "1.00",
    "1e0",
    "10e-1",
    " 1",
    "1\t",
    ".5",
    "-0.5",
    "6",
    "6.5",
    "7",
    "10",
    "10.0",
    "23.9",
    "24",
    "30",
    "30.01",
    "100.0",
    "1.05",
    "135",
    "9007199254740991",
    "9007199254740992",
    "9007199254740993",
    "1e400",
    "inf",
    "-Infinity",
    "",
    "",
    "NA",
    "N/A",
    "null",
    "NaN",
    "-1.#IND",
    "#N/A N/A",
    " NA",
    "none",
    " ",
    "1d",
    "0x1",
    "1_0",
    "２",
    "1e",
    "true",
    "x",
    'a"b',
    "1\r",
    "\ufeff1",
    "1\u2028",
    "1\x0b",
    '"1"',
    '"1.0"',
    '""',
    '"NA"',
    '"1,0"',
    '"say ""hi"", ok"',
    '""""',
    '","',
    '" 1"',
]
MALFORMED_CELLS = ['"1', '"1"x', '"', '"a""']
FILE_NAME_TEMPLATES = [
    *["orders_{}.csv"] * 12,
    "Filiale Süd {}.csv",
    "注文{}.csv",
    "\U0001f6d2{}.csv",
    "～{}.csv",
    "a/../{}.csv",
    "_{}.csv",
    "<b>{}&.csv",
    "50%+{}[1].csv",
    "{}.csv.csv",
    "{}.CSV",
    "{}.csv.tmp",
]

VALID_JSON_VALUES = ["1", "2", "3.0", '"4"', "5e0"]
EDGE_CASE_JSON_VALUES = [
    "0",
    "-0.0",
    "6",
    "7",
    "23",
    "30",
    "30.5",
    "2.5",
    "-1",
    "1e999",
    "9007199254740992",
    "123456789012345678901234567890123456789012345",
    '" 3 "',
    '"+3"',
    '"inf"',
    '"3d"',
    '"NaN"',
    '""',
    '"\\u0033"',
    "null",
    "true",
    "[3]",
    "{}",
    '"{}"',
]
EDGE_CASE_BODIES = [
    "",
    " ",
    "null",
    "3",
    '"text"',
    "[]",
    "{}",
    "{'order_dow': 1}",
    "1,2",
    "1],[2",
    '{"predictions": []}',
    '{"predictions": null}',
    '{"predictions": {}}',
    '{"features": []}',
    '{"predictions": "[]"}',
    '{"Predictions": [1]}',
    '[{"predictions": [1]}]',
]

KEY = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
MIDNIGHT = datetime(2025, 3, 31, tzinfo=timezone.utc)


class _DataGenerator(random.Random):
    def mostly(self, common_values: list, edge_cases: list, edge_rate: float = 0.1):
        return self.choice(edge_cases if self.random() < edge_rate else common_values)

    def ids(self, count: int) -> list[int]:
        """Generate increasing IDs in consecutive runs separated by large gaps."""
        steps = (
            self.mostly([1], [2, 9_000, 70_000, 2**41], 0.05) for _ in range(count)
        )
        return list(accumulate(steps, initial=self.choice([0, 0, -5, 8_188])))[1:]

    def time(self) -> datetime:
        days = self.choice([0, 1, 7, 8, 16, 21, 22, 60, -2])
        seconds = self.choice([0, 0, -0.000001, 100, 280, 460.5, 640.5, 900, 40_000])
        return MIDNIGHT + timedelta(days=-days, seconds=seconds)

    def names(self, count: int) -> list[str]:
        return [
            self.choice(FILE_NAME_TEMPLATES).format(index) for index in range(count)
        ]

    def header(self, columns: list[str]) -> list[str]:
        target_column = self.choice(columns)
        edge_cases = [
            self.sample(columns, len(columns)),
            [name for name in columns if name != target_column],
            [target_column, *columns],
            [*columns, "note", ""],
            [f'"{name}"' for name in columns],
            [f" {name}" if name == target_column else name for name in columns],
            [";".join(columns)],
            ["1", "2", "3"],
        ]
        return self.mostly([columns], edge_cases, 0.4)

    def csv_lines(self, columns: list[str]) -> list[str]:
        header = self.header(columns)
        edge_rate = self.choice([0, 0.02, 0.1, 0.4])
        lines = [",".join(header)]
        edge_case_cells = EDGE_CASE_CELLS * 9 + MALFORMED_CELLS
        for _ in range(self.choice([0, 1, 3, 10, 16, 40])):
            width = self.mostly(
                [len(header)], [1, len(header) - 1] * 9 + [len(header) + 1], edge_rate
            )
            cells = (
                self.mostly(VALID_CELLS, edge_case_cells, edge_rate)
                for _ in range(width)
            )
            lines.append(self.mostly([",".join(cells)], [*lines, "", " \t"], edge_rate))
        lines = self.mostly([lines], [["", "\t", *lines], [], [" "]])
        return self.mostly([lines], [[f"\ufeff{line}\r" for line in lines]])

    def json_object(self, values: dict[str, str], edge_rate: float) -> str:
        pairs = list(values.items())
        key = self.choice(list(values))
        edge_cases = [
            pairs[::-1],
            pairs[1:],
            [(key, "null"), *pairs],
            [*pairs, (key.upper(), "99")],
        ]
        edge_cases.append(
            [(name.title() if name == key else name, value) for name, value in pairs]
        )
        pairs = self.mostly([pairs], edge_cases, 3 * edge_rate)
        text = ", ".join(f'"{name}": {value}' for name, value in pairs)
        return self.mostly([f"{{{text}}}"], EDGE_CASE_JSON_VALUES, edge_rate / 2)

    def features(self, names: list[str], edge_rate: float) -> str:
        values = {
            name: self.mostly(VALID_JSON_VALUES, EDGE_CASE_JSON_VALUES, edge_rate)
            for name in names
        }
        return self.json_object(values, edge_rate)

    def user_record(self, edge_rate: float) -> str:
        values = {
            "source": self.mostly(
                ['"webapp"', '"scheduled"'], EDGE_CASE_JSON_VALUES, edge_rate
            ),
            "user_id": self.mostly(VALID_JSON_VALUES, EDGE_CASE_JSON_VALUES, edge_rate),
            "features": self.features(USER_HEADER[1:4], edge_rate),
        }
        return self.json_object(values, edge_rate)

    def whole_text(self, text: str) -> str:
        mutations = [text[:-1], f"{text} x", text * 2, f"\n{text} "]
        return self.mostly([text], mutations * 4 + EDGE_CASE_BODIES)

    def body(self) -> str:
        edge_rate = self.choice([0, 0.03, 0.2])
        record_indices = range(self.randint(1, 4))
        if self.random() < 0.3:
            key = "features"
            items = [self.features(PRODUCT_HEADER, edge_rate) for _ in record_indices]
        else:
            key = "predictions"
            items = [self.user_record(edge_rate) for _ in record_indices]
        return self.whole_text(f'{{"{key}": [{", ".join(items)}]}}')

    def typed_row(self, columns: list[str]) -> list:
        edge_case_days = [None, float("nan"), float("inf"), -0.0, 0.0, 0.5, 30.0, 30.5]
        edge_case_codes = [None, 0, -1, 6, 7, 21, 23, 24, 134, 135]
        return [
            (
                self.mostly([1.0, 20.0], edge_case_days)
                if "days" in name
                else self.mostly([1, 2], edge_case_codes, 0.04)
            )
            for name in columns
        ]


def _build_raw_tables(gen: _DataGenerator) -> dict[str, tuple[dict, list]]:
    files = {name: gen.csv_lines(USER_HEADER) for name in gen.names(200)}
    for name, lines in list(files.items())[:30]:
        variants = [
            lines,
            [*lines, ""],
            [f"{line}\r" for line in lines],
            lines[:1] + lines[:0:-1],
        ]
        files[f"good_{name}"] = gen.choice(variants)
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in zip(gen.ids(len(file_lines)), file_lines)
    ]
    file_rows = [(name, gen.time().replace(microsecond=0)) for name in list(files)[2:]]
    line_columns = {"file_name": TEXT, "line_no": KEY, "line_text": TEXT}
    return {
        "raw_files": ({"file_name": TEXT, "arrived_at": TIME}, file_rows),
        "raw_lines": (line_columns, lines),
    }


def _build_text_tables(gen: _DataGenerator) -> dict[str, tuple[dict, list]]:
    def generate_csv(header: list[str]) -> str:
        return "\n".join(gen.csv_lines(header)) + gen.choice(["", "\n"])

    names = gen.names(150)
    headers = [USER_HEADER, PRODUCT_HEADER]
    entry_templates = ["{}", "{}", " {}\r\n", "\t{}", "{}\u00a0", "gone_{}", "", " "]
    entries = [
        gen.choice(entry_templates).format(name) for name in gen.choices(names, k=70)
    ]
    return {
        "good_files": (
            {"file_name": TEXT, "arrived_at": TIME, "csv_text": TEXT},
            [
                (name, gen.time(), generate_csv(gen.mostly(headers[:1], headers)))
                for name in names
            ],
        ),
        "score_ledger": ({"entry_no": KEY, "entry": TEXT}, list(enumerate(entries))),
        "uploads": (
            {
                "upload_id": KEY,
                "file_name": TEXT,
                "uploaded_at": TIME,
                "csv_text": TEXT,
            },
            [
                (key, "upload.txt", gen.time(), generate_csv(gen.choice(headers)))
                for key in gen.ids(200)
            ],
        ),
    }


def _build_log_tables(gen: _DataGenerator) -> dict[str, tuple[dict, list]]:
    def maybe_null(value):
        return gen.mostly([value], [None])

    requests = [(key, gen.time(), maybe_null(gen.body())) for key in gen.ids(600)]
    predictions = [
        (
            gen.choice([1, 1, 1, 2, -3]),
            gen.whole_text(gen.features(USER_HEADER[1:4], 0.15)),
            gen.randint(0, 1),
            Decimal(gen.choice([0, 1234, 5000, 10000])).scaleb(-4),
            gen.mostly(
                ["scheduled", "webapp"], ["", "Webapp", "scheduled ", "*", "all"]
            ),
            gen.choice(["v1.0", "v0.9"]),
        )
        for _ in range(400)
    ]
    summaries = [
        *(
            f'{{"criticality": "{grade}", "missing_column": false}}'
            for grade in ("None", "Low")
        ),
        '{"criticality": "High", "missing_column": true}',
        '{"criticality": "medium"}',
        '{"criticality": 3, "missing_column": "true"}',
        '{"missing_column": 1}',
        "{",
        "null",
        '{"criticality": "Low", "criticality": "Medium"}',
    ]
    names = gen.names(60)
    count_columns = ("rows_total", "rows_valid", "rows_invalid")
    return {
        "predict_requests": (
            {"request_id": KEY, "received_at": TIME, "body": TEXT},
            requests + gen.choices(requests[:50], k=100),
        ),
        "predictions": (
            dict(
                id=KEY,
                user_id=KEY,
                input_features=TEXT,
                prediction_result=pa.int32(),
                probability=pa.decimal128(6, 4),
                source=TEXT,
                model_version=TEXT,
                created_at=TIME,
            ),
            [
                (
                    key,
                    *gen.mostly(predictions, predictions[:2], 0.3),
                    maybe_null(gen.time()),
                )
                for key in gen.ids(2500)
            ],
        ),
        "ingestion_stats": (
            {"id": KEY, "run_id": TEXT, "file_name": TEXT}
            | dict.fromkeys(count_columns, pa.int32())
            | {"error_summary": TEXT, "ingested_at": TIME},
            [
                (
                    key,
                    "1.5",
                    maybe_null(gen.choice(names)),
                    maybe_null(gen.choice([0, 10, 20])),
                    9,
                )
                + (
                    maybe_null(gen.choice([0, 1, 10])),
                    maybe_null(gen.choice(summaries)),
                )
                + (maybe_null(gen.time()),)
                for key in gen.ids(200)
            ],
        ),
    }


def _build_labelled_tables(gen: _DataGenerator) -> dict[str, tuple[dict, list]]:
    def get_column_types(columns: list[str]) -> dict:
        return {
            name: pa.float64() if "days" in name else pa.int32() for name in columns
        }

    def generate_label() -> int | None:
        return gen.mostly([0, 1], [None, 2, -1])

    names = gen.names(150)
    return {
        "user_orders": (
            {"row_no": KEY, "user_id": KEY} | get_column_types(USER_HEADER[1:]),
            [
                (key, *gen.typed_row(USER_HEADER[:4]), generate_label())
                for key in gen.ids(1203)
            ],
        ),
        "product_lines": (
            {"line_id": KEY, "file_name": TEXT}
            | get_column_types([*PRODUCT_HEADER, "reordered"]),
            [
                (
                    key,
                    gen.mostly(names, names[:1], 0.33),
                    *gen.typed_row(PRODUCT_HEADER),
                    generate_label(),
                )
                for key in gen.ids(900)
            ],
        ),
    }


def write_edge_case_tables(output_dir: Path, saved_models: Path, seed: int = 7) -> None:
    gen = _DataGenerator(seed)
    for build_tables in (
        _build_raw_tables,
        _build_text_tables,
        _build_log_tables,
        _build_labelled_tables,
    ):
        for name, (columns, rows) in build_tables(gen).items():
            records = [
                dict(zip(columns, row, strict=True))
                for row in gen.sample(rows, len(rows))
            ]
            table = pa.Table.from_pylist(records, pa.schema(columns))
            pq.write_table(table, output_dir / f"{name}.parquet")
    shutil.copyfile(saved_models, output_dir / saved_models.name)
