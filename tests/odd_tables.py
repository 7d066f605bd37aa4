"""Build a deliberately corrupted copy of the campaign tables. All injected values are synthetic test data."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "campaign_extracts eval_extracts extract_lines feature_dictionary study_features mailing_labels offer_labels "
    "legacy_scores past_units past_scores past_arm_scores scoring_requests"
).split()
KEY_COLUMNS = {
    "row_id",
    "request_id",
    "line_id",
    "line_no",
    "line_text",
    "file_name",
    "file_index",
    "model",
    "tariff_year",
}

EDGE_CASE_VALUES = {
    "int32": [None, 0, 1, -1, 7, 2**31 - 1, -(2**31)],
    "int64": [None, 0, -1, 2**40],
    "double": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.0, 0.5, -3.25, 1e-30],
    "bool": [None],
    "string": [
        None,
        "",
        " ",
        "J",
        "1",
        "7",
        "1\n",
        "٣",
        " 12.50 ",
        "1e3",
        ".5",
        "5.",
        "1d",
        "NaN",
        "missing",
        "it's ${x} \\",
        "😀",
    ],
    "list": [
        None,
        [],
        [0.1],
        [0.0, -0.0, 0.0],
        [0.2, 0.2, None],
        [math.nan, 1.0, 2.0],
        [0.25] * 4,
        [0.0, 1.0, 0.0, 0.0],
    ],
    "timestamp": [None],
}
EDGE_CASE_MODELS = {
    "": 1,
    "Boost_A": 2,
    ' a/b=c, "d"\n%20é ': 3,
    "historical_score": 7,
    "tiny": 12,
}
EDGE_CASE_FILES = {
    "headless.csv": {1: "1,J,N", 2: ""},
    "_odd name%20+.CSV": {
        0: '"",Mailed,"BOUGHT",mailed,"remark"',
        1: 'k,J,"N",N,"a ""b"", c"',
        3: ',"",7',
        4: 'k,J,N,N,in"side',
        5: 'k,J,N,N,"closed"late',
        6: "k,J,N,N,x,surplus",
        7: " ",
        8: 'k,1,0,,"' + '"",' * 5000 + '"',
    },
    "broken_header.csv": {0: 'mailed,"bought', 1: "J,N"},
    "only_key.txt": {0: "Unnamed: 0", 1: "5"},
}


def write_edge_case_tables(
    source_dir: str, target_dir: Path, corruption_rate: float = 0.06
) -> None:
    """Copy the tables, corrupting a fraction of non-key values and adding models with few rows, duplicate requests and malformed files."""
    rng = random.Random(7)
    for table_name in TABLES:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        for field in table.schema:
            replacements = EDGE_CASE_VALUES[str(field.type).split("<")[0].split("[")[0]]
            for row in rows:
                if field.name not in KEY_COLUMNS and rng.random() < corruption_rate:
                    row[field.name] = rng.choice(replacements)
        rows += _build_extra_rows(table_name, rows)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _build_extra_rows(table_name: str, rows: list[dict]) -> list[dict]:
    if table_name in ("past_scores", "past_arm_scores"):
        distinct_rows = list({row["row_id"]: row for row in rows}.values())
        return [
            row | {"model": model}
            for model, size in EDGE_CASE_MODELS.items()
            for row in distinct_rows[size : 2 * size]
        ]
    if table_name == "scoring_requests":
        return rows[:1] * (len(rows) // 2)
    if table_name == "extract_lines":
        lines = [
            (file, line_no, text)
            for file, file_lines in EDGE_CASE_FILES.items()
            for line_no, text in file_lines.items()
        ]
        return [
            dict(zip(rows[0], (line_id, *line))) for line_id, line in enumerate(lines)
        ]
    return []
