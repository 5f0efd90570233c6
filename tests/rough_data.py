"""Build a copy of the sample tables with every data quality issue their contracts allow. All issues are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_SITES = (
    "",
    " ",
    "null",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "😀",
    "～",
    "#1",
)
EDGE_CASE_TAGS = ("", " lead", "NA", "tail\\", '"', "a\r\nb", "tab\t")
# The first two fall in a DST gap and a DST overlap, respectively, in the test session's time zone.
EDGE_CASE_TIMES = (
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
)
EDGE_CASE_MODELS = ("SQUARED", "absolute/squared=2", "01", "모델 1", "")
EDGE_CASE_FILES = {
    "header only.csv": ["time,pv_id,coord1,coord2"],
    "_hidden/with slash": [
        'nins,"time",pv_id,coord1,coord2,type',
        ' 1e2 , 2024-03-10 02:30:00.25 ,"a ""b"", c",.5,-1.,"NA"',
        "1,2024-03-10 02:30:00-00:30, x ,1,2,",
        '1,2024-03-10 02:30:00,x,1,2,"open',
        "1d,2024-03-10 02:30:00,x,1,2,",
        "1,2024-02-30 02:30:00,x,1,2,",
        "1,2024-02-03,x,1,2,",
        " ",
        ",,,,,",
    ],
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Corrupt the tables, shuffle their rows, and write each as a directory of three Parquet files."""
    rng = random.Random(7)
    tables = {
        path.stem: pq.read_table(path)
        for path in Path(source_dir).glob("*.parquet")
        if path.stem in _CORRUPTORS_BY_TABLE
    }
    for name, table in sorted(tables.items()):
        rows = _CORRUPTORS_BY_TABLE[name](table.to_pylist(), rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )


def _inject_missing_values(rows: list[dict], draw: random.Random) -> list[dict]:
    for row in rows:
        for column, value in row.items():
            if (
                column not in ("row_id", "msg_id", "model_name")
                and draw.random() < 0.04
            ):
                row[column] = (
                    float("nan")
                    if isinstance(value, float) and draw.random() < 0.5
                    else None
                )
    return rows


def _corrupt_observations(rows: list[dict], draw: random.Random) -> list[dict]:
    for row in _inject_missing_values(rows, draw):
        for column, edge_cases in (
            ("pv_id", EDGE_CASE_SITES),
            ("obs_type", EDGE_CASE_TAGS),
            ("obs_time", EDGE_CASE_TIMES),
        ):
            if draw.random() < 0.03:
                row[column] = draw.choice(edge_cases)
    return rows


def _labelled(rows: list[dict], draw: random.Random) -> list[dict]:
    """Corrupt the rows, null out `dew_point`, and skew a third of them to one site, half of those to one timestamp."""
    for row in _corrupt_observations(rows, draw):
        row["dew_point"] = None
        if draw.random() < 1 / 3:
            row.update(
                pv_id="PV_20",
                obs_time=draw.choice([row["obs_time"], datetime(2024, 4, 13, 12)]),
            )
    return rows


def _inject_duplicates(
    rows: list[dict], key_cols: tuple[str, ...], corrupt_fn, draw: random.Random
) -> list[dict]:
    distinct_rows = corrupt_fn(
        list({tuple(row[key] for key in key_cols): row for row in rows}.values()), draw
    )
    return distinct_rows + draw.choices(distinct_rows, k=len(distinct_rows) // 5)


def _corrupt_model_outputs(rows: list[dict], draw: random.Random) -> list[dict]:
    edge_case_rows = [
        {**row, "model_name": name}
        for name in EDGE_CASE_MODELS
        for row in rows
        if row["model_name"] == "squared"
    ]
    unmatched_rows = [
        {"row_id": row_id, "model_name": "leafwise", "prediction": 1.0}
        for row_id in range(5)
    ]
    return _inject_duplicates(
        rows + edge_case_rows + unmatched_rows,
        ("row_id", "model_name"),
        _inject_missing_values,
        draw,
    )


def _corrupt_lines(rows: list[dict], draw: random.Random) -> list[dict]:
    edge_case_lines = [
        (name, line) for name, lines in EDGE_CASE_FILES.items() for line in lines
    ]
    return rows + [
        {"line_id": i - 100, "file_name": name, "line_text": line}
        for i, (name, line) in enumerate(edge_case_lines)
    ]


_CORRUPTORS_BY_TABLE = {
    "pv_train": _labelled,
    "pv_test": _corrupt_observations,
    "submission_sample": _corrupt_observations,
    "pv_feed": lambda rows, draw: _inject_duplicates(
        rows, ("msg_id",), _corrupt_observations, draw
    ),
    "pv_csv_lines": _corrupt_lines,
    "cluster_centroids": lambda rows, draw: rows,
    "val_predictions": lambda rows, draw: [
        *_inject_missing_values(rows, draw),
        {**rows[0], "row_id": -1},
    ],
    "test_predictions": _corrupt_model_outputs,
}
