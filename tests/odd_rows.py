"""Edge-case rows for every table. All rows, including the corrupted feed lines, are synthetic test data."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGE_ID = 2**40
NOON = datetime(2025, 3, 9, 12)
END_OF_DAY = datetime(2025, 3, 9, 23, 59, 59, 999_999)

LINES = [
    None,
    " \t\r\n\x0b\x0c",
    "?",
    "?? 1:1",
    "1:2 3:4",
    "a b 1:1",
    "a 1:1 2:2",
    "a 1:1 ",
    "a 1:1.",
    "a 1:+1",
    "a 1:1e100",
    "a 1234567890:1",
    "a ١:1",
    "a 2:1 1:1",
    "a 7:1 007:2",
    "a 2:1 1:1 x",
    "\x0bRécit\x0c0:0\t999999999:-0\r\n",
    "a 3:99999999999999999999.5E-09",
    "long " + " ".join(f"{column}:0.5" for column in range(6000)),
]


def _make_run_records() -> list[dict]:
    base_run = {
        "study_id": -1,
        "finished_at": NOON,
        "input_type": "dense",
        "representation": "svd_20",
    }
    dbscan = base_run | {
        "algorithm": "dbscan",
        "param_eps": 0.5,
        "param_min_samples": 5.0,
    }
    gmm = base_run | {"algorithm": "gmm", "param_n_clusters": 2.0}
    failed_save = gmm | {"model_saved": False}
    rows = [
        dbscan | {"ari": -0.00001, "nmi": inf, "n_noise": 2**40, "runtime_sec": nan},
        dbscan
        | {
            "ari": 0.03125,
            "param_eps": 0.7,
            "param_min_samples": 7.0,
            "param_metric": "",
        },
        dbscan | {"ari": 0.12345, "representation": "full_sparse", "runtime_sec": 2.0},
        dbscan | {"ari": 0.00005, "representation": "a/b=c%d?", "runtime_sec": 0.0},
        dbscan | {"ari": 0.001, "representation": "a b c d"},
        dbscan | {"ari": 0.002, "param_eps": -inf},
        gmm | {"ari": 0.0, "silhouette": 0.5},
        gmm | {"ari": -0.0, "silhouette": 0.5, "param_n_clusters": 3.0},
        gmm | {"silhouette": 0.9, "param_n_clusters": 9.0},
        gmm | {"study_id": -2, "param_random_state": nan},
        gmm | {"study_id": -2, "param_random_state": None},
        base_run | {"study_id": -3, "algorithm": "Odd one", "ari": 0.0001},
        failed_save | {"model_save_error": ""},
        failed_save | {"model_save_error": "\nsecond line"},
        failed_save
        | {"model_save_error": ' "quoted", back\\slash\\"\r\nnext\rline \\'},
        failed_save | {"model_save_error": "lone\rreturn"},
        failed_save | {"model_save_error": '""'},
        failed_save | {"model_save_error": "\t"},
        gmm | {"model_saved": None, "model_save_error": "NaN"},
    ]
    return [row | {"run_seq": LARGE_ID + i} for i, row in enumerate(rows)] * 2


def _rows() -> dict[str, list]:
    origin = [0.0] * 20
    unit_vector = [1.0] + [0.0] * 19
    edge_case_runs = {
        ("one point", "svd_20"): {-1: 0},
        ("all alone/%=é", "svd_20"): {-1: 0, -2: 1, -3: 2},
        ("no spread", "svd_20"): {-1: 2**31 - 1, -2: 2**31 - 1, -3: -(2**31), -4: 5},
        ("same centroid", "svd_1"): {-1: 0, -2: 0, -3: 1, -4: 1},
        ("no vectors", "elsewhere"): {-1: 0, -2: 0, -3: 1},
        ("", "svd_3"): {-1: 0},
        ("no targets", "svd_2"): {-99: -1},
        ("zero vectors", "full_sparse"): {-1: 0, -2: 0, -3: 1, -4: 1, -5: 1},
    }
    return {
        "matrix_targets": [(-1, None), (-2, " "), (-3, "Ü"), (-4, "Ü"), (2**62, "")],
        "matrix_columns": [
            (LARGE_ID, None),
            (LARGE_ID + 1, "zeros"),
            (LARGE_ID + 2, "no finite value"),
            (-5, "negative"),
        ],
        "matrix_cells": [(-1, LARGE_ID, -3.0)] * 3
        + [
            (-2, LARGE_ID, -3.0),
            (-2, LARGE_ID + 1, -0.0),
            (-3, LARGE_ID + 1, 0.0),
            (2**62, -5, 1e150),
        ]
        + [
            (-1, LARGE_ID + 2, None),
            (-2, LARGE_ID + 2, nan),
            (-3, LARGE_ID + 2, inf),
            (-4, LARGE_ID + 2, -inf),
        ],
        "feed_lines": [
            (LARGE_ID + i, -100 - i, NOON, line) for i, line in enumerate(LINES)
        ]
        * 2
        + [
            (-3, -1, END_OF_DAY, "tie 1:1"),
            (-2, -1, END_OF_DAY, "winner"),
            (-1, -1, NOON, "late 1:1"),
            (0, -1, END_OF_DAY, "x 1:"),
        ],
        "point_targets": [(-1, "a"), (-2, "a"), (-3, "A"), (-4, None), (-5, "")],
        "dense_points": [
            ("svd_20", -1, origin),
            ("svd_20", -2, [-0.0] * 20),
            ("svd_20", -3, unit_vector),
        ]
        * 2
        + [
            ("svd_20", -4 - i, [invalid_value, *origin[1:]])
            for i, invalid_value in enumerate((None, nan, inf, -inf))
        ]
        + [
            ("svd_20", -8, None),
            ("svd_20", -9, []),
            ("svd_20", -10, [*unit_vector, 0.0]),
            ("SVD_2", -1, [0.0, 0.0]),
        ]
        + [
            ("svd_1", -1 - i, [value])
            for i, value in enumerate((-1.0, 1.0, -2.0, 2.0, 0.0))
        ]
        + [
            ("svd_2", -1, [1e30, 0.0]),
            ("svd_2", -2, [-0.5, -1e-9]),
            ("svd_2", -3, [0.5, -0.0]),
            ("svd_2\n", -1, []),
        ],
        "sparse_points": [
            (-1, 1, 0.0),
            (-2, 1, nan),
            (-3, LARGE_ID, 0.5),
            (-3, LARGE_ID, 0.5),
            (-4, LARGE_ID, 2.0),
            (-99, 1, 1.0),
        ],
        "run_labels": [
            (*run, row_id, label)
            for run, labels in edge_case_runs.items()
            for row_id, label in labels.items()
        ]
        * 2,
        "run_metrics": _make_run_records(),
        "run_configs": [],
        "libsvm_files": [
            (-1, None, "+1 1:1\r2:1 # note\n\n1 00:1\n1 2:1 1:1\n1. 1:1\n-0"),
            (-2, "train", None),
        ],
        "saved_centres": [],
        "saved_projection": [(LARGE_ID + 7, 2.0, unit_vector)],
        "embeddings": [
            (-1, None, 0),
            (-2, [nan] * 64, 0),
            (-3, [1.0] * 64, None),
            (-4, [1.0] * 64, -1),
        ],
    }


def write_with_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    for name, rows in _rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            row if isinstance(row, dict) else dict(zip(table.column_names, row))
            for row in rows
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
