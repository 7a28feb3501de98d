import json
import re

import pandas as pd
import pytest

from clustermill.cli import main
from tests.frames import make_sparse_vectors


def test_end_to_end_from_libsvm_file_to_predictions(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    features = [
        " ".join(f"{column}:{value}" for column, value in enumerate(row, 1) if value)
        for row in make_sparse_vectors(80)
    ]
    lines = [f"{index % 2} {text}" for index, text in enumerate(features)]
    (tmp_path / "rows.txt").write_text(
        "\n".join(["# made-up rows", *lines, "", "0 broken"])
    )
    assert re.search(r"stored\s*\|80", run_cli("ingest @rows.txt @raw --libsvm"))
    assert re.search(
        rf"unique_rows\s*\|{len(set(features))}\.0", run_cli("inspect @raw")
    )
    assert re.search(
        r"svd_3\s*\|80", run_cli("preprocess @raw @processed @models --all-rows")
    )

    run_name = "gmm_svd_3_n_clusters-3_random_state-42"
    assert run_name in run_cli(
        "experiment @processed @results @models gmm svd_3 --n-clusters 3"
    )
    assert (
        json.loads((tmp_path / "results" / "configs" / f"{run_name}.json").read_text())[
            "input_type"
        ]
        == "dense"
    )
    assert run_name in run_cli(
        "experiments @processed @results @models --settings @results/configs --resume"
    )

    run_cli("predict @processed @models @predicted gmm svd_3 --n-clusters 3")
    paths = ("results/run_labels.parquet", "predicted/labels.parquet")
    stored, predicted = (
        pd.read_parquet(tmp_path / path).sort_values("row_id").label.tolist()
        for path in paths
    )
    assert stored == predicted


def test_stream_command_processes_available_input(
    spark, small_folder, tmp_path, capsys
):
    spark.read.parquet(f"{small_folder}/feed_lines.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    main(
        [
            "stream",
            f"{tmp_path}/inbox",
            f"{tmp_path}/scores",
            "score-rows",
            "--tables",
            small_folder,
        ]
    )
    assert "n_unknown" in capsys.readouterr().out
    main(["stream", f"{tmp_path}/inbox", f"{tmp_path}/state", "ingest"])
    main(["publish", f"{tmp_path}/state", f"{tmp_path}/raw"])
    assert "stored_entries" in capsys.readouterr().out


def test_expected_errors_exit_with_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Missing input.*matrix_cells"):
        main(["inspect", str(tmp_path)])
