import json

import pandas as pd
import pytest

from clustermill.clustering.algorithms import Run
from clustermill.errors import InvalidRunError
from clustermill.sources.tables import read_table

PARAMETERS = ("n_clusters", "random_state", "eps", "min_samples", "metric")
SEEDED_PARAMS = {"n_clusters": 2, "random_state": 42}
DEFAULT_PARAMS = {
    "minibatch_kmeans": SEEDED_PARAMS,
    "gmm": SEEDED_PARAMS,
    "agglomerative": {"n_clusters": 2},
    "birch": {"n_clusters": 2},
    "dbscan": {"eps": 1.5, "min_samples": 10, "metric": "euclidean"},
}


def make_config_json(algorithm="dbscan", params="{}", input_type="dense", extra=""):
    return f'{{"algorithm":"{algorithm}","representation":"r","input_type":"{input_type}","params":{params}{extra}}}'


# Synthetic config payloads, most of them intentionally invalid.
CONFIG_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "{}",
    f"[{make_config_json()}]",
    make_config_json()[:-1],
    make_config_json().replace('"', "'"),
    f"\n {make_config_json()}\t",
]
CONFIG_PAYLOADS += [
    make_config_json() + suffix for suffix in (" x", "{}", "]", "}", ",1", ',"a":1')
]
CONFIG_PAYLOADS += [
    make_config_json(extra=f',"note":{value}')
    for value in ("NaN", "01", '{"a":[1,{}]}', '"line\nbreak"', '1,"note":2')
]
CONFIG_PAYLOADS += [
    make_config_json(extra=',"note":{"a":1,"a":2}'),
    make_config_json(extra=',"note":-0'),
]
CONFIG_PAYLOADS += [
    make_config_json().replace('"r"', value) for value in ("null", "5", '["r"]', '""')
]
CONFIG_PAYLOADS += [
    make_config_json(name, input_type="sparse") for name in (*DEFAULT_PARAMS, "GMM")
]
CONFIG_PAYLOADS += [
    make_config_json(params=value)
    for value in ("null", "[]", '"{}"', "0", '{"n_clusters":2}', '{"EPS":1}')
]
CONFIG_PAYLOADS += [
    make_config_json(params=f'{{"eps":{value}}}')
    for value in ("1", "2e-3", "0", "-1", '"1"', "true", "null", "1e999")
]
CONFIG_PAYLOADS += [
    make_config_json(params=f'{{"metric":{value}}}')
    for value in ('"cosine"', '"euclidean"', '"Cosine"', "1")
]
CONFIG_PAYLOADS += [
    make_config_json("gmm", f'{{"{name}":{value}}}')
    for name in SEEDED_PARAMS
    for value in ("0", "-0", "-1", "5.0", "1e1", '"5"', "2147483647", "2147483648")
]


def verdict(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid_param(name, value):
        if name == "metric":
            return value in ("cosine", "euclidean")
        if name == "eps":
            return type(value) in (int, float) and 0 < value < float("inf")
        return type(value) is int and (name != "random_state") <= value < 2**31

    try:
        fields = json.loads(
            payload or "",
            parse_constant=reject_constant,
            parse_int=lambda n: int(n) if n.isdigit() else float(n),
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ["bad_json"]
    if not all(
        isinstance(fields.get(name), str)
        for name in ("algorithm", "representation", "input_type")
    ):
        return ["missing_field"]
    algorithm = fields["algorithm"]
    params = {} if fields.get("params") is None else fields["params"]
    if (
        algorithm in ("agglomerative", "gmm", "birch")
        and fields["input_type"] == "sparse"
    ):
        return ["needs_dense"]
    if algorithm not in DEFAULT_PARAMS:
        return ["unknown_algorithm"]
    if not isinstance(params, dict) or not all(
        k in DEFAULT_PARAMS[algorithm] and is_valid_param(k, v)
        for k, v in params.items()
    ):
        return ["bad_params"]
    return [
        "ok",
        algorithm,
        fields["representation"],
        *map((DEFAULT_PARAMS[algorithm] | params).get, PARAMETERS),
    ]


def assert_validation_result(row, payload):
    expected = verdict(payload)
    actual = [
        row[name] for name in ("status", "algorithm", "representation", *PARAMETERS)
    ]
    assert actual == expected + [None] * (8 - len(expected)), payload


@pytest.mark.parametrize(
    ("algorithm", "representation", "params", "message"),
    [
        ("spectral", "svd_20", {}, "Unknown algorithm 'spectral'"),
        ("birch", "full_sparse", {}, "'birch'.*'full_sparse'"),
        ("gmm", "svd_20", {"eps": 1.0}, "eps"),
        ("dbscan", "svd_20", {"min_samples": 0}, "min_samples"),
    ],
)
def test_invalid_run_configs_are_rejected(algorithm, representation, params, message):
    with pytest.raises(InvalidRunError, match=message):
        Run.of(algorithm, representation, **params)
