import random

import pytest

from clustermill.execution import create_small_frame
from clustermill.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.llm.corpus import with_conflicting_columns

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "ample.net", "/en/x/"),
]


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic (url, blocked) pairs. About a third are blocked by host and another sixth by path."""
    rng = random.Random(seed)
    hosts = ["casino", "pills", "garden", "museum", "weather", "library"]
    paths = ["xxx", "news", "maps", "docs"]
    samples = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(10**6))
        for _ in range(count)
    ]
    return [
        (
            f"https://{host}{n}.example/{path}/{n % 97}",
            host in hosts[:2] or path == paths[0],
        )
        for host, path, n in samples
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, True),
        ("https://unlabelled.example/", None),
        ("no scheme", False),
    ]
    return fit_url_model(
        create_small_frame(
            spark, make_labelled_urls(1, 400) * 2 + edge_case_rows, LABELLED_SCHEMA
        ),
        max_examples=300,
    )


def test_classifies_held_out_urls_by_host_and_path(spark, model):
    actual = classify_urls(
        create_small_frame(spark, make_labelled_urls(2, 500), LABELLED_SCHEMA), model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in actual) >= 490
    assert all(0 < row.score < 1 and row.rule is None for row in actual)


def test_score_does_not_depend_on_token_separators(spark, model):
    urls = [
        (f"https://{host}/news/1", True)
        for host in ("my.pills.example", "my-pills.example", "my__pills-example")
    ]
    assert (
        len(
            {
                row.score
                for row in classify_urls(
                    create_small_frame(spark, urls, LABELLED_SCHEMA), model
                ).collect()
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "rows",
    [[("http://pills.example/", True), ("http://maps.example/", False)], [("", True)]],
)
def test_too_few_urls_for_holdout_split(spark, rows):
    labelled_df = create_small_frame(spark, rows, LABELLED_SCHEMA)
    actual = classify_urls(labelled_df, fit_url_model(labelled_df)).collect()
    assert all((row.verdict == "block") == row.blocked for row in actual)


def test_applies_longest_matching_rule_to_edge_case_urls(spark, model):
    long_path = "/" + "docs/" * 100_000
    default_verdict = "block" if model.bias >= 0 else "allow"
    expected = {
        "http://Casino.EXAMPLE.net/en/A?q=/#x": (
            "casino.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://museum.net?to=http://a.net/": ("museum.net", "", None, "allow"),
        "://gardenÉ.planet/news\n#": ("gardenÉ.planet", "/news\n", None, "allow"),
        f"http://museum1.example{long_path}": (
            "museum1.example",
            long_path,
            None,
            "allow",
        ),
        "casino.net/": ("", "", None, default_verdict),
        "": ("", "", None, default_verdict),
        None: ("", "", None, default_verdict),
    }
    pages = create_small_frame(
        spark, [(None, url) for url in expected] * 2, "page_id bigint, url string"
    )
    actual = classify_urls(
        with_conflicting_columns(pages, "host", "score", "verdict", "c1"), model, RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected
    assert [row.c1 for row in actual] == ["mine"] * 2 * len(expected)


def test_empty_tables(spark, model):
    empty_df = create_small_frame(spark, [], LABELLED_SCHEMA)
    pages = create_small_frame(spark, make_labelled_urls(3, 9), LABELLED_SCHEMA)
    assert classify_urls(empty_df, model, RULES).collect() == []
    assert {
        row.verdict for row in classify_urls(pages, fit_url_model(empty_df)).collect()
    } == {"allow"}
