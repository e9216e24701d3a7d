import pytest

from footfall.llm.__main__ import main
from footfall.llm.tables import PAGES
from tests.llm.corpus import write_corpus
from tests.support import make_df, collect_rows

TEXTS = ["Released under the MIT License.", "Who wrote it? Nobody knows."]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command on tables in tmp_path and collects one column."""
    write_corpus(
        tmp_path, TEXTS, [(1, "who wrote it")], [(1, [1.0]), (2, [0.5]), (3, [-1.0])]
    )

    def run_command(command, table, column, options=""):
        paths = [f"{tmp_path}/{name}.parquet" for name in (table, command)]
        main([command, *paths, *options.format(tmp=tmp_path).split()], spark)
        result = spark.read.parquet(paths[1])
        return [
            value
            for (value,) in collect_rows(
                result.orderBy(result.columns[0]).select(column)
            )
        ]

    return run_command


def test_encode_decode_round_trip_and_token_count(run):
    token_ids = run("encode", "documents", "token_ids")
    assert run("decode", "encode", "text") == TEXTS
    totals = run(
        "count-tokens", "documents", "n_tokens", "--ledger {tmp}/ledger --batch first"
    )
    assert totals == [sum(map(len, token_ids))]


def test_decontaminate_and_search_read_second_input_table(run):
    decontaminate_options = "--benchmark {tmp}/benchmark.parquet --spans-only"
    assert run("decontaminate", "documents", "text", decontaminate_options) == [
        TEXTS[0],
        "Nobody knows.",
    ]
    search_options = "--queries {tmp}/embeddings.parquet --k 1"
    assert run("search", "embeddings", "vec_id", search_options) == [2, 1, 2]


def test_parses_url_rules_as_host_and_path(spark, tmp_path, run):
    pages = [(1, "http://a.test/ads/1", None), (2, "http://a.test/", None)]
    make_df(spark, pages, PAGES.schema).write.parquet(f"{tmp_path}/crawl.parquet")
    rules = run("judge-pages", "crawl", "rule", "--allow test --block a.test/ads/")
    assert rules == ["a.test/ads/", "test/"]
