"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import (
    bpe,
    decontamination,
    language_id,
    licenses,
    simhash,
    substring_dedup,
    suffix_dedup,
    url_filter,
    vector_search,
)
from footfall.llm.token_counts import TokenLedger
from footfall.llm.vocabulary import load_vocabulary
from footfall.scratch import materialize
from footfall.session import build_session, release_work_dirs

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Without a session of the caller's, its intermediate tables are removed."""
    args = _build_parser().parse_args(argv)
    session = spark or build_session()
    args.command(session.read.parquet(args.input), args).write.parquet(args.output)
    if spark is None:
        release_work_dirs(session)


def encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode(docs, load_vocabulary(args.tokenizer))


def decode(encoded: DataFrame, args: Arguments) -> DataFrame:
    """Turn token ids back into texts."""
    return bpe.decode(encoded, load_vocabulary(args.tokenizer)).drop("token_ids")


def identify_languages(docs: DataFrame, args: Arguments) -> DataFrame:
    """Predict the language of each text."""
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    return language_id.identify(docs, language_id.train(labelled))


def drop_near_duplicates(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def scan_licenses(docs: DataFrame, args: Arguments) -> DataFrame:
    """Find the licenses that each text names or quotes."""
    return licenses.scan_licenses(docs)


def judge_pages(pages: DataFrame, args: Arguments) -> DataFrame:
    """Allow or block each page, by rules and by the links between hosts."""
    named = {url_filter.ALLOW: args.allow, url_filter.BLOCK: args.block}
    split = [
        (verdict, name.partition("/"))
        for verdict, names in named.items()
        for name in names
    ]
    rules = [
        url_filter.Rule(verdict, host, f"/{path}") for verdict, (host, _, path) in split
    ]
    propagation = url_filter.Propagation(domain_share=args.domain_share)
    return url_filter.classify_pages(pages, rules, propagation)


def remove_repeated_bytes(docs: DataFrame, args: Arguments) -> DataFrame:
    """Cut out the long byte strings that occur more than once."""
    return suffix_dedup.remove_repeats(docs, args.min_bytes)


def remove_repeated_words(docs: DataFrame, args: Arguments) -> DataFrame:
    """Cut out the long word sequences that occur more than once."""
    return substring_dedup.remove_repeats(docs, args.min_words)


def count_tokens(docs: DataFrame, args: Arguments) -> DataFrame:
    """Commit new, revised or deleted documents to a ledger, and write its totals."""
    ledger = TokenLedger(docs.sparkSession, args.ledger)
    if args.delete:
        ledger.commit(args.batch, deletes=docs)
    else:
        ledger.commit(args.batch, docs, [load_vocabulary(args.tokenizer)])
    return ledger.totals()


def decontaminate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop the documents that quote a benchmark, or cut out what they quote."""
    clean = (
        decontamination.remove_leaks
        if args.spans_only
        else decontamination.drop_contaminated
    )
    return clean(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window_words
    )


def search(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Find the embeddings with the highest inner product for each row of a table of queries."""
    vector = vector_search.fixed_point("embedding", args.scale).alias("vector")
    index = materialize(vector_search.build_index(embeddings.select("vec_id", vector)))
    queries = embeddings.sparkSession.read.parquet(args.queries).select(
        "vec_id", vector
    )
    return vector_search.top_k(index, queries.toDF("query_id", "vector"), args.k)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, **numbers: int) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        sub.add_argument("input", help="Parquet table to read")
        sub.add_argument("output", help="folder to write, which must not exist")
        for option, default in numbers.items():
            flag = f"--{option.replace('_', '-')}"
            sub.add_argument(
                flag, type=int, default=default, help="default: %(default)s"
            )
        return sub

    counting = add(count_tokens)
    counting.add_argument("--ledger", required=True, help="folder of the ledger")
    counting.add_argument(
        "--batch", required=True, help="a retry under this name counts once"
    )
    counting.add_argument(
        "--delete", action="store_true", help="take the documents out"
    )
    for sub in (add(encode), add(decode), counting):
        sub.add_argument(
            "--tokenizer", help="vocabulary file (default: one in $TOKENIZER_DIR)"
        )
    add(identify_languages).add_argument(
        "--labelled", help="table to learn from (default: input)"
    )
    add(
        drop_near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    add(scan_licenses)
    judging = add(judge_pages)
    for flag in ("--allow", "--block"):
        judging.add_argument(flag, action="append", default=[], metavar="HOST/PATH")
    judging.add_argument(
        "--domain-share",
        type=float,
        default=0.0,
        help="what a host passes on to its domain",
    )
    add(remove_repeated_bytes, min_bytes=suffix_dedup.MIN_BYTES)
    add(remove_repeated_words, min_words=substring_dedup.MIN_WORDS)
    cleaning = add(decontaminate, window_words=decontamination.WINDOW_WORDS)
    cleaning.add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    cleaning.add_argument(
        "--spans-only", action="store_true", help="keep the rest of a document"
    )
    add(search, k=10, scale=1024).add_argument(
        "--queries", required=True, help="table like input"
    )
    return parser


if __name__ == "__main__":
    main()
