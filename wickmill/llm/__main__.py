"""Corpus preparation CLI. Each subcommand reads a Parquet table of documents and writes a new table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wickmill.llm.decontamination import drop_contaminated
from wickmill.llm.documents import repartition_if_small
from wickmill.llm.lines import MIN_DOCUMENTS, drop_common_lines
from wickmill.llm.piece_encoding import encode
from wickmill.llm.piece_model import PieceModel
from wickmill.llm.pii import redact_pii
from wickmill.llm.prefix_trie import PrefixTrie
from wickmill.llm.quality import POLICIES, STANDARD_POLICY, drop_low_quality
from wickmill.llm.repeats import MIN_LENGTH, drop_repeats
from wickmill.llm.search import RankingConfig, build_index, search
from wickmill.llm.secret_scan import redact_secrets
from wickmill.llm.sharding import assign_shards, write_shards
from wickmill.llm.simhash import MAX_DISTANCE, drop_near_duplicates
from wickmill.llm.token_counts import count_tokens
from wickmill.llm.toxicity import fit_toxicity, score_toxicity
from wickmill.session import build_session

_POLICIES = {policy.version: policy for policy in POLICIES}


def _filter(docs: DataFrame, policy: str) -> DataFrame:
    return drop_low_quality(docs, _POLICIES[policy])


def _decontaminate(docs: DataFrame, benchmark: str) -> DataFrame:
    return drop_contaminated(docs, docs.sparkSession.read.parquet(benchmark))


def _score(docs: DataFrame, labels: str) -> DataFrame:
    return score_toxicity(
        docs, fit_toxicity(docs, docs.sparkSession.read.parquet(labels))
    )


def _search(docs: DataFrame, items: str, depth: int) -> DataFrame:
    return search(
        build_index(docs), docs.sparkSession.read.parquet(items), RankingConfig(depth)
    )


def _build_trie(turns: DataFrame) -> DataFrame:
    return PrefixTrie(turns).nodes()


def _write_table(_docs: DataFrame, result: DataFrame, path: str) -> None:
    result.write.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wickmill.llm", description="Prepare a text corpus, one step at a time."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="step")

    def add_step(
        name: str, operator: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("documents", help="Parquet table with doc_id and text")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(operator=operator, write=_write_table)
        return subparser

    filter_parser = add_step(
        "filter", _filter, "drop the documents that a quality policy rejects"
    )
    filter_parser.add_argument(
        "--policy", choices=_POLICIES, default=STANDARD_POLICY.version
    )
    dedup_lines_parser = add_step(
        "dedup-lines",
        drop_common_lines,
        "keep long lines that many documents share in one of them",
    )
    dedup_lines_parser.add_argument("--min-documents", type=int, default=MIN_DOCUMENTS)
    dedup_docs_parser = add_step(
        "dedup-documents",
        drop_near_duplicates,
        "keep one document of each group of near copies",
    )
    dedup_docs_parser.add_argument(
        "--max-distance", type=int, default=MAX_DISTANCE, help="in bits of the SimHash"
    )
    dedup_passages_parser = add_step(
        "dedup-passages", drop_repeats, "cut out passages that also occur earlier"
    )
    dedup_passages_parser.add_argument(
        "--min-length", type=int, default=MIN_LENGTH, help="in bytes"
    )
    decontaminate_parser = add_step(
        "decontaminate", _decontaminate, "drop the documents that quote a benchmark"
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="Parquet table with item_id and text"
    )
    add_step("redact", redact_secrets, "mask credentials, also encoded ones")
    add_step(
        "redact-personal",
        redact_pii,
        "mask personal data, as learned from the votes of labelers",
    )
    search_parser = add_step(
        "search", _search, "rank the documents for each of some texts"
    )
    search_parser.add_argument(
        "--items", required=True, help="Parquet table with item_id and text"
    )
    search_parser.add_argument(
        "--depth",
        type=int,
        default=RankingConfig().depth,
        help="documents to list for each",
    )
    add_step(
        "prefix-trie",
        _build_trie,
        "find shared prefixes; the table has conv_id, turn, role and text instead",
    )
    toxicity_parser = add_step(
        "score-toxicity", _score, "fit the toxicity network and score every document"
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="Parquet table with doc_id and toxic"
    )
    for subparser in (
        add_step("encode", encode, "give BPE token ids"),
        add_step("count", count_tokens, "count unigram tokens"),
    ):
        subparser.add_argument(
            "--model",
            type=PieceModel.load,
            required=True,
            help="SentencePiece model file",
        )
    shard_parser = add_step(
        "shard",
        assign_shards,
        "write the documents in shards, with equal texts together",
    )
    shard_parser.set_defaults(write=write_shards)
    size_group = shard_parser.add_mutually_exclusive_group(required=True)
    size_group.add_argument("--capacity", type=int, help="bytes that a shard holds")
    size_group.add_argument(
        "--shards", type=int, help="number of shards of nearly equal size"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one step. Fails without modifying the output folder if it already exists."""
    options = vars(_build_parser().parse_args(argv))
    master, input_path, output_path, operator, write = map(
        options.pop, ("master", "documents", "output", "operator", "write")
    )
    docs = repartition_if_small(build_session(master).read.parquet(input_path))
    write(docs, operator(docs, **options), output_path)


if __name__ == "__main__":
    main()
