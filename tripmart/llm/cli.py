"""Apply one text operator to a Parquet table of documents, and write the result to a new folder."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.folders import Folder
from tripmart.llm import classifier, decontamination, language_model, mixing
from tripmart.llm.execution import write_table
from tripmart.llm.jaccard import JaccardJoin, drop_near_duplicates
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.quality_rules import apply_quality_rules
from tripmart.llm.secrets import BlobLedger, scan_secrets
from tripmart.llm.substrings import remove_repeated_passages
from tripmart.llm.token_shards import write_training_shards
from tripmart.llm.tokenizer import Tokenizer
from tripmart.session import build_session


def classify(documents: DataFrame, args: Namespace) -> DataFrame:
    """Train a classifier on the labelled documents and score every document."""
    model = classifier.fit_classifier(documents, _labels(documents.sparkSession, args))
    return (classifier.keep_accepted if args.drop else classifier.classify)(
        documents, model
    )


def rules(documents: DataFrame, args: Namespace) -> DataFrame:
    """Apply quality rules to every document, with thresholds fitted to the labels."""
    return apply_quality_rules(documents, _labels(documents.sparkSession, args))


def duplicates(documents: DataFrame, args: Namespace) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    if args.drop:
        return drop_near_duplicates(documents, args.width, args.percent)
    return JaccardJoin(documents, args.width, args.percent).components()


def cut_passages(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(documents, args.min_words)


def leaks(documents: DataFrame, args: Namespace) -> DataFrame:
    """List the benchmark items leaked by each document."""
    items = documents.sparkSession.read.parquet(args.benchmark)
    operator = (
        decontamination.drop_contaminated
        if args.drop
        else decontamination.flag_contaminated
    )
    return operator(documents, items)


def licenses(documents: DataFrame, args: Namespace) -> DataFrame:
    """Locate license references and license text in each document."""
    return scan_licenses(documents)


def secrets(documents: DataFrame, args: Namespace) -> DataFrame:
    """Detect secrets in each row, scanning only content not yet recorded in the ledger."""
    return scan_secrets(
        documents, BlobLedger(documents.sparkSession, args.ledger), args.keys
    )


def perplexity(documents: DataFrame, args: Namespace) -> DataFrame:
    """Score every document with a class-based bigram language model."""
    train_df = (
        documents.sparkSession.read.parquet(args.train) if args.train else documents
    )
    return language_model.score_texts(
        documents, language_model.fit_class_model(train_df)
    )


def mix(documents: DataFrame, args: Namespace) -> DataFrame:
    """Interleave the sources according to their mixture weights."""
    shares = args.shares
    mixture = (
        mixing.Mixture(dict(shares)) if shares else mixing.tempered_mixture(documents)
    )
    return mixing.mix_sources(documents, mixture, args.seed)


def shards(documents: DataFrame, args: Namespace) -> None:
    """Write the documents as token shards in training order."""
    tokenizer = Tokenizer(args.ranks)
    write_training_shards(
        documents, args.destination, tokenizer, args.key, args.sequence_length
    )


def _labels(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.labels).select(
        "doc_id", F.col(args.label_column).alias("label")
    )


def _share(text: str) -> tuple[str, int]:
    source, share = text.rsplit("=", 1)
    return source, int(share)


_OPTIONS = {
    "--drop": {
        "action": "store_true",
        "help": "write the documents that pass, not the findings",
    },
    "--labels": {
        "required": True,
        "help": "Parquet table with doc_id and a label, 1 for good",
    },
    "--label-column": {"default": "quality", "help": "name of that label"},
    "--width": {"type": int, "default": 5, "help": "words in a shingle"},
    "--percent": {
        "type": int,
        "default": 75,
        "help": "least Jaccard similarity of a link",
    },
    "--min-words": {"type": int, "default": 13, "help": "shortest passage to cut"},
    "--benchmark": {"required": True, "help": "Parquet table of test items"},
    "--ledger": {"required": True, "help": "folder that remembers earlier scans"},
    "--keys": {
        "nargs": "+",
        "default": ["doc_id"],
        "help": "columns that say where a text lies",
    },
    "--train": {"help": "Parquet table of texts to learn from; default: the documents"},
    "--shares": {
        "nargs": "+",
        "type": _share,
        "help": "SOURCE=N; default: tame dominant sources",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "decides the order within each source",
    },
    "--ranks": {"help": "a .tiktoken rank file; default: from TOKENIZER_DIR"},
    "--key": {"default": "epoch-0", "help": "decides the order of the sequences"},
    "--sequence-length": {"type": int, "default": 2048, "help": "tokens in a sequence"},
}
_COMMANDS = {
    classify: ("--labels", "--label-column", "--drop"),
    rules: ("--labels", "--label-column"),
    duplicates: ("--width", "--percent", "--drop"),
    cut_passages: ("--min-words",),
    leaks: ("--benchmark", "--drop"),
    licenses: (),
    secrets: ("--ledger", "--keys"),
    perplexity: ("--train",),
    mix: ("--shares", "--seed"),
    shards: ("--ranks", "--key", "--sequence-length"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="tripmart.llm", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("documents", help="Parquet table with doc_id and text")
        subparser.add_argument(
            "destination", help="folder for the result, which must not exist"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit status."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(
        conf=dict(setting.split("=", 1) for setting in args.conf)
    )
    if Folder(spark, args.destination).has("."):
        print(f"tripmart.llm: {args.destination} exists already", file=sys.stderr)
        return 1
    result = args.command(spark.read.parquet(args.documents), args)
    if result is not None:
        write_table(result, args.destination)
    return 0
