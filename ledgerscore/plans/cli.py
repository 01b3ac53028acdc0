"""Command line: ``python -m ledgerscore {score,features,train} ...``.

Each command builds (or joins) a Spark session, runs one job and exits with
status 0 on success.  An empty ledger writes no scores and still succeeds.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerscore.plans.jobs import run_build_features, run_score_ledger, run_train_model


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerscore", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    score = sub.add_parser("score", help="score every wallet of a ledger with a model bundle")
    score.add_argument("--input", required=True)
    score.add_argument("--model", required=True)
    score.add_argument("--output", required=True)
    score.add_argument("--format", default="parquet", choices=["parquet", "json", "jsonl"])
    score.add_argument("--output-format", default="parquet", choices=["parquet", "jsonl", "object", "sorted"], help="object: JSON objects of wallet to score, several for many wallets; sorted: the same with all wallets in one order over the files")
    feats = sub.add_parser("features", help="build the wallet feature table")
    feats.add_argument("--input", required=True)
    feats.add_argument("--output", required=True)
    feats.add_argument("--format", default="parquet", choices=["parquet", "json", "jsonl"])
    train = sub.add_parser("train", help="train and save a new model bundle")
    train.add_argument("--input", required=True)
    train.add_argument("--weights", required=True)
    train.add_argument("--model", required=True)
    train.add_argument("--work", required=True, help="shared folder for intermediate tables")
    train.add_argument("--k", type=int, default=5)
    train.add_argument("--variance", type=float, default=0.95)
    train.add_argument("--seed", type=int, default=42)
    train.add_argument("--format", default="parquet", choices=["parquet", "json", "jsonl"])
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerscore-{args.command}").getOrCreate()
    if args.command == "score":
        written = run_score_ledger(spark, args.input, args.model, args.output, args.format, args.output_format)
        print("scores written" if written else "no wallets: nothing written")
    elif args.command == "features":
        run_build_features(spark, args.input, args.output, args.format)
    else:
        run_train_model(
            spark, args.input, args.weights, args.model, args.work, args.k, args.variance, args.seed, args.format
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
