"""Command-line entry: ``python -m corpusmill <command> ...``, or ``corpusmill/__main__.py`` under spark-submit.

Commands read the posts table (Parquet, a ``posts.parquet`` file or folder under
``--input``) or, with ``--format jsonl``, all JSON Lines files under ``--input``, in the
order of their paths.  They write under ``--output``, which must not exist yet.

    preprocess   clean, template and split; write the splits and statistics
    ingest       export id/text/created JSON Lines shards of about 50 MiB
    training     write the fine-tuning text set as JSON Lines
    report       write the tables behind the report figures as JSON Lines
    funnel       print the seven stage counts
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from corpusmill.config import CLUSTER, LOCAL, SAMPLE_RECORDS, SHARD_BYTES
from corpusmill.operators import stats as st
from corpusmill.plans import pipelines as pl
from corpusmill.sources.jsonl import number_records, scan_records
from corpusmill.sources.sinks import write_jsonl
from corpusmill.sources.tables import read_posts


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corpusmill", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("preprocess", "ingest", "training", "report", "funnel"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--input", required=True, help="folder holding posts.parquet or JSON Lines files")
        cmd.add_argument("--format", choices=("posts", "jsonl"), default="posts")
        if name != "funnel":
            cmd.add_argument("--output", required=True, help="new folder for the results")
        if name in ("preprocess", "funnel"):
            cmd.add_argument("--profile", choices=("cluster", "local"), default="cluster")
        if name == "preprocess":
            cmd.add_argument("--split", choices=("by_key", "random", "exact"), default=None)
        if name in ("preprocess", "funnel", "ingest"):
            cmd.add_argument("--limit", type=int, default=None, help="take only the first posts in order")
        if name == "ingest":
            cmd.add_argument("--shard-bytes", type=int, default=SHARD_BYTES)
        if name == "training":
            cmd.add_argument("--records", type=int, default=SAMPLE_RECORDS)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"corpusmill-{args.command}").getOrCreate()
    posts = read_posts(spark, args.input) if args.format == "posts" else number_records(scan_records(spark, args.input), "seq")
    profile = LOCAL if getattr(args, "profile", "cluster") == "local" else CLUSTER
    profile = profile.with_options(limit=getattr(args, "limit", None))
    if args.command == "preprocess":
        result = pl.run_preprocess(posts, args.output, profile, split=args.split)
        print(json.dumps(result["funnel"]))
    elif args.command == "ingest":
        _, report = pl.ingest(posts, args.output, limit=args.limit, target_bytes=args.shard_bytes)
        print(json.dumps(report))
    elif args.command == "training":
        write_jsonl(pl.prepare_training_text(posts, args.records), args.output)
    elif args.command == "report":
        write_jsonl(pl.eda_report(posts).coalesce(1), args.output)
    elif args.command == "funnel":
        rows = st.funnel_long(pl.funnel_wide(posts, profile)).collect()
        print(json.dumps({r["metric"]: r["value"] for r in rows}))


if __name__ == "__main__":
    main()
