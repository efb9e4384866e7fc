"""Command line: load the metadata and reviews topics into a named graph and print the report.

    python -m docgraph GRAPH METADATA_TOPIC REVIEWS_TOPIC [RATE_LIMIT] [IDLE_BATCHES]
        (--tables DIR | --kafka HOST:PORT) [--graph-root PATH] [--available-now]

With ``--tables`` the topics are read from Parquet message tables in DIR (the metadata topic
from meta_messages, the reviews topic from review_messages); with ``--kafka`` from a broker.
The load stops once both feeds have been idle for IDLE_BATCHES one-second intervals (or, with
``--available-now``, when the backlog present at start is drained), then prints the load
report tab-separated and the elements per label.
"""

from __future__ import annotations

import argparse
import sys

from docgraph.plans.load_jobs import topic_stream
from docgraph.schema import CORE_LABELS
from docgraph.session import build_session, checkpoint_root
from docgraph.streaming.job import FeedLoad, kafka_message_stream, print_report


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="docgraph", description=__doc__.split("\n")[0])
    parser.add_argument("graph")
    parser.add_argument("metadata_topic")
    parser.add_argument("reviews_topic")
    parser.add_argument("rate_limit", nargs="?", type=int, default=10000)
    parser.add_argument("idle_batches", nargs="?", type=int, default=1)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of Parquet message tables")
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument("--partitions", type=int, default=1, help="partitions per Kafka topic")
    parser.add_argument("--graph-root", help="where the graph is kept (default: checkpoint folder)")
    parser.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)
    if args.idle_batches < 1:
        parser.error("IDLE_BATCHES must be at least 1")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name=f"docgraph-load-{args.graph}")
    root = args.graph_root or f"{checkpoint_root(spark)}/graphs/{args.graph}"
    topics = (args.metadata_topic, args.reviews_topic)
    if args.tables:
        streams = [topic_stream(spark, args.tables, t) for t in
                   ("metadata", "reviews")]
        stream = streams[0].unionByName(streams[1])
    else:
        stream = kafka_message_stream(spark, args.kafka, list(topics), args.rate_limit, args.partitions)
    job = FeedLoad(spark, root, f"{root}/_checkpoint", "core", args.rate_limit, args.idle_batches)
    counts = job.run(stream, ("metadata", "reviews") if args.tables else topics,
                     available_now=args.available_now)
    print_report(job.report())
    for row in counts.orderBy("label").collect():
        print(f"{row['label']}\t{row['elements']}")
    return 0 if set(r["label"] for r in counts.collect()) == set(CORE_LABELS) else 1


if __name__ == "__main__":
    sys.exit(main())
