"""Command line for the scheduled jobs (runs under ``spark-submit`` or plain Python).

    python -m traction.plans.cli rate  --tables DIR --out PATH [--as-of 2024-01-30]
    python -m traction.plans.cli run   --tables DIR --warehouse PATH --run-id N [--as-of ...] [--history]
    python -m traction.plans.cli query NAME --tables DIR --out PATH

``--tables`` is a folder of ``<table>.parquet`` inputs. Outputs are written
as Parquet to new paths (an existing path is an error, nothing is replaced).
"""

from __future__ import annotations

import argparse

from traction.operators import scoring
from traction.plans import jobs, queries
from traction.session import build_session
from traction.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="traction", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    rate = sub.add_parser("rate", help="rate every stored item")
    rate.add_argument("--tables", required=True)
    rate.add_argument("--out", required=True)
    rate.add_argument("--as-of", default=str(scoring.AS_OF))

    run = sub.add_parser("run", help="the whole scheduled run into a warehouse")
    run.add_argument("--tables", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--run-id", type=int, required=True)
    run.add_argument("--as-of", default=str(scoring.AS_OF))
    run.add_argument("--database", default=None)
    run.add_argument("--history", action="store_true", help="attach the stored tables of --tables as read-only history")

    query = sub.add_parser("query", help="run one named query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the chosen command in a new session."""
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "rate":
        items, profiles, mentions = queries.stored_tables(spark, args.tables)
        scoring.rate_items(items, profiles, mentions, as_of=args.as_of).write.parquet(args.out)
    elif args.command == "query":
        getattr(queries, args.name)(spark, args.tables).write.parquet(args.out)
    else:
        history = None
        if args.history:
            stored = ("nft_items", "profiles", "statuses", "mentions")
            history = {t: f"{args.tables.rstrip('/')}/{t}.parquet" for t in stored}
        wh = Warehouse(spark, args.warehouse, database=args.database, history=history).init()
        inputs = jobs.RunInputs(
            listing_pages=queries.load(spark, args.tables, "listing_pages"),
            asset_pages=queries.load(spark, args.tables, "asset_pages"),
            accounts=queries.load(spark, args.tables, "accounts"),
            posts=queries.load(spark, args.tables, "posts"),
            opinion_words=queries.load(spark, args.tables, "opinion_words"),
        )
        jobs.rating_run(spark, wh, inputs, args.run_id, args.as_of, message_path=wh.path("rating_topic"))
    spark.stop()


if __name__ == "__main__":
    main()
