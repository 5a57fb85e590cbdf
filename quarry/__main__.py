"""Command line: run one report query or one stored-table job.

    python -m quarry query active_tokens_job --root /data/landed --out /data/reports/mart
    python -m quarry job swaps --root /data/landed --store /data/tables

A query's result is written as Parquet to ``--out`` (or shown when omitted); a job
updates the tables under ``--store``. The session comes from the environment
(``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quarry.plans import indicators, pnl, procurement, quality, responses, runs, signals, swaps, tokens
from quarry.sources.stored import StoredTables

QUERY_MODULES = [swaps, signals, pnl, indicators, tokens, procurement, quality, responses]
JOBS = {
    "swaps": lambda spark, root, store: runs.run_swap_job(spark, root, store),
    "signals": lambda spark, root, store: runs.run_signal_job(spark, root, store),
    "pnl": lambda spark, root, store: runs.run_pnl_job(spark, root, store),
    "top_traders": lambda spark, root, store: runs.run_top_traders_job(store),
    "watchlist": lambda spark, root, store: runs.run_watchlist_job(store),
    "token_screen": lambda spark, root, store: runs.run_token_screen_job(spark, root, store),
    "sentiment": lambda spark, root, store: runs.run_sentiment_job(spark, root, store),
    "derivatives": lambda spark, root, store: runs.run_derivatives_job(spark, root, store),
    "contract_versions": lambda spark, root, store: runs.run_versions_job(spark, root, store, "contracts"),
    "solicitation_versions": lambda spark, root, store: runs.run_versions_job(spark, root, store, "solicitations"),
    "contract_details": lambda spark, root, store: runs.run_details_job(spark, root, store, "contracts"),
    "solicitation_details": lambda spark, root, store: runs.run_details_job(spark, root, store, "solicitations"),
    "holders": lambda spark, root, store: runs.run_holder_job(spark, root, store),
    "token_list": lambda spark, root, store: runs.run_token_list_job(spark, root, store),
    "token_dimensions": lambda spark, root, store: runs.run_token_dimensions_job(spark, root, store),
    "trade_history": lambda spark, root, store: runs.run_trade_history_job(spark, root, store),
}


def report_queries() -> dict:
    """Every public ``(spark, root)`` function of the plan modules, by name."""
    out = {}
    for mod in QUERY_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs the chosen query or job."""
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one report query")
    q.add_argument("name", choices=sorted(report_queries()))
    q.add_argument("--root", required=True, help="folder of landed Parquet tables")
    q.add_argument("--out", help="write the result here as Parquet (default: show it)")
    j = sub.add_parser("job", help="run one stored-table job")
    j.add_argument("name", choices=sorted(JOBS))
    j.add_argument("--root", required=True, help="folder of landed Parquet tables")
    j.add_argument("--store", required=True, help="folder of the stored tables")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"quarry {args.command} {args.name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "query":
        df = report_queries()[args.name](spark, args.root)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    else:
        result = JOBS[args.name](spark, args.root, StoredTables(spark, args.store))
        if hasattr(result, "show"):
            result.show(20, truncate=False)
        else:
            print(result)


if __name__ == "__main__":
    main()
