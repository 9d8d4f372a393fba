"""Run a job or report from the command line (works under spark-submit too).

    python -m lapsewatch train   --tables s3://bucket/churn
    python -m lapsewatch predict --tables s3://bucket/churn --reuse-scaling
    python -m lapsewatch lookup  --tables s3://bucket/churn --output s3://bucket/answers
    python -m lapsewatch report  --tables s3://bucket/churn --name prediction_statistics \\
        --output s3://bucket/reports/prediction_statistics

Reports print a few rows, or are written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from lapsewatch.plans import (insights, lookups, modeling, outcomes, prediction, registry, scheduled, scores, sessions,
                              snapshots, training)
from lapsewatch.plans.runs import RUN_DAY, Run
from lapsewatch.session import build_session, shared_dir

REPORT_MODULES = [sessions, snapshots, modeling, scores, lookups, registry, training, prediction,
                  outcomes, scheduled, insights]


def reports() -> dict:
    """Every public ``(spark, tables) -> DataFrame`` function of the plan modules, by name."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            extra_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if ([p.name for p in params[:2]] == ["spark", "tables"] and extra_defaults
                    and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job or report."""
    parser = argparse.ArgumentParser(prog="lapsewatch", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["train", "predict", "lookup", "report", "list"])
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--name", help="report to run (see `list`)")
    parser.add_argument("--output", help="write the report here as Parquet instead of printing")
    parser.add_argument("--run-day", type=dt.date.fromisoformat, default=RUN_DAY)
    parser.add_argument("--component", default="churn",
                        help="whose site and interval lengths in config_parameters a run takes")
    parser.add_argument("--reuse-scaling", action="store_true",
                        help="score with the training run's saved scaling")
    parser.add_argument("--store", help="folder of the tables and models kept across runs "
                                        "(default: lapsewatch/store in the shared folder)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return
    spark = build_session()
    store = args.store or f"{shared_dir(spark)}/lapsewatch/store"
    if args.command in ("train", "predict"):
        site = training.site_settings(spark, args.tables, args.component)
    if args.command == "train":
        run = Run.start(spark, "train", store)
        print(training.train_and_register(run, args.tables, args.run_day, **site))
    elif args.command == "predict":
        run = Run.start(spark, "predict", store)
        if prediction.usable_models(run).isEmpty():
            training.train_and_register(run, args.tables, args.run_day, **site)
        out = prediction.predict(run, sessions.sessions_table(spark, args.tables), args.run_day,
                                 reuse_scaling=args.reuse_scaling, **site)
        print(f"scored {out.count()} clients for {args.run_day}; run folder {run.root}")
    else:
        if args.command == "lookup":
            df = lookups.serve_published(Run.start(spark, "lookup", store), lookups.requests(spark, args.tables))
        else:
            df = reports()[args.name](spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(20, truncate=False)


if __name__ == "__main__":
    main()
