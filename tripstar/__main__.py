"""Command line: run one job and show or save its result.

    python -m tripstar run JOB DATA_DIR [--out PATH] [--show N] [--start DATE] [--end DATE]
                                        [--star STAR_ROOT] [--lookup-csv FILE]
    python -m tripstar report REPORT STAR_ROOT [--out PATH] [--show N]
    python -m tripstar list

``run`` executes a job on a delivery folder (raw trips and lookups), for trips
from ``--start`` up to but not including ``--end``. Jobs that load a star schema need
``--star``, the folder to publish it in. ``--lookup-csv`` takes the zone lookup from a
CSV file instead of the delivery folder.
``report`` answers a report or dashboard dataset from an already published
star schema (see ``load_star_schema``), reading the stored fact: decimals are
already exact, and date filters prune the fact's date partitions.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripstar import jobs
from tripstar.plans import dashboard, insights, reports
from tripstar.plans.star import read_star
from tripstar.session import build_session
from tripstar.tables import LOOKUP_CSV_SETTING

# Report name -> (function, the star tables it takes after the fact).
STAR_REPORTS = {
    "overall_kpis": (reports.overall_kpis, []),
    "demand_by_hour": (reports.demand_by_hour, []),
    "demand_by_weekday": (reports.demand_by_weekday, []),
    "demand_by_time_period": (reports.demand_by_time_period, []),
    "top_zones_by_trips": (reports.top_zones_by_trips, ["dim_location"]),
    "top_zones_by_revenue": (reports.top_zones_by_revenue, ["dim_location"]),
    "busy_low_revenue_zones": (reports.busy_low_revenue_zones, ["dim_location"]),
    "payment_mix": (reports.payment_mix, ["dim_payment"]),
    "tips_by_payment": (reports.tips_by_payment, ["dim_payment"]),
    "airport_split": (reports.airport_split, []),
    "distance_bands": (reports.distance_bands, []),
    "hourly_efficiency": (reports.hourly_efficiency, []),
    "top_corridors": (reports.top_corridors, ["dim_location"]),
    "weekend_split": (reports.weekend_split, []),
    "passenger_profile": (reports.passenger_profile, []),
    "negative_transactions": (reports.negative_transactions, []),
    "zero_distance_trips": (reports.zero_distance_trips, []),
    "period_validation": (reports.period_validation, []),
    "revenue_concentration": (reports.revenue_concentration, ["dim_location"]),
    "dashboard_kpis": (dashboard.dashboard_kpis, []),
    "dashboard_hourly": (dashboard.dashboard_hourly, []),
    "dashboard_zones": (dashboard.dashboard_zones, ["dim_location"]),
    "dashboard_payment": (dashboard.dashboard_payment, ["dim_payment"]),
    "dashboard_airport": (dashboard.dashboard_airport, []),
    "dashboard_corridors": (dashboard.dashboard_corridors, ["dim_location"]),
    "hour_weekday_heatmap": (insights.hour_weekday_heatmap, []),
    "revenue_by_date": (insights.revenue_by_date, ["dim_datetime"]),
    "daily_zone_demand": (insights.daily_zone_demand, ["dim_location"]),
    "borough_flow_matrix": (insights.borough_flow_matrix, ["dim_location"]),
    "payment_mix_by_zone": (insights.payment_mix_by_zone, ["dim_payment"]),
    "approx_fare_quantiles_by_zone": (insights.approx_fare_quantiles_by_zone, []),
    "approx_duration_quantiles_by_hour": (insights.approx_duration_quantiles_by_hour, []),
}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "staged_star"
    )


def star_report(spark, name: str, root: str):
    fn, extra = STAR_REPORTS[name]
    star = read_star(spark, root)
    return fn(star["fact_trips"], *[star[t] for t in extra])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripstar")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("run", "report"):
        p = sub.add_parser(command)
        p.add_argument("name")
        p.add_argument("folder")
        p.add_argument("--out", help="write the result here as Parquet")
        p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
        if command == "run":
            p.add_argument("--start", help="first day of the period, such as 2025-02-01")
            p.add_argument("--end", help="the day after the period")
            p.add_argument("--star", dest="root", help="folder of the star schema to load")
            p.add_argument("--lookup-csv", help="CSV file with the zone lookup")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("jobs:", " ".join(job_names()))
        print("star reports:", " ".join(sorted(STAR_REPORTS)))
        return 0

    if args.name not in (job_names() if args.command == "run" else STAR_REPORTS):
        parser.error(f"unknown {'job' if args.command == 'run' else 'report'} {args.name}")
    options = {}
    if args.command == "run":
        known = inspect.signature(getattr(jobs, args.name)).parameters
        options = {o: v for o in ("start", "end", "root") if (v := getattr(args, o)) is not None}
        if unknown := options.keys() - known.keys():
            parser.error(f"{args.name} does not take {', '.join(sorted(unknown))}")
        if "root" in known and not args.root:
            parser.error(f"{args.name} needs --star")

    spark = build_session("tripstar-" + args.name)
    if args.command == "run":
        if args.lookup_csv:
            spark.conf.set(LOOKUP_CSV_SETTING, args.lookup_csv)
        df = getattr(jobs, args.name)(spark, args.folder, **options)
    else:
        df = star_report(spark, args.name, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
