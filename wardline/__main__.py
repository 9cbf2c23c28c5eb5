"""Command line: run a job over a table folder, or apply a command operator and publish its outputs.

    python -m wardline run ward_scorecard /data/snapshot /data/out/scorecard
    python -m wardline apply register_citizens /data/snapshot /data/out/signups
    python -m wardline list

``run`` writes the job's result as parquet (``--format json`` for JSON lines).
``apply`` writes result, quarantine and the new table versions (see
``operators.common.publish_outcome``). The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from wardline import jobs
from wardline.operators import citizens, dispatch, intake, integrity, lifecycle, open_data
from wardline.operators.common import publish_outcome
from wardline.session import build_session
from wardline.tables import Tables

COMMANDS = {
    "authorize_commands": intake.authorize_commands,
    "register_citizens": intake.register_citizens,
    "register_users": intake.register_users,
    "create_wards": intake.create_wards,
    "create_workers": intake.create_workers,
    "file_complaints": intake.file_complaints,
    "log_resources": intake.log_resources,
    "post_advisories": intake.post_advisories,
    "upsert_feedback": intake.upsert_feedback,
    "apply_status_changes": lifecycle.apply_status_changes,
    "assign_workers": dispatch.assign_workers,
    "auto_assign": dispatch.auto_assign,
    "check_references": integrity.check_references,
    "delete_cascade": integrity.delete_cascade,
    "merge_citizens": citizens.merge_citizens,
    "open_data_export": open_data.open_data_export,
}


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables")
    run.add_argument("out")
    run.add_argument("--format", choices=("parquet", "json"), default="parquet")
    apply = sub.add_parser("apply", help="apply a command operator and publish result, quarantine and tables")
    apply.add_argument("operator", choices=sorted(COMMANDS))
    apply.add_argument("tables")
    apply.add_argument("out")
    apply.add_argument("--wards", type=int, nargs="+", help="ids of the wards that delete_cascade deletes")
    sub.add_parser("list", help="list the jobs and command operators")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("jobs:", " ".join(job_names()))
        print("operators:", " ".join(sorted(COMMANDS)))
        return
    spark = build_session()
    if args.cmd == "run":
        df = getattr(jobs, args.job)(spark, args.tables)
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        if (args.operator == "delete_cascade") != bool(args.wards):
            parser.error("delete_cascade needs --wards, and no other operator takes it")
        t = Tables.read(spark, args.tables)
        publish_outcome(COMMANDS[args.operator](t, *([args.wards] if args.wards else [])), args.out)


if __name__ == "__main__":
    main()
