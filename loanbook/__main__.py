"""Command line: run one job over a folder of tables and write its result.

    python -m loanbook list
    python -m loanbook run default_rate_by_segment /data/portfolio /data/out/segment
    python -m loanbook run portfolio_load /data/portfolio /data/loaded
    python -m loanbook show officer_performance /data/portfolio
"""

from __future__ import annotations

import argparse
import sys

from loanbook import streaming
from loanbook.plans import analytics, checks, portfolio, scoring
from loanbook.session import build_session
from loanbook.sources import read_portfolio
from loanbook.streaming import payments

_MODULES = (analytics, checks, portfolio, scoring)


def jobs() -> dict:
    """Job name -> function of (spark, root), across the plan modules and streams."""
    out = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    out[name.removesuffix("_job")] = fn
    for name in dir(streaming):
        if name.endswith("_job"):
            out[name.removesuffix("_job")] = getattr(streaming, name)
    out |= {"stream_payment_matching": payments.payment_matching, "stream_silent_loans": payments.silent_loans}
    return dict(sorted(out.items()))


def load(spark, root: str, target: str, delivery: str | None = None) -> int:
    """Add the tables in ``root`` to ``target``; print what was written, or why nothing was."""
    try:
        portfolio.load_portfolio(read_portfolio(spark, root), target, delivery)[0].show(truncate=False)
    except portfolio.KeysInTargetError as err:
        print(err, file=sys.stderr)
        return 1
    except portfolio.PortfolioValidationError as err:
        print(err, file=sys.stderr)
        for v in err.violations:
            print(f"{v['tbl']}: {v['rule']}: {v['violations']} rows", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanbook")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("output")
    run.add_argument("--delivery", help="name of what portfolio_load loads; by default taken from its content")
    show = sub.add_parser("show")
    show.add_argument("job")
    show.add_argument("root")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job}; see 'python -m loanbook list'", file=sys.stderr)
        return 2
    spark = build_session(f"loanbook-{args.job}")
    if args.cmd == "run" and args.job == "portfolio_load":
        return load(spark, args.root, args.output, args.delivery)
    result = registry[args.job](spark, args.root)
    if args.cmd == "run":
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
