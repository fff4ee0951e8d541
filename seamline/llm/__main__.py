"""Run one corpus query on a folder of tables, and publish its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seamline.llm import queries
from seamline.session import create_session
from seamline.sinks.editions import new_edition

QUERIES = {
    query.__name__: query
    for query in (
        queries.near_copy_groups,
        queries.exact_copy_groups,
        queries.rule_verdicts,
        queries.quality_verdicts,
        queries.fluency_scores,
        queries.secret_report,
        queries.source_mix,
        queries.token_digests,
        queries.page_texts,
        queries.archive_round_trip,
        queries.license_labels,
        queries.embedding_clusters,
        queries.membership_proofs,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "".join(
        f"\n  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "seamline.llm",
        description=__doc__,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.epilog = f"names:{query_help}"
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="the folder to publish in")
    args = parser.parse_args(argv)
    spark = create_session(SparkSession.builder.appName("seamline"))
    with new_edition(spark, args.output) as version:
        version.write(args.name, QUERIES[args.name](spark, args.input))
    print(version.path(args.name))


if __name__ == "__main__":
    main()
