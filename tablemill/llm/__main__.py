"""Run one corpus query over a data folder, and save its rows as Parquet."""

import argparse
from collections.abc import Sequence

from tablemill.llm import queries
from tablemill.session import build_session
from tablemill.sources.versions import new_version

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.near_duplicate_components,
        queries.chained_passages,
        queries.benchmark_contamination,
        queries.personal_data_spans,
        queries.secret_spans,
        queries.byte_bpe_round_trip,
        queries.grammar_token_files,
        queries.shuffled_shards,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and print its result directory."""
    parser = argparse.ArgumentParser(prog="tablemill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder with the corpus tables as NAME.parquet"
    )
    parser.add_argument(
        "--result", required=True, help="where to save the returned rows"
    )
    parser.add_argument(
        "--output", help="where the jobs that write token files or shards put them"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    job_kwargs = {"output": options.output} if options.output else {}
    with new_version(spark, options.result) as version_dir:
        JOBS[options.job](spark, options.data, **job_kwargs).write.parquet(version_dir)
    print(version_dir)


if __name__ == "__main__":
    main()
