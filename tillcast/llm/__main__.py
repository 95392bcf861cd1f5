"""Run one corpus job from the command line and store its result as ``<job>.parquet``, which must not exist yet."""

import argparse

from tillcast.llm import jobs
from tillcast.session import build_session
from tillcast.sources.storage import table_path

JOBS = (
    jobs.secret_spans,
    jobs.quality_verdicts,
    jobs.source_mix,
    jobs.near_duplicates,
    jobs.pseudonymised_texts,
    jobs.shard_manifest,
    jobs.nearest_embeddings,
    jobs.repeated_passages,
    jobs.document_languages,
    jobs.page_languages,
    jobs.language_model,
    jobs.token_round_trip,
    jobs.packed_sequences,
    jobs.training_sequences,
    jobs.spelling_variants,
    jobs.infilling_round_trip,
    jobs.infilling_texts,
)

if __name__ == "__main__":
    by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tillcast.llm", description=__doc__.replace("``", "")
    )
    parser.add_argument("job", choices=by_name)
    parser.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="the folder for the result")
    options = parser.parse_args()
    by_name[options.job](build_session(), options.input).write.parquet(
        table_path(options.output, options.job)
    )
