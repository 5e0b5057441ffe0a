"""Run a corpus job from the command line."""

from staymart import cli
from staymart.llm import jobs

JOBS = (
    jobs.flat_token_counts,
    jobs.exact_copies,
    jobs.compressed_token_ids,
    jobs.packed_pieces,
    jobs.license_findings,
    jobs.simhash_groups,
    jobs.url_verdicts,
    jobs.repeated_passages,
    jobs.quality_scores,
    jobs.benchmark_overlap,
)

if __name__ == "__main__":
    cli.main(jobs={job.__name__: job for job in JOBS})
