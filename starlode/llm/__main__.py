from starlode.cli import main
from starlode.jobs import discover_jobs
from starlode.llm import jobs

main(jobs=discover_jobs(jobs))
