"""Reference SQL for the jobs, as statements for an embedded SQL engine.

Each ``sql/<job>.sql`` states the job's default result over the shop tables
registered as views under their own names.  Tests run it on small data and
compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("rackline.plans").joinpath("sql", f"{job}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("rackline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
