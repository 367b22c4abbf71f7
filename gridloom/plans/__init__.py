"""End-to-end jobs over the landed tables under a root folder.

Each job takes ``(spark, root, ...)`` and returns a DataFrame; keyword
parameters carry the choices a user makes (day range, box, region, ``as_of``).
Where a job's result can be stated in plain SQL, the statement sits beside the
module as ``<job>.sql`` and ``reference_sql`` returns it, for checking the job
against an independent engine.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns; ``{other_job}`` in it stands for that job's rows."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda job: f"({reference_sql(job[1])})", text)
