"""Independent DuckDB reference queries that the tests use to verify each job's output.

Each file is named after its job. A `-- uses: a, b` directive includes `a.sql` and `b.sql` as CTEs.
"""

import re
from importlib.resources import files


def load_job_sql(job: str) -> str:
    """Return a job's self-contained reference query, which reads from views named after the input tables."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(name: str) -> str:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            if dependency not in ctes:
                ctes[dependency] = load_with_dependencies(dependency)
        return sql

    query = load_with_dependencies(job)
    if not ctes:
        return query
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
