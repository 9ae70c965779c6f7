"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file reads the metadata tables as views under their own names. The
placeholders ``{window_start}``, ``{anchor}``, ``{watermark}`` and
``{start_date}`` take the collection window; ``{final_statements}`` expands to
the one-row-per-statement rule, and ``{sql:NAME}`` to the text of another
query (used as a subquery). Tests run these texts and compare the Spark
results with them.
"""

from __future__ import annotations

import importlib.resources

from estatelens.params import CollectionParams

FINAL_STATEMENTS = """
  SELECT * FROM query_history
  QUALIFY row_number() OVER (PARTITION BY query_id
    ORDER BY (execution_status = 'RUNNING'), end_time DESC NULLS LAST, execution_status) = 1
"""


def names() -> list[str]:
    files = importlib.resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def load(name: str, params: CollectionParams | None = None) -> str:
    params = params or CollectionParams()
    text = importlib.resources.files(__package__).joinpath(f"{name}.sql").read_text()
    while "{sql:" in text:
        start = text.index("{sql:")
        end = text.index("}", start)
        inner = load(text[start + 5:end], params)
        text = text[:start] + inner + text[end + 1:]
    values = dict(params.sql_values(), final_statements=FINAL_STATEMENTS)
    for key, value in values.items():
        text = text.replace("{" + key + "}", value)
    return text
