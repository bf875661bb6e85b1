"""Jobs over a folder of tables.

Every job here takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<name>.parquet`` per table (``posts``, ``feed_lines``, ``doc_store``, ``mention_log``,
``watchlist``, ``lexicon``, ``serving_index``), and returns a DataFrame.  Jobs that write
tables do so in a fresh folder under the session's shared checkpoint folder and return what
they read back.  Where a job's result can be stated in SQL, a ``<name>.sql`` file beside the
job states it over the same tables, registered as views under their names.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement of what job ``name`` returns, if there is one."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
