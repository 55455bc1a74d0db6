"""Fault injection helpers that simulate job crashes."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from tillwater.storage.lake import Lake, Table


def local_path(location: str) -> Path:
    return Path(unquote(urlparse(location).path))


def data_files(table: Table, partition: str = "") -> set[Path]:
    """Return a table's data files. Spark file names are unique, so equal names mean no rewrite."""
    return set((local_path(table.location) / partition).rglob("*.parquet"))


def delete_last_commits(lake: Lake) -> None:
    """Delete each stream's latest checkpoint commit, so it replays a batch it already wrote."""
    commit_dirs = list(local_path(lake.progress("")).rglob("commits"))
    assert commit_dirs, "no stream has run in this lake"
    for commit_dir in commit_dirs:
        batch_ids = [
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        ]
        if batch_ids:
            (commit_dir / str(max(batch_ids))).unlink()
            (commit_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


def unregister_tables(lake: Lake) -> None:
    """Drop the lake's catalog tables but keep their files, as in a restart without a metastore."""
    for database in lake.spark.catalog.listDatabases(f"{lake.namespace}_*"):
        for table in lake.spark.catalog.listTables(database.name):
            lake.spark.sql(f"DROP TABLE {database.name}.{table.name}")


def restart_after_crash(lake: Lake) -> None:
    delete_last_commits(lake)
    unregister_tables(lake)


def crash(*_arguments: object, **_options: object) -> None:
    """Raise an error. Patch this over a step to simulate the job failing there."""
    raise ConnectionError("made-up failure")
