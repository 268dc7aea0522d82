"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job,
run over views named after the tables.  Tests compare each job with it."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__)
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }
