"""Reference SQL (DuckDB dialect) stating what some datasets return, in the
naive set-based form, over the landed tables registered as views under their
own names. Tests compare each dataset with its statement."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Dataset name -> SQL text, one ``<dataset>.sql`` file each."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
