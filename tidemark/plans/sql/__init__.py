"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` computes, over the input tables registered as views
under their own names, what the job of the same name returns; tests run
it in an embedded SQL engine and compare.  Files starting with ``_`` are
shared fragments, spliced in where ``{fragment}`` appears.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def _fragments() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.startswith("_") and f.endswith(".sql"):
            body = "\n".join(line for line in _read(f).splitlines() if not line.startswith("-- (fragment)"))
            out[f[1:-4]] = body
    return out


def reference_sql(name: str) -> str:
    """The SQL text for one job, with fragments spliced in."""
    text = _read(f"{name}.sql")
    for key, body in _fragments().items():
        text = text.replace("{" + key + "}", body)
    return text


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
