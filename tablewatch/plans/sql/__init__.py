"""Reference SQL for the named jobs, one ``.sql`` file per result.

The statements are plain SQL over views named like the input tables, with
the jobs' default clock (2024-01-31 02:00 UTC) and thresholds written in.
They state what a job returns and are used to test the Spark jobs
against an independent engine. A statement may use another one as a
subquery by writing its name in double braces, such as
``{{test_result_log}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def filled(text: str) -> str:
    """A statement with those that it names in double braces put in."""
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)


def load(name: str) -> str:
    """Text of ``<name>.sql`` beside this module, filled in."""
    return filled((_HERE / f"{name}.sql").read_text())


def names() -> list[str]:
    """Every statement available."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
