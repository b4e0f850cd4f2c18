"""Independent SQL reference implementations of the predefined queries.

The statements live in the ``sql`` directory next to each ``queries`` module and run in DuckDB against
views named after the feed's tables; ``{package/name}`` includes another file. The tests compare each
query's output with that of its reference SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files


def crosscheck_sql(package: str, query: str) -> str:
    """Return the complete reference SQL for ``waybill.<package>.queries.<query>``."""
    return with_layer_ctes(_read_sql(package, query))


def with_layer_ctes(statement: str) -> str:
    """Wrap ``statement`` with the CTEs that define the layers, such as ``shipments`` and ``gold``."""
    return f"{_read_sql('plans', 'layers')}SELECT * FROM (\n{statement}\n)"


def _read_sql(package: str, name: str) -> str:
    template = (files("waybill") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{([a-z]+)/([a-z_]+)\}", lambda match: _read_sql(*match.groups()), template
    )
