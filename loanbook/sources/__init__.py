"""Reading, conforming and writing portfolio tables, and surrogate keys."""

from loanbook.sources.keys import assign_keys, key_high_water, key_high_waters
from loanbook.sources.manifest import Target, read_loaded
from loanbook.sources.tables import (
    apply_defaults,
    conform_schema,
    read_jdbc_table,
    read_portfolio,
    read_table,
    table_path,
)
from loanbook.sources.writers import path_exists, write_jdbc, write_new, write_once

__all__ = [
    "Target",
    "apply_defaults",
    "assign_keys",
    "conform_schema",
    "key_high_water",
    "key_high_waters",
    "path_exists",
    "read_jdbc_table",
    "read_loaded",
    "read_portfolio",
    "read_table",
    "table_path",
    "write_jdbc",
    "write_new",
    "write_once",
]
