"""What a job does to a table, kept apart from the table itself.

A batch names few of a ledger's rows. Jobs therefore write only the rows they add or change and the ids
they remove; the table as it stands afterwards is put together on reading.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame


@dataclass
class Changes:
    """Rows added, rows changed (whole, under their old ids) and ids removed; None where there are none."""

    added: DataFrame | None = None
    changed: DataFrame | None = None
    removed: DataFrame | None = None

    def apply(self, table: DataFrame) -> DataFrame:
        """The table after these changes."""
        columns = table.columns
        gone = [df.select("id") for df in (self.changed, self.removed) if df is not None]
        if gone:
            table = table.join(reduce(DataFrame.unionByName, gone), "id", "left_anti")
        fresh = [df.select(*columns) for df in (self.changed, self.added) if df is not None]
        return reduce(DataFrame.unionByName, fresh, table.select(*columns))
