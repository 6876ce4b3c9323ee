"""Sources and sinks: landed inputs, the warehouse tables and the serving table."""

from traction.sources.landed import read_landed, read_table

__all__ = ["read_landed", "read_table"]
