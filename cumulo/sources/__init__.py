"""Where the weather tables live, and how they are read and appended to."""

from cumulo.sources.tables import WeatherTables, read_table

__all__ = ["WeatherTables", "read_table"]
