"""Input schemas, readers, writers and the shared work folder."""

from threadline.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
