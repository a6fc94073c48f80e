"""Sources and sinks: declared table schemas, file readers and versioned writers."""

from cairn.sources.files import *
from cairn.sources.tables import SCHEMAS, LOAD_TIME, read_table, table_path
