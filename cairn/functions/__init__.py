"""Column expressions built from Spark built-ins."""

from cairn.functions.columns import *
