"""CSV dialects shared by writers, readers and table definitions."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class CsvDialect:
    """Matching options for Spark's CSV writer and reader."""

    write_options: Mapping[str, str]
    read_options: Mapping[str, str]


_BASE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Dialect for lake tables. Trims leading and trailing whitespace, and reads empty strings back as null.
LAKE_CSV = CsvDialect(
    write_options={**_BASE_OPTIONS, "compression": "gzip"},
    read_options={**_BASE_OPTIONS, "multiLine": "true"},
)

_LOSSLESS_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}

# Preserves whitespace and distinguishes empty strings from null. Only the string \N reads back as null.
LOSSLESS_CSV = CsvDialect(
    write_options={**LAKE_CSV.write_options, **_LOSSLESS_OPTIONS},
    read_options={**LAKE_CSV.read_options, **_LOSSLESS_OPTIONS},
)
