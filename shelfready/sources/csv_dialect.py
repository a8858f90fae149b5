"""Spreadsheet-compatible CSV options for all exports. Values are never trimmed or altered."""

_COMMON = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WRITE_OPTIONS = {**_COMMON, "lineSep": "\n", "emptyValue": ""}
READ_OPTIONS = {**_COMMON, "multiLine": True}

# For our own exports: fail the job if a header or record does not match the declared schema.
STRICT_READ_OPTIONS = {
    **READ_OPTIONS,
    "lineSep": "\n",
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
