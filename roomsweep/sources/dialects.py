"""CSV dialects used by spreadsheet programs, with encoding and line-ending normalization."""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import decode, translate


@dataclass(frozen=True)
class Dialect:
    """CSV format options for an export.

    Attributes:
        delimiter: the field separator.
        encoding: UTF-8 or a single-byte ASCII-compatible encoding, such as ``cp1252`` or ``mac_roman``.
        line_end: the separator (LF or CR) used to split files across tasks. It does not affect complete records,
            since both always end a line. However, a file without this separator is read whole by a single task.
        strict: reject exports with malformed records, at the cost of an extra scan.
    """

    delimiter: str = ","
    encoding: str = "utf-8"
    line_end: str = "\n"
    strict: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter in '"\r\n'
        ):
            raise ValueError(
                "The delimiter must be one sign other than a quote or a line end"
            )
        if self.line_end not in ("\n", "\r"):
            raise ValueError(
                "The line end must be LF, which also serves for CR LF, or CR"
            )
        _decode_high_bytes(self.encoding)

    def usual_line(self, line: Column) -> Column:
        """Convert a raw line to UTF-8, swapping CR and LF if the line separator is CR."""
        if characters := _decode_high_bytes(self.encoding):
            line = translate(
                decode(line.cast("binary"), "ISO-8859-1"),
                _decode_high_bytes("latin-1"),
                characters,
            )
        return self.own_line_ends(line)

    def own_line_ends(self, text: Column) -> Column:
        """Restore the original line endings by reversing the CR/LF swap in ``usual_line``."""
        return text if self.line_end == "\n" else translate(text, "\r\n", "\n\r")


def _decode_high_bytes(encoding: str) -> str:
    """Decode bytes 128-255, using U+FFFD for unmapped bytes. Return an empty string for UTF-8."""
    try:
        codec = codecs.lookup(encoding)
    except LookupError as error:
        raise ValueError(f"The encoding {encoding!r} is unknown") from error
    if codec.name in ("utf-8", "utf-8-sig"):
        return ""
    characters = "".join(
        codec.incrementaldecoder("replace").decode(bytes([byte])) for byte in range(256)
    )
    if len(characters) != 256 or characters[:128] != bytes(range(128)).decode():
        raise ValueError(
            f"The encoding {encoding!r} is neither UTF-8 nor a one-byte extension of ASCII"
        )
    return characters[128:]


DEFAULT_DIALECT = Dialect()
