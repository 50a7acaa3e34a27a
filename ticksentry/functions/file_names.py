"""Parse and build landed file names, which encode a date and a feed or file number."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FileNamePattern:
    """A file name pattern of the form ``<prefix><yyyyMMdd><infix><number><suffix>``.

    A name matches only if its date is valid and its number has 1 to 9 digits with no leading zero.
    """

    prefix: str
    infix: str
    suffix: str

    def day(self, file_name: Column) -> Column:
        """Extract the date from a file name, or return null if the name doesn't match the pattern."""
        prefix, infix, suffix = map(re.escape, (self.prefix, self.infix, self.suffix))
        is_match = file_name.rlike(
            rf"\A{prefix}(?!0000)[0-9]{{8}}{infix}[1-9][0-9]{{0,8}}{suffix}\z"
        )
        year, month, day = (
            F.substring(file_name, len(self.prefix) + pos, length)
            for pos, length in ((1, 4), (5, 2), (7, 2))
        )
        return F.when(is_match, F.concat_ws("-", year, month, day).try_cast("date"))

    def number(self, file_name: Column) -> Column:
        """Extract the feed or file number from a file name that is known to match the pattern."""
        offset = len(self.prefix) + 8 + len(self.infix)
        return F.substring(
            file_name, offset + 1, F.length(file_name) - offset - len(self.suffix)
        ).try_cast("long")

    def name(self, day: Column, number: Column) -> Column:
        """Build the file name for a date and number."""
        date_key = F.replace(day.cast("string"), F.lit("-"), F.lit(""))
        return F.concat(
            F.lit(self.prefix),
            date_key,
            F.lit(self.infix),
            number.cast("string"),
            F.lit(self.suffix),
        )

    def day_prefix(self, day: date) -> str:
        """Return the name prefix shared by all files for ``day``."""
        return f"{self.prefix}{day:%Y%m%d}_"

    def glob(self, day: date | None = None) -> str:
        """Return a glob pattern for the files of ``day``, or of all days if it is omitted."""
        return f"{self.day_prefix(day) if day else self.prefix}*{self.suffix}"


# Name patterns for raw feed files, clean feed files and the two kinds of reference data update.
RAW_FILES = FileNamePattern("DUMP_", "_07300", ".csv")
CLEAN_FILES = FileNamePattern("DUMP_", "_07300", ".csv_Clean")
INSTRUMENT_FILES = FileNamePattern("instruments_", "_", ".csv")
BASELINE_FILES = FileNamePattern("baselines_", "_", ".csv")
