"""Landed comma-separated files to raw text rows.

Files land under ``.../incoming/<entity>/<date>/<name>.csv``.  Line 1 is the
header and is skipped, not matched: fields bind by position.  Every other
line splits at each comma (no quote character applies, so quotes stay in
the text); a line with other than four fields, or an empty line, is skipped.
An empty field, ``NULL`` or ``null`` becomes NULL; other text is kept as is.

Lines are parsed with ``split`` and ``size`` on the line text, which does not
depend on which columns a later query reads (a CSV reader in DROPMALFORMED
mode drops different rows depending on the columns it is asked for).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TOKENS = ("", "NULL", "null")
ENTITY_FROM_PATH = r"(?:^|/)incoming/([^/]+)/"


def is_loadable() -> Column:
    """The line is not a header and has exactly four fields."""
    return (F.col("line_no") > 1) & (F.size(F.split(F.col("line"), ",", -1)) == 4)


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Parse ``file_name, line_no, line`` rows into positional fields.

    Returns ``entity, file_name, line_no, field1..field4`` plus ``landed_at``
    when the input has it.
    """
    data = lines.filter(is_loadable())
    parts = F.split(F.col("line"), ",", -1)

    def field(i: int):
        v = F.element_at(parts, i)
        return F.when(~v.isin(*NULL_TOKENS), v)

    extra = ["landed_at"] if "landed_at" in lines.columns else []
    return data.select(
        F.regexp_extract("file_name", ENTITY_FROM_PATH, 1).alias("entity"),
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        *[field(i).alias(f"field{i}") for i in range(1, 5)],
        *extra,
    )


def new_files_only(lines: DataFrame, loaded_files: DataFrame | None) -> DataFrame:
    """Drop lines of files whose name was loaded before (a re-landed copy under a new name loads again)."""
    if loaded_files is None:
        return lines
    return lines.join(loaded_files.select("file_name").distinct(), "file_name", "left_anti")


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed files from storage as ``file_name, line_no, line, landed_at`` rows.

    Each file is read whole (``wholetext``) so that its lines keep their
    numbers; ``landed_at`` is the file's modification time.
    """
    files = spark.read.text(path, wholetext=True)
    return _lines_of_files(files)


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream: the file source loads each file name exactly once.

    Loaded names are kept in the query's checkpoint, so after a stop and
    restart no file is loaded twice.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of_files(reader.text(path, wholetext=True))


def _lines_of_files(files: DataFrame) -> DataFrame:
    numbered = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), r"\r?\n", -1)).alias("_pos", "line"),
    )
    return numbered.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line", "landed_at")


def as_raw_feed(parsed: DataFrame, entity: str, columns: tuple[str, ...]) -> DataFrame:
    """Loaded lines of one entity as raw feed rows (INSERT changes stamped with the landing time).

    Rows are numbered without the header: line 2 of a file is row 1.
    """
    rows = parsed.filter(F.col("entity") == entity)
    return rows.select(
        *[F.col(f"field{i + 1}").alias(c) for i, c in enumerate(columns)],
        F.lit("INSERT").alias("_action"),
        F.col("landed_at").alias("changed_at"),
        "file_name",
        (F.col("line_no") - 1).alias("file_row"),
    )
