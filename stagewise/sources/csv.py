"""CSV exports that read back to the same rows.

Each row is formatted into one CSV line by column expressions and written
as text, so the quoting rule is our own rather than a writer default: a
string that contains a comma, a double quote or a line break, or has outer
white space, is enclosed in double quotes with inner quotes doubled, and
keeps its spaces.  A NULL is an empty field and an empty string is ``""``.
Times are written ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when they
have a fraction.  Every part file starts with the header line, as Spark's
CSV reader expects.  Reading uses the table's fixed schema and fails on a
malformed time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.calendar import timestamp_text

# Characters that force quoting anywhere in a field.
_QUOTE_TRIGGERS = (",", '"', "\n", "\r")
# Unicode White_Space: tab to carriage return, space, next line, no-break
# space, ogham space, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
# A field that starts or ends with one of these is quoted.
_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# monotonically_increasing_id keeps a row's place within its partition in
# the low 33 bits; place 0 is the first line of the part file.
_ROW_IN_PART_MASK = (1 << 33) - 1
_TEXT_OPTIONS = {"lineSep": "\n", "maxRecordsPerFile": "0"}

# A quoted empty field ("") is read as this mark and turned back into an
# empty string, so that it stays apart from NULL, which is an empty field.
_EMPTY_MARK = "\u0000"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def quote_field(text: Column) -> Column:
    """A string field as CSV text: quoted, inner quotes doubled, when the rule asks for it."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    # Byte-level checks only: a regular expression would decode every value.
    white = list(_WHITE_SPACE)
    needs = (
        (text == F.lit(""))
        | F.substring(text, 1, 1).isin(white)
        | F.substring(text, -1, 1).isin(white)
    )
    for ch in _QUOTE_TRIGGERS:
        needs = needs | text.contains(ch)
    return F.when(needs, quoted).otherwise(text)


def _quote_name(name: str) -> str:
    needs = name == "" or any(ch in name for ch in _QUOTE_TRIGGERS) or name != name.strip(_WHITE_SPACE)
    return '"' + name.replace('"', '""') + '"' if needs else name


def _field_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        text = timestamp_text(c.cast("timestamp_ntz"))
    elif isinstance(field.dataType, T.StringType):
        text = quote_field(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_header(df: DataFrame) -> str:
    return ",".join(_quote_name(f.name) for f in df.schema.fields)


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` column with each row as a CSV line; each partition's first line carries the header."""
    body = F.concat_ws(",", *[_field_text(f) for f in df.schema.fields])
    first_in_part = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PART_MASK)) == 0
    # The line is named once: in both branches of a condition the generated
    # code for it would be emitted twice and lose its fast path.
    header = F.when(first_in_part, F.lit(csv_header(df) + "\n")).otherwise(F.lit(""))
    return df.select(F.concat(header, body).alias("value"))


def write_csv_rows(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header, replacing an earlier export at ``path``; return the rows written.

    ``single_file`` gathers the rows into one part file; use it only for
    outputs of bounded size such as a one-row summary.  Rows are counted
    while they are written.  An empty input still gets its header line.
    """
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if single_file:
        counted = counted.coalesce(1)
    csv_lines(counted).write.mode("overwrite").options(**_TEXT_OPTIONS).text(path)
    rows = int(seen.get.get("rows", 0))
    if rows == 0:
        header = df.sparkSession.createDataFrame([(csv_header(df),)], "value string")
        header.coalesce(1).write.mode("append").options(**_TEXT_OPTIONS).text(path)
    return rows


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, replacing an earlier export at ``path``; return ``path``."""
    write_csv_rows(df, path, single_file)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, lenient: bool = False
) -> DataFrame:
    """Read a CSV export back under a fixed schema.

    A field that does not parse as its type fails the read.  ``lenient``
    turns such fields into NULL instead; it lowers counts built on them, so
    it is opt-in.
    """
    options = dict(_READ_OPTIONS, mode="PERMISSIVE") if lenient else _READ_OPTIONS
    raw = spark.read.schema(schema).options(**options).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
