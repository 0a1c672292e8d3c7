"""Find credentials in documents and tell live ones from examples that everybody copies.

All work is done by Spark expressions.  Patterns find the candidates.  A
candidate's value is then looked up in the whole corpus: one that many owners
have is an example from some manual, one that few have looks live.  Long mixed
strings without a telling name are reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.session import work_root

#: Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "value")
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
VALUE = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_VALUE = 6
#: A value with this many owners is a copied example.
COPIED_OWNERS = 5


def _spans(kind: int, pattern: str, value_group: int, keep) -> Column:
    """Start, kind, end and value of each match; places are counted in code points.

    Splitting the text at the same matches gives the gaps between them, and the
    running sum of gaps and matches gives the places.
    """
    text, regex = F.col("text"), F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(value_group)) if value_group else whole
    matches = F.arrays_zip(whole.alias("whole"), values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        spans = F.when(keep(x["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(F.filter(matches, lambda x: x["whole"].isNotNull()), begin, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _with_spans(docs: DataFrame, kept: list[str], repository: str, owner: str, copied_owners: int) -> DataFrame:
    """Each row's columns ``kept``, as a struct of that name, and its ``spans``."""
    work_root(docs.sparkSession)

    def mixed(value: Column) -> Column:
        return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")

    rows = docs.select(
        F.struct(*kept).alias("kept"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
    )
    found = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "kept",
        "repository",
        "owner",
        F.concat(
            _spans(0, ASSIGN, 1, lambda v: F.length(v) >= LEAST_VALUE),
            _spans(1, ACCESS, 0, lambda v: F.lit(True)),
            _spans(2, HEX, 0, lambda v: F.lit(True)),
            _spans(3, VALUE, 0, mixed),
        ).alias("spans"),
    ).checkpoint()
    each = found.select("row", "repository", "owner", F.explode("spans").alias("span"))
    each = each.withColumn("hash", F.sha2(F.col("span.value"), 256))
    owned = each.groupBy("hash", "repository", "owner").agg(F.count("*").alias("n"))
    # Written first, so that adaptive execution can split a value that everybody copies.
    spread = owned.groupBy("hash").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    ).checkpoint()
    judged = (
        each.join(spread, "hash")
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("span.start", "span.kind", "span.end", "span.value", "repositories", "owners", (F.col("owners") < copied_owners).alias("live"))
                )
            ).alias("all")
        )
    )
    named = F.filter("all", lambda x: x["kind"] < 3)
    judged = judged.withColumn("named", named)
    more = F.filter(
        "all",
        lambda x: (x["kind"] == 3)
        & x["live"]
        & ~F.exists("named", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])),
    )
    judged = judged.select("row", F.sort_array(F.concat("named", more)).alias("judged"))
    kind = judged.schema["judged"].dataType.simpleString()
    return (
        found.select("row", "kept")
        .join(judged, "row", "left")
        .select("kept", F.coalesce("judged", F.array().cast(kind)).alias("spans"))
    )


def find_credentials(
    docs: DataFrame, repository: str = "source", owner: str = "source", copied_owners: int = COPIED_OWNERS
) -> DataFrame:
    """``doc_id`` and ``spans`` for each document.

    A span has ``start, kind, end, value, repositories, owners, live``: where it
    stands in code points (``end`` exclusive), the number of its kind in KINDS,
    the secret value, how many repositories and owners have that value in any
    document, and whether fewer than ``copied_owners`` owners do.  Spans of the
    first three kinds are always kept, those of kind ``value`` only if live and
    not inside another one.  Rows without an owner count as one owner.  Null and
    empty texts have no spans, repeated rows are reported each, an empty table
    gives no rows, and other columns are ignored.
    """
    return _with_spans(docs, ["doc_id"], repository, owner, copied_owners).select("kept.doc_id", "spans")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))),
        ",",
    )


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with the value of each span replaced where it stands; values that overlap get one mask."""

    def cut(state: Column, span: Column) -> Column:
        start = span["end"] - F.length(span["value"])
        apart = (state["at"] == 0) | (start >= state["at"])
        before = F.substring(text, state["at"] + 1, F.greatest(start - state["at"], F.lit(0)))
        pieces = F.when(apart, F.concat(state["pieces"], F.array(before, F.lit(mask)))).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), pieces.alias("pieces"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    return F.aggregate(
        F.array_sort(F.transform(spans, lambda x: F.struct((x["end"] - F.length(x["value"])).alias("start"), x["end"].alias("end"), x["value"].alias("value")))),
        begin,
        cut,
        lambda state: F.concat(F.array_join(state["pieces"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )


def mask_credentials(
    docs: DataFrame,
    mask: str = "[SECRET]",
    repository: str = "source",
    owner: str = "source",
    copied_owners: int = COPIED_OWNERS,
) -> DataFrame:
    """The documents with the value of every live credential replaced where it was found.

    The same characters elsewhere in the text stay, and so do all other columns.
    Each row is masked by its own findings, with or without a ``doc_id``.  Null
    texts stay null, and an empty table gives no rows.
    """
    found = _with_spans(docs, docs.columns, repository, owner, copied_owners)
    live = F.filter("spans", lambda x: x["live"])
    text = F.when(F.size(live) > 0, _masked(F.col("kept.text"), live, mask)).otherwise(F.col("kept.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("kept")[c].alias(c) for c in docs.columns])
