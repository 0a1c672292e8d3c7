"""Find license notices in documents by ordered signature rules.

All work is done by Spark expressions.  A text is brought to lower-case words
with single spaces between them.  Only texts that hold the first letters of a
rule are tried with it.  Detections of different rules overlap: one that lies
within another of the same or a surer kind is suppressed, so "GPL version 3" is
not also a mention of the GPL.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.llm.license_rules import CONFIDENCE, license_rules
from stagewise.session import work_root

#: Keywords are told apart by this many letters.
KEY_LETTERS = 8
RULES = "array<struct<key:string,rule:int,pattern:string,label:string,kind:int,is_phrase:boolean>>"
DETECTION = "struct<start:bigint,end:bigint,label:string,kind:int,is_phrase:boolean,kept:boolean>"


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, with one space before each and one after the last.

    Words are runs of ASCII letters, digits and all characters beyond ASCII.
    """
    words = F.btrim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(F.coalesce(words, F.lit("")) == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _keys() -> dict[str, str]:
    """Each rule keyword's key: its first letters, or fewer if those are a key already."""
    cut = {rule.keyword: rule.keyword[:KEY_LETTERS] for rule in license_rules()}
    keys = set(cut.values())
    return {word: min(k for k in keys if key.startswith(k)) for word, key in cut.items()}


def _key_pattern() -> str:
    """Finds all keys that words of a text begin with, sorted by their first letter to fail early."""
    letters: dict[str, list[str]] = {}
    for key in sorted(set(_keys().values())):
        letters.setdefault(key[0], []).append(key[1:])
    return "(?<= )(?=(" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in letters.items()) + "))"


def _rule_table(docs: DataFrame) -> DataFrame:
    """The rules as rows; their number is fixed, so every task may have them all."""
    keys = _keys()
    rows = [
        {
            "key": keys[rule.keyword],
            "rule": rule.number,
            "pattern": f"(?<= )(?:{rule.pattern})(?= )",
            "label": rule.label,
            "kind": rule.kind,
            "is_phrase": rule.is_phrase,
        }
        for rule in license_rules()
    ]
    return docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), RULES)))


def _detections(texts: DataFrame) -> DataFrame:
    """Every match of every rule: ``row, start, end`` in words, and the rule's columns.

    The text between matches is counted in words and added up in order.
    """
    tried = texts.select("row", "words", F.explode("keys").alias("key")).join(F.broadcast(_rule_table(texts)), "key")
    matches = F.regexp_extract_all("words", F.col("pattern"), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split("words", F.col("pattern")), _spaces).alias("gap"),
        F.transform(matches, _spaces).alias("inner"),
    )
    rule = ["rule", "label", "kind", "is_phrase"]
    found = tried.where(F.rlike("words", F.col("pattern"))).select("row", *rule, F.posexplode(parts).alias("place", "part"))
    before = Window.partitionBy("row", "rule").orderBy("place")
    through = F.sum(F.col("part.gap") + F.coalesce("part.inner", F.lit(0))).over(before)
    start = through - F.coalesce("part.inner", F.lit(0)) - 1
    return found.select(
        "row", *rule, start.alias("start"), (start + F.col("part.inner") + 1).alias("end")
    ).where(F.col("end").isNotNull())


def _resolved(found: DataFrame) -> DataFrame:
    """Mark the detections that lie within an earlier one of the same or a surer kind."""
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("kind"), "rule")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for kind in CONFIDENCE:
        reach = F.max(F.when(F.col("kind") >= kind, F.col("end"))).over(earlier)
        covered = covered | ((F.col("kind") == kind) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    return found.withColumn("kept", ~covered)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``detections`` for each document.

    A detection has ``start, end, label, kind, is_phrase, kept``: its words,
    counted from 0 with ``end`` exclusive, the license, how sure its kind of
    rule is, whether the rule is a plain phrase that names a family of
    licenses, and whether no other detection suppressed it.  Null and empty
    texts have no words, repeated rows and rows without a ``doc_id`` are
    reported each, an empty table gives no rows, and other columns are ignored.
    """
    work_root(docs.sparkSession)
    texts = docs.select("doc_id", spaced_words(F.col("text")).alias("words"))
    held = F.array_distinct(F.regexp_extract_all("words", F.lit(_key_pattern()), F.lit(1)))
    texts = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        held.alias("keys"),
        "words",
    )
    texts = texts.withColumn("words", F.when(F.size("keys") > 0, F.col("words"))).checkpoint()
    found = _resolved(_detections(texts.where(F.size("keys") > 0)))
    each = F.struct(
        *[F.col(name).cast("bigint").alias(name) for name in ("start", "end")], "label", "kind", "is_phrase", "kept"
    )
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list(each)).alias("detections"))
    return texts.join(listed, "row", "left").select(
        "doc_id", "n_words", F.coalesce("detections", F.array().cast(f"array<{DETECTION}>")).alias("detections")
    )


def license_score(detections: Column) -> Column:
    """How sure it is that a text has a license notice: the confidence in its surest detection."""
    sure = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    return F.coalesce(F.array_max(F.transform(detections, lambda x: F.get(F.map_values(sure), x["kind"] - 1))), F.lit(0.0))
