"""Secrets in versioned text, found once per content and rule version.

Every historical version of a file is named by the SHA-256 of its content (its
blob). A ledger table records which blobs were scanned with which version of
each rule, and what was found. A scan looks only at pairs of blob and rule
version that the ledger lacks, and joins the findings back to every path and
version that holds the blob. Spark's own expressions do all the work.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.fs import path_exists
from marketlens.llm.tables import read_table, writing
from marketlens.session import new_run_folder


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` count if the text of
    ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int
    length: int

    @property
    def version(self) -> str:
        return hashlib.sha256(f"{self.pattern}\n{self.group}\n{self.length}".encode()).hexdigest()[:16]


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # runs are matched whole, so a bound in the pattern drops the same ones
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

_FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"
_LEDGER = "blob string, kind string, version string, spans array<struct<start:int,end:int>>"
REDACTED = "[secret]"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of the rule's matches in ``text``."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(
        F.transform(whole, F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("counted"),
        F.slice(F.transform(F.split(text, rule.pattern, -1), F.length), F.lit(1), F.size(whole)).alias("before"),
    )
    none_yet = F.array().cast("array<struct<start:int,end:int,counted:int>>")
    start = F.struct(F.lit(0).alias("at"), none_yet.alias("found"))
    found = F.aggregate(
        pieces,
        start,
        lambda state, piece: F.struct(
            (state["at"] + piece["before"] + piece["size"]).alias("at"),
            F.concat(
                state["found"],
                F.array(
                    F.struct(
                        (state["at"] + piece["before"]).alias("start"),
                        (state["at"] + piece["before"] + piece["size"]).alias("end"),
                        piece["counted"].alias("counted"),
                    )
                ),
            ).alias("found"),
        ),
        lambda state: state["found"],
    )
    kept = F.transform(
        F.filter(found, lambda span: span["counted"] >= rule.length),
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(F.regexp_like(text, pattern), kept).otherwise(none)


def _rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    rows = [
        F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rank).alias("rank"))
        for rank, rule in enumerate(rules)
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``findings``: kind, start and end of every secret in ``text``.

    ``versions`` holds one row per path and version, with its whole ``text``
    (NULL counts as empty) and any other columns, which are returned; a column
    named ``findings`` is replaced. ``ledger`` is the folder of the ledger
    table, started if it doesn't exist; new scans are appended to it. Findings
    are ordered by start, then by the rules' order. Repeated rows and copies
    are scanned once and all get the findings.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    versions = versions.drop("findings").withColumn("_blob", F.sha2(text, 256))
    wanted = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules]
    blobs = versions.select("_blob").distinct()
    due = blobs.select(F.col("_blob").alias("blob"), F.explode(F.array(*wanted)).alias("rule")).select("blob", "rule.*")
    if path_exists(spark, ledger):
        due = due.join(spark.read.schema(_LEDGER).parquet(ledger), ["blob", "kind", "version"], "left_anti")
    due = due.groupBy("blob").agg(F.collect_set("kind").alias("kinds"))
    # copies are reduced to one text before the shuffle, however many there are
    contents = versions.groupBy(F.col("_blob").alias("blob")).agg(F.first(text).alias("text")).join(due, "blob")
    scans = [
        F.when(
            F.array_contains("kinds", rule.kind),
            F.struct(
                F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), _spans(F.col("text"), rule).alias("spans")
            ),
        )
        for rule in rules
    ]
    scanned = contents.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan"))
    with writing(spark):
        scanned.select("blob", "scan.*").write.mode("append").parquet(ledger)

    current = spark.read.schema(_LEDGER).parquet(ledger).join(
        F.broadcast(_rule_table(spark, rules)), ["kind", "version"]
    )
    found = (
        current.select("blob", "kind", "rank", F.explode("spans").alias("span"))
        .distinct()
        .groupBy("blob")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("span.start", "rank", "kind", "span.end"))
            ).cast(_FINDINGS).alias("findings")
        )
    )
    none = F.array().cast(_FINDINGS)
    return (
        versions.join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
        .withColumn("findings", F.coalesce("findings", none))
        .drop("_blob")
    )


def redacted(text: Column, findings: Column) -> Column:
    """``text`` with every found span (overlapping ones together) replaced."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(
        findings,
        start,
        lambda state, span: F.struct(
            F.when(
                span["start"] >= state["at"],
                F.concat(
                    state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(REDACTED)
                ),
            )
            .otherwise(state["out"])
            .alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        ),
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced and ``n_chars``, if any, brought up to date.

    Rows without secrets are returned as they are, and so are all other columns.
    """
    # the row travels as one value, so that its columns can have any name
    rows = documents.select("text", F.struct("*").alias("_row"))
    found = scan_versions(rows, new_run_folder(documents.sparkSession, "secrets_ledger"))
    clean = F.size("findings") == 0
    changed = found.withColumn("text", F.when(clean, F.col("text")).otherwise(redacted(F.col("text"), F.col("findings"))))
    columns = {c: F.col("_row")[c] for c in documents.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(clean, columns["n_chars"]).otherwise(F.length("text"))
    return changed.select(*[value.alias(name) for name, value in columns.items()])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, counted per kind and listed.

    Every document is a path whose current text is its version; the run starts
    a ledger of its own.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_versions(documents, new_run_folder(spark, "secrets_ledger"))

    def count(rule: Rule) -> Column:
        return F.size(F.filter("findings", lambda span: span["kind"] == rule.kind)).cast("long")

    listed = F.array_join(
        F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *(count(rule).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(listed, 256).alias("base_sha256"),
        listed.alias("spans"),
    )
