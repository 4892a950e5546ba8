"""Incremental secret scanning in pure Spark SQL: identical content is scanned only once per rule.

Each document version is content-addressed by the SHA-256 of its text, its *blob*. The ledger records
which rule versions each blob has been scanned with and where they matched; it never stores the secrets
themselves. A scan processes only the (blob, rule) pairs missing from the ledger, then joins the ledger
back to all versions, so duplicates, unchanged files and unchanged rules need no rescanning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkline.functions.literals import identifier
from perkline.llm.secret_rules import ALL_RULES, SecretRule
from perkline.llm.steps import frugally, checkpoint_step
from perkline.operators.joins import lookup_join
from perkline.runtime import create_local_dataframe
from perkline.sources import files

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table at ``path``, with one row per scan of a blob.

    Each row is self-contained, so if a job is interrupted, the next one picks up the remaining work.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return the current ledger rows; see ``LEDGER_SCHEMA``."""
        if files.exists(self.spark, self.path):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
        return create_local_dataframe(self.spark, [], LEDGER_SCHEMA)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = ALL_RULES,
    ) -> DataFrame:
        """Update the ledger and return each row's ``keys`` with its ``findings``.

        ``keys`` identify where a ``text`` came from, such as a path and a commit. Each finding has a ``kind``
        and a code point range ``[start, end)``. Findings are sorted by start, then by rule order.
        Texts are never truncated, and null text is treated as empty. Keys may be null or duplicated: every
        row gets the findings for its own text.
        """
        if not rules:
            raise ValueError("a scan needs at least one rule")
        text_sql = "coalesce(string(text), '')"
        location_sql = f"struct({', '.join(map(identifier, keys))}) AS place"
        hashed = versions.selectExpr(
            location_sql, f"{text_sql} AS text", f"unhex(sha2({text_sql}, 256)) AS blob"
        )
        locations = checkpoint_step(hashed.drop("text"))
        pending = checkpoint_step(self._pending(locations, rules))
        if not pending.isEmpty():
            # Read each blob from a single location so its duplicates don't cause task skew.
            with_origin = hashed.selectExpr("blob", "xxhash64(place) AS origin", "text")
            texts = lookup_join(with_origin, pending, ["blob", "origin"])
            with frugally(self.spark):
                _scan_blobs(texts, rules).write.parquet(self.path, mode="append")
        with_findings = lookup_join(
            locations, checkpoint_step(self._findings(rules)), "blob", "left"
        )
        return with_findings.selectExpr(
            "place.*", "coalesce(findings, array()) AS findings"
        )

    def _pending(self, locations: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return blobs not yet scanned with all ``rules``, each with the ``origin`` to read it from."""
        blobs = locations.groupBy("blob").agg(F.expr("min(xxhash64(place)) AS origin"))
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.expr("flatten(collect_set(rules)) AS seen"))
        )
        missing_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.expr("coalesce(seen, array())")
        )
        pending = blobs.join(scanned, "blob", "left").select(
            "blob", "origin", missing_rules.alias("rules")
        )
        return pending.filter("size(rules) > 0")

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the sorted ``findings`` of the given rules for each blob that has any."""
        rule_rows = [(rule.version, rank, rule.kind) for rank, rule in enumerate(rules)]
        active_rules = create_local_dataframe(
            self.spark, rule_rows, "rule string, rank int, kind string"
        )
        findings = (
            self.entries()
            .selectExpr("blob", "inline(findings)")
            .join(F.broadcast(active_rules), "rule")
        )
        sorted_sql = "sort_array(collect_set(struct(start, rank, end, kind)))"
        findings_sql = f"transform({sorted_sql}, it -> struct(it.kind AS kind, it.start AS start, it.end AS end))"
        return findings.groupBy("blob").agg(F.expr(f"{findings_sql} AS findings"))


def _scan_blobs(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending ``rules`` and return the new ledger rows.

    Spark SQL returns regex matches without offsets, so each end offset is computed as the running sum
    of match and gap lengths.
    """
    unique_rules = {rule.version: rule for rule in rules}.values()
    with_matches = texts.select(
        "blob",
        "rules",
        F.flatten(F.array(*map(_extract_matches, unique_rules))).alias("matches"),
    )
    matches = (
        with_matches.selectExpr("blob", "rules", "inline_outer(matches)")
        .distinct()
        .repartition("blob")
    )
    match_window = Window.partitionBy("blob", "rule").orderBy("number")
    spans = matches.withColumn("end", F.sum("advance").over(match_window))
    findings_sql = "collect_list(struct(rule, end - length AS start, end)) FILTER (WHERE passes) AS findings"
    return spans.groupBy("blob", "rules").agg(F.expr(findings_sql))


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's index, end offset relative to the previous match's end, and finding length."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole" if rule.whole_match else "secret"]).alias("length"),
            (F.length(match["secret"]) >= rule.min_length).alias("passes"),
        )

    should_extract = F.array_contains("rules", rule.version) & F.regexp_like(
        "text", pattern
    )
    return F.when(should_extract, F.transform(parts, build_match_struct)).otherwise(
        F.array()
    )
