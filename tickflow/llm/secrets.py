"""Secret scans over the history of a corpus, kept in a ledger so that nothing is scanned twice.

Every version of every path is content-addressed: its blob id is the digest of its text. The ledger
records which rule versions have scanned which blob, with the spans they found. A scan reads only
blobs that some current rule version has not seen, applies only those rules, appends to the ledger,
and joins the findings back to all paths that hold the blob. All steps are DataFrame operations.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.spans import SPAN, no_spans, of_kinds, spans_of_kind
from tickflow.sources.fs import exists

_ASSIGN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNED = r"[A-Za-z0-9+/_.=-]"
_SCANS = f"blob_id string, rules array<string>, spans array<{SPAN}>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern with a version: change the version with the pattern, and blobs are scanned for it anew.

    ``screen`` is a cheap pattern that every text with a match also matches.
    """

    kind: str
    version: int
    screen: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    score: float = 0.9

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    SecretRule(
        "assign", 1, rf"(?i:{_ASSIGN}){_ASSIGNED}", rf"(?i:{_ASSIGN}){_ASSIGNED}++",
        lambda value: value.rlike(rf"^(?i:{_ASSIGN}){_ASSIGNED}{{6}}"),
    ),
    SecretRule("access", 1, "AKIA[A-Z0-9]", "AKIA[A-Z0-9]++", lambda value: F.char_length(value) >= 20),
    SecretRule("hex", 1, "[0-9a-f]{24}", "[0-9a-f]{24,}+", score=0.6),
    SecretRule("private_key", 1, "-----BEGIN ", "-----BEGIN (?:[A-Z]{2,12} ){0,2}PRIVATE KEY-----"),
    SecretRule("code_host", 1, "gh[pousr]_", "gh[pousr]_[A-Za-z0-9]{36,}+"),
    SecretRule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8}", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+", score=0.8),
)


class BlobLedger:
    """The ledger's tables under ``path``: ``versions`` (path, blob), ``scans`` (blob, rules, spans) and the ``findings`` of each scan.

    All are only appended to. A row of ``scans`` holds its findings, so a job that dies leaves no blob
    marked as scanned without them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def scans(self) -> DataFrame:
        if not exists(self.spark, f"{self.path}/scans"):
            return self.spark.createDataFrame([], _SCANS)
        return self.spark.read.schema(_SCANS).parquet(f"{self.path}/scans")

    def scan(
        self, texts: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Scan a batch of versions; ``(id_col, blob_id, secrets)`` for each of its rows, spans by start and rule order.

        A null text counts as empty. Rows with equal ids or texts each get their result; only the two
        columns are read.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        versions = texts.select(F.col(id_col).alias("path"), text.alias("text"), F.sha2(text, 256).alias("blob_id"))
        scan = uuid.uuid4().hex
        folder = f"{self.path}/versions/{scan}"
        versions.select("path", "blob_id").write.parquet(folder)
        paths = self.spark.read.parquet(folder)

        current = F.array(*[F.lit(r.key) for r in rules])
        seen = self.scans().groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        unseen = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
        # One path stands for each blob, so a text is read and scanned once however many paths hold it.
        sources = paths.groupBy("blob_id").agg(F.min("path").alias("path"))
        pending = sources.join(seen, "blob_id", "left").select("path", "blob_id", unseen.alias("rules")).where(F.size("rules") > 0)
        same = versions["path"].eqNullSafe(pending["path"]) & (versions["blob_id"] == pending["blob_id"])
        blobs = versions.join(pending.hint("shuffle_hash"), same).select(pending["blob_id"], "rules", "text")
        found = F.concat(*[
            F.when(
                F.array_contains("rules", r.key),
                spans_of_kind(F.col("text"), r.kind, F.col("text").rlike(r.screen), r.pattern, r.check, r.score),
            ).otherwise(no_spans())
            for r in rules
        ])
        blobs.select("blob_id", "rules", found.alias("spans")).write.mode("append").parquet(f"{self.path}/scans")

        order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
        by_start = F.transform(
            F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], order[s["kind"]], s["end"], s["kind"], s["score"]))),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")),
        )
        # Stored first, so that Spark can split a join partition in which one blob holds most paths.
        found_path = f"{self.path}/findings/{scan}"
        self.findings(rules).join(sources, "blob_id", "left_semi").select("blob_id", by_start.alias("secrets")).write.parquet(found_path)
        findings = self.spark.read.parquet(found_path)
        return paths.join(findings, "blob_id", "left").select(
            F.col("path").alias(id_col), "blob_id", F.coalesce("secrets", no_spans()).alias("secrets")
        )

    def findings(self, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
        """``(blob_id, spans)`` of the blobs where a current rule version found something."""
        current = F.concat(*[
            F.when(F.array_contains("rules", r.key), of_kinds(F.col("spans"), (r.kind,))).otherwise(no_spans()) for r in rules
        ])
        found = self.scans().where(F.size("spans") > 0).select("blob_id", current.alias("spans")).where(F.size("spans") > 0)
        return found.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
