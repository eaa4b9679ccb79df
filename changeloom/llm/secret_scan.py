"""Incremental secret scanning backed by a content-addressed cache of scanned blobs.

Each file version is identified by the SHA-256 of its content. The cache records which rule
versions have scanned each blob, and their findings. A run scans only the uncached (blob, rule
version) pairs, deduplicating blobs across paths, and joins the findings back to every path.
Blobs are scanned in their input partitions, so no text is shuffled. The cache stores only
positions, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.corpus import CheckpointStore, text_or_empty
from changeloom.llm.locations import (
    LOCATION_COLUMNS,
    fetch_by_location,
    with_row_locations,
)
from changeloom.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    filter_by_kind,
    find_trigger_matches,
)
from changeloom.operators.joins import lookup
from changeloom.session import materialize, create_literal_df
from changeloom.storage import files

# In the cache, a finding's `kind` is the version of the rule that produced it.
ENTRY_SCHEMA = f"blob binary, rules array<string>, findings {SPANS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of a pattern that both `re` and RE2 accept.

    The full match is reported if its capture `group` has at least `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """Version id hashed from the definition, so editing a rule invalidates cached results."""
        definition = f"{self.min_length}:{self.group}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def find(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented formats of keys and tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    Rule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    Rule(
        "service_token",
        r"\b(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
)


@dataclass(frozen=True)
class ScanResult:
    """The result of a secret scan.

    Attributes:
        findings: One row per input row, with its key columns, `blob_sha256` and `spans`. Spans are
            ordered by start, then by rule.
        scanned_pairs: Number of (blob, rule version) pairs that were not already cached.
    """

    findings: DataFrame
    scanned_pairs: int


@dataclass(frozen=True)
class BlobScanCache:
    """An append-only Parquet directory of scan results.

    Each entry stores its rule versions and their findings in the same row, so partial output from
    an interrupted write is still valid and the next run fills in the missing entries.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        if not files.list_names(self.spark, self.folder):
            return create_literal_df(self.spark, [], ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(
            files.literal_glob(self.folder)
        )

    def scan(
        self,
        file_versions: DataFrame,
        key: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> ScanResult:
        """Scan each row's full `text` for secrets. `key` identifies a row, e.g. by path and commit.

        Each input row produces one output row, even with a null or duplicate key. Null text is
        treated as an empty blob, other columns are ignored, and empty input gives empty output.
        Findings from earlier versions of a rule remain in the cache but are not reported.
        """
        hashed_files = file_versions.select(
            F.struct(*key).alias("path"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
            text_or_empty(),
        )
        with CheckpointStore(self.spark) as checkpoints:
            contents = with_row_locations(hashed_files, checkpoints)
            paths = materialize(contents.drop("text"))
            pending = checkpoints.store("pending", self._unseen(paths, rules))
            scanned_pairs = pending.agg(F.sum(F.size("rules"))).first()[0] or 0
            for batch_df in fetch_by_location(contents, pending, checkpoints):
                scan_input = batch_df.select("blob", "rules", "text")
                entries = scan_input.mapInArrow(
                    partial(_scan_blobs, rules=tuple(rules)), ENTRY_SCHEMA
                )
                entries.write.mode("append").parquet(self.folder)

        spans = F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")
        blob_sha256 = F.lower(F.hex("blob")).alias("blob_sha256")
        findings = lookup(paths, self._spans_by_blob(rules), "blob")
        return ScanResult(findings.select("path.*", blob_sha256, spans), scanned_pairs)

    def _unseen(self, paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the uncached rule versions and one row location for each blob that needs a scan."""
        cached_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        requested = F.lit([rule.version for rule in rules])
        missing = F.coalesce(F.array_except(requested, "seen"), requested).alias(
            "rules"
        )
        blobs = paths.groupBy("blob").agg(
            F.min(F.struct(*LOCATION_COLUMNS)).alias("holder")
        )
        return (
            blobs.join(cached_rules, "blob", "left")
            .select("holder.*", missing)
            .filter("size(rules) > 0")
        )

    def _spans_by_blob(self, rules: Sequence[Rule]) -> DataFrame:
        versions = [rule.version for rule in rules]
        rule_position = (
            F.array_position(F.lit(versions), F.col("kind")).cast("int").alias("number")
        )
        kinds = F.lit([rule.kind for rule in rules])

        def resolve_kind(span: Column) -> Column:
            kind = F.element_at(kinds, span["number"])
            return F.struct(kind, span["start"], span["end"])

        findings = self.entries().select(
            "blob", F.inline(filter_by_kind(F.col("findings"), versions))
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", rule_position, "end"))
        )
        return findings.groupBy("blob").agg(
            F.transform(sorted_spans, resolve_kind).cast(SPANS_TYPE).alias("spans")
        )


def _scan_blobs(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    versions = [rule.version for rule in rules]
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        for row, text, rule_indices in find_trigger_matches(
            batch["text"], [rule.pattern for rule in rules]
        ):
            missing_versions = batch["rules"][row].as_py()
            findings[row] = [
                (versions[rule_idx], *span)
                for rule_idx in rule_indices
                if versions[rule_idx] in missing_versions
                for span in rules[rule_idx].find(text)
            ]
        yield batch.drop_columns("text").append_column(
            "findings", pa.array(findings, ARROW_SPANS_TYPE)
        )
