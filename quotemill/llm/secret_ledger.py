"""Incremental secret scanning, backed by a ledger of findings per rule and distinct text.

Each distinct text is a *blob*, identified by its SHA-256. Any number of paths and historical versions may
share a blob, and it is scanned once per rule version. Tasks use only built-in Spark functions.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from quotemill.frames import create_empty_df
from quotemill.functions.windows import cumulative_window
from quotemill.llm.columns import let, text_or_empty, unpack_row, pack_row
from quotemill.llm.tables import read_documents, store, store_and_count
from quotemill.operators.joins import fits_broadcast
from quotemill.storage.folders import Folder
from quotemill.storage.scratch import release, scratch_path

_ENTRY_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression that detects one kind of secret. It must not match the empty string.

    Matches are found left to right and do not overlap. Those whose capture `group` is shorter than
    `min_length` are then filtered out. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. Any change to the rule changes it and triggers a rescan."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the documented formats of some common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


class SecretLedger:
    """A folder that records which blobs have been scanned with which rule versions, and the findings.

    It stores hashes and offsets, never the secrets themselves. Each scan commits one subfolder by rename,
    so a failed scan leaves no partial results and retries are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the `rules` applied and their `findings`."""
        scan_paths = [self._folder / name for name in self._folder.folders("scan-*")]
        return (
            self._spark.read.schema(_ENTRY_SCHEMA).parquet(*scan_paths)
            if scan_paths
            else create_empty_df(self._spark, _ENTRY_SCHEMA)
        )

    def scan(
        self, df: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> DataFrame:
        """Add the `secrets` found in each row's `text`, scanning only what is not already in the ledger.

        `df` has one row per path and version of interest, and may have any other columns. `secrets` is an
        array of `kind`, `start` and `end`, using zero-based code point offsets with an exclusive end. It is
        sorted by start, then by the order of `rules`. Findings of different kinds may overlap.

        Null text is treated as empty and has no secrets. Duplicate rows are preserved in the output. Texts are
        deduplicated within each task before the shuffle, and scan time is linear in text length.
        """
        blob_hash = unhex(sha2(text_or_empty(), 256)).alias("blob")
        self._scan_unseen(df.select(blob_hash, text_or_empty().alias("text")), rules)
        joined_df = df.select(pack_row(), blob_hash).join(
            store(self._secrets_by_blob(rules)), "blob", "left"
        )
        return unpack_row(
            joined_df.withColumn("secrets", coalesce("secrets", array())), "secrets"
        )

    def _scan_unseen(self, texts_df: DataFrame, rules: Sequence[SecretRule]) -> None:
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = array_except(
            _rule_versions(rules), coalesce("seen", array())
        ).alias("rules")
        blobs_df = texts_df.select("blob").distinct().join(scanned_df, "blob", "left")
        pending_df, n_pending = store_and_count(
            blobs_df.select("blob", pending_rules).filter(size("rules") > 0)
        )
        if n_pending:
            # When few blobs are pending, a broadcast semi join avoids shuffling already scanned texts.
            if fits_broadcast(pending_df):
                texts_df = texts_df.join(broadcast(pending_df), "blob", "left_semi")
            entries_df = _scan_blobs(
                texts_df.dropDuplicates(["blob"]).join(pending_df, "blob"), rules
            )
            with self._folder.staging() as staging:
                entries_df.write.parquet(self._folder / staging)
                self._folder.move(staging, f"scan-{uuid.uuid4().hex}")
        release(pending_df)

    def _secrets_by_blob(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's findings for the current rule versions. Superseded findings stay in the ledger."""
        findings_df = self.entries().select("blob", inline("findings"))
        current_df = findings_df.withColumn(
            "rule_no", array_position(_rule_versions(rules), col("rule"))
        ).filter("rule_no > 0")
        kinds = lit([rule.kind for rule in rules])
        secrets = transform(
            sort_array(collect_set(struct("start", "rule_no", "end"))),
            lambda finding: struct(
                kinds[finding["rule_no"] - 1].alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            ),
        )
        return current_df.groupBy("blob").agg(secrets.alias("secrets"))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's `text` with its pending `rules`.

    Spark's regex extraction does not return offsets, so each end offset is the cumulative sum of match and
    gap lengths. The rows are already partitioned by blob, so the window needs no shuffle.
    """
    matches_df = blobs_df.select(
        "blob",
        "rules",
        posexplode_outer(concat(*map(_matches, rules))).alias("order", "match"),
    )
    rule_window = cumulative_window(Window.partitionBy("blob", "rule").orderBy("order"))
    offsets_df = matches_df.select("blob", "rules", "order", "match.*").withColumn(
        "end", F.sum(col("gap") + col("length")).over(rule_window)
    )
    finding = when(
        col("passed"),
        struct("rule", (col("end") - col("length")).alias("start"), "end"),
    )
    return offsets_df.groupBy("blob", "rules").agg(
        collect_list(finding).alias("findings")
    )


def _matches(rule: SecretRule) -> Column:
    """Return each match's `length`, its `gap` from the previous match, and whether it `passed` the length check."""

    def build_match_structs(matches: Column) -> Column:
        parts = arrays_zip(
            matches.alias("match"),
            F.slice(split("text", rule.pattern), 1, size(matches)).alias("gap"),
            regexp_extract_all("text", lit(rule.pattern), rule.group).alias("group"),
        )
        return when(size(matches) > 0, transform(parts, to_match_struct))

    def to_match_struct(part: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["group"]) >= rule.min_length).alias("passed"),
        )

    match_structs = let(
        regexp_extract_all("text", lit(rule.pattern), 0), build_match_structs
    )
    return coalesce(when(array_contains("rules", rule.version), match_structs), array())


def redacted(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping or adjacent secrets with one placeholder. Null text stays null."""

    def extract_unredacted_segments(characters: Column) -> Column:
        # With starts and ends sorted independently, an end before the next start marks a span with no secrets.
        gaps = arrays_zip(
            array_prepend(sort_array(secrets["end"]), 0).alias("start"),
            array_append(sort_array(secrets["start"]), size(characters)).alias("end"),
        )
        valid_gaps = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(secrets)),
        )
        return transform(
            valid_gaps,
            lambda gap: array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            ),
        )

    return when(
        size(secrets) > 0,
        array_join(let(split(text, ""), extract_unredacted_segments), placeholder),
    ).otherwise(text)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with a new ledger and return each document's secret spans, plus counts and a digest for the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    ledger = SecretLedger(spark, scratch_path(spark, "secret-ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
