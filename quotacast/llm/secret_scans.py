"""Incremental secret scanning across file versions, with a ledger of completed scans.

Each version's text is a blob, content-addressed by its SHA-256. The ledger records which rule
versions each blob has been scanned with and their findings, as offsets only. A run scans only the
(blob, rule version) pairs missing from the ledger: unchanged files, copies and reverts are not
rescanned, and changing a rule reruns only that rule.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.llm.frames import content_hash, prepare_for_skew_join, text_or_empty
from quotacast.llm.spans import replace_spans
from quotacast.operators.joins import broadcast_if_small_with_metrics
from quotacast.sources.store import Store, Table

LEDGER = Table("scanned_blobs")

_FINDING_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("kind", pa.string()),
        ("rule", pa.string()),
    ]
)
_FINDINGS_SCHEMA = "array<struct<start: int, end: int, kind: string, rule: string>>"


@dataclass(frozen=True)
class SecretRule:
    """Flags leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so any edit triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats: PEM private keys, JSON web tokens, passwords in URLs and prefixed service tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
    SecretRule(
        "service_token", r"(?:gh[oprsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
)


def find_secrets(
    versions_df: DataFrame, store: Store, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column to ``versions_df``, replacing any existing column of that name.

    ``versions_df`` has a ``text`` column plus any columns identifying the path and revision. ``secrets``
    is an array of ``start, end, kind, rule`` structs sorted by start, with end-exclusive code point offsets.
    The ledger in ``store`` is updated first, and only findings from the rule versions in ``rules`` are
    returned. All input rows are preserved, including duplicates. Null text is treated as empty.
    """
    update_ledger(versions_df, store, rules)
    findings_df = store.read(LEDGER).select(
        "blob", F.explode("findings").alias("finding")
    )
    current_findings_df = findings_df.filter(
        F.col("finding.rule").isin([rule.version for rule in rules])
    )
    blob_secrets_df = current_findings_df.groupBy("blob").agg(
        F.sort_array(F.collect_list("finding")).alias("secrets")
    )
    keyed_df = versions_df.drop("secrets").select(
        F.struct("*").alias("row"), content_hash().alias("blob")
    )
    secrets = F.coalesce("secrets", F.array().cast(_FINDINGS_SCHEMA)).alias("secrets")
    return keyed_df.join(prepare_for_skew_join(blob_secrets_df), "blob", "left").select(
        "row.*", secrets
    )


def redacted(text: Column, secrets: Column) -> Column:
    """Replace each span in ``secrets`` with ``[SECRET]``."""
    return replace_spans(text, secrets, lambda _: F.lit("[SECRET]"))


def update_ledger(
    versions_df: DataFrame, store: Store, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return the number scanned.

    Results are appended in one atomic commit, so a failed run leaves the ledger unchanged.
    """
    blobs_df = versions_df.select(
        content_hash().alias("blob"), text_or_empty().alias("text")
    )
    pending_df, metrics = broadcast_if_small_with_metrics(
        _find_pending_scans(blobs_df, store, rules),
        pairs="sum(size(split(rules, ',')))",
    )
    if not metrics["pairs"] and store.has(LEDGER):
        return 0
    if metrics["is_small"]:
        blobs_df = blobs_df.join(pending_df, "blob", "left_semi")
    # Deduplicate in a single shuffle. Blobs are compressed first, and each task shuffles at most one copy of each.
    compressed_df = blobs_df.select(
        "blob", F.arrow_udf(_compress, "binary")("text").alias("packed")
    ).dropDuplicates(["blob"])
    to_scan_df = compressed_df.join(pending_df, "blob").withColumn(
        "rules", F.split("rules", ",")
    )
    findings = F.arrow_udf(_make_scanner(rules), _FINDINGS_SCHEMA)("packed", "rules")
    store.commit(
        LEDGER.append(to_scan_df.select("blob", "rules", findings.alias("findings")))
    )
    return metrics["pairs"] or 0


def _find_pending_scans(
    blobs_df: DataFrame, store: Store, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each ``blob`` that needs scanning, with its missing rule versions comma-separated in ``rules``."""
    missing_versions = F.lit(sorted({rule.version for rule in rules})).cast(
        "array<string>"
    )
    pending_df = blobs_df.select("blob").distinct()
    if store.has(LEDGER):
        scanned_df = (
            store.read(LEDGER)
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_df = pending_df.join(scanned_df.hint("merge"), "blob", "left")
        missing_versions = F.array_except(
            missing_versions, F.coalesce("seen", F.array())
        )
    return pending_df.select(
        "blob", F.array_join(missing_versions, ",").alias("rules")
    ).filter("rules <> ''")


def _compress(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        (compressor.compress(text.as_buffer()) for text in texts),
        pa.binary(),
        size=len(texts),
    )


def _make_scanner(rules: Sequence[SecretRule]):
    rules_by_version = {
        rule.version: (rule, re.compile(rule.pattern, re.ASCII)) for rule in rules
    }

    def iter_findings(text: str, rule_versions: list[str]) -> Iterator[tuple]:
        for version in rule_versions:
            rule, pattern = rules_by_version[version]
            for match in pattern.finditer(text):
                if len(match[rule.group] or "") >= rule.min_length:
                    yield *match.span(), rule.kind, version

    def scan(compressed_blobs: pa.Array, rule_versions: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = (
            decompress(blob.as_buffer()).decode(errors="replace")
            for blob in compressed_blobs
        )
        return pa.array(
            [
                list(iter_findings(*args))
                for args in zip(texts, rule_versions.to_pylist())
            ],
            pa.list_(_FINDING_TYPE),
        )

    return scan
