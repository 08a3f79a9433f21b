"""Incremental secret scanning across all versions of all documents.

A *blob* is a distinct text, identified by its SHA-256. A ledger records the findings for each scanned
(blob, rule version) pair. Each run scans only the pairs missing from the ledger, so scanning is limited
to new documents, edits and changed rules. Only built-in Spark SQL functions are used.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiolog.llm.tasks import text_or_empty
from radiolog.plans.joins import BROADCAST_ROWS, salted_join
from radiolog.plans.projections import with_columns_evaluated_once, let, create_empty_df
from radiolog.plans.scratch import staged
from radiolog.sources.files import Location

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is dropped if its capture `group` has fewer
    than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats of PEM private keys, JSON web tokens, passwords in URLs, and GitHub and Slack tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
    Rule("vendor_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def content_hash(text_col: str) -> Column:
    return _digest(text_or_empty(text_col))


class SecretLedger:
    """A directory of scan results with one (blob, rule_version, spans) row per scan. It stores no text.

    Each run is committed with a single rename, so an interrupted run publishes nothing, and concurrent
    runs can at worst write duplicate rows.
    """

    def __init__(
        self, spark: SparkSession, folder: object, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.rules = tuple(rules)
        self._versions = [rule.version for rule in self.rules]

    def scan(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
    ) -> DataFrame:
        """Update the ledger and return each row's `keep` columns, `blob` and `findings`.

        The `keep` columns identify a text's source, such as a path and revision, and may hold nulls or
        duplicates. Findings (kind, start, end) use end-exclusive code point offsets and are sorted by start,
        then by rule. A null text maps to the empty blob, which has no findings. Empty input produces no rows.
        """
        keep = [name for name in keep if name.lower() not in ("blob", "findings")]
        paths = staged(
            docs.select(
                F.struct(*keep).alias("path"), content_hash(text_col).alias("blob")
            )
        )
        self._record(self._unseen(paths), docs, text_col)
        joined = salted_join(
            paths, self.findings(), "blob", spread_by="path", how="left"
        )
        findings = F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
        return joined.select("path.*", "blob", findings.alias("findings"))

    def redact(
        self, docs: DataFrame, text_col: str = "text", placeholder: str = "[SECRET]"
    ) -> DataFrame:
        """Update the ledger and replace each contiguous span covered by findings with `placeholder`.

        All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
        """
        self._record(
            self._unseen(docs.select(content_hash(text_col).alias("blob"))),
            docs,
            text_col,
        )
        findings = staged(self.findings())
        df = docs.select(
            F.struct("*").alias("row"), content_hash(text_col).alias("blob")
        )
        if (findings.agg(F.sum(F.size("findings"))).first()[0] or 0) <= BROADCAST_ROWS:
            df = df.join(F.broadcast(findings), "blob", "left")
        else:
            df = salted_join(
                df, findings, "blob", spread_by=F.col("row").cast("string"), how="left"
            )
        text = F.col("row")[text_col]
        redacted = F.when(F.isnull("findings"), text).otherwise(
            _redact(text, F.col("findings"), placeholder)
        )
        return df.select(
            F.col("row").withField(text_col, redacted).alias("row")
        ).select("row.*")

    def entries(self) -> DataFrame:
        """Return the ledger entries for the current rules. Clean blobs also have entries, with no spans."""
        schema = StructType.fromDDL(
            f"blob binary, rule_version string, spans {_SPANS_SCHEMA}"
        )
        runs = [str(run) for run in self.folder.children("run-")]
        entries = (
            self.spark.read.schema(schema).parquet(*runs)
            if runs
            else create_empty_df(self.spark, schema)
        )
        return entries.where(F.col("rule_version").isin(self._versions))

    def findings(self) -> DataFrame:
        """Return each `blob` that has findings under the current rules, along with its `findings`."""
        rule_position = F.array_position(
            F.lit(self._versions), F.col("rule_version")
        ).cast("int")
        spans = self.entries().select(
            "blob", rule_position.alias("rule_no"), F.inline("spans")
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule_no", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span["rule_no"]), span["start"], span["end"]
            ),
        )
        return spans.groupBy("blob").agg(
            findings.cast(_FINDINGS_SCHEMA).alias("findings")
        )

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with their pending rule versions in `due`."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("done"))
        )
        pending_rules = F.array_except(
            F.lit(self._versions), F.coalesce("done", F.array().cast("array<string>"))
        )
        pending = (
            blobs.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select("blob", pending_rules.alias("due"))
        )
        return staged(pending.where(F.size("due") > 0))

    def _record(self, pending: DataFrame, docs: DataFrame, text_col: str) -> None:
        """Scan each pending blob once with its pending rules and commit the entries to the ledger."""
        n_pending = pending.count()
        if not n_pending:
            return
        hashed_docs = with_columns_evaluated_once(
            docs.select(text_or_empty(text_col)), blob=_digest(F.col("text"))
        )
        if n_pending * len(self.rules) <= BROADCAST_ROWS // 4:
            # Few blobs are pending, so use a broadcast join to drop all other texts before the shuffle.
            blobs = hashed_docs.join(F.broadcast(pending), "blob").dropDuplicates(
                ["blob"]
            )
        else:
            blobs = hashed_docs.dropDuplicates(["blob"]).join(pending, "blob")
        with self.folder.staging() as staging_dir:
            self._entries_of(blobs).write.parquet(str(staging_dir / "run"))
            (staging_dir / "run").move_to(self.folder / f"run-{uuid.uuid4().hex}")

    def _entries_of(self, blobs: DataFrame) -> DataFrame:
        """Build ledger entries for `blobs`, deriving offsets from a running sum of gap and match lengths."""
        scans = F.array(
            *(
                F.when(F.array_contains("due", rule.version), _scan(rule))
                for rule in self.rules
            )
        )
        matches = (
            blobs.select("blob", F.inline(scans))
            .where(F.col("rule_version").isNotNull())
            .select(
                "blob",
                "rule_version",
                F.posexplode_outer("matches").alias("match_no", "match"),
            )
        )
        window_spec = Window.partitionBy("blob", "rule_version").orderBy("match_no")
        length = F.length("match.whole")
        end = F.sum(F.length("match.gap") + length).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        min_lengths = F.map_from_arrays(
            F.lit(self._versions), F.lit([rule.min_length for rule in self.rules])
        )
        meets_min_length = (
            F.length("match.checked") >= min_lengths[F.col("rule_version")]
        )
        span = F.when(
            meets_min_length, F.struct((end - length).alias("start"), end.alias("end"))
        )
        spans = matches.select("blob", "rule_version", span.alias("span"))
        return spans.groupBy("blob", "rule_version").agg(
            F.sort_array(F.collect_list("span")).alias("spans")
        )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _scan(rule: Rule) -> Column:
    """Return the rule's version and its matches in `text`, each with its preceding gap and capture group."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("checked"),
    )
    matches_or_null = F.when(F.regexp_like("text", pattern), matches)
    return F.struct(
        F.lit(rule.version).alias("rule_version"), matches_or_null.alias("matches")
    )


def _redact(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent findings in `text` with one placeholder.

    Starts and ends are sorted independently, and text is retained wherever an end precedes the next start.
    """
    starts = F.array_append(
        F.sort_array(findings["start"]), F.length(text).cast("long")
    )
    ends = F.array_prepend(F.sort_array(findings["end"]), F.lit(0).cast("long"))
    gaps = F.filter(
        F.arrays_zip(ends.alias("start"), starts.alias("end")),
        lambda gap, idx: (gap["start"] < gap["end"])
        | (idx == 0)
        | (idx == F.size(findings)),
    )

    def join_gaps(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            return F.array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            )

        return F.array_join(F.transform(gaps, extract_gap_text), placeholder)

    return let(F.regexp_extract_all(text, F.lit("(?s)."), 0), join_gaps)
