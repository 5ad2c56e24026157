"""Detect and redact credentials in text using only built-in Spark functions.

Each rule's regex is compiled into a trigram index query, and then runs only on the candidate documents that match it.
A rule with no required trigrams, such as a long run of hex digits, runs on every document.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm import spans, trigram_index
from groundstop.llm.selection import wrap_in_struct
from groundstop.llm.trigram_index import MATCH_ALL, TrigramQuery
from groundstop.operators.lookup import LookupTable

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost non-overlapping matches of a regex.

    The pattern must behave the same in Python and Java, and must not match the empty string. If ``value_group`` is
    set, matches are filtered out unless that group has at least ``least_value_chars`` characters. In that case the
    pattern must not use lookarounds that extend beyond the match.
    """

    kind: str
    pattern: str
    value_group: int | None = None
    least_value_chars: int = 0

    def find(self, text: Column) -> Column:
        """Return the spans of the rule's matches, as code point offsets."""

        def locate_matches(matches: Column) -> Column:
            # Spark does not return match offsets, so derive them from a running total of gap and match lengths.
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            ends = spans.prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
                ),
                operator.add,
            )
            return F.when(
                F.size(matches) > 0,
                F.array_compact(F.zip_with(matches, ends, self._span)),
            )

        return F.coalesce(
            spans.let(
                F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches
            ),
            F.array(),
        )

    def _span(self, match: Column, end: Column) -> Column:
        span = F.struct(
            F.lit(self.kind).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )
        if self.value_group is None:
            return span
        return F.when(
            F.length(F.regexp_extract(match, self.pattern, self.value_group))
            >= self.least_value_chars,
            span,
        )


# Password and token assignments, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        least_value_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identified by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}KEY-----(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\r\n]*(?:-+END [A-Z ]+-+)?",
    ),
    SecretRule("repository_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("cloud_api_key", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?<!\w)Bearer [A-Za-z0-9._~+/=-]{24,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, secrets`` for every row, where ``secrets`` is an array of ``kind, start, end`` spans.

    Spans use code point offsets and are sorted by start, then by rule. Spans of different kinds may overlap. Null and
    empty texts have no spans. Each row is scanned independently, even if its id is duplicated or null. Other columns
    are ignored, and empty input returns no rows. ``index`` may be a precomputed
    :func:`~groundstop.llm.trigram_index.build_index` result for these documents.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, replacement: str = REDACTED
) -> DataFrame:
    """Replace each merged span of secrets in ``text``. All rows, other columns and null texts are preserved."""
    text = F.col("row.text")
    secrets = F.col("secrets")
    redacted = F.when(
        F.size(secrets) > 0,
        spans.replace_spans(text, spans.merge_spans(secrets), replacement),
    ).otherwise(text)
    return (
        _scan_documents(docs, rules, None)
        .select(F.col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    kinds = [rule.kind for rule in rules]
    if not kinds or len(set(kinds)) < len(kinds):
        raise ValueError(
            f"Expected at least one rule, each of a kind of its own, but got {kinds}"
        )
    queries = {
        rule.kind: query
        for rule in rules
        if (query := TrigramQuery.of(rule.pattern)) != MATCH_ALL
    }
    wrapped_docs = wrap_in_struct(docs).withColumn(
        "block", trigram_index.doc_id_block()
    )
    if queries:
        if index is None:
            index = trigram_index.build_index(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        wrapped_docs = LookupTable(
            trigram_index.search(index, queries), ["block"]
        ).attach(wrapped_docs)

    def apply_rule(rule: SecretRule) -> Column:
        matches = rule.find(F.col("row.text"))
        if rule.kind not in queries:
            return matches
        is_candidate = (
            F.col("candidates")[rule.kind].bitwiseAND(trigram_index.doc_id_bitmask())
            != 0
        )
        return F.when(is_candidate, matches).otherwise(F.array())

    # The sort is stable, so spans with the same start stay in rule order.
    sorted_spans = F.array_sort(
        F.concat(*map(apply_rule, rules)), lambda a, b: a["start"] - b["start"]
    )
    return wrapped_docs.select("doc_id", "row", sorted_spans.alias("secrets"))
