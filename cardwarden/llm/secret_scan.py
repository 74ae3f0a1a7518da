"""Secret detection and redaction using a trigram index and only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The index returns candidate documents,
and the regex runs only on those. A rule with no required trigram falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import spans
from cardwarden.llm.documents import sanitize_text, join_findings, with_text
from cardwarden.llm.trigram_index import build_index, posting_id, search_index
from cardwarden.llm.trigram_query import MATCH_ALL, build_trigram_query
from cardwarden.operators.frames import unique_column_name


@dataclass(frozen=True)
class SecretRule:
    """Detects one `kind` of secret: `pattern` matches whose `group` has at least `min_chars`."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Extends the core rules with other publicly documented credential formats.
RULES = (
    *CORE_RULES,
    SecretRule("repository_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", "[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add each full text's secret spans (`kind`, `start`, `end`), ordered by start, then rule.

    A span covers the entire match. Within a kind, matches are leftmost and non-overlapping. A match
    that is too short is dropped, and its substrings are not rescanned. `index` may be a persisted
    `build_index` result for the same documents; otherwise one is built for the rules' trigrams.

    Null and empty texts have no spans. Rows with a null or duplicate id each get the result for
    their own text. Empty input produces empty output, and an existing `output` column is replaced.
    """
    queries = {rule.pattern: build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        str(i): queries[rule.pattern]
        for i, rule in enumerate(rules)
        if queries[rule.pattern] != MATCH_ALL
    }
    hits_col = unique_column_name(docs, "candidate")
    if index_queries:
        if index is None:
            index = build_index(
                docs, set().union(*(q.trigrams() for q in index_queries.values()))
            )
        docs = join_findings(
            docs, search_index(index, index_queries), {"id": posting_id()}, hits_col
        )

    def apply_rule(text: Column, rule_id: str, rule: SecretRule) -> Column:
        if rule_id not in index_queries:
            return _find_rule_spans(text, rule)
        is_candidate = F.array_contains(F.col(hits_col)["names"], rule_id)
        return F.when(is_candidate, _find_rule_spans(text, rule)).otherwise(F.array())

    secret_spans = spans.bind_once(
        sanitize_text(),
        lambda text: F.concat(
            *(apply_rule(text, str(i), rule) for i, rule in enumerate(rules))
        ),
    )
    return docs.withColumn(output, spans.sort_by_start(secret_spans)).drop(hits_col)


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each span detected by `find_secrets` with `[kind]`, preserving rows and columns."""
    spans_col = unique_column_name(docs, "secrets")
    scanned_df = find_secrets(docs, rules, output=spans_col)
    return with_text(scanned_df, spans.redact(F.col("text"), F.col(spans_col))).drop(
        spans_col
    )


def _find_rule_spans(text: Column, rule: SecretRule) -> Column:
    def is_long_enough(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(secret) >= rule.min_chars

    def to_span(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        return F.struct(F.lit(rule.kind).alias("kind"), start, end)

    matches = spans.find_matches(text, rule.pattern)
    return F.transform(
        F.filter(matches, is_long_enough) if rule.min_chars else matches, to_span
    )
