"""Find secrets in documents through a trigram inverted index.

A rule's regular expression can match only texts that hold certain trigrams.
``trigram_query`` derives them as a Boolean query. ``trigram_postings`` indexes
the corpus for the trigrams that the rules ask for, and ``candidates``
intersects the postings. Only candidate documents meet the expensive
expressions; a rule without mandatory trigrams reads every document.

Everything runs as DataFrame expressions. Offsets count code points.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_parser
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm.tables import read_table, whole_text

# The most strings that one stretch of an expression may stand for in a query.
MAX_LITERALS = 48
REDACTED = "[secret]"


@dataclass(frozen=True)
class Rule:
    """One kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters.

    Patterns use the syntax that Java and Python share.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    # Matches are whole runs, so asking for 32 characters here only skips the short runs sooner.
    Rule("hex", r"[0-9a-f]{32,}", min_length=32),
)
# A key block up to its closing line. Without one, up to the last of the header and base64 lines that follow. Line
# breaks may be written out, as in JSON. Possessive and atomic groups keep long texts off Java's stack.
_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?>[\s\S]*?-----)END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])*+(?:(?:Proc-Type|DEK-Info):[^\n\\]*+"
    r"|[A-Za-z0-9+/=]{40,}+|[A-Za-z0-9+/=]++(?=\s*+$|[\x20\t\r]*+\n|\\[nr])))*+)"
)
# Published formats of credentials that carry a fixed marker.
MARKED_RULES = (
    Rule("private_key", _KEY_BLOCK),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[A-Za-z0-9._%-]{1,64}:[^\s:@/]{3,128}@"),
)
ALL_RULES = BASE_RULES + MARKED_RULES

# A query holds if every clause does; a clause, if all trigrams of one of its alternatives occur.
Query = tuple[frozenset[frozenset[str]], ...]


def _trigrams(literal: str) -> frozenset[str]:
    """First, middle and last trigram: fewer than all of them, still each mandatory."""
    last = len(literal) - 3
    return frozenset(literal[i : i + 3] for i in {0, last // 2, last})


def _strings(item: tuple) -> set[str] | None:
    """All lower-case strings that one parsed item can match; None if too many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] <= 2:
        one = _joined(value[2])
        if one is not None:
            lengths = range(value[0], value[1] + 1)
            return set().union(*({"".join(c) for c in _powers(one, n)} for n in lengths))
    return None


def _powers(strings: set[str], n: int) -> set[tuple[str, ...]]:
    return {()} if n == 0 else {(*head, s) for head in _powers(strings, n - 1) for s in strings}


def _joined(items: Sequence[tuple]) -> set[str] | None:
    out = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(out) * len(more) > MAX_LITERALS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, without which ``pattern`` cannot match; () if there are none."""
    clauses: list[frozenset[frozenset[str]]] = []
    run = {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            clauses.append(frozenset(map(_trigrams, run)))

    for item in regex_parser.parse(pattern):
        optional = item[0] is op.MAX_REPEAT and item[1][0] == 0
        more = None if optional else _strings(item)
        if more is not None and len(run) * len(more) <= MAX_LITERALS:
            run = {a + b for a in run for b in more}
        else:
            close()
            run = more or {""}
    close()
    return tuple(clauses)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index ``(trigram, doc_id)`` of the lower-cased texts, for the given trigrams."""
    text = F.lower(whole_text())
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", text.alias("folded")).select(F.explode(present).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """``(doc_id, kinds)``: the rules with mandatory trigrams that the postings leave possible."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    wanted = sorted({t for query in queries.values() for clause in query for grams in clause for t in grams})
    found = trigram_postings(docs, wanted).groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))

    def holds(query: Query) -> Column:
        has_all = lambda grams: reduce(Column.__and__, [F.array_contains("found", t) for t in sorted(grams)])
        clause_holds = lambda clause: reduce(Column.__or__, map(has_all, sorted(clause, key=sorted)))
        return reduce(Column.__and__, map(clause_holds, query))

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Matches of one rule as structs, from the pieces between matches and the matches themselves."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(acc: Column, match: Column) -> Column:
        start = acc["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        kept = F.when(F.length(match["value"]) >= rule.min_length, F.array(span)).otherwise(empty)
        return F.struct(end.alias("at"), F.concat(acc["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, start, step, lambda acc: acc["spans"])).otherwise(empty)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = ALL_RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with ``column``: spans ``(start, order, end, kind)`` sorted by start, then rule order.

    Spans of one rule never overlap; spans of different rules may. A null text
    has no spans. Rows with equal or null ``doc_id`` are judged each on its own
    text. Other columns pass through; one named ``column`` is replaced.
    """
    possible = candidates(docs, rules).select(F.col("doc_id").alias("candidate_id"), "kinds")
    own = docs.drop(column)
    row = own.select(F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row"), "doc_id", whole_text().alias("text"))
    joined = row.join(possible, F.col("doc_id") == F.col("candidate_id"), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(rule, order)
        if trigram_query(rule.pattern):
            # A null id meets no posting, so such a row is read in full.
            possible_here = F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind)
            spans = F.when(possible_here, spans).otherwise(F.array())
        found.append(spans)
    return joined.select("row", F.array_sort(F.concat(*found)).alias("spans")).select("row.*", F.col("spans").alias(column))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = REDACTED) -> Column:
    """``text`` with each stretch covered by spans, which are sorted by start, replaced by ``mark``."""

    def step(acc: Column, span: Column) -> Column:
        apart = span["start"] >= acc["at"]
        before = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(acc["out"], before, F.lit(mark))).otherwise(acc["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def redact_documents(docs: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark and ``n_chars`` counted anew."""
    spans = "secrets"
    while spans in docs.columns:
        spans += "_"
    found = find_secrets(docs, rules, spans)
    clean = found.withColumn("text", redact(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        changed = F.size(spans) > 0
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return clean.select(*[F.col(f"`{c}`") for c in docs.columns])


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: matches of each base rule, a digest of their spans, and the spans of all rules."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )
