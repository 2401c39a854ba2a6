"""Secret scan: rules as regular expressions, narrowed down by a trigram index.

From each rule's expression follows a Boolean query: sets of trigrams, one of which every
matching text must hold in full. The postings of these trigrams (which documents have them)
are intersected, and only documents that satisfy a rule's query are searched with it. A rule
without such trigrams, like a run of hexadecimal digits, searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as kinds_of
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, row_key
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import materialize

MOST_STRINGS = 64
# Most documents whose candidate rules are sent to all tasks.
BROADCAST_CANDIDATES = 200_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose group ``value`` has at least ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2, least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every text that matches ``pattern`` holds one set in full.

    An empty set in the result means that no trigram is mandatory.
    """
    def parts(items: list) -> list[set[str] | None]:
        """The pattern as a sequence of sets of possible strings, None for anything else."""
        found: list[set[str] | None] = []
        for kind, value in items:
            if kind is kinds_of.LITERAL:
                found.append({chr(value).lower()})
            elif kind is kinds_of.IN and all(k is kinds_of.LITERAL for k, _ in value):
                found.append({chr(v).lower() for _, v in value})
            elif kind is kinds_of.SUBPATTERN:
                found += parts(value[3])
            elif kind is kinds_of.BRANCH:
                branches = [strings(parts(branch)) for branch in value[1]]
                found.append(None if None in branches else set().union(*branches))
            elif kind is kinds_of.MAX_REPEAT:
                least, most, body = value
                once = strings(parts(body))
                if once is not None and (least, most) == (0, 1):
                    found.append(once | {""})
                else:
                    found += [once] * min(least, 3) + ([None] if most != least or least > 3 else [])
            else:
                found.append(None)
        return found

    def strings(sequence: list[set[str] | None]) -> set[str] | None:
        joined = {""}
        for each in sequence:
            if each is None or len(joined) * len(each) > MOST_STRINGS:
                return None
            joined = {a + b for a, b in product(joined, each)}
        return joined

    clauses, run = {frozenset()}, []
    for each in [*parts(list(parser.parse(pattern))), None]:
        if each is not None and strings([*run, each]) is not None:
            run.append(each)
            continue
        options = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings(run)}
        clauses = {a | b for a, b in product(clauses, options)}
        run = [] if each is None else [each]
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(``key``, ``kinds``): the rules whose trigram query a document satisfies.

    Rules without mandatory trigrams are left out, as they search every document.
    """
    queries = [(rule.kind, trigram_query(rule.pattern)) for rule in rules]
    rows = [
        (kind, number, trigram, len(clause))
        for kind, clauses in queries if frozenset() not in clauses
        for number, clause in enumerate(clauses) for trigram in sorted(clause)
    ]
    clauses = docs.sparkSession.createDataFrame(rows, "kind STRING, clause INT, trigram STRING, needed INT")
    text = F.lower(F.coalesce("text", F.lit("")))
    present = [F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in sorted({row[2] for row in rows})]
    postings = docs.select(row_key("doc_id").alias("key"), F.explode(F.array(*present)).alias("trigram"))
    met = (
        postings.where("trigram IS NOT NULL").distinct().join(F.broadcast(clauses), "trigram")
        .groupBy("key", "kind", "clause").agg(F.count("*").alias("found"), F.first("needed").alias("needed"))
        .where("found = needed")
    )
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def spans_of(rule: Rule, order: int) -> Column:
    """Spans (start, order, kind, end) of a rule's matches in ``text``, in code points."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("before"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.value)).alias("value"),
    )
    span = "STRUCT<start: INT, order: INT, kind: STRING, end: INT>"
    none = F.array().cast(f"ARRAY<{span}>")

    def add(state: Column, found: Column) -> Column:
        start = state["at"] + F.length(found["before"])
        end = start + F.coalesce(F.length(found["match"]), F.lit(0))
        new = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        wanted = F.length(found["value"]) >= rule.least
        spans = F.when(wanted, F.concat(state["spans"], F.array(new.cast(span)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(matches, start, add, lambda state: state["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(``doc_id``, ``spans``) for each row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is sorted by start, then by the order of ``rules``; a span has start, order,
    kind and end. Matches of one rule do not overlap, those of different rules may. NULL and
    empty texts have none. Repeated rows are searched each; an empty table gives no rows.
    """
    candidates = materialize(candidate_rules(docs, rules), "candidates")
    rows = docs.select(row_key("doc_id").alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.join(bounded_broadcast(candidates, BROADCAST_CANDIDATES), "key", "left")
    found = []
    for order, rule in enumerate(rules):
        spans = spans_of(rule, order)
        if frozenset() not in trigram_query(rule.pattern):
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        found.append(F.coalesce(spans, F.array()))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of a corpus: counts, places and a digest of the base kinds."""
    found = find_secrets(read_documents(spark, folder))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
