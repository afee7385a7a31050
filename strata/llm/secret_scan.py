"""Secret scan: find credentials in texts with a trigram index and regular expressions.

Each rule's pattern yields a Boolean query over trigrams: one of several clauses, each a set
of trigrams that all occur in a match.  The inverted index lists the documents of every
trigram that a query names.  Intersecting the lists of a clause gives the candidates, and only
those are searched with the pattern.  A pattern without mandatory trigrams searches all texts.

Only DataFrame functions touch the rows; deriving the queries takes no data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

MAX_CHOICES = 64


@dataclass(frozen=True)
class SecretRule:
    """Leftmost matches of ``pattern`` whose group ``value`` has ``min_length`` characters."""

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Shorter runs could never count, and there is one in almost every word.
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, or None if there are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and len(value) <= 8 and all(member is op.LITERAL for member, _ in value):
        return {chr(code) for _, code in value}
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        options = [_joined(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[1] == 1 and (once := _joined(value[2])) is not None:
        return once | {""}
    return None


def _joined(nodes: Sequence[tuple]) -> set[str] | None:
    out = {""}
    for node in nodes:
        strings = _strings(node)
        if strings is None or len(out) * len(strings) > MAX_CHOICES:
            return None
        out = {a + b for a, b in product(out, strings)}
    return out


def _mandatory(nodes: Sequence[tuple]) -> Iterator[set[str]]:
    """Sets of strings; every match has at least one string of each set."""
    run = {""}
    for node in nodes:
        strings = _strings(node)
        if strings is not None and len(run) * len(strings) <= MAX_CHOICES:
            run = {a + b for a, b in product(run, strings)}
            continue
        yield run
        run = strings or {""}
        if node[0] is op.SUBPATTERN and strings is None:
            yield from _mandatory(node[1][3])
    yield run


def trigram_query(pattern: str) -> list[set[str]]:
    """Clauses of lower-case trigrams; every match has all trigrams of at least one clause.

    Empty if the pattern has no mandatory trigrams.
    """
    options = []
    for strings in _mandatory(_parser.parse(pattern)):
        clauses = [{s[i : i + 3].lower() for i in range(len(s) - 2)} for s in strings]
        if all(clauses):
            options.append([c for n, c in enumerate(clauses) if not any(o < c or o == c and m < n for m, o in enumerate(clauses))])
    return max(options, key=lambda clauses: min(map(len, clauses)), default=[])


def candidates(docs: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """``doc_id`` and the ``kinds`` whose trigram query the document satisfies."""
    numbered = [(kind, number, clause) for kind, clauses in queries.items() for number, clause in enumerate(clauses)]
    terms = [(kind, number, len(clause), trigram) for kind, number, clause in numbered for trigram in sorted(clause)]
    names = ("kind", "clause", "terms", "trigram")
    wanted = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, term)]) for term in terms])
    clauses = docs.sparkSession.range(1).select(F.inline(wanted))
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    found = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in sorted({term[3] for term in terms})]))
    postings = folded.select("doc_id", F.explode(found).alias("trigram"))
    lists = postings.join(F.broadcast(clauses), "trigram").groupBy("doc_id", "kind", "clause", "terms")
    whole = lists.agg(F.collect_set("trigram").alias("shared")).filter(F.size("shared") == F.col("terms"))
    return whole.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def matches(text: Column, rule: SecretRule) -> Column:
    """Spans of a rule's matches in code points, as an array of (start, end)."""
    # \G ties each match to the end of the one before, so the gaps add up to positions.
    pattern = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    gap, match, value = (F.regexp_extract_all(text, pattern, F.lit(group)) for group in (1, 2, 2 + rule.value))
    steps = F.arrays_zip(gap.alias("gap"), match.alias("match"), value.alias("value"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["match"])
        more = F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.when(F.length(step["value"]) >= rule.min_length, more).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(steps, nothing, add)["spans"]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document, the latter with one array for each kind.

    A NULL text counts as an empty one.  Documents that share an id are searched for the
    candidates of all of them, which changes no result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    chosen = stored(candidates(texts, queries).select(F.col("doc_id").alias("_id"), "kinds"), "secret-candidates")
    joined = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = []
    for rule in rules:
        search = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        found.append(F.when(search, matches(F.col("text"), rule)).otherwise(none).alias(rule.kind))
    return joined.select("doc_id", F.struct(*found).alias("secrets"))


def _listed(kind: str, order: int) -> Column:
    """The kind's spans with their place in the list and their text."""

    def listed(span: Column) -> Column:
        text = F.concat_ws(":", F.lit(kind), span["start"], span["end"])
        return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), text.alias("text"))

    return F.transform(f"secrets.{kind}", listed)


def span_list(kinds: Sequence[str]) -> Column:
    """Spans of the kinds as ``kind:start:end``, by start and then kind, joined by commas."""
    spans = F.sort_array(F.concat(*[_listed(kind, order) for order, kind in enumerate(kinds)]))
    return F.array_join(F.transform(spans, lambda span: span["text"]), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id",
        *[F.size(f"secrets.{kind}").cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list([rule.kind for rule in RULES]).alias("spans"),
    )
