"""Find personal data in texts: by its form, and by the words that stand around it.

Email addresses, IP addresses, card and phone numbers of the usual form are found directly.  They
are also the seeds of a search for identifiers of other forms, such as a phone number without a
country code:

1. Every mention of a seed or of a candidate (a longer number, or an address written with ``(at)``)
   is linked to two patterns: the word before it and the word after it.
2. A pattern's score for a kind is the share of the word's occurrences in the corpus that stand
   next to an identifier of this kind.  Patterns with few different identifiers do not count.
3. A candidate's score follows from the patterns it occurs with.  Candidates that reach the
   threshold count as identifiers, which raises the scores of their other patterns, and the
   scoring starts again.

Mentions, patterns and scores are tables, and the rounds are joins of them.  Finally, all mentions
of the identifiers found are added to the seeds of their documents.

NULL and empty texts hold nothing.  Documents with repeated or missing ids are judged one by one.
If a candidate scores equally for two kinds, the first in the order of ``KINDS`` is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

KINDS = ("email", "ip", "card", "phone")
ADDRESS_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: These begin at the first digit of a run, as no later digit of it can begin a match instead.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Numbers of at least ``CANDIDATE_DIGITS`` digits, and addresses with a written-out sign.
NUMBER = re.compile(r"(?<![\w.@#=/+-])\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
WRITTEN_ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)*+", re.IGNORECASE)
CANDIDATE_DIGITS = 6
#: A number followed by one of these is part of something else.
GOES_ON = re.compile(r"[\w@=/]")

#: The next word counts as context if at most so many other signs stand between.
WORD_BEFORE = regex.compile(r"\p{L}+(?=[^\p{L}\p{N}]{0,4}$)")
WORD_AFTER = regex.compile(r"[^\p{L}\p{N}]{0,4}(\p{L}+)")
LONGEST_WORD = 40

MIN_SCORE = 0.5
#: Different identifiers that a pattern must stand next to.
MIN_IDENTIFIERS = 5
ROUNDS = 3

FOUND = (
    "doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string,"
    "mentions array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"
)

Span = tuple[int, int]


def email_spans(text: str) -> list[Span]:
    """Addresses, found from their @, so that long runs of letters are read only once."""
    out, low, at = [], 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(ADDRESS_LETTERS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
        low = domain.end() if domain else at + 1
        at = text.find("@", low)
    return out


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def seed_spans(text: str) -> dict[str, list[Span]]:
    """Spans of the identifiers of usual form, by kind; positions count code points."""
    cards = [m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 13]
    numbers = [(span, _digits(text[slice(*span)])) for span in cards]
    return {
        "email": email_spans(text),
        "ip": [m.span() for m in IP.finditer(text) if all(map(_small, m.groups()))],
        "card": [span for span, digits in numbers if 13 <= len(digits) <= 19 and passes_luhn(digits)],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else [],
    }


def candidate_spans(text: str, seeds: dict[str, list[Span]]) -> list[Span]:
    """Spans that may be identifiers and do not overlap a seed."""
    found = [
        m.span()
        for m in NUMBER.finditer(text)
        if m.end() - m.start() >= CANDIDATE_DIGITS and len(_digits(m[0])) >= CANDIDATE_DIGITS and not GOES_ON.match(text, m.end())
    ]
    if "(at" in text.lower() or "[at" in text.lower():
        found += [m.span() for m in WRITTEN_ADDRESS.finditer(text)]
    if not found:
        return []
    taken, out = bytearray(len(text)), []
    for start, end in [span for spans in seeds.values() for span in spans]:
        taken[start:end] = b"\1" * (end - start)
    for start, end in sorted(found):
        if taken.find(1, start, end) < 0:
            out.append((start, end))
            taken[start:end] = b"\1" * (end - start)
    return out


def context(text: str, start: int, end: int) -> tuple[str | None, str | None]:
    """The words next to a span; very long words do not count."""
    left = text[max(0, start - LONGEST_WORD - 5) : start]
    before, after = WORD_BEFORE.search(left), WORD_AFTER.match(text, end, end + LONGEST_WORD + 5)
    before, after = before and before[0], after and after[1]
    return (before if before and len(before) < LONGEST_WORD else None), (after if after and len(after) < LONGEST_WORD else None)


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def mentions_in(text: str) -> dict:
    """The fields of ``FOUND`` that follow ``doc_id``; candidates have no kind."""
    seeds = seed_spans(text)
    spans = [(kind, *span) for kind in KINDS for span in seeds[kind]]
    all_spans = spans + [(None, *span) for span in candidate_spans(text, seeds)]
    out = {f"n_{kind}": len(seeds[kind]) for kind in KINDS}
    out["base_sha256"] = sha256(written(spans).encode()).hexdigest()
    out["mentions"] = []
    for kind, start, end in all_spans:
        value = text[start:end].lower()
        value = value if kind == "email" or "at" in value else _digits(value)
        before, after = context(text, start, end)
        out["mentions"].append({"kind": kind, "start": start, "end": end, "value": value, "before": before, "after": after})
    return out


def find_mentions(docs: DataFrame) -> DataFrame:
    """One row with the columns of ``FOUND`` for each document."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([mentions_in(text or "") for text in batch["text"]])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    return docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(search, FOUND)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all texts, in lower case."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurs"))


def score_candidates(mentions: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of every candidate that the patterns identify.

    ``mentions`` has ``kind`` (NULL for candidates), ``value``, ``before`` and ``after``.
    ``occurrences`` is the result of ``word_counts``.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.lower(side).alias("word")) for side in ("before", "after")])
    edges = mentions.select("kind", "value", F.inline(sides)).filter("word is not null")
    edges = stored(edges.groupBy("side", "word", "kind", "value").agg(F.count("*").alias("times")), "identifier-contexts")
    # Only words next to enough different values can become patterns.
    words = edges.groupBy("side", "word").agg(F.count("*").alias("values")).filter(F.col("values") >= MIN_IDENTIFIERS)
    words = stored(occurrences.join(words, "word").select("side", "word", "occurs"), "context-words")
    edges = edges.join(words, ["side", "word"])
    seeds = edges.filter("kind is not null").select("side", "word", "occurs", "kind", "value", "times", F.lit(1.0).alias("score"))
    candidates = edges.filter("kind is null").drop("kind")

    known = candidates.select("value", F.lit("").alias("kind"), F.lit(0.0).alias("score")).limit(0)
    for _ in range(ROUNDS):
        support = seeds.unionByName(candidates.join(known, "value"))
        patterns = (
            support.groupBy("side", "word", "kind")
            .agg((F.sum(F.col("times") * F.col("score")) / F.max("occurs")).alias("share"), F.count("*").alias("identifiers"))
            .filter(F.col("identifiers") >= MIN_IDENTIFIERS)
            .select("side", "word", "kind", F.least("share", F.lit(1.0)).alias("share"))
        )
        fits = (F.col("kind") == "email") == F.col("value").contains("at")
        by_kind = candidates.join(patterns, ["side", "word"]).filter(fits).groupBy("value", "kind")
        scored = by_kind.agg((1 - F.product(1 - F.col("share"))).alias("score")).filter(F.col("score") >= MIN_SCORE)
        place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
        best = scored.groupBy("value").agg(F.max(F.struct("score", (-place).alias("place"), "kind")).alias("best"))
        known = stored(best.select("value", "best.kind", "best.score"), "scored-identifiers")
    return known.select("value", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts of seeds, a hash of their spans, and all spans found, for every document.

    ``docs`` has ``doc_id`` and ``text``.  Spans are written as ``kind:start:end``.
    """
    found = stored(find_mentions(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    mentions = found.select("row", F.inline("mentions"))
    identified = score_candidates(mentions, word_counts(docs))
    candidates = mentions.filter("kind is null").select("row", "start", "end", "value")
    added = candidates.join(identified, "value").groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))

    seeds = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["kind"], m["start"], m["end"]))
    spans = F.concat(seeds, F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    order = F.array(*map(F.lit, KINDS))
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))))
    text = F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [f"n_{kind}" for kind in KINDS]
    rows = found.join(added, "row", "left").select("doc_id", *counts, "base_sha256", text.alias("spans"))
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, folder, "documents"))
