import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from strata.llm import personal_data

SCHEMA = "doc_id long, text string, spans string, row int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def spans_by_hand(text):
    out = {kind: [] for kind in PLAIN}
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if kind == "ip" and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == "card":
                total = sum(d if n % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for n, d in enumerate(reversed(digits)))
                if not 13 <= len(digits) <= 19 or total % 10:
                    continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out[kind].append(m.span())
    return out


# All identifiers in this file are made up for the tests.
PIECES = ["jane.doe", "@", "mail", ".", "example", "com", "10", "255", "256", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "+", "-", " ", "(", "x_y%", "é", "\n", "0"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_seeds_equal_plain_patterns(text):
    assert personal_data.seed_spans(text) == spans_by_hand(text)


def written(found):
    return ",".join(f"{kind}:{a}:{b}" for kind, spans in found.items() for a, b in spans)


def test_words_around_seeds_reveal_other_identifiers(spark):
    texts = [f"Please phone: +1 (555) 010-{n:04} about item {n * 1_234_567}" for n in range(20)]
    texts += [f"write to mailbox anna{n}@example.com or wait" for n in range(12)]
    new = ["Our phone 030 555-0177 is new", "See part 030 555-0177 again", "mailbox bob (at) example (dot) org", "the year 1999, order 88776655"]
    docs = spark.createDataFrame([(n, text, "x", 0) for n, text in enumerate(texts + new)], SCHEMA)
    got = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    for n, text in enumerate(texts + new):
        base = spans_by_hand(text)
        assert got[n].base_sha256 == sha256(written(base).encode()).hexdigest()
        assert [got[n][f"n_{kind}"] for kind in PLAIN] == [len(spans) for spans in base.values()]
        if n < len(texts):
            assert got[n].spans == written(base)
    # A number found next to "phone" is the same identifier elsewhere; other numbers are left alone.
    assert [got[len(texts) + n].spans for n in range(4)] == ["phone:10:22", "phone:9:21", "email:8:34", ""]


def test_odd_documents(spark):
    long_text = "1 22 333 " * 30_000 + "x" * 300_000 + "@" * 50_000 + "7" * 100_000 + " a@b.c"
    texts = [(1, None), (1, ""), (None, "10.0.0.1"), (2, "10.0.0.1"), (2, "10.0.0.1"), (3, long_text)]
    docs = spark.createDataFrame([(*text, "x", 0) for text in texts], SCHEMA)
    got = sorted(((r.doc_id or 0, r.spans) for r in personal_data.personal_data(docs).collect()))
    end = len(long_text)
    assert got == [(0, "ip:0:8"), (1, ""), (1, ""), (2, "ip:0:8"), (2, "ip:0:8"), (3, f"email:{end - 5}:{end}")]
    assert personal_data.personal_data(docs.limit(0)).count() == 0
