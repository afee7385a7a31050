import re
from hashlib import sha256

from strata.llm import secret_scan as secrets

# All credentials here are made up for the test.
TEXTS = [
    None,
    "",
    "no secrets here, only a token of thanks",
    'Password = "hunter2hunter2" and API_KEY:abc123def and apikey = short',
    "secret: token = abcdefgh",  # the value "token" is consumed, too short, and dropped
    "TOKEN=token=abcdef passwd='x'\nsecret==== pſassword=abcdefg",
    "😀 é AKIA" + "A1B2C3D4" * 2 + " AKIAAKIAAKIA and AKIA" + "Z" * 30 + "a",
    "f" * 24 + " " + "0123456789abcdef" * 2 + "g" + "a" * 23 + " token: " + "ab12" * 8,
    "-----BEGIN RSA PRIVATE KEY-----\nghp_" + "a1B2" * 9,
    ("filler words " * 5_000 + "token=abcdef123 ") * 20,
]


def by_hand(text, rule):
    found = re.finditer(rule.pattern, text, re.ASCII)
    return [(m.start(), m.end()) for m in found if len(m[rule.value]) >= rule.min_length]


def test_spans_equal_plain_search(spark, data_root):
    rows = list(enumerate(TEXTS)) + [(None, TEXTS[3]), (None, TEXTS[7]), (3, TEXTS[7])]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    real = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    for docs in (made, real):
        expected = []
        for doc_id, text in docs.collect():
            expected.append((doc_id, *[tuple(by_hand(text or "", rule)) for rule in secrets.RULES]))
        got = [(r.doc_id, *[tuple(map(tuple, r.secrets[rule.kind])) for rule in secrets.RULES]) for r in secrets.find_secrets(docs).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert secrets.find_secrets(made.limit(0)).count() == 0


def test_digest_of_spans(spark, tmp_path):
    spark.createDataFrame([(1, TEXTS[7]), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    spans = "hex:0:24,hex:25:57,assign:82:121,hex:89:121"
    assert got[1].spans == spans and got[1].base_sha256 == sha256(spans.encode()).hexdigest()
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 0, 3)
    assert got[2].spans == "" and got[2].base_sha256 == sha256(b"").hexdigest()


def test_trigram_queries():
    queries = {rule.kind: secrets.trigram_query(rule.pattern) for rule in secrets.RULES}
    assert {"tok", "oke", "ken"} in queries["assign"] and {"api", "pik", "ike", "key"} in queries["assign"]
    assert queries["access"] == [{"aki", "kia"}] and queries["hex"] == []
    assert all(clause <= {"pri", "riv", "iva", "vat", "ate", "te ", "e k", " ke", "key", "ey-", "y--", "---"} for clause in queries["private_key"])
    assert secrets.trigram_query("ab|cdef") == []
