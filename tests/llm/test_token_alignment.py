import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from strata.llm import token_alignment
from tokenizers import Tokenizer

HOME = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not HOME, reason="TOKENIZER_DIR names no folder of tokenizers")

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog's 1234567 tails."),
    (2, "  Zwölf Boxkämpfer  jagen\nViktor\t\tquer über den großen Sylter Deich…"),
    (3, "The quick brown fox <|endoftext|> and </s> are plain text"),
    (3, "東京 🙂🙂 naïve ﬁ"),
    (4, None),
    (5, ""),
    (6, " "),
    (None, "The quick brown fox"),
    (7, "lazy dogs and foxes " * 3_000),
    (8, "x" * 5_000),
]


def by_hand(rows):
    """Every column by walking over the tokens of one document after the other."""
    a = Tokenizer.from_file(f"{HOME}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{HOME}/piece_bpe_32k.model")
    letters = token_alignment.byte_of_letter()
    found, docs_with = [], Counter()
    for _, text in rows:
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        sides = []
        for side, numbers in enumerate(ids):
            end, spans, joined = 0, [], b""
            for n in numbers:
                piece = a.id_to_token(n) if side == 0 else b.id_to_piece(n)
                if side == 0:
                    content = bytes(letters[c] for c in piece)
                else:
                    content = bytes([int(piece[3:5], 16)]) if b.is_byte(n) else piece.replace("▁", " ").encode()
                spans.append((n, end, end + len(content)))
                end, joined = end + len(content), joined + content
            sides.append(spans)
            if text:
                assert joined == f" {text}".encode()
        cuts = sorted({s[2] for s in sides[0]} & {s[2] for s in sides[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(n) for n, low, _ in side if start <= low < cut) for side in sides) if len(text) < 1_000 else "")
            start = cut
        links, first = [], 0
        for n, low, high in sides[0]:
            while sides[1][first][2] <= low:
                first += 1
            at = first
            while at < len(sides[1]) and sides[1][at][1] < high:
                links.append((n, sides[1][at][0]))
                at += 1
        found.append((len(sides[0]), len(sides[1]), groups, links))
        docs_with.update(set(links))
    highest = defaultdict(int)
    for (n, _), count in docs_with.items():
        highest[n] = max(highest[n], count)
    out = []
    for (doc_id, text), (n_a, n_b, groups, links) in zip(rows, found):
        best = sum(docs_with[link] == highest[link[0]] for link in links)
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((doc_id, n_a, n_b, len(groups), len(links), best, sum(docs_with[x] for x in links), digest if len(text or "") < 1_000 else None))
    return out


def test_links_equal_a_walk_over_all_tokens(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in TEXTS], "doc_id long, text string, links string, block int").repartition(3)
    tokenizers = token_alignment.read_tokenizers(f"{HOME}/byte_bpe_50k.json", f"{HOME}/piece_bpe_32k.model")
    result = token_alignment.link_tokens(docs, tokenizers)
    assert result.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    expected = Counter(by_hand(TEXTS))
    long_texts = {row[:7] for row in expected if row[7] is None}
    assert Counter((*r[:7], None if tuple(r[:7]) in long_texts else r[7]) for r in result.collect()) == expected
    assert token_alignment.link_tokens(docs.limit(0), tokenizers).count() == 0


def test_common_ends_are_found_from_the_middle():
    rng = np.random.default_rng(1)
    for density in (0.05, 0.5, 0.9):
        a, b = (np.union1d(np.flatnonzero(rng.random(3_000) < density), [2_999]) + 1 for _ in range(2))
        expected = np.flatnonzero(np.isin(a, b))
        assert (token_alignment.common_ends(a, b, np.array([len(a) - 1])) == expected).all()
        known = np.unique([expected[0], expected[len(expected) // 2], len(a) - 1])
        assert (token_alignment.common_ends(a, b, known) == expected).all()


def test_a_changed_text_has_no_tokens():
    tokenizers = token_alignment.read_tokenizers(f"{HOME}/byte_bpe_50k.json", f"{HOME}/piece_bpe_32k.model")
    aligner = token_alignment.Aligner(tokenizers)
    aligner.bytes_b[aligner.b.encode("fox")[0]] = b" cat"
    assert aligner.tokens("fox") == ([], []) and aligner.tokens("dog") != ([], [])
