from collections import Counter

from strata.llm import line_dedup as ld


def by_hand(rows):
    """Lines left per document, reading the corpus in order of id."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        filled = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for at in range(max(1, len(filled) - 2) if filled else 0):
            window = tuple(lines[n].strip() for n in filled[at : at + 3])
            if window in seen:
                gone.update(filled[at : at + 3])
            seen.add(window)
        out[doc_id] = "\n".join(line for n, line in enumerate(lines) if n not in gone), sorted(gone)
    return out


def test_later_windows_are_removed(spark, data_root):
    made = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\n b \nc\nd\ny"),  # windows a-b-c and b-c-d overlap
        (3, "same\nsame\nsame\nsame\nsame"),
        (4, "a\nb\nq"),
        (5, "lone line"),
        (6, "lone line"),
        (7, "é\nb\nc\n" * 5_000),
        (8, ""),
    ]
    real = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    for rows in (made, real):
        got = ld.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
        assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == by_hand(rows)
    assert by_hand(made)[2] == ("x\n\ny", [1, 3, 4, 5])


def test_odd_rows(spark):
    rows = [(None, "a\nb\nc"), (2, "a\nb\nc"), (2, "a\nb\nc"), (3, None), (None, None), (2, "other\na\nb\nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in ld.remove_repeated_lines(docs).collect())
    once = Counter([(None, ""), (3, None), (None, None)])
    assert got - once in (Counter([(2, "a\nb\nc")] * 2 + [(2, "other")]), Counter([(2, "")] * 2 + [(2, "other\na\nb\nc")]))
    assert ld.remove_repeated_lines(docs.limit(0)).count() == 0
