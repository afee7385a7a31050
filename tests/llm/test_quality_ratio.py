from collections import Counter

import numpy as np
from strata.llm import quality_ratio as qr

GOOD = "the council met on monday and agreed to repair the bridge over the river before winter comes"
JUNK = "win$$$ cash%%% now&&& click### here*** free%%% prize$$$ today###"
NO_RATIOS = np.zeros(qr.BUCKETS)


def plain_measures(text):
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, repeats = set(), Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if repeats[w] > 1 for k in range(3)}
    duplicates = 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicates, len(inside)


def test_measures_equal_plain_ones():
    texts = ["", " \n ", "a", "a a a a", "a b c a b c d", "é ü x 😀 #|\n\n b\tc\n b\tc\nÀ b C\vd\fe\rf", f"{GOOD}\n" * 3, JUNK * 9]
    for text in texts:
        got = qr.judge_text(text.encode(), NO_RATIOS, qr.WordCodes())
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert tuple(got[n] for n in names) == plain_measures(text), text


def test_junk_is_rejected_and_good_text_kept(spark):
    rng = np.random.default_rng(1)

    def shuffled(text):
        return " ".join(rng.permutation(text.split() * 8))

    # Made-up texts; every third good one is trusted.
    rows = [(i, shuffled(GOOD if i % 4 else JUNK * 2), i % 4 > 0 and i % 3 == 0) for i in range(400)]
    rows += [(1000, None, None), (1001, "", True), (1002, "too short", None), (1003, GOOD + " ", None), (1004, f"{GOOD} " * 10_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    ratios = qr.train_log_ratios(docs)
    scored = docs.select("*", qr.quality_measures(spark, "text", ratios).alias("found")).select("doc_id", "trusted", "found.*")
    threshold = qr.score_threshold(scored.filter("trusted"))
    kept = {r.doc_id for r in scored.filter(qr.is_kept(threshold)).collect()}
    good = {i for i in range(400) if i % 4}
    # A few good texts may score below the trusted ones.
    assert kept <= good and len(good - kept) <= 6
    empty = docs.limit(0)
    assert not qr.train_log_ratios(empty).any() and qr.score_threshold(scored.limit(0)) == 0
    assert qr.keep_good_documents(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_threshold_covers_all_trusted_documents(spark, tmp_path, monkeypatch):
    # Made-up texts and labels.
    rows = [(i, f"{GOOD} " * 4) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 15), int(i == 0)) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen, threshold = [], qr.score_threshold

    def counted(trusted):
        seen.append(trusted.count())
        return threshold(trusted)

    monkeypatch.setattr(qr, "MAX_TRUSTED", 5)
    monkeypatch.setattr(qr, "score_threshold", counted)
    qr.document_quality(spark, str(tmp_path))
    assert seen == [14]


def test_scores_and_threshold_equal_plain_ones(spark, tmp_path, monkeypatch):
    """The ratio of two smoothed multinomials, counted and averaged text by text."""
    rng = np.random.default_rng(4)
    good, other = GOOD.split(), JUNK.split() + GOOD.split()
    # Made-up texts and labels.
    rows = [(i, " ".join(rng.choice(good if i % 3 else other, 60 + i)), "x") for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 90, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(qr, "TRUSTED_BELOW", 0.1)
    monkeypatch.setattr(qr, "BUCKETS", 1 << 22)  # so that no two n-grams share a bucket
    trusted_ids = {i for i in range(0, 90, 2) if i % 3}

    def grams(text):
        words = text.lower().split()
        pairs = list(zip(words, words[1:]))
        return [(5.0, w) for w in words] + [(1000.0, p) for p in pairs]

    raw, trusted = Counter(), Counter()
    for i, text, _ in rows:
        raw.update(grams(text))
        trusted.update(grams(text) if i in trusted_ids else [])
    scale = trusted.total() / raw.total()
    ratio = {g: np.log((trusted[g] + g[0]) / (raw[g] * scale + g[0])) for g in raw}
    scores = {i: np.mean([ratio[g] for g in grams(text)]) for i, text, _ in rows}
    got = {r.doc_id: r for r in qr.document_quality(spark, str(tmp_path)).collect()}
    assert all(abs(got[i].score - scores[i]) < 1e-9 for i in scores)
    judged = sorted(scores[i] for i in trusted_ids if not got[i].base_failed)
    threshold = judged[int(np.ceil(0.1 * len(judged))) - 1] if judged else 0.0
    assert {i for i in got if got[i].kept} == {i for i in scores if not got[i].base_failed and scores[i] >= threshold - 1e-9}
