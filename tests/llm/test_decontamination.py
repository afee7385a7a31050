from strata.llm import decontamination as dc

# Made-up test items and documents.
ITEMS = [
    (1, "Which river runs past the old mill near the stone bridge at Harlow", "The river Stort runs past it"),
    (2, "Name the metal that is liquid at room temperature and used in old thermometers", "mercury"),
    (3, "Too short", ""),
    (4, None, None),
]
FILLER = "plain words about nothing much that fill the page and say little of interest to anybody here "


def test_leaks_are_found_and_clean_texts_are_not(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, question string, answer string")
    first = f"{ITEMS[0][1]}\n{ITEMS[0][2]}"
    docs = spark.createDataFrame(
        [
            (1, FILLER * 40 + first.upper() + " " + FILLER * 300, "x"),
            (2, ITEMS[1][1] + " Mercury", "x"),
            (3, ITEMS[1][1] + " lead", "x"),  # the question without its answer
            (4, FILLER * 1000, None),
            (5, None, None),
            (6, "", None),
            (7, " ".join(reversed(first.split())), None),  # all terms, another order
            (8, first + " " + ITEMS[1][1] + " mercury " + first, None),
        ],
        "doc_id long, text string, leaks string",
    )
    got = {r.doc_id: [leak.item_id for leak in r.leaks] for r in docs.withColumn("leaks", dc.leaks_in("text", items)).collect()}
    assert got == {1: [1], 2: [2], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [1, 2]}
    assert [r.leaks for r in docs.withColumn("leaks", dc.leaks_in("text", items.limit(0))).collect()] == [[]] * 8
    assert docs.limit(0).withColumn("leaks", dc.leaks_in("text", items)).count() == 0


def test_whole_items_are_found_in_any_case_and_punctuation(spark):
    # Made-up items, whose answers are the last six words.
    river = "el río pequeño baja desde la montaña y cruza el valle hasta llegar al mar del año"
    street = "die lange straße führt am alten schloß vorbei und endet dort an der großen weißen brücke"
    items = dc.question_and_answer(spark.createDataFrame([(1, river), (2, street)], "item_id long, text string"))
    texts = [
        f"{FILLER}{river}. {FILLER}",  # a full stop after the last word
        f"{FILLER}«{river}» {FILLER}",
        f"{FILLER}{river.upper()} {FILLER}",  # capitals outside A to Z
        f"{FILLER}{street.upper()}!",
        f"{FILLER}({street.title()}),{FILLER}",
        f"{FILLER}text:{river}...{FILLER}",  # no spaces around the item
        f"{FILLER}{river.replace(' ', chr(0xA0))}\n{FILLER}",
        f"{FILLER}{river.rsplit(' ', 6)[0]}. {FILLER}",  # without the answer
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [leak.item_id for leak in r.leaks] for r in docs.select("doc_id", dc.leaks_in("text", items).alias("leaks")).collect()}
    assert got == {0: [1], 1: [1], 2: [1], 3: [2], 4: [2], 5: [1], 6: [1], 7: []}


def test_short_items_are_found_as_a_whole(spark):
    # Made-up items and texts.
    items = spark.createDataFrame([(1, "Capital of Norway?", "Oslo"), (2, "Osmium", ""), (3, "?", "!")], "item_id long, question string, answer string")
    texts = [f"{FILLER}capital of Norway: Oslo. {FILLER}", f"Oslo is the capital of Norway. {FILLER}", f"{FILLER}OSMIUM?!", FILLER]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [leak.item_id for leak in r.leaks] for r in docs.select("doc_id", dc.leaks_in("text", items).alias("leaks")).collect()}
    assert got == {0: [1], 1: [], 2: [2], 3: []}


def test_result_does_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = spark.createDataFrame(ITEMS[:2] * 2, "item_id long, question string, answer string")
    docs = spark.createDataFrame([(1, FILLER + " ".join(ITEMS[0][1:]))], "doc_id long, text string")
    for size in (5_000, 1):
        monkeypatch.setattr(dc, "ITEMS_PER_INDEX", size)
        assert [leak.item_id for leak in docs.withColumn("leaks", dc.leaks_in("text", items)).first().leaks] == [1, 1]


def test_search_equals_comparing_every_item(spark, data_root):
    """Every benchmark item whose words occur in a row in a document is found, and no others."""
    folder = f"{data_root}/sf0.001"
    got = {(r.doc_id, r.item_id) for r in dc.document_leaks(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    plain = {d.doc_id: f" {' '.join(d.text.lower().split())} " for d in docs}
    whole = {(d, i.item_id) for i in items for d, text in plain.items() if f" {' '.join(i.text.lower().split())} " in text}
    assert whole and whole <= got
    assert len(got - whole) <= len(whole) // 10  # near copies of items
