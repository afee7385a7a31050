from strata.operators.fingerprint import compare_by_group


def test_only_equal_groups_are_unchanged(spark):
    """Made-up rows: (file, a, b)."""
    schema = "file string, a string, b string"
    left = [("same", "x", None), ("same", "x", None), ("same", "y", "z"), ("moved", "x", None), ("count", "x", "y"), ("swap", "1", "2"), ("lost", "x", "y")]
    right = [("same", "y", "z"), ("same", "x", None), ("same", "x", None), ("moved", None, "x"), ("count", "x", "y"), ("count", "x", "y"), ("swap", "2", "1"), ("new", "x", "y")]
    sides = {"left": spark.createDataFrame(left, schema), "right": spark.createDataFrame(right, schema).select("b", "a", "file")}
    found = {r.file: (r.right_rows, r.unchanged) for r in compare_by_group(sides, "file", "left", "right").collect()}
    assert found == {"same": (3, True), "moved": (1, False), "count": (2, False), "swap": (1, False), "lost": (0, False), "new": (1, False)}
