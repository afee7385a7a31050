import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

@F.pandas_udf("boolean")
def has_package(rows):
    import importlib.util
    return rows == rows if importlib.util.find_spec("strata") else rows != rows

assert not spark.range(1).select(has_package("id")).first()[0]
from strata.llm import decontamination, language_model

docs = spark.createDataFrame([(n, f"some words about item {n} and its answer") for n in range(9)], "doc_id long, text string")
assert language_model.score_documents(docs).count() == 9
items = spark.createDataFrame([(1, "some words about item 3", "and its answer")], "item_id long, question string, answer string")
found = docs.filter(F.size(decontamination.leaks_in("text", items)) > 0)
assert [row.doc_id for row in found.collect()] == [3]
print("done")
"""


def test_only_the_driver_needs_the_package(tmp_path):
    """Executors that cannot import the package run the operators that share objects with them."""
    script = tmp_path / "run.py"
    script.write_text(SCRIPT)
    root = Path(__file__).resolve().parents[2]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_PYTHON": sys.executable}
    run = subprocess.run([sys.executable, script, root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert run.stdout.strip().endswith("done"), run.stderr[-3000:]
