"""Test that every operator runs on executors without the package installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import consort

PROGRAM = """
import importlib.util, sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
from consort.llm import queries
from consort.session import build_session

settings = {"spark.sql.shuffle.partitions": "2", "spark.default.parallelism": "2"}
spark = build_session("bare", "local[*]", settings | {"spark.driver.memory": "4g"})
probe = spark.sparkContext.parallelize([0], 1).map(lambda _: importlib.util.find_spec("consort"))
assert probe.collect() == [None]

def licences(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    return queries.file_licenses(docs.withColumnRenamed("source", "path"))

names = '''
    language_model_scores top_collocations simhash_groups document_languages tokenizer_agreement
    url_verdicts mixed_corpus page_texts quality_verdicts benchmark_leaks personal_data_spans
    quality_scores
'''.split()
with ThreadPoolExecutor(6) as pool:
    everything = [licences, *(getattr(queries, name) for name in names)]
    assert all(pool.map(lambda query: query(spark, sys.argv[2]).collect(), everything))
"""


def test_all_operators_run_without_package_on_executors(small_tables, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        PROGRAM,
        str(Path(consort.__file__).parents[1]),
        small_tables,
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-3000:]
