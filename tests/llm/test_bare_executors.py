"""Tests that jobs run without this package installed on the executors. The chat turn is synthetic."""

import os
import subprocess
import sys

from tests.llm.corpora import ROOT, random_text, write_corpus
from tests.llm.test_pipeline import REPORTS

DRIVER_SCRIPT = """
import sys
from functools import partial
from importlib.util import find_spec

root, corpus, *names = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from wickmill.llm import queries
from wickmill.session import build_session, run_together

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": f"{corpus}/scratch"})
assert spark.sparkContext.range(1, numSlices=1).map(lambda _: find_spec("wickmill") is None).first()
reports = [corpus_pipeline.run, *(getattr(queries, name) for name in names)]
assert all(run_together(spark, (partial(lambda report: report(spark, corpus).collect(), each) for each in reports)))
"""


def test_all_reports_run_with_package_on_driver_only(tmp_path):
    documents = [
        (doc_id, f"{random_text(doc_id % 4, 60)} a@b.org pass%77ord=made-up-one")
        for doc_id in range(6)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(6)]
    turns = [(1, 0, "user", "hello")]
    items = [(1, random_text(0, 12))]
    corpus_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=labels,
        conversations=turns,
        benchmark=items,
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(ROOT),
        corpus_dir,
        *(report.__name__ for report in REPORTS),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-3000:]
