"""Python tasks run on executors that have Spark and its Python packages, but not this library."""

import os
import subprocess
import sys
from pathlib import Path

import flocklens

SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])
from flocklens.session import build_session
from flocklens.llm.fill_in_middle import fill_in_middle
from flocklens.llm.packing import pack
from flocklens.llm.repeated_runs import repeated_runs
from flocklens.llm.secret_scan import secrets

spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "2"})
spark.sparkContext.setCheckpointDir(sys.argv[2])
docs = spark.createDataFrame([(1, "some words and more"), (2, None)], "doc_id long, text string")

def has_library(batches):
    import importlib.util
    for b in batches:
        yield b.assign(text=str(importlib.util.find_spec("flocklens") is not None))

assert {r.text for r in docs.mapInPandas(has_library, docs.schema).collect()} == {"False"}
tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
print(*[df.count() for df in (pack(docs, tokenizer), fill_in_middle(docs), repeated_runs(docs), secrets(docs))])
"""


def test_tasks_carry_their_code(scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, str(Path(flocklens.__file__).parents[1]), f"{scratch}/shared"], cwd=scratch, env=env, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0 and done.stdout.split() == ["2"] * 4, done.stderr[-3000:]
