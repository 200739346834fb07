"""Tests that operators can be unpickled on executors that do not have dosemart installed."""

import subprocess
import sys

from pyspark import cloudpickle

from dosemart.llm import queries
from dosemart.llm.fingerprints import Fingerprinter

LOAD_WITHOUT_LIBRARY = (
    "import pickle, sys; sys.modules['dosemart'] = None; pickle.load(sys.stdin.buffer)"
)


def test_operators_unpickle_without_dosemart_installed():
    operators = [
        value
        for value in vars(queries).values()
        if getattr(value, "__module__", "").startswith("dosemart.llm")
    ]
    pickled = cloudpickle.dumps([*operators, Fingerprinter])
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_LIBRARY],
        input=pickled,
        check=True,
        timeout=120,
    )
